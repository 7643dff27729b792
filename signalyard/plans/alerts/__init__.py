"""Batch counts, error alerts and alert delivery."""
