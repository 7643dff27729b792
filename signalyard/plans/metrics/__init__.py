"""Metric points and series."""
