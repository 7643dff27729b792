"""Queries that correlate multiple signals."""
