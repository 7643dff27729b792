"""Spans, traces and service dependencies."""
