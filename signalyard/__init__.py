"""Logs, metrics and traces on Spark: ingestion, alerting, dashboards and correlation."""

__version__ = "0.1.0"
