"""Health dashboard queries: individual panels over the full history, and all nine over the last 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import dashboard
from signalyard.sources.tables import read_table, get_table_source
from signalyard.streaming import dashboards
from signalyard.streaming.metric_store import scrape_store
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Runner


def requests_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request throughput per service, with the panel's threshold colour."""
    return dashboard.requests_per_second(_samples(spark, data_dir))


def error_rate_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of requests with a 5xx status per service, with the panel's threshold colour."""
    return dashboard.error_rate_percent(_samples(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p95 latency per service over a five-minute sliding window, with the panel's threshold colour."""
    return dashboard.latency_p95(_samples(spark, data_dir))


def event_loop_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p99 event loop delay in milliseconds per process, with the panel's threshold colour."""
    return dashboard.event_loop_p99(_samples(spark, data_dir))


def throughput_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second by service and HTTP status code."""
    return dashboard.throughput_by_status(_samples(spark, data_dir))


def server_errors_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5xx responses per second for each service, with the panel's threshold colour."""
    return dashboard.server_errors_per_second(_samples(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p95 and p99 latency per service over a five-minute sliding window."""
    return dashboard.latency_percentiles(_samples(spark, data_dir))


def event_loop_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50 and p99 event loop delay per process."""
    return dashboard.event_loop_delay(_samples(spark, data_dir))


def heap_used_vs_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total heap usage and total heap limit per service."""
    return dashboard.heap_used_vs_limit(_samples(spark, data_dir))


def error_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive error-rate readings in the red threshold range into incidents with a start, end and peak."""
    return dashboard.detect_error_rate_incidents(_samples(spark, data_dir))


def health_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "",
    shown_seconds: int = dashboard.DISPLAY_WINDOW_SECONDS,
) -> DataFrame:
    """Compute all nine panels for the 30 minutes up to the latest sample, optionally filtered to one service."""
    samples_df = _samples(spark, data_dir)
    grid = dashboard.get_latest_grid(samples_df, shown_seconds)
    return dashboard.health_dashboard(
        (
            samples_df.filter(samples_df["service_name"] == service)
            if service
            else samples_df
        ),
        grid,
    )


def live_dashboard(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Refresh the nine panels from the sample stream and return the latest published snapshot."""
    runner = Runner.for_replay(spark, out_dir)
    history_store = dashboards.sample_history(spark, f"{runner.folder}/samples")
    panel_store = dashboards.panel_store(spark, f"{runner.folder}/panels")
    runner.wait(
        dashboards.start_live_dashboard(
            runner,
            get_table_source(data_dir, "metric_samples"),
            history_store,
            panel_store,
        )
    )
    return panel_store.read()


def exports_to_dashboard_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream raw metric exports into the series store and refresh the nine panels from it."""
    runner = Runner.for_replay(spark, out_dir)
    stores = scrape_store(spark, f"{runner.folder}/store"), quarantine_store(
        spark, f"{runner.folder}/quarantine"
    )
    panel_store = dashboards.panel_store(spark, f"{runner.folder}/panels")
    runner.wait(
        dashboards.start_export_dashboard(
            runner, get_table_source(data_dir, "metric_messages"), *stores, panel_store
        )
    )
    return panel_store.read()


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
