"""Reports over log records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import empty_if_null
from signalyard.functions.labels import label_text
from signalyard.operators import logs, patterns
from signalyard.sources.tables import read_table


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logger calls into records with a severity, a body containing the trace ID, and a console line."""
    logs_df = logs.normalize_logs(read_table(spark, data_dir, "app_logs"))
    return logs_df.drop("trace_id", "span_id").withColumn(
        "attributes", label_text("attributes")
    )


def promote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's attributes into the two indexed stream labels and unindexed metadata."""
    return logs.promote_labels(
        read_table(spark, data_dir, "log_records", spread=True)
    ).select(
        "ts_ns",
        label_text("labels").alias("labels"),
        "line",
        label_text("metadata").alias("metadata"),
    )


def select_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "edge-gateway",
    min_severity: int = 9,
    start: datetime = datetime(2024, 1, 13, 14, 40, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 31, 0, 25, tzinfo=UTC),
) -> DataFrame:
    """Filter log lines by service, minimum severity and time range."""
    filtered_df = logs.select_logs(
        _read_log_records(spark, data_dir),
        service,
        min_severity=min_severity,
        start=start,
        end=end,
    )
    return logs.with_stream_labels(filtered_df).select(
        "ts_ns", *logs.STREAM_LABELS, "severity_number", "line", "trace_id"
    )


def filter_lines(
    spark: SparkSession, data_dir: str, *, text: str = "ERROR"
) -> DataFrame:
    """Return the log lines that contain a literal substring."""
    matching_logs_df = logs.filter_lines(_read_log_records(spark, data_dir), text)
    return matching_logs_df.select(
        "ts_ns", "service_name", "severity_number", F.col("body").alias("line")
    )


def latest_lines(
    spark: SparkSession, data_dir: str, *, limit: int = logs.MAX_QUERY_LINES
) -> DataFrame:
    """Return the `limit` most recent log lines, like an interactive log query."""
    return logs.latest_lines(_read_log_records(spark, data_dir), limit)


def extract_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trace ID from each log body so that logs can be joined to traces."""
    logs_df = logs.with_trace_id_from_body(_read_log_records(spark, data_dir))
    return logs_df.select(
        "ts_ns", "service_name", empty_if_null("body").alias("line"), "trace_id"
    )


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records by service, hour and severity band."""
    return logs.count_by_severity_band(
        _read_log_records(spark, data_dir)
    ).withColumnRenamed("bucket_start", "hour_start")


def log_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lines and error lines per second for each log stream over a one-minute sliding window."""
    return logs.compute_log_rate(_read_log_records(spark, data_dir))


def alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forwarded alerts per second by level label over a one-minute sliding window."""
    return logs.compute_alert_rate(read_table(spark, data_dir, "alert_messages"))


def log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lines and bytes per minute for each value of each stream label."""
    return logs.compute_log_volume(
        _read_log_records(spark, data_dir)
    ).withColumnRenamed("bucket_start", "minute_start")


def union_logs_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw logs and forwarded alerts, distinguishing them by their labels."""
    lines_df = logs.union_logs_and_alerts(
        _read_log_records(spark, data_dir),
        read_table(spark, data_dir, "alert_messages"),
    )
    return lines_df.withColumn("labels", label_text("labels"))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a service's error count far exceeds its trailing baseline."""
    return logs.detect_error_spikes(_read_log_records(spark, data_dir))


def noisy_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log templates that each account for at least 0.5% of the stored logs."""
    return logs.find_frequent_templates(_read_log_records(spark, data_dir))


def log_pattern_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log patterns, assign each line to one, and flag patterns first seen during an incident."""
    logs_df = _read_log_records(spark, data_dir).select(
        "ts_ns", "arrival_ts", "service_name", "severity_number", "body"
    )
    return patterns.flag_new_patterns(logs_df, patterns.learn_patterns(logs_df))


def incident_log_patterns(
    spark: SparkSession, data_dir: str, *, table: str = "service_logs"
) -> DataFrame:
    """List the patterns a service logged for the first time during each error spike, with an example line."""
    logs_df = read_table(spark, data_dir, table)
    return patterns.summarize_new_patterns_by_incident(
        logs_df, patterns.learn_patterns(logs_df)
    )


def _read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")
