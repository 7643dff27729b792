"""Reports that join logs, metrics, traces and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import correlation, ingest, intake, logs
from signalyard.operators.spans import deduplicate_spans
from signalyard.sources.tables import read_tables, get_table_source
from signalyard.streaming import traces
from signalyard.streaming.runner import Runner


def logs_to_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join log lines that have a trace ID to their traces, flagging IDs with no matching trace."""
    logs_df, spans_df = read_tables(spark, data_dir, "log_records", "spans")
    return correlation.logs_to_traces(logs_df, deduplicate_spans(spans_df)).select(
        "ts_ns",
        "service_name",
        "severity_number",
        "trace_id",
        "found",
        "span_count",
        "error_count",
        "duration_ns",
    )


def log_search_to_traces(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = "prod",
    text: str = "ERROR",
) -> DataFrame:
    """Search the logs and return the waterfall of each trace referenced by a matching line."""
    logs_df, spans_df = read_tables(spark, data_dir, "log_records", "spans")
    matching_logs_df = logs.select_logs(
        logs.filter_lines(logs_df, text), environment=environment
    )
    return correlation.get_waterfalls_for_logs(matching_logs_df, spans_df)


def exemplars_to_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join metric point exemplars to their traces."""
    return correlation.exemplars_to_traces(
        *read_tables(spark, data_dir, "metric_points", "spans")
    )


def correlate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each error-rate spike with its exemplar traces and their logs."""
    tables = read_tables(
        spark, data_dir, "metric_samples", "metric_points", "spans", "log_records"
    )
    return correlation.correlate_spikes(*tables)


def compare_alerts_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published alerts against raw error logs per minute to find discrepancies."""
    return correlation.compare_alerts_with_logs(
        *read_tables(spark, data_dir, "alert_messages", "log_records")
    )


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each alert by contributing service, counting the errors that link to a trace."""
    log_messages_df, span_messages_df = read_tables(
        spark, data_dir, "log_messages", "span_messages"
    )
    return correlation.alert_drilldown(
        ingest.accepted(ingest.ingest_logs(log_messages_df)),
        ingest.accepted(ingest.ingest_spans(span_messages_df)),
    )


def failed_request_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chronological timeline of spans, span events and log lines for each failed request."""
    return correlation.failed_request_timelines(
        *read_tables(spark, data_dir, "spans", "log_records")
    )


def silent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed requests that have no error log and therefore cannot trigger an alert."""
    return correlation.find_silent_failures(
        *read_tables(spark, data_dir, "spans", "log_records")
    )


def error_logs_with_spans_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Join the log and span streams to enrich each error log with the span that emitted it."""
    runner = Runner.for_replay(spark, out_dir)
    enrichment_store = traces.EnrichedErrors(spark, f"{runner.folder}/enriched")
    sources = get_table_source(data_dir, "log_records"), get_table_source(
        data_dir, "spans"
    )
    runner.wait(traces.start_error_enrichment(runner, *sources, enrichment_store))
    return enrichment_store.read()


def service_health_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logs, traces and metrics per service and minute, to compare an anomaly across all three signals."""
    return correlation.compute_service_health(
        *read_tables(spark, data_dir, "log_records", "spans", "metric_samples")
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest lag percentiles per service, to tune batching delays and age limits."""
    return intake.compute_ingest_lag_percentiles(
        *read_tables(spark, data_dir, "log_records", "spans", "metric_points")
    )
