"""Reports over spans and traces."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import to_epoch_nanos
from signalyard.functions.labels import label_text
from signalyard.operators import anomalies, dependencies, spans, trees
from signalyard.sources.scratch import resolve_output_dir
from signalyard.sources.tables import read_table, get_table_source
from signalyard.streaming import traces
from signalyard.streaming.runner import Runner


def drop_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out spans from the noisy file system and DNS instrumentation scopes."""
    return spans.drop_scopes(_read_raw_spans(spark, data_dir)).select(
        *spans.SPAN_KEY,
        "parent_span_id",
        "service_name",
        "scope_name",
        "name",
        "start_ns",
        "end_ns",
    )


def get_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    trace_id: str = "5eed7ace0ddba11fa11bac4c0ffee042",
) -> DataFrame:
    """Return all spans with the given trace ID."""
    return spans.get_trace(_read_raw_spans(spark, data_dir), trace_id).select(
        *("span_id", "parent_span_id", "service_name", "name", "kind", "status_code"),
        *("start_ns", "offset_ns", "duration_ns"),
        F.size("events").alias("events"),
    )


def span_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode span events into one row each, with the offset from the start of the span."""
    return spans.explode_span_events(
        _read_deduplicated_spans(spark, data_dir)
    ).withColumn("attributes", label_text("attributes"))


def db_query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each operation's time is spent in database queries."""
    return spans.compute_db_query_times(_read_raw_spans(spark, data_dir))


def error_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed spans with their recorded exceptions."""
    return spans.error_spans(_read_raw_spans(spark, data_dir))


def assemble_traces(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Sessionize streaming spans by trace ID, emitting each trace after ten seconds of inactivity."""
    runner = Runner.for_replay(spark, out_dir)
    session_store = traces.session_store(spark, f"{runner.folder}/sessions")
    runner.wait(
        traces.start_trace_assembly(
            runner, get_table_source(data_dir, "spans"), session_store
        )
    )
    return traces.read_closed_sessions(session_store)


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace for search: root span, duration, services, errors and missing spans."""
    return spans.trace_summaries(_read_deduplicated_spans(spark, data_dir))


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and latency per service, route and minute."""
    return spans.route_health(_read_raw_spans(spark, data_dir))


def slowest_requests(
    spark: SparkSession, data_dir: str, *, per_endpoint: int = 10
) -> DataFrame:
    """Return the slowest requests for each endpoint, as starting points for trace analysis."""
    return spans.slowest_requests(_read_raw_spans(spark, data_dir), per_endpoint)


def span_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 span duration per operation."""
    return spans.estimate_span_latency_percentiles(
        _read_deduplicated_spans(spark, data_dir)
    )


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's self time: its duration minus the time covered by child spans."""
    return spans.span_self_time(_read_raw_spans(spark, data_dir))


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trace's waterfall from parent span IDs, with the depth, path and offset of each span."""
    return trees.span_tree(_read_raw_spans(spark, data_dir))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's critical path by following the last child span to finish at each level."""
    return trees.critical_path(_read_raw_spans(spark, data_dir))


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the span where each error originated and how far it propagated up the span tree."""
    return trees.error_origins(_read_raw_spans(spark, data_dir))


def service_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dependency graph, with call counts, errors and latency per edge."""
    return dependencies.service_graph(_read_deduplicated_spans(spark, data_dir))


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's direct and transitive dependents, which could be affected if it fails."""
    return dependencies.compute_blast_radius(service_graph(spark, data_dir))


def service_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock skew between caller and callee services, which distorts trace waterfalls."""
    return dependencies.estimate_clock_skew(_read_deduplicated_spans(spark, data_dir))


def request_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each endpoint's requests by service call path to identify common, slow or failing paths."""
    return dependencies.summarize_request_journeys(
        _read_deduplicated_spans(spark, data_dir)
    )


def latency_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = datetime(2024, 1, 30, tzinfo=UTC),
    out_dir: str = "",
) -> DataFrame:
    """Train and save a latency baseline per operation, then flag abnormally slow spans after the training period."""
    spans_df = _read_raw_spans(spark, data_dir)
    is_training = F.col("start_ns") < to_epoch_nanos(train_until)
    model_store = anomalies.model_store(spark, resolve_output_dir(spark, out_dir))
    model_store.replace(
        anomalies.train_latency_models(spans.deduplicate_spans(spans_df, is_training))
    )
    return anomalies.score_latency(
        spans.deduplicate_spans(spans_df, ~is_training), model_store.read()
    )


def _read_raw_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spans")


def _read_deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.deduplicate_spans(_read_raw_spans(spark, data_dir))
