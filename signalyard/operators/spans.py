"""Span-level operators and per-trace summaries.

Senders retry, so a span can arrive more than once. An argument named `raw_spans` may contain
duplicates; one named `spans` must already be deduplicated with `deduplicate_spans`. No operator
here requires a whole trace to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import MINUTE, NANOS_PER_MILLI, floor_time, from_nanos
from signalyard.functions.columns import null_if_empty
from signalyard.functions.labels import get_json_label, parse_labels
from signalyard.operators.skew import (
    HotKeys,
    compute_exact_percentiles,
    null_safe_join,
    with_preceding_max,
    approx_percentile_aggregates,
)

SPAN_KEY = ("trace_id", "span_id")
SERVER_KIND = 2
ERROR_STATUS = 2
TRACE_IDLE_SECONDS = 10

# Instrumentation scopes too noisy to be useful: file system calls and DNS lookups.
NOISY_SCOPES = (
    "@opentelemetry/instrumentation-fs",
    "@opentelemetry/instrumentation-dns",
)

# Span events that mark the start and end of a database query.
QUERY_START_EVENT = "db.query.start"
QUERY_END_EVENT = "db.query.end"


def is_error_span() -> Column:
    return F.col("status_code") == ERROR_STATUS


def is_server_span() -> Column:
    return F.col("kind") == SERVER_KIND


def has_parent_id() -> Column:
    return null_if_empty("parent_span_id").isNotNull()


def duration_ns() -> Column:
    """Return the end time minus the start time. Clock skew can make it negative."""
    return F.col("end_ns") - F.col("start_ns")


def elapsed_ns() -> Column:
    """Return the span duration, with negative values clamped to 0."""
    return F.greatest(duration_ns(), F.lit(0))


def deduplicate_spans(
    raw_spans: DataFrame,
    where: Column | None = None,
    order: Sequence[str] = ("arrival_ts",),
) -> DataFrame:
    """Keep the first row of each span, sorted by `order`. Duplicates are also dropped before the shuffle.

    With `where`, return only spans whose first row matches it. A non-matching row can still take
    precedence over a later duplicate, so it is shuffled too, but with its payload columns nulled.
    """
    if where is not None:
        payload_columns = [
            name for name in raw_spans.columns if name not in (*SPAN_KEY, *order)
        ]
        masked = raw_spans.withColumns(
            {"_wanted": where}
            | {name: F.when(where, F.col(name)) for name in payload_columns}
        )
        return deduplicate_spans(masked, order=order).filter("_wanted").drop("_wanted")
    row_number = F.row_number().over(
        Window.partitionBy("span_id", "trace_id").orderBy(*order)
    )
    return raw_spans.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def drop_scopes(
    raw_spans: DataFrame, scopes: Collection[str] = NOISY_SCOPES
) -> DataFrame:
    return raw_spans.filter(
        F.col("scope_name").isNull() | ~F.col("scope_name").isin(*scopes)
    )


def with_parent(spans: DataFrame, *columns: str) -> DataFrame:
    """Add `has_parent` (whether the parent is in `spans`) and the parent's `columns` as `parent_<name>`."""
    parents = spans.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.lit(True).alias("has_parent"),
        *(F.col(name).alias(f"parent_{name}") for name in columns),
    )
    return null_safe_join(spans, parents, ["parent_span_id", "trace_id"]).fillna(
        {"has_parent": False}
    )


def get_trace(raw_spans: DataFrame, trace_id: str) -> DataFrame:
    """Return one trace's spans with `offset_ns` and `duration_ns`. The ID filter is pushed down to the scan."""
    trace = deduplicate_spans(raw_spans.filter(F.col("trace_id") == trace_id.lower()))
    trace_start = trace.select(F.min("start_ns")).scalar()
    return trace.withColumns(
        {"offset_ns": F.col("start_ns") - trace_start, "duration_ns": duration_ns()}
    )


def explode_span_events(spans: DataFrame) -> DataFrame:
    """Return one row per event, with its `position` in the events array and its offset from the span start."""
    events = spans.select("*", F.posexplode("events").alias("position", "event"))
    return events.select(
        *SPAN_KEY,
        "position",
        "service_name",
        F.col("name").alias("span_name"),
        F.col("event.name").alias("event_name"),
        F.col("event.ts_ns").alias("ts_ns"),
        (F.col("event.ts_ns") - F.col("start_ns")).alias("offset_ns"),
        parse_labels("event.attributes").alias("attributes"),
    )


def compute_db_query_times(raw_spans: DataFrame) -> DataFrame:
    """Aggregate database query time per operation. A query is a start event directly followed by an end event."""

    def to_query_marker(event: Column, index: Column) -> Column:
        is_query_event = (
            event["name"].isin(QUERY_START_EVENT, QUERY_END_EVENT)
            & event["ts_ns"].isNotNull()
        )
        return F.when(
            is_query_event,
            F.struct(
                event["ts_ns"].alias("time"),
                index,
                (event["name"] == QUERY_START_EVENT).alias("opens"),
            ),
        )

    def get_query_duration(marker: Column, index: Column) -> Column:
        next_marker = F.get("marks", index + 1)
        return F.when(
            marker["opens"] & ~next_marker["opens"],
            next_marker["time"] - marker["time"],
        )

    # Reduce events to start/end markers first to keep their attributes out of the shuffle.
    with_markers = raw_spans.withColumn(
        "marks", F.sort_array(F.array_compact(F.transform("events", to_query_marker)))
    )
    query_spans = deduplicate_spans(with_markers, F.size("marks") > 0)
    with_durations = query_spans.withColumn(
        "times", F.array_compact(F.transform("marks", get_query_duration))
    )
    return with_durations.groupBy("service_name", "name").agg(
        F.count("*").alias("span_count"),
        F.sum(F.size("times")).alias("queries"),
        F.sum(F.size("marks") - 2 * F.size("times")).alias("unpaired"),
        F.sum(
            F.aggregate("times", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        ).alias("query_ns"),
        F.max(F.array_max("times")).alias("max_query_ns"),
        F.sum(elapsed_ns()).alias("span_ns"),
    )


def error_spans(raw_spans: DataFrame) -> DataFrame:
    """Return failed spans with their first exception event. Failure is determined by status code alone."""
    first_exception = F.get(
        F.filter("events", lambda event: event["name"] == "exception"), 0
    )
    exception = parse_labels(first_exception["attributes"])
    return deduplicate_spans(raw_spans, is_error_span()).select(
        *SPAN_KEY,
        "service_name",
        "name",
        "start_ns",
        duration_ns().alias("duration_ns"),
        "status_message",
        exception["exception.type"].alias("exception_type"),
        exception["exception.message"].alias("exception_message"),
        exception["exception.stacktrace"].alias("stacktrace"),
    )


def trace_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for `span_count`, `error_count`, `start_ns` and `end_ns`."""
    return [
        F.count("*").alias("span_count"),
        F.count_if(is_error_span()).alias("error_count"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("end_ns"),
    ]


def root_span_aggregates() -> list[Column]:
    """Return aggregate expressions for `root_service` and `root_name`, from the earliest span with no parent ID."""
    root_span = F.min(
        F.when(
            ~has_parent_id(), F.struct("start_ns", "span_id", "service_name", "name")
        )
    )
    return [
        root_span["service_name"].alias("root_service"),
        root_span["name"].alias("root_name"),
    ]


def assemble_traces(
    raw_spans: DataFrame, idle_seconds: int = TRACE_IDLE_SECONDS
) -> DataFrame:
    """Sessionize each trace by arrival time, ending a session after a gap of more than `idle_seconds`.

    Returns one row per session. Duplicate spans are included in the counts.
    """
    return merge_sessions(build_partial_sessions(raw_spans, idle_seconds))


def build_partial_sessions(
    raw_spans: DataFrame, idle_seconds: int = TRACE_IDLE_SECONDS
) -> DataFrame:
    """Pre-aggregate spans into partial sessions, one per trace and `idle_seconds` time bucket.

    Arrivals in the same bucket always share a session, so even a huge trace reduces to a few rows.
    """
    flush_ts = F.max("arrival_ts") + F.make_dt_interval(secs=F.lit(idle_seconds))
    buckets = raw_spans.groupBy(
        "trace_id", floor_time("arrival_ts", idle_seconds).alias("stretch")
    )
    partial_sessions = buckets.agg(
        F.min("arrival_ts").alias("first_arrival"),
        flush_ts.alias("flush_ts"),
        *trace_summary_aggregates(),
    )
    return partial_sessions.drop("stretch")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each trace's overlapping or adjacent sessions, whether partial or complete."""
    arrival_window = Window.partitionBy("trace_id").orderBy("first_arrival")
    previous_flush_ts = F.max("flush_ts").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = partial_sessions.withColumn(
        "begins", F.col("first_arrival") > previous_flush_ts
    )
    sessions = with_start_flag.withColumn(
        "session", F.count_if("begins").over(arrival_window)
    ).groupBy("trace_id", "session")
    aggregations = {
        "first_arrival": F.min,
        "flush_ts": F.max,
        "span_count": F.sum,
        "error_count": F.sum,
        "start_ns": F.min,
        "end_ns": F.max,
    }
    return sessions.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    ).drop("session")


def trace_summaries(spans: DataFrame) -> DataFrame:
    """Return each trace's root span, duration, and counts of spans, errors, services and orphan spans."""
    summaries = (
        with_parent(spans)
        .groupBy("trace_id")
        .agg(
            *trace_summary_aggregates(),
            F.count_distinct("service_name").alias("service_count"),
            F.count_if(has_parent_id() & ~F.col("has_parent")).alias("orphan_count"),
            *root_span_aggregates(),
        )
    )
    return summaries.select(
        "trace_id",
        "root_service",
        "root_name",
        "start_ns",
        duration_ns().alias("duration_ns"),
        "span_count",
        "error_count",
        "service_count",
        "orphan_count",
    )


def route_health(raw_spans: DataFrame) -> DataFrame:
    """Aggregate server spans into request counts, error counts and exact latencies per service, route and minute."""
    minute = floor_time(from_nanos("start_ns"), MINUTE)
    requests = deduplicate_spans(raw_spans, is_server_span()).select(
        "service_name",
        get_json_label("attributes", "http.route").alias("route"),
        minute.alias("minute_start"),
        "status_code",
        (elapsed_ns() / NANOS_PER_MILLI).alias("ms"),
    )
    group_keys = ["minute_start", "service_name", "route"]
    route_stats = compute_exact_percentiles(
        requests,
        group_keys,
        "ms",
        {"p95_ms": 0.95},
        F.count("*").alias("requests"),
        F.count_if(is_error_span()).alias("errors"),
        F.avg("ms").alias("avg_ms"),
        F.max("ms").alias("max_ms"),
        hot=HotKeys.among(
            raw_spans.filter(is_server_span()).select(
                "service_name", minute.alias("minute_start")
            )
        ),
    )
    return route_stats.select(
        "service_name",
        "route",
        "minute_start",
        "requests",
        "errors",
        "avg_ms",
        "p95_ms",
        "max_ms",
    )


def slowest_requests(raw_spans: DataFrame, per_endpoint: int = 10) -> DataFrame:
    """Return the slowest requests per endpoint. Each task keeps only its local top N before the shuffle."""
    duration_window = Window.partitionBy("service_name", "name").orderBy(
        F.desc("duration_ns"), *SPAN_KEY
    )
    return (
        deduplicate_spans(raw_spans, is_server_span())
        .withColumn("duration_ns", duration_ns())
        .withColumn("rank", F.row_number().over(duration_window))
        .filter(F.col("rank") <= per_endpoint)
        .select("service_name", "name", "rank", *SPAN_KEY, "duration_ns", "status_code")
    )


def estimate_span_latency_percentiles(spans: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 duration of each operation."""
    percentile_aggs = approx_percentile_aggregates(
        "elapsed_ns", {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99}
    )
    with_elapsed = spans.withColumn("elapsed_ns", elapsed_ns())
    return with_elapsed.groupBy("service_name", "name").agg(
        F.count("*").alias("span_count"), *percentile_aggs
    )


def span_self_time(raw_spans: DataFrame) -> DataFrame:
    """Compute each span's `self_ns`: the part of its interval not covered by any direct child.

    Each span is emitted into two groups (the `family` column): its own as the parent (`is_head`)
    and its parent's as a child. A sweep-line pass over each group, parent first and then children
    by start time, sums the time each child covers that earlier children did not.
    """

    def build_membership(key_column: str, is_parent: bool) -> Column:
        return F.struct(
            F.col(key_column).alias("family"), F.lit(is_parent).alias("is_head")
        )

    is_parent = F.col("is_head")
    start = F.col("start_ns")
    end = F.col("end_ns")
    group_members = (
        deduplicate_spans(raw_spans)
        .select(
            "*",
            F.inline(
                F.array(
                    build_membership("span_id", True),
                    build_membership("parent_span_id", False),
                )
            ),
        )
        .filter(is_parent | (F.col("family") != F.col("span_id")))
        .select(
            "trace_id",
            "family",
            is_parent,
            F.when(
                is_parent,
                F.struct("service_name", "name", elapsed_ns().alias("duration_ns")),
            ).alias("head"),
            F.when(is_parent, end).alias("head_end"),
            F.when(is_parent, start).otherwise(end).alias("reach"),
            start,
        )
    )
    group_keys = ["family", "trace_id"]
    order = [is_parent.desc(), start, "reach"]
    newly_covered_ns = F.greatest(
        F.least("reach", "limit") - F.greatest(start, "swept_to"), F.lit(0)
    )

    def compute_child_coverage(df: DataFrame, is_hot: bool) -> DataFrame:
        with_bounds = with_preceding_max(
            df, group_keys, order, {"swept_to": "reach", "limit": "head_end"}, is_hot
        )
        return with_bounds.groupBy(*group_keys).agg(
            F.first("head", ignorenulls=True).alias("head"),
            F.count_if(~is_parent).alias("children"),
            F.sum(
                F.when(F.col("limit").isNotNull(), newly_covered_ns).otherwise(0)
            ).alias("covered_ns"),
        )

    coverage = HotKeys.among(
        raw_spans.select("parent_span_id", "trace_id").toDF(*group_keys)
    ).apart(group_members, compute_child_coverage)
    return coverage.filter(F.col("head").isNotNull()).select(
        "trace_id",
        F.col("family").alias("span_id"),
        "head.service_name",
        "head.name",
        "children",
        "head.duration_ns",
        (F.col("head.duration_ns") - F.col("covered_ns")).alias("self_ns"),
    )
