"""Correlate logs, metrics, traces and alerts by trace ID or by service and time.

Each side is aggregated to one row per join key before the join, so a trace with many logs and
many spans never produces their Cartesian product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    first_step,
    floor_time,
    floor_to,
    from_nanos,
    steps_covering,
)
from signalyard.functions.columns import is_finite
from signalyard.functions.severity import is_error
from signalyard.operators import dashboard
from signalyard.operators.alerts import ALERT_WINDOW_SECONDS, parse_alerts
from signalyard.operators.chunks import TimeGrid
from signalyard.operators.export import REQUEST_HISTOGRAM
from signalyard.operators.logs import with_trace_id_from_body
from signalyard.operators.series import select_series
from signalyard.operators.skew import HotKeys, null_safe_join, with_row_number
from signalyard.operators.spans import (
    SPAN_KEY,
    duration_ns,
    deduplicate_spans,
    is_error_span,
    is_server_span,
    trace_summary_aggregates,
)
from signalyard.operators.trees import span_tree
from signalyard.sources.scratch import materialize

ENRICHED_COLUMNS = (
    "ts_ns",
    "service_name",
    "body",
    *SPAN_KEY,
    "span_name",
    "status_code",
    "duration_ns",
)

# Maximum epoch seconds that fit in a timestamp, minus a margin for rounding to window boundaries.
_TIMESTAMP_LIMIT = 9_000_000_000_000


def logs_to_traces(logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each log whose body contains a trace ID, with a `found` flag and the trace's span counts and duration."""
    traced_logs = with_trace_id_from_body(logs).filter(F.col("trace_id").isNotNull())
    traces = spans.groupBy("trace_id").agg(*trace_summary_aggregates())
    joined = null_safe_join(traced_logs, traces, ["trace_id"]).withColumns(
        {"found": F.col("span_count").isNotNull(), "duration_ns": duration_ns()}
    )
    return joined.fillna(0, ["span_count", "error_count"]).drop("start_ns", "end_ns")


def get_waterfalls_for_logs(logs: DataFrame, raw_spans: DataFrame) -> DataFrame:
    """Return the waterfall of each trace referenced in the logs, with the reference count in `matched_lines`."""
    traced_logs = with_trace_id_from_body(logs).filter(F.col("trace_id").isNotNull())
    match_counts = materialize(
        traced_logs.groupBy("trace_id").agg(F.count("*").alias("matched_lines"))
    )
    extra_cols = ("matched_lines", "service_name", "name", "status_code")
    tree = span_tree(
        null_safe_join(raw_spans, match_counts, ["trace_id"], "inner"),
        extra_cols,
        with_path=False,
    )
    return tree.select(*SPAN_KEY, *extra_cols, "depth", "offset_ns", "duration_ns")


def exemplars(points: DataFrame) -> DataFrame:
    """Return exemplars that have a trace ID, with their metric name and service. Duplicates are kept."""
    return points.select("name", "service_name", F.inline("exemplars")).filter(
        F.col("trace_id") != ""
    )


def exemplars_to_traces(points: DataFrame, raw_spans: DataFrame) -> DataFrame:
    """Return each distinct exemplar with its span name and its trace's span and error counts."""
    distinct_exemplars = materialize(exemplars(points).distinct())
    spans = _get_trace_spans(distinct_exemplars, raw_spans)
    span_names = spans.select(*SPAN_KEY, F.col("name").alias("span_name"))
    span_counts = (
        spans.groupBy("trace_id")
        .agg(*trace_summary_aggregates())
        .drop("start_ns", "end_ns")
    )
    return null_safe_join(
        null_safe_join(distinct_exemplars, span_names, SPAN_KEY),
        span_counts,
        ["trace_id"],
    ).fillna(0, ["span_count", "error_count"])


def correlate_spikes(
    samples: DataFrame,
    points: DataFrame,
    raw_spans: DataFrame,
    logs: DataFrame,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Return exemplar traces for the steps where a service's error rate is red, with span and log counts."""
    spikes = dashboard.error_rate_percent(samples, grid).filter(
        F.col("status") == "red"
    )
    steps = steps_covering(
        first_step("ts_ns", grid.step_seconds), grid.step_seconds, MINUTE
    )
    exemplar_steps = (
        exemplars(points.filter(F.col("name") == REQUEST_HISTOGRAM))
        .withColumn("second", F.explode(steps))
        .select(
            "service_name", "trace_id", F.timestamp_seconds("second").alias("eval_ts")
        )
        .distinct()
    )
    spike_traces = materialize(
        exemplar_steps.join(spikes, ["service_name", "eval_ts"], "left_semi")
        .groupBy("service_name", "trace_id")
        .agg(F.min("eval_ts").alias("first_spike_ts"), F.count("*").alias("spikes"))
    )
    span_counts = (
        _get_trace_spans(spike_traces, raw_spans)
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("span_count"),
            F.count_if(is_error_span()).alias("error_spans"),
        )
    )
    first_error = F.min(
        F.when(is_error() & F.col("body").isNotNull(), F.struct("ts_ns", "body"))
    )["body"]
    log_counts = (
        _filter_by_traces(spike_traces, logs)
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("log_count"),
            F.count_if(is_error()).alias("error_logs"),
            first_error.alias("first_error"),
        )
    )
    joined = null_safe_join(
        null_safe_join(spike_traces, span_counts, ["trace_id"]),
        log_counts,
        ["trace_id"],
    )
    return joined.fillna(0, ["span_count", "error_spans", "log_count", "error_logs"])


def compare_alerts_with_logs(
    alert_messages: DataFrame,
    logs: DataFrame,
    window_seconds: int = ALERT_WINDOW_SECONDS,
) -> DataFrame:
    """Reconcile the error counts reported by well-formed alerts with the error logs received in each window."""
    count = F.col("count").try_cast("bigint")
    ts = F.col("ts").try_cast("bigint")
    is_well_formed = (
        F.col("is_alert")
        & (F.col("level") == "ERROR")
        & (F.col("window_seconds") == str(window_seconds))
        & count.isNotNull()
        & ts.between(-_TIMESTAMP_LIMIT, _TIMESTAMP_LIMIT)
    )
    valid_alerts = parse_alerts(alert_messages).filter(is_well_formed)
    error_logs = logs.filter(is_error())
    combined = _union_all(
        valid_alerts.select(
            floor_to(ts, window_seconds).alias("end"), count.alias("alerted")
        ),
        error_logs.select(
            _window_end("arrival_ts", window_seconds).alias("end"),
            F.lit(True).alias("logged"),
        ),
    )
    window_counts = combined.groupBy(
        F.timestamp_seconds("end").alias("window_end")
    ).agg(
        F.count("alerted").alias("alerts"),
        F.coalesce(F.sum("alerted"), F.lit(0)).alias("alerted"),
        F.count("logged").alias("logged"),
    )
    return window_counts.withColumn("difference", F.col("alerted") - F.col("logged"))


def alert_drilldown(
    logs: DataFrame, raw_spans: DataFrame, window_seconds: int = ALERT_WINDOW_SECONDS
) -> DataFrame:
    """Break down each alert's error count by service. `traced` counts the errors whose trace was received."""
    error_counts = (
        logs.filter(is_error())
        .groupBy(
            _window_end("arrival_ts", window_seconds).alias("ts"),
            "service_name",
            "trace_id",
        )
        .count()
    )
    known_traces = raw_spans.select("trace_id", F.lit(1).alias("is_traced")).distinct()
    per_service = (
        null_safe_join(error_counts, known_traces, ["trace_id"])
        .groupBy("ts", "service_name")
        .agg(
            F.sum("count").alias("errors"),
            F.sum(F.col("count") * F.coalesce("is_traced", F.lit(0))).alias("traced"),
        )
    )
    alert_window = Window.partitionBy("ts")
    return per_service.select(
        "ts",
        "service_name",
        "errors",
        (F.col("errors") / F.sum("errors").over(alert_window)).alias("share"),
        "traced",
        F.row_number()
        .over(alert_window.orderBy(F.desc("errors"), "service_name"))
        .alias("rank"),
    )


def failed_request_timelines(raw_spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the spans, span events and logs of each failed trace, numbered chronologically in `seq`."""
    failed_traces = materialize(
        deduplicate_spans(raw_spans, is_error_span()).select("trace_id").distinct()
    )
    sources = ["span", "event", "log"]

    def build_entry(source: str, ts_ns: Column, text: Column) -> Column:
        return F.struct(
            ts_ns.alias("ts_ns"),
            F.lit(sources.index(source)).alias("source"),
            text.alias("text"),
        )

    span_entries = F.concat(
        F.array(build_entry("span", F.col("start_ns"), F.col("name"))),
        F.transform(
            "events", lambda event: build_entry("event", event["ts_ns"], event["name"])
        ),
    )
    log_entries = F.array(build_entry("log", F.col("ts_ns"), F.col("body")))
    trace_spans = _filter_by_traces(failed_traces, raw_spans)
    trace_logs = _filter_by_traces(failed_traces, logs)
    entries = _union_all(
        deduplicate_spans(trace_spans).select(
            *SPAN_KEY, "service_name", F.inline(span_entries)
        ),
        trace_logs.select(*SPAN_KEY, "service_name", F.inline(log_entries)),
    )
    hot_keys = HotKeys.among(
        _union_all(trace_spans.select("trace_id"), trace_logs.select("trace_id"))
    )
    sort_cols = ["ts_ns", "source", "span_id", "text", "service_name"]
    numbered = hot_keys.apart(
        entries,
        lambda df, is_hot: with_row_number(df, ["trace_id"], sort_cols, "seq", is_hot),
    )
    return numbered.select(
        "trace_id",
        "seq",
        "ts_ns",
        F.lit(sources)[F.col("source")].alias("source"),
        "span_id",
        "service_name",
        "text",
    )


def find_silent_failures(raw_spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Return failed traces that have no error log, with the service and name of the failed span that ended first."""
    first_failed_span = F.min(F.struct("end_ns", "span_id", "service_name", "name"))
    failed_traces = materialize(
        deduplicate_spans(raw_spans, is_error_span())
        .groupBy("trace_id")
        .agg(first_failed_span.alias("first"), F.count("*").alias("failed_spans"))
    )
    log_counts = (
        _filter_by_traces(failed_traces, logs)
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("other_logs"), F.count_if(is_error()).alias("error_logs")
        )
    )
    silent_failures = (
        null_safe_join(failed_traces, log_counts, ["trace_id"])
        .fillna(0, ["other_logs", "error_logs"])
        .filter("error_logs = 0")
    )
    return silent_failures.select(
        "trace_id", "first.service_name", "first.name", "failed_spans", "other_logs"
    )


def enrich_logs_with_spans(
    logs: DataFrame, raw_spans: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Left join logs to their spans and return the `ENRICHED_COLUMNS`. Span fields are null for unmatched logs."""
    return join_logs_to_spans(logs, raw_spans, tolerance_seconds, "left").drop(
        "arrival_ts"
    )


def join_logs_to_spans(
    logs: DataFrame, raw_spans: DataFrame, tolerance_seconds: int, how: str = "inner"
) -> DataFrame:
    """Join each log to every copy of its span that arrived within `tolerance_seconds` of the log's `arrival_ts`."""
    spans = raw_spans.select(
        *(F.col(key).alias(f"own_{key}") for key in SPAN_KEY),
        F.col("arrival_ts").alias("span_arrival"),
        F.col("name").alias("span_name"),
        "status_code",
        duration_ns().alias("duration_ns"),
    )
    gap_micros = F.abs(F.unix_micros("span_arrival") - F.unix_micros("arrival_ts"))
    join_conditions = [
        *(F.col(key) == F.col(f"own_{key}") for key in SPAN_KEY),
        gap_micros <= tolerance_seconds * MICROS_PER_SECOND,
    ]
    return logs.join(spans, join_conditions, how).select(
        "arrival_ts", *ENRICHED_COLUMNS
    )


def compute_service_health(
    logs: DataFrame, raw_spans: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute log counts, request counts and maximum event loop delay per service and minute of event time."""
    delays = select_series(samples, dashboard.LOOP_DELAY_P99).filter(is_finite("value"))
    requests = deduplicate_spans(raw_spans, is_server_span())
    signals = _union_all(
        logs.select(
            "service_name",
            from_nanos("ts_ns").alias("ts"),
            is_error().eqNullSafe(True).alias("bad_log"),
        ),
        requests.select(
            "service_name",
            from_nanos("start_ns").alias("ts"),
            is_error_span().alias("bad_request"),
        ),
        delays.select("service_name", "ts", (F.col("value") * 1000).alias("delay_ms")),
    )
    return signals.groupBy(
        "service_name", floor_time("ts", MINUTE).alias("minute_start")
    ).agg(
        F.count("bad_log").alias("log_count"),
        F.count_if("bad_log").alias("error_logs"),
        F.count("bad_request").alias("requests"),
        F.count_if("bad_request").alias("failed_requests"),
        F.max("delay_ms").alias("max_loop_delay_ms"),
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns, so that a single aggregation can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_by_traces(traces: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the given traces. If `traces` is small and materialized, Spark filters at the scan."""
    traced_rows = df.filter(F.col("trace_id").isNotNull())
    return null_safe_join(
        traced_rows, traces.select("trace_id").distinct(), ["trace_id"], "left_semi"
    )


def _get_trace_spans(traces: DataFrame, raw_spans: DataFrame) -> DataFrame:
    return deduplicate_spans(_filter_by_traces(traces, raw_spans))


def _window_end(ts_col: str, window_seconds: int) -> Column:
    """Return the end, in epoch seconds, of the tumbling window [start, end) that contains `ts_col`."""
    return F.unix_seconds(floor_time(ts_col, window_seconds)) + window_seconds
