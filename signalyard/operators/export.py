"""Serialize flat records into OTLP JSON messages, the inverse of `ingest`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import floor_time, to_nanos
from signalyard.functions.columns import ColumnOrName, to_column
from signalyard.functions.labels import build_label_map, parse_labels, set_labels
from signalyard.functions.otlp import map_to_attributes, to_string_value
from signalyard.functions.severity import is_error
from signalyard.operators.points import DURATION_BOUNDS, PROCESS_KEYS
from signalyard.operators.skew import HotKeys, with_row_number
from signalyard.operators.spans import is_error_span

BATCH_SIZE = 512
BATCH_SECONDS = 5
BATCH_KEY = ("window_start", "batch_no")

# Metric instruments exported by each process.
REQUEST_HISTOGRAM = "http.client.duration"
LOOP_DELAY_GAUGES = {
    "nodejs.eventloop.delay.p50": "p50_seconds",
    "nodejs.eventloop.delay.p99": "p99_seconds",
}

INSTRUMENTATION_SCOPE = "signalyard"
_CUMULATIVE_TEMPORALITY = 2


def split_into_batches(
    records: DataFrame,
    ts_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    size: int = BATCH_SIZE,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Assign records to batches by key and time window, then apply `aggregate_fn`.

    `aggregate_fn` receives the records with `window_start`, `place` (the row number within the key
    and window) and a zero-based `batch_no`. A batch has at most `size` records regardless of window
    volume, so it is safe to collect into one row. Its records are already in the same partition,
    so aggregating them needs no further shuffle.
    """
    windowed = records.withColumn("window_start", floor_time(ts_col, seconds))
    group_keys = ["window_start", *keys]

    def build_batches(df: DataFrame, is_hot: bool) -> DataFrame:
        numbered = with_row_number(df, group_keys, [ts_col, *order_by], "place", is_hot)
        batched = numbered.withColumn(
            "batch_no", F.expr(f"int((place - 1) div {size})")
        )
        return aggregate_fn(
            batched.repartition(*group_keys, "batch_no") if is_hot else batched
        )

    return HotKeys.among(windowed.select(*group_keys)).apart(windowed, build_batches)


def batch_spans(
    spans: DataFrame, size: int = BATCH_SIZE, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Batch spans from all services into messages by arrival time, nested by resource and scope."""
    return split_into_batches(
        spans,
        "arrival_ts",
        [],
        ["trace_id", "span_id"],
        _build_span_messages,
        size,
        seconds,
    )


def _build_span_messages(placed: DataFrame) -> DataFrame:
    def encode_event(event: Column) -> Column:
        attributes = _parse_attributes(event["attributes"])
        return _build_struct(
            timeUnixNano=_encode_int64(event["ts_ns"]),
            name=event["name"],
            attributes=attributes,
        )

    span = _build_struct(
        traceId="trace_id",
        spanId="span_id",
        parentSpanId="parent_span_id",
        name="name",
        kind="kind",
        startTimeUnixNano=_encode_int64("start_ns"),
        endTimeUnixNano=_encode_int64("end_ns"),
        attributes=_parse_attributes("attributes"),
        events=F.transform("events", encode_event),
        status=_build_struct(code="status_code", message="status_message"),
    )
    scopes = placed.groupBy(*BATCH_KEY, "service_name", "resource", "scope_name").agg(
        F.count("*").alias("span_count"),
        F.count_if(is_error_span()).alias("error_count"),
        F.min(F.struct("place", "span_id")).alias("first"),
        F.max(F.struct("place", "span_id")).alias("last"),
        F.collect_list(span).alias("spans"),
    )
    rollup_aggs = [
        F.sum("span_count").alias("span_count"),
        F.sum("error_count").alias("error_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    resources = scopes.groupBy(*BATCH_KEY, "service_name", "resource").agg(
        *rollup_aggs,
        F.collect_list(
            _build_struct(scope=_build_struct(name="scope_name"), spans="spans")
        ).alias("scopes"),
    )
    resource = _build_resource(
        set_labels(parse_labels("resource"), {"service.name": F.col("service_name")})
    )
    batches = resources.groupBy(*BATCH_KEY).agg(
        *rollup_aggs,
        F.size(F.collect_set("service_name")).alias("service_count"),
        F.collect_list(_build_struct(resource=resource, scopeSpans="scopes")).alias(
            "resources"
        ),
    )
    return batches.select(
        *BATCH_KEY,
        F.col("span_count").cast("int"),
        F.col("error_count").cast("int"),
        "service_count",
        F.col("first.span_id").alias("first_span_id"),
        F.col("last.span_id").alias("last_span_id"),
        _to_json_object(resourceSpans="resources").alias("value"),
    )


def batch_logs(
    records: DataFrame, size: int = BATCH_SIZE, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Batch each service's log records into messages by event time. Assumes one `resource` map per service."""
    return split_into_batches(
        records,
        "ts",
        ["service_name"],
        ["severity_number"],
        _build_log_messages,
        size,
        seconds,
    )


def _build_log_messages(placed: DataFrame) -> DataFrame:
    record = _build_struct(
        timeUnixNano=_encode_int64(to_nanos("ts")),
        severityNumber="severity_number",
        severityText="severity_text",
        body=to_string_value(F.col("body")),
        traceId="trace_id",
        spanId="span_id",
        attributes=map_to_attributes("attributes"),
    )
    sorted_records = F.sort_array(
        F.collect_list(_build_struct(place="place", record=record))
    )["record"]
    scopes = F.array(
        _build_struct(
            scope=_build_struct(name=F.lit(INSTRUMENTATION_SCOPE)),
            logRecords=sorted_records,
        )
    )
    return placed.groupBy("service_name", *BATCH_KEY).agg(
        F.count("*").cast("int").alias("records"),
        F.count_if(is_error()).cast("int").alias("error_records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        _to_json_object(
            resourceLogs=F.array(
                _build_struct(
                    resource=_build_resource(F.first("resource")), scopeLogs=scopes
                )
            )
        ).alias("value"),
    )


def batch_metrics(
    histograms: DataFrame, delays: DataFrame, bounds: Sequence[float] = DURATION_BOUNDS
) -> DataFrame:
    """Build one message per process and export time from `duration_histogram` and `interval_percentiles` output.

    Each message contains one histogram point per status code and two gauges.
    """
    time_unix_nano = _encode_int64(to_nanos("ts"))
    status_attribute = _build_struct(
        key=F.lit("http.status_code"),
        value=_build_struct(intValue=_encode_int64("status_code")),
    )
    histogram_point = _build_struct(
        attributes=F.when(F.col("status_code").isNotNull(), F.array(status_attribute)),
        startTimeUnixNano=_encode_int64(to_nanos("start_ts")),
        timeUnixNano=time_unix_nano,
        count=_encode_int64("count"),
        sum="sum",
        bucketCounts="bucket_counts",
    )
    exports = (
        histograms.unionByName(delays, allowMissingColumns=True)
        .groupBy("ts", *PROCESS_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("count").isNotNull(), histogram_point))
            ).alias("histogram"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("requests"),
            *(F.max(name).alias(name) for name in LOOP_DELAY_GAUGES.values()),
        )
    )

    def build_metric(
        name: str,
        unit: str,
        histogram: Column | None = None,
        gauge: Column | None = None,
    ) -> Column:
        return _build_struct(
            name=F.lit(name),
            unit=F.lit(unit),
            histogram=F.lit(histogram),
            gauge=F.lit(gauge),
        )

    def build_gauge(value_col: str) -> Column:
        return _build_struct(
            dataPoints=F.array(
                _build_struct(timeUnixNano=time_unix_nano, asDouble=value_col)
            )
        )

    # The bounds are identical for every point, so add them after the shuffle.
    explicit_bounds = F.lit([float(bound) for bound in bounds])
    points_with_bounds = F.transform(
        "histogram", lambda point: point.withField("explicitBounds", explicit_bounds)
    )
    durations = _build_struct(
        aggregationTemporality=F.lit(_CUMULATIVE_TEMPORALITY),
        dataPoints=points_with_bounds,
    )
    has_gauges = F.col("p99_seconds").isNotNull()
    metrics = F.array(
        F.when(
            F.size("histogram") > 0,
            build_metric(REQUEST_HISTOGRAM, "ms", histogram=durations),
        ),
        *(
            F.when(has_gauges, build_metric(name, "s", gauge=build_gauge(value_col)))
            for name, value_col in LOOP_DELAY_GAUGES.items()
        ),
    )
    process_labels = build_label_map(
        {
            "service.name": F.col("service_name"),
            "service.instance.id": F.col("instance_id"),
        }
    )
    scopes = F.array(
        _build_struct(
            scope=_build_struct(name=F.lit(INSTRUMENTATION_SCOPE)),
            metrics=F.array_compact(metrics),
        )
    )
    return exports.select(
        *PROCESS_KEYS,
        "ts",
        (F.size("histogram") + has_gauges.cast("int") * len(LOOP_DELAY_GAUGES)).alias(
            "points"
        ),
        "requests",
        "p99_seconds",
        _to_json_object(
            resourceMetrics=F.array(
                _build_struct(
                    resource=_build_resource(process_labels), scopeMetrics=scopes
                )
            )
        ).alias("value"),
    )


def with_message_columns(
    batches: DataFrame, key_cols: Sequence[str], sent_at: ColumnOrName
) -> DataFrame:
    """Add `message_id` and `arrival_ts`. The ID is a hash of the batch key, so it is stable across reruns."""
    message_id = F.xxhash64(
        *(part for name in key_cols for part in (F.col(name), F.isnull(name)))
    )
    return batches.withColumns(
        {"message_id": message_id, "arrival_ts": to_column(sent_at)}
    )


def _build_struct(**fields: ColumnOrName) -> Column:
    return F.struct(*(to_column(value).alias(name) for name, value in fields.items()))


def _to_json_object(**fields: ColumnOrName) -> Column:
    return F.to_json(_build_struct(**fields), {"ignoreNullFields": "true"})


def _encode_int64(number: ColumnOrName) -> Column:
    """Encode a 64-bit integer as a string, as OTLP does because many JSON parsers would lose precision."""
    return to_column(number).cast("string")


def _parse_attributes(json_text: ColumnOrName) -> Column:
    return map_to_attributes(parse_labels(json_text))


def _build_resource(labels: Column) -> Column:
    return _build_struct(attributes=map_to_attributes(labels))
