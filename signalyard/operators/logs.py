"""Normalize, label, search and aggregate log records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    HOUR,
    MINUTE,
    NANOS_PER_SECOND,
    first_step,
    floor_time,
    from_nanos,
    timestamp_literal,
    to_epoch_nanos,
    steps_covering,
    to_nanos,
    utc_day,
)
from signalyard.functions.columns import (
    null_if_empty,
    empty_if_null,
    with_columns_no_pushdown,
)
from signalyard.functions.labels import (
    sanitize_label_name,
    get_json_label,
    build_label_map,
    parse_labels,
    set_labels,
    resolve_key_conflicts,
)
from signalyard.functions.lines import (
    extract_trace_id,
    format_log_line,
    extract_line_template,
    render_body,
)
from signalyard.functions.severity import is_error, map_severity, severity_band
from signalyard.operators.alerts import alert_lines

MAX_AGE_SECONDS = 168 * HOUR
MAX_QUERY_LINES = 1000
UNKNOWN_SERVICE = "unknown_service"
ENVIRONMENT_KEY = "deployment.environment"
DEFAULT_RESOURCE = {"service.version": "1.0.0"}
STREAM_LABELS = ("service_name", "deployment_environment")


def service_name_or_default() -> Column:
    """Return `service_name`, or `UNKNOWN_SERVICE` if it is null or empty."""
    return F.coalesce(null_if_empty("service_name"), F.lit(UNKNOWN_SERVICE))


def normalize_logs(logger_calls: DataFrame) -> DataFrame:
    """Convert logger calls into log records with a severity, body, attributes and console line."""
    trace_id = null_if_empty("trace_id")
    prepared = logger_calls.withColumns(
        {
            **map_severity("level"),
            "text": F.coalesce(
                "message",
                F.to_json("payload", {"ignoreNullFields": "true"}),
                F.lit("null"),
            ),
            "trace_id": trace_id,
            "span_id": F.when(trace_id.isNotNull(), F.col("span_id")),
        }
    )
    attributes = {
        "nestjs.context": null_if_empty("context"),
        "trace_id": F.col("trace_id"),
        "span_id": F.col("span_id"),
    }
    # The console prints only the type of a logged object; its content appears only in the body.
    console_text = F.when(
        F.col("message").isNull() & F.col("payload").isNotNull(), "[object Object]"
    ).otherwise(F.col("text"))
    return prepared.select(
        "ts",
        "service_name",
        "severity_number",
        "severity_text",
        render_body("text", "trace_id").alias("body"),
        "trace_id",
        "span_id",
        build_label_map(attributes).alias("attributes"),
        format_log_line("severity_text", "context", console_text).alias("console_line"),
    )


def attach_resource(
    records: DataFrame, attributes: Mapping[str, str] = DEFAULT_RESOURCE
) -> DataFrame:
    """Stamp `service.name` and the given attributes on every record's `resource` map."""
    overrides = {
        "service.name": service_name_or_default(),
        **{key: F.lit(value) for key, value in attributes.items()},
    }
    has_resource = "resource" in records.columns
    resource = (
        set_labels(_get_map_column(records, "resource"), overrides)
        if has_resource
        else build_label_map(overrides)
    )
    return records.withColumns(
        {"service_name": overrides["service.name"], "resource": resource}
    )


def with_stream_labels(records: DataFrame) -> DataFrame:
    """Add the two indexed labels that identify a record's stream, and its body as `line`."""
    is_json_string = dict(records.dtypes)["resource"] == "string"
    environment = (
        get_json_label("resource", ENVIRONMENT_KEY)
        if is_json_string
        else F.col("resource")[ENVIRONMENT_KEY]
    )
    return records.withColumns(
        {
            "service_name": service_name_or_default(),
            "deployment_environment": F.nullif(environment, F.lit("")),
            "line": empty_if_null("body"),
        }
    )


def promote_labels(records: DataFrame) -> DataFrame:
    """Apply `with_stream_labels`, then add the stream labels as a `labels` map and all other attributes as `metadata`.

    Metadata keys are sanitized. If sanitized keys collide, record attributes take precedence over
    resource attributes, and remaining ties go to the greatest original key.
    """

    def build_candidates(attributes: Column, precedence: int) -> Column:
        return F.transform(
            F.map_entries(attributes),
            lambda entry: F.struct(
                sanitize_label_name(entry["key"]).alias("key"),
                F.lit(precedence).alias("precedence"),
                entry["key"].alias("original"),
                entry["value"].alias("value"),
            ),
        )

    resource_metadata = F.map_filter(
        _get_map_column(records, "resource"), lambda key, _: key != ENVIRONMENT_KEY
    )
    metadata = resolve_key_conflicts(
        F.concat(
            build_candidates(resource_metadata, 0),
            build_candidates(_get_map_column(records, "attributes"), 1),
        )
    )
    labels = build_label_map({name: F.col(name) for name in STREAM_LABELS})
    return with_stream_labels(records).withColumns(
        {"labels": labels, "metadata": metadata}
    )


def union_logs_and_alerts(
    records: DataFrame, alert_messages: DataFrame, environment: str = "local"
) -> DataFrame:
    """Union raw logs and forwarded alerts into rows of `ts_ns` (a decimal string), `labels` and `line`."""
    logs = promote_labels(records).select(
        F.col("ts_ns").cast("string"), "labels", "line"
    )
    alerts = alert_lines(alert_messages, environment).filter(F.col("line").isNotNull())
    return logs.unionByName(alerts.drop("message_id"))


def select_logs(
    records: DataFrame,
    service: str | None = None,
    environment: str | None = None,
    min_severity: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the records that match all given filters, with event time in [start, end).

    Stored records have a `day` column, which is also filtered to enable partition pruning.
    """
    if "day" in records.columns:
        first_day, last_day = (
            utc_day(timestamp_literal(bound)) if bound else F.col("day")
            for bound in (start, end)
        )
        records = records.filter(F.col("day").between(first_day, last_day))
    if service is not None:
        records = records.filter(F.col("service_name") == service)
    if min_severity is not None:
        records = records.filter(F.col("severity_number") >= min_severity)
    if start is not None:
        records = records.filter(F.col("ts_ns") >= to_epoch_nanos(start))
    if end is not None:
        records = records.filter(F.col("ts_ns") < to_epoch_nanos(end))
    if environment is not None:
        records = records.filter(
            get_json_label("resource", ENVIRONMENT_KEY) == environment
        )
    return records


def filter_lines(records: DataFrame, text: str) -> DataFrame:
    """Return the records whose body contains `text` as a case-sensitive literal substring."""
    return records.filter(F.col("body").contains(text))


def latest_lines(records: DataFrame, limit: int = MAX_QUERY_LINES) -> DataFrame:
    """Return the latest `limit` lines with their `rank`. A per-partition top-N avoids a global sort."""
    sort_order = [F.desc("ts_ns"), "line", "service_name"]
    lines = records.select("ts_ns", "service_name", empty_if_null("body").alias("line"))
    latest = lines.orderBy(*sort_order).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def with_trace_id_from_body(records: DataFrame) -> DataFrame:
    """Replace `trace_id` with the ID extracted from the body, which is the one users see in the log line."""
    return with_columns_no_pushdown(
        records.drop("trace_id"), trace_id=extract_trace_id("body")
    )


def count_by_severity_band(records: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Count records per service, time bucket and severity band, with each band's `share` of its bucket."""
    counts = records.groupBy(
        "service_name",
        floor_time(from_nanos("ts_ns"), bucket_seconds).alias("bucket_start"),
        severity_band("severity_number").alias("band"),
    ).agg(F.count("*").alias("records"))
    bucket_window = Window.partitionBy("service_name", "bucket_start")
    return counts.withColumn(
        "share", F.col("records") / F.sum("records").over(bucket_window)
    )


def compute_log_rate(
    records: DataFrame, step_seconds: int = 15, range_seconds: int = MINUTE
) -> DataFrame:
    """Compute lines and error lines per second for each stream, over (eval_ts - range, eval_ts]."""
    count_aggs = {"lines": F.count("*"), "errors": F.count_if(is_error())}
    range_counts = _count_over_time(
        with_stream_labels(records),
        STREAM_LABELS,
        count_aggs,
        step_seconds,
        range_seconds,
    )
    rates = {
        "rate": F.col("lines") / range_seconds,
        "error_rate": F.col("errors") / range_seconds,
    }
    return range_counts.withColumns(rates).drop("errors")


def compute_alert_rate(
    alert_messages: DataFrame, step_seconds: int = 15, range_seconds: int = MINUTE
) -> DataFrame:
    """Compute forwarded alerts per second for each `level` label, over (eval_ts - range, eval_ts]."""
    alerts = alert_lines(alert_messages).filter(F.col("line").isNotNull())
    lines = alerts.select(
        F.col("labels")["level"].alias("level"), F.col("ts_ns").try_cast("bigint")
    )
    range_counts = _count_over_time(
        lines, ["level"], {"alerts": F.count("*")}, step_seconds, range_seconds
    )
    return range_counts.withColumn("rate", F.col("alerts") / range_seconds)


def _count_over_time(
    lines: DataFrame,
    keys: Sequence[str],
    count_aggs: Mapping[str, Column],
    step_seconds: int,
    range_seconds: int,
) -> DataFrame:
    """Count lines over sliding windows, pre-aggregating per step so that only partial counts are exploded."""
    per_step = lines.groupBy(
        *keys, first_step("ts_ns", step_seconds).alias("step")
    ).agg(*(count.alias(name) for name, count in count_aggs.items()))
    exploded = per_step.withColumn(
        "second", F.explode(steps_covering("step", step_seconds, range_seconds))
    )
    return exploded.groupBy(*keys, F.timestamp_seconds("second").alias("eval_ts")).agg(
        *(F.sum(name).alias(name) for name in count_aggs)
    )


def compute_log_volume(records: DataFrame, bucket_seconds: int = MINUTE) -> DataFrame:
    """Count lines and bytes per time bucket for each value of each stream label."""
    per_stream = (
        with_stream_labels(records)
        .groupBy(
            *STREAM_LABELS,
            floor_time(from_nanos("ts_ns"), bucket_seconds).alias("bucket_start"),
        )
        .agg(F.count("*").alias("lines"), F.sum(F.octet_length("line")).alias("bytes"))
    )
    per_label = per_stream.unpivot(
        ["bucket_start", "lines", "bytes"], list(STREAM_LABELS), "label", "label_value"
    )
    return (
        per_label.filter(F.col("label_value").isNotNull())
        .groupBy("label", "label_value", "bucket_start")
        .agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))
    )


def with_age(records: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """Add `age_ns` (age at arrival) and `is_too_old`. A null or zero `ts_ns` defaults to the arrival time."""
    arrival_ns = to_nanos("arrival_ts")
    ts_ns = F.when(F.col("ts_ns") != 0, F.col("ts_ns")).otherwise(arrival_ns)
    is_too_old = ts_ns < arrival_ns - max_age_seconds * NANOS_PER_SECOND
    return records.withColumns(
        {
            "ts_ns": ts_ns,
            "age_ns": F.try_subtract(arrival_ns, ts_ns),
            "is_too_old": is_too_old,
        }
    )


def reject_old_logs(
    records: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, rejected) by age. Both include the columns added by `with_age`."""
    records_with_age = with_age(records, max_age_seconds)
    return records_with_age.filter(~F.col("is_too_old")), records_with_age.filter(
        "is_too_old"
    )


def detect_error_spikes(records: DataFrame, **spike_options: int) -> DataFrame:
    """Count errors per service and arrival minute, then apply `detect_spike_minutes` with `spike_options`."""
    grouped_errors = records.filter(is_error()).groupBy(
        "service_name", floor_time("arrival_ts", MINUTE).alias("minute_start")
    )
    return detect_spike_minutes(
        grouped_errors.agg(F.count("*").alias("errors")), **spike_options
    )


def detect_spike_minutes(
    per_minute: DataFrame,
    baseline_minutes: int = 10,
    factor: int = 3,
    min_errors: int = 3,
) -> DataFrame:
    """Flag spikes by comparing `errors` per service and `minute_start` with the mean of the preceding clock minutes.

    The window runs over one count per minute, so its cost does not depend on a service's log volume.
    """
    service_window = Window.partitionBy("service_name").orderBy(
        F.unix_seconds("minute_start")
    )
    trailing_sum = F.sum("errors").over(
        service_window.rangeBetween(-baseline_minutes * MINUTE, -MINUTE)
    )
    errors = F.col("errors")
    prior_errors = F.col("earlier")
    return per_minute.withColumn("earlier", F.coalesce(trailing_sum, F.lit(0))).select(
        *per_minute.columns,
        (prior_errors / baseline_minutes).alias("baseline"),
        (
            (errors >= min_errors)
            & (errors * baseline_minutes >= prior_errors * factor)
        ).alias("is_spike"),
    )


def find_frequent_templates(records: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the line templates that account for at least 1/`one_in_n` of all lines, with exact counts."""
    bodies = records.filter(F.col("body").isNotNull())
    counts = bodies.groupBy(extract_line_template("body").alias("template")).agg(
        F.count("*").alias("lines")
    )
    return counts.filter(
        F.col("lines") * one_in_n >= bodies.select(F.count("*")).scalar()
    )


def _get_map_column(records: DataFrame, name: str) -> Column:
    """Return the column as a map, whether it is a JSON string from a table or already decoded from a message."""
    return parse_labels(name) if dict(records.dtypes)[name] == "string" else F.col(name)
