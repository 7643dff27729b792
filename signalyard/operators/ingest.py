"""Flatten OTLP JSON messages into log records, metric points and spans.

Each operator parses a message once, requires no shuffle and accepts a batch or streaming DataFrame.
The result contains the valid records plus one row per rejected message or record; use `accepted`
and `quarantined` to separate them. `position` is a record's zero-based index within its message,
in document order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import strict_json
from signalyard.functions.clock import from_nanos
from signalyard.functions.columns import let
from signalyard.functions.otlp import (
    ANY_VALUE_TYPE,
    ATTRIBUTES_TYPE,
    attributes_to_map,
    normalize_hex_id,
    is_valid_id,
    preserve_number_literals,
    any_value_to_string,
    parse_int64,
)
from signalyard.operators import validation
from signalyard.operators.validation import METRIC_KINDS, ExportLayout

_LOG_RECORD_SCHEMA = f"""struct<
    timeUnixNano: string, severityNumber: double, severityText: string, body: {ANY_VALUE_TYPE},
    traceId: string, spanId: string, attributes: {ATTRIBUTES_TYPE}>"""

_SPAN_SCHEMA = f"""struct<
    traceId: string, spanId: string, parentSpanId: string, name: string, kind: int,
    startTimeUnixNano: string, endTimeUnixNano: string, status: struct<code: int, message: string>,
    attributes: {ATTRIBUTES_TYPE},
    events: array<struct<timeUnixNano: string, name: string, attributes: {ATTRIBUTES_TYPE}>>>"""

_METRIC_DATA_SCHEMA = f"""struct<isMonotonic: boolean, aggregationTemporality: int, dataPoints: array<struct<
    startTimeUnixNano: string, timeUnixNano: string, attributes: {ATTRIBUTES_TYPE},
    asDouble: double, asInt: double, count: string, sum: double,
    explicitBounds: array<double>, bucketCounts: array<bigint>,
    exemplars: array<struct<
        timeUnixNano: string, asDouble: double, asInt: double, traceId: string, spanId: string>>>>>"""

_METRIC_SCHEMA = "struct<name: string, unit: string, {}>".format(
    ", ".join(f"{k}: {_METRIC_DATA_SCHEMA}" for k in METRIC_KINDS)
)

_INT32_MAX = 2**31 - 1


def ingest_logs(messages: DataFrame) -> DataFrame:
    """Return one row per log record. An unset timestamp becomes null and a missing severity defaults to 0."""
    record = F.col("record")
    severity = F.coalesce(record["severityNumber"], F.lit(0))
    fields = {
        "ts_ns": F.nullif(parse_int64(record["timeUnixNano"]), F.lit(0)),
        "environment": F.col("resource")["deployment.environment"],
        "severity_number": F.greatest(
            F.least(severity, F.lit(_INT32_MAX)), F.lit(-_INT32_MAX)
        ).cast("int"),
        "severity_text": record["severityText"],
        "body": any_value_to_string(record["body"]),
        "trace_id": normalize_hex_id(record["traceId"]),
        "span_id": normalize_hex_id(record["spanId"]),
        "attributes": attributes_to_map(record["attributes"]),
    }
    return _select_output_columns(
        _flatten_messages(messages, validation.LOGS, _LOG_RECORD_SCHEMA), fields
    )


def ingest_metrics(messages: DataFrame) -> DataFrame:
    """Return one row per gauge, sum or histogram data point. Other metric kinds are skipped."""
    record = F.col("record")
    point = record["point"]

    def parse_exemplar(exemplar: Column) -> Column:
        return F.struct(
            parse_int64(exemplar["timeUnixNano"]).alias("ts_ns"),
            F.coalesce(exemplar["asDouble"], exemplar["asInt"]).alias("value"),
            normalize_hex_id(exemplar["traceId"]).alias("trace_id"),
            normalize_hex_id(exemplar["spanId"]).alias("span_id"),
        )

    fields = {
        "instance_id": F.col("resource")["service.instance.id"],
        **{
            name: record[name]
            for name in ("name", "unit", "kind", "is_monotonic", "temporality")
        },
        "ts_ns": parse_int64(point["timeUnixNano"]),
        "start_ts": from_nanos(parse_int64(point["startTimeUnixNano"])),
        "attributes": attributes_to_map(point["attributes"]),
        "value": F.coalesce(point["asDouble"], point["asInt"]),
        "count": parse_int64(point["count"]),
        "sum": point["sum"],
        "bounds": point["explicitBounds"],
        "bucket_counts": point["bucketCounts"],
        "exemplars": F.transform(
            F.coalesce(point["exemplars"], F.array()), parse_exemplar
        ),
    }
    return _select_output_columns(
        _flatten_messages(
            messages, validation.METRICS, _METRIC_SCHEMA, _extract_data_points
        ),
        fields,
    )


def ingest_spans(messages: DataFrame) -> DataFrame:
    """Return one row per span. A span with an invalid trace ID or span ID is rejected individually."""
    record = F.col("record")

    def parse_event(event: Column) -> Column:
        return F.struct(
            parse_int64(event["timeUnixNano"]).alias("ts_ns"),
            event["name"].alias("name"),
            attributes_to_map(event["attributes"]).alias("attributes"),
        )

    fields = {
        "trace_id": normalize_hex_id(record["traceId"]),
        "span_id": normalize_hex_id(record["spanId"]),
        "parent_span_id": normalize_hex_id(record["parentSpanId"]),
        "name": record["name"],
        "kind": F.coalesce(record["kind"], F.lit(0)),
        "start_ns": parse_int64(record["startTimeUnixNano"]),
        "end_ns": parse_int64(record["endTimeUnixNano"]),
        "status_code": F.coalesce(record["status"]["code"], F.lit(0)),
        "status_message": record["status"]["message"],
        "attributes": attributes_to_map(record["attributes"]),
        "events": F.transform(F.coalesce(record["events"], F.array()), parse_event),
    }
    has_valid_ids = is_valid_id(record["traceId"], 32) & is_valid_id(
        record["spanId"], 16
    )
    return _select_output_columns(
        _flatten_messages(messages, validation.TRACES, _SPAN_SCHEMA),
        fields,
        F.when(~has_valid_ids, "invalid_id"),
    )


def accepted(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "rejected_text"
    )


def quarantined(ingested: DataFrame) -> DataFrame:
    """Return the rejected rows with their `reason`. `value` is the raw message or a single record's JSON."""
    return ingested.filter(F.col("reject_reason").isNotNull()).select(
        "message_id",
        "position",
        "arrival_ts",
        F.col("reject_reason").alias("reason"),
        F.col("rejected_text").alias("value"),
    )


def _flatten_messages(
    messages: DataFrame,
    layout: ExportLayout,
    record_schema: str,
    extract_records: Callable[[Column], Column] = lambda x: x,
) -> DataFrame:
    """Return one row per `record` with its `resource` and `scope_name`, plus a placeholder row per invalid message."""
    scope_schema = (
        f"struct<scope: struct<name: string>, {layout.records}: array<{record_schema}>>"
    )
    resources_schema = f"array<struct<resource: struct<attributes: {ATTRIBUTES_TYPE}>, {layout.scopes}: array<{scope_schema}>>>"

    def flatten_scope(scope: Column, resource: Column) -> Column:
        return F.transform(
            extract_records(F.coalesce(scope[layout.records], F.array())),
            lambda record: F.struct(
                resource.alias("resource"),
                scope["scope"]["name"].alias("scope_name"),
                record.alias("record"),
            ),
        )

    def flatten_resource(entry: Column) -> Column:
        scopes = F.coalesce(entry[layout.scopes], F.array())
        return let(
            attributes_to_map(entry["resource"]["attributes"]),
            lambda resource: F.flatten(
                F.transform(scopes, lambda scope: flatten_scope(scope, resource))
            ),
        )

    is_valid = F.col("reason").isNull()
    resources = strict_json.get_json_as(resources_schema, f".{layout.resources}")
    validated = validation.validate_messages(
        messages, layout, preserve_number_literals("value")
    ).select(
        "message_id",
        "arrival_ts",
        "reason",
        F.when(~is_valid, F.col("value")).alias("flawed_text"),
        F.when(is_valid, F.flatten(F.transform(resources, flatten_resource))).alias(
            "items"
        ),
    )
    exploded = validated.select(
        "*", F.posexplode_outer("items").alias("position", "item")
    )
    return exploded.filter(F.col("position").isNotNull() | ~is_valid).select(
        "message_id", "position", "arrival_ts", "reason", "flawed_text", "item.*"
    )


def _extract_data_points(metrics: Column) -> Column:
    """Flatten a scope's metrics into an array of data points, each with its metric's metadata."""

    def extract_points_of_kind(metric: Column, kind: str) -> Column:
        data = metric[kind]
        is_monotonic = (
            F.coalesce(data["isMonotonic"], F.lit(False))
            if kind == "sum"
            else F.lit(None).cast("boolean")
        )
        return F.transform(
            F.coalesce(data["dataPoints"], F.array()),
            lambda point: F.struct(
                metric["name"].alias("name"),
                metric["unit"].alias("unit"),
                F.lit(kind).alias("kind"),
                is_monotonic.alias("is_monotonic"),
                data["aggregationTemporality"].alias("temporality"),
                point.alias("point"),
            ),
        )

    return F.flatten(
        F.transform(
            metrics,
            lambda metric: F.concat(
                *(extract_points_of_kind(metric, kind) for kind in METRIC_KINDS)
            ),
        )
    )


def _select_output_columns(
    flattened: DataFrame,
    fields: Mapping[str, Column],
    record_reject_reason: Column | None = None,
) -> DataFrame:
    # Referencing `position` stops filters on the reason from being pushed below the explode into the JSON parse.
    is_rejected_message = F.col("position").isNull()
    reject_reason = F.when(is_rejected_message, F.col("reason"))
    rejected_text = F.when(is_rejected_message, F.col("flawed_text"))
    if record_reject_reason is not None:
        reject_reason = reject_reason.otherwise(record_reject_reason)
        rejected_text = rejected_text.when(
            record_reject_reason.isNotNull(), F.to_json("record")
        )
    return flattened.select(
        "message_id",
        "position",
        "arrival_ts",
        F.col("resource")["service.name"].alias("service_name"),
        "scope_name",
        *(value.alias(name) for name, value in fields.items()),
        "resource",
        reject_reason.alias("reject_reason"),
        rejected_text.alias("rejected_text"),
    )
