"""Message-level validation: an error at any nesting level down to the records rejects the whole message."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import strict_json
from signalyard.functions.columns import (
    ColumnOrName,
    empty_if_null,
    with_columns_no_pushdown,
)

METRIC_KINDS = ("gauge", "sum", "histogram")

_OBJECT_ARRAY_TYPE = "array<struct<>>"


def _has_malformed_list(parent: Column, key: str) -> Column:
    """Check whether `key` is present in an object parsed as a map but is null or not an array of objects."""
    has_invalid_element = F.exists(parent[key], lambda element: element.isNull())
    return F.coalesce(has_invalid_element, F.map_contains_key(parent, key))


def _has_invalid_severity(record: Column) -> Column:
    return ~strict_json.is_number(record["severityNumber"])


def _has_malformed_points(metric: Column) -> Column:
    return reduce(
        or_, (_has_malformed_list(metric[kind], "dataPoints") for kind in METRIC_KINDS)
    )


@dataclass(frozen=True)
class ExportLayout:
    """The keys of the three nested lists in a signal's export, plus an optional record-level validation rule."""

    resources: str
    scopes: str
    records: str
    record_outline: str = "struct<>"
    record_flaw: tuple[str, Callable[[Column], Column]] | None = None


LOGS = ExportLayout(
    "resourceLogs",
    "scopeLogs",
    "logRecords",
    "struct<severityNumber: variant>",
    ("bad_severity", _has_invalid_severity),
)
METRICS = ExportLayout(
    "resourceMetrics",
    "scopeMetrics",
    "metrics",
    "struct<{}>".format(
        ", ".join(f"{kind}: map<string, {_OBJECT_ARRAY_TYPE}>" for kind in METRIC_KINDS)
    ),
    ("bad_shape", _has_malformed_points),
)
TRACES = ExportLayout("resourceSpans", "scopeSpans", "spans")


def validate_messages(
    messages: DataFrame,
    layout: ExportLayout | None,
    json_column: ColumnOrName = "value",
) -> DataFrame:
    """Parse each message once and add `reason`: its first validation error, or null if it is valid.

    The reasons, in order, are empty, too_large, not_json, not_object and, given a layout, bad_shape and
    the layout's record-level rule. A layout also adds `outline`, the message's records parsed with the
    schema `layout.record_outline`.
    """
    parsed = strict_json.with_parsed_json(messages, json_column)
    has_content = empty_if_null("value").rlike(r"[^ \t\r\n]")
    parse_error = (
        F.when(~has_content, "empty")
        .when(strict_json.is_oversize(), "too_large")
        .otherwise("not_json")
    )
    reason = F.when(~strict_json.is_json(), parse_error).when(
        ~strict_json.is_object(), "not_object"
    )
    if layout:
        parsed = _validate_structure(parsed, layout)
        reason = reason.when(F.col("_misshapen"), "bad_shape")
    if layout and layout.record_flaw:
        record_reason, is_invalid_record = layout.record_flaw
        reason = reason.when(F.exists("outline", is_invalid_record), record_reason)
    return parsed.withColumn("reason", reason)


def _validate_structure(parsed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Flatten the three nested lists, setting `_misshapen` if any of them is malformed.

    Objects are parsed as maps of arrays: a map keeps a key whose value is null or of the wrong type,
    which a struct could not distinguish from a missing key.
    """
    outline_schema = "map<string, array<" * 3 + layout.record_outline + ">>" * 3
    top_level = parsed.withColumns(
        {
            "outline": F.array(strict_json.get_json_as(outline_schema)),
            "_misshapen": F.lit(False),
        }
    )
    return reduce(
        _flatten_level, (layout.resources, layout.scopes, layout.records), top_level
    )


def _flatten_level(level: DataFrame, key: str) -> DataFrame:
    return level.withColumns(
        {
            "_misshapen": F.col("_misshapen")
            | F.exists("outline", lambda parent: _has_malformed_list(parent, key)),
            "outline": F.flatten(
                F.transform(
                    "outline", lambda parent: F.coalesce(parent[key], F.array())
                )
            ),
        }
    )


def get_rejected_messages(
    messages: DataFrame, layout: ExportLayout | None
) -> DataFrame:
    """Return the messages that fail validation, each with its `reason` and its raw text for replay."""
    validated = with_columns_no_pushdown(
        validate_messages(messages, layout), flaw=F.col("reason")
    )
    return validated.filter("flaw IS NOT NULL").selectExpr(
        "message_id", "arrival_ts", "flaw AS reason", "value"
    )
