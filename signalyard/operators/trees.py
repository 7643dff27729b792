"""Trace tree analysis: waterfalls, critical paths and error origins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.ancestry import AncestorTraversal, resolve_ancestors
from signalyard.operators.spans import (
    SPAN_KEY,
    duration_ns,
    is_error_span,
    has_parent_id,
)

_LINK_COLUMNS = (*SPAN_KEY, "parent_span_id", "start_ns")


def span_tree(
    raw_spans: DataFrame, extra_columns: Sequence[str] = (), with_path: bool = True
) -> DataFrame:
    """Return each span's root, depth, path and offset within its trace, plus `extra_columns`.

    A span whose parent is missing is treated as a root. Spans in or below a parent cycle have no root.
    """
    with_ancestors = resolve_ancestors(
        raw_spans,
        AncestorTraversal(
            lambda spans: spans.select(*_LINK_COLUMNS, "end_ns", *extra_columns),
            with_path=with_path,
        ),
    )
    return with_ancestors.select(
        *SPAN_KEY,
        *extra_columns,
        F.col("top.span_id").alias("root_span_id"),
        F.col("hops").alias("depth"),
        "path",
        (F.col("hops").eqNullSafe(0) & has_parent_id()).alias("is_orphan"),
        (F.col("start_ns") - F.col("trace_start_ns")).alias("offset_ns"),
        duration_ns().alias("duration_ns"),
    )


def critical_path(raw_spans: DataFrame) -> DataFrame:
    """Return the spans reached from each root by always following the child that finished last."""
    with_ancestors = resolve_ancestors(
        raw_spans, AncestorTraversal(_mark_path_candidates)
    )
    return with_ancestors.filter(~F.col("top.has_parent")).select(
        "trace_id",
        F.col("top.span_id").alias("root_span_id"),
        F.col("hops").alias("step"),
        "span_id",
        "service_name",
        "name",
        duration_ns().alias("duration_ns"),
        "is_last",
    )


def _mark_path_candidates(spans: DataFrame) -> DataFrame:
    """Flag each parent's last-finishing child for traversal (`climbs`) and flag leaf spans (`is_last`)."""
    links = spans.select(*_LINK_COLUMNS, "end_ns", "service_name", "name")
    latest_end_first = F.struct(F.bitwise_not("end_ns"), "span_id")
    with_last_child = _with_min_received_value(
        links, "parent_span_id", latest_end_first, "last_child"
    )
    flagged = _with_min_received_value(
        with_last_child, "last_child.span_id", F.lit(True), "chosen"
    )
    return flagged.select(
        *links.columns,
        F.isnotnull("chosen").alias("climbs"),
        F.isnull("last_child").alias("is_last"),
    )


def error_origins(raw_spans: DataFrame) -> DataFrame:
    """Return failed spans with no failed child, each with the highest span its error propagated to."""
    with_ancestors = resolve_ancestors(
        raw_spans,
        AncestorTraversal(_find_failed_spans, top_columns=("span_id", "service_name")),
    )
    return with_ancestors.filter("is_origin").select(
        *SPAN_KEY,
        "service_name",
        "name",
        F.col("top.span_id").alias("top_span_id"),
        F.col("top.service_name").alias("top_service"),
        "hops",
    )


def _find_failed_spans(spans: DataFrame) -> DataFrame:
    """Return failed spans, with `is_origin` set on those that have no failed child."""
    failed_spans = spans.filter(is_error_span()).select(
        *_LINK_COLUMNS, "service_name", "name"
    )
    return _with_min_received_value(
        failed_spans, "parent_span_id", F.lit(False), "is_origin"
    ).fillna({"is_origin": True})


def _with_min_received_value(
    spans: DataFrame, target_id_column: str, value: Column, output_column: str
) -> DataFrame:
    """Add `output_column`: the minimum `value` over the spans whose `target_id_column` references this span.

    Uses a group-by instead of a join, so traces that are already co-located need no shuffle, and
    values for a parent with very many children are partially aggregated before any shuffle.
    """
    payload = F.struct(*(name for name in spans.columns if name not in SPAN_KEY))
    null = F.lit(None)
    stacked_rows = F.stack(
        F.lit(2), "span_id", payload, null, target_id_column, null, value
    ).alias("span_id", "own", "note")
    return (
        spans.select("trace_id", stacked_rows)
        .groupBy("span_id", "trace_id")
        .agg(
            F.first("own", ignorenulls=True).alias("own"),
            F.min("note").alias(output_column),
        )
        .filter(F.col("own").isNotNull())
        .select(*SPAN_KEY, "own.*", output_column)
    )
