"""Resolve span ancestors at any depth and trace size, handling cycles and missing parents.

Both strategies use pointer doubling: each pass replaces a span's ancestor pointer with that ancestor's
own pointer, so a chain of length n takes log n passes. Regular traces are resolved in arrays after one
shuffle by trace. Oversized traces use iterative joins, so no single task has to hold the whole trace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.skew import null_safe_join
from signalyard.operators.spans import SPAN_KEY, deduplicate_spans, with_parent
from signalyard.sources.scratch import materialize

# Maximum number of rows for a trace to be resolved within a single task.
TRACE_LIMIT_SETTING = "spark.signalyard.maxSpansPerTraceInTask"
DEFAULT_TRACE_LIMIT = 2000


@dataclass(frozen=True)
class AncestorTraversal:
    """Configuration for traversing from each span to its topmost ancestor.

    `prepare` transforms complete traces into the spans to traverse. It must preserve `trace_id`, `span_id`,
    `parent_span_id` and `start_ns`, and may add a `climbs` column, which is false where traversal must stop
    even though the parent exists. `top_columns` are copied from the topmost ancestor.
    """

    prepare: Callable[[DataFrame], DataFrame]
    top_columns: Sequence[str] = ("span_id",)
    with_path: bool = False

    def links(self, raw_spans: DataFrame) -> DataFrame:
        spans = self.prepare(deduplicate_spans(raw_spans))
        return (
            spans
            if "climbs" in spans.columns
            else spans.withColumn("climbs", F.lit(True))
        )

    def first_step(self, span_id: Column, follows_parent: Column) -> list[Column]:
        """Return `hops` and `trail` after the first step. `trail` is the path below the current ancestor."""
        path_suffix = F.when(
            follows_parent & F.lit(self.with_path), F.concat(F.lit("/"), span_id)
        ).otherwise("")
        return [follows_parent.cast("int").alias("hops"), path_suffix.alias("trail")]


def resolve_ancestors(raw_spans: DataFrame, traversal: AncestorTraversal) -> DataFrame:
    """Return the prepared spans with `top`, `hops`, `path` and `trace_start_ns` (the trace's earliest start).

    `top` is a struct of the topmost ancestor's `top_columns` plus `has_parent`, which indicates whether that
    ancestor's parent is among the prepared spans. `top`, `hops` and `path` are null if the traversal
    enters a cycle.
    """
    limit = int(
        raw_spans.sparkSession.conf.get(TRACE_LIMIT_SETTING, str(DEFAULT_TRACE_LIMIT))
    )
    oversized_ids = materialize(
        raw_spans.groupBy("trace_id")
        .count()
        .filter(F.col("count") > limit)
        .drop("count")
    )
    if oversized_ids.isEmpty():
        resolved = _resolve_with_arrays(raw_spans, traversal)
    else:
        regular = _resolve_with_arrays(
            raw_spans.join(oversized_ids, "trace_id", "left_anti"), traversal
        )
        resolved = regular.unionByName(
            _resolve_with_joins(
                raw_spans.join(oversized_ids, "trace_id", "left_semi"), traversal
            )
        )
    is_resolved = F.col("top").isNotNull()
    path = F.when(F.lit(traversal.with_path), F.concat("top.span_id", "trail"))
    return resolved.withColumns(
        {"hops": F.when(is_resolved, F.col("hops")), "path": path}
    ).drop("trail", "climbs")


def _resolve_with_arrays(
    raw_spans: DataFrame, traversal: AncestorTraversal
) -> DataFrame:
    links = traversal.links(raw_spans.repartition("trace_id"))
    span_columns = [name for name in links.columns if name != "trace_id"]
    spans, parents = F.col("spans"), F.col("parents")

    def init_pointer(span: Column, index: Column) -> Column:
        follows_parent = (parents[index] >= 0) & span["climbs"]
        return F.struct(
            F.when(follows_parent, parents[index]).otherwise(index).alias("up"),
            *traversal.first_step(span["span_id"], follows_parent),
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            ancestor_pointer = pointers[pointer["up"]]
            return F.struct(
                ancestor_pointer["up"].alias("up"),
                (pointer["hops"] + ancestor_pointer["hops"]).alias("hops"),
                F.concat(ancestor_pointer["trail"], pointer["trail"]).alias("trail"),
            )

        return F.transform(pointers, advance_pointer)

    def build_result(span: Column, pointer: Column) -> Column:
        ancestor_index = pointer["up"]
        ancestor_fields = [
            spans[ancestor_index][name].alias(name) for name in traversal.top_columns
        ]
        top = F.struct(
            *ancestor_fields, (parents[ancestor_index] >= 0).alias("has_parent")
        )
        is_resolved = F.col("jumps")[ancestor_index]["hops"] == 0
        return F.struct(
            span.alias("span"),
            F.when(is_resolved, top).alias("top"),
            pointer.alias("jump"),
        )

    def index_of(span_id: Column) -> Column:
        return F.coalesce(F.array_position("ids", span_id), F.lit(0)).cast("int") - 1

    passes = F.array_repeat(F.lit(0), F.ceil(F.log2(F.size(spans))).cast("int"))
    traces = (
        links.groupBy("trace_id")
        .agg(
            F.collect_list(F.struct(*span_columns)).alias("spans"),
            F.min("start_ns").alias("trace_start_ns"),
        )
        .withColumn("ids", F.transform(spans, lambda span: span["span_id"]))
        # Referencing `ids` twice stops Spark from inlining it and recomputing it for every span.
        .withColumn(
            "parents",
            F.zip_with(spans, "ids", lambda span, _: index_of(span["parent_span_id"])),
        )
        .withColumn(
            "jumps",
            F.aggregate(passes, F.transform(spans, init_pointer), double_pointers),
        )
    )
    resolved = traces.select(
        "trace_id", "trace_start_ns", F.inline(F.zip_with(spans, "jumps", build_result))
    )
    return resolved.select(
        "trace_id", "span.*", "top", "jump.hops", "jump.trail", "trace_start_ns"
    )


def _resolve_with_joins(
    raw_spans: DataFrame, traversal: AncestorTraversal
) -> DataFrame:
    links = traversal.links(raw_spans)
    follows_parent = F.col("has_parent") & F.col("climbs")
    state = materialize(
        with_parent(links).select(
            *links.columns,
            F.when(
                ~follows_parent, F.struct(*traversal.top_columns, "has_parent")
            ).alias("top"),
            F.col("parent_span_id").alias("up"),
            *traversal.first_step(F.col("span_id"), follows_parent),
        )
    )
    trace_starts = state.groupBy("trace_id").agg(
        F.min("start_ns").alias("trace_start_ns")
    )
    is_unresolved = F.col("top").isNull()
    resolved_dfs: list[DataFrame] = []
    n_unresolved = state.filter(is_unresolved).count()
    prev_n_unresolved = None
    # Each pass resolves at least one span while acyclic chains remain. If none resolves, the rest lead into cycles.
    while n_unresolved not in (0, prev_n_unresolved):
        pointers = reduce(DataFrame.unionByName, resolved_dfs, state).select(
            *SPAN_KEY, F.struct("top", "up", "hops", "trail").alias("onward")
        )
        resolved_dfs.append(state.filter(~is_unresolved))
        joined = null_safe_join(
            state.filter(is_unresolved),
            pointers.withColumnRenamed("span_id", "up"),
            ["up", "trace_id"],
        )
        updates = {
            "top": F.col("onward.top"),
            "up": F.col("onward.up"),
            "hops": F.col("hops") + F.col("onward.hops"),
            "trail": F.concat("onward.trail", "trail"),
        }
        state = materialize(joined.withColumns(updates).drop("onward"))
        n_unresolved, prev_n_unresolved = (
            state.filter(is_unresolved).count(),
            n_unresolved,
        )
    return null_safe_join(
        reduce(DataFrame.unionByName, resolved_dfs, state).drop("up"),
        trace_starts,
        ["trace_id"],
    )
