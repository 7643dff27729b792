"""Service dependency analysis: call graph, clock skew, request journeys and blast radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import NANOS_PER_MILLI
from signalyard.operators.skew import null_safe_join
from signalyard.operators.spans import (
    duration_ns,
    elapsed_ns,
    is_error_span,
    root_span_aggregates,
    trace_summary_aggregates,
    with_parent,
)
from signalyard.sources.scratch import materialize


def service_graph(spans: DataFrame) -> DataFrame:
    """Return one row per `caller` and `callee`, aggregated from spans whose parent belongs to another service."""
    return _group_cross_service_calls(spans).agg(
        F.count("*").alias("calls"),
        F.count_if(is_error_span()).alias("errors"),
        F.count_distinct("trace_id").alias("traces"),
        F.avg(elapsed_ns() / NANOS_PER_MILLI).alias("avg_ms"),
    )


def estimate_clock_skew(spans: DataFrame) -> DataFrame:
    """Estimate how far each callee's clock is ahead of its caller's, and count calls that start before their parent.

    Request and response network latency are roughly equal, so with synchronized clocks a span and its parent in
    the calling service have the same midpoint; `skew_ms` is the median offset between midpoints. This does not
    hold for `outlasting_calls`, which are longer than their parent, so they are excluded. `skew_ms` is null if
    no calls remain.
    """
    start_offset, end_offset = (
        F.col(col_name) - F.col(f"parent_{col_name}")
        for col_name in ("start_ns", "end_ns")
    )
    is_longer_than_parent = end_offset > start_offset
    midpoint_offset_ms = F.when(
        ~is_longer_than_parent & (duration_ns() >= 0),
        (start_offset + end_offset) / (2 * NANOS_PER_MILLI),
    )
    return _group_cross_service_calls(spans).agg(
        F.count("*").alias("calls"),
        F.count_if(start_offset < 0).alias("early_calls"),
        F.count_if(is_longer_than_parent).alias("outlasting_calls"),
        F.percentile_approx(midpoint_offset_ms, 0.5).alias("skew_ms"),
    )


def summarize_request_journeys(spans: DataFrame) -> DataFrame:
    """Aggregate each endpoint's traces by `journey`, the set of cross-service calls in a trace.

    Only distinct calls are collected per trace, so row size is bounded by the service count, not the span count.
    """
    caller = F.col("parent_service_name")
    callee = F.col("service_name")
    calls = F.collect_set(
        F.when(caller != callee, F.concat(caller, F.lit(" -> "), callee))
    )
    traces = (
        with_parent(spans, "service_name")
        .groupBy("trace_id")
        .agg(
            *trace_summary_aggregates(),
            *root_span_aggregates(),
            F.concat_ws(",", F.sort_array(calls)).alias("journey"),
        )
    )
    endpoint_keys = ["root_service", "root_name"]
    journeys = traces.groupBy(*endpoint_keys, "journey").agg(
        F.count("*").alias("traces"),
        F.count_if(F.col("error_count") > 0).alias("failed"),
        F.avg(elapsed_ns() / NANOS_PER_MILLI).alias("avg_ms"),
        F.min(F.struct(F.bitwise_not(duration_ns()), "trace_id"))["trace_id"].alias(
            "slowest_trace_id"
        ),
    )
    share = F.col("traces") / F.sum("traces").over(Window.partitionBy(*endpoint_keys))
    return journeys.select(
        *endpoint_keys,
        "journey",
        "traces",
        "failed",
        share.alias("share"),
        "avg_ms",
        "slowest_trace_id",
    )


def compute_blast_radius(graph: DataFrame) -> DataFrame:
    """Return each service with every direct or transitive `dependent` and the shortest path length in `hops`.

    Computes the transitive closure by path doubling. Once all paths of up to n hops are known, every remaining
    shortest path of up to 2n hops is a path of exactly n hops followed by a known path. The number of
    iterations is therefore logarithmic in the longest path length.
    """
    paths = materialize(
        graph.selectExpr("callee AS service_name", "caller AS dependent", "1 AS hops")
    )
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        extensions = paths.selectExpr(
            "service_name AS via", "dependent", f"hops + {max_hops} AS hops"
        )
        extended_paths = null_safe_join(
            frontier.selectExpr("service_name", "dependent AS via"),
            extensions,
            ["via"],
            "inner",
        )
        candidate_paths = paths.unionByName(
            extended_paths.drop("via").filter("dependent != service_name")
        )
        paths = materialize(
            candidate_paths.groupBy("service_name", "dependent").agg(
                F.min("hops").alias("hops")
            )
        )
        max_hops *= 2
    return paths


def _group_cross_service_calls(spans: DataFrame) -> GroupedData:
    caller = F.col("parent_service_name")
    callee = F.col("service_name")
    spans_with_parent = with_parent(spans, "service_name", "start_ns", "end_ns")
    return spans_with_parent.filter(caller != callee).groupBy(
        caller.alias("caller"), callee.alias("callee")
    )
