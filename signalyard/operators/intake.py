"""Telemetry health metrics: label cardinality, active series and ingest lag."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import HOUR, floor_time, to_nanos
from signalyard.functions.columns import ColumnOrName
from signalyard.functions.labels import parse_labels, sorted_entries
from signalyard.operators.skew import approx_percentile_aggregates

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def _build_hll_sketch(*values: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*values), HLL_PRECISION_BITS)


def estimate_label_cardinality(label_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `uses` and estimated `distinct_values` per source and label.

    Each source is a single column of JSON strings. Identical strings are counted first, so each is parsed only once.
    """
    all_label_sets = reduce(
        DataFrame.unionByName,
        (
            df.toDF("labels").withColumn("source", F.lit(source))
            for source, df in label_sets.items()
        ),
    )
    label_set_counts = all_label_sets.groupBy("source", "labels").count()
    entries = label_set_counts.select(
        "source", "count", F.explode(parse_labels("labels")).alias("label", "value")
    )
    return entries.groupBy("source", "label").agg(
        F.sum("count").alias("uses"),
        F.hll_sketch_estimate(_build_hll_sketch("value")).alias("distinct_values"),
    )


def build_series_sketches(samples: DataFrame) -> DataFrame:
    """Return the number of `samples` and an HLL `sketch` of distinct series per service and hour."""
    raw_series_counts = samples.groupBy(
        "service_name", floor_time("ts", HOUR).alias("hour_start"), "metric", "labels"
    ).count()
    return raw_series_counts.groupBy("service_name", "hour_start").agg(
        F.sum("count").alias("samples"),
        _build_hll_sketch("metric", sorted_entries(parse_labels("labels"))).alias(
            "sketch"
        ),
    )


def compute_ingest_lag_percentiles(
    logs: DataFrame, spans: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute percentiles of the lag between event time and arrival time per signal and service."""
    signals = {
        "logs": (logs.filter("ts_ns != 0"), F.col("ts_ns")),
        "traces": (spans, F.col("end_ns")),
        "metrics": (points, to_nanos("ts")),
    }
    lags = (
        df.select(
            F.lit(signal).alias("signal"),
            "service_name",
            (to_nanos("arrival_ts") - event_time_ns).alias("lag_ns"),
        )
        for signal, (df, event_time_ns) in signals.items()
    )
    return (
        reduce(DataFrame.unionByName, lags)
        .groupBy("signal", "service_name")
        .agg(
            F.count("*").alias("records"),
            F.max("lag_ns").alias("max_lag_ns"),
            *approx_percentile_aggregates(
                "lag_ns", {"p50_lag_ns": 0.5, "p99_lag_ns": 0.99}
            ),
        )
    )
