"""Downsample series into per-window summaries that are retained longer than the raw samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import HOUR, MINUTE, floor_time
from signalyard.operators.chunks import SERIES_KEYS
from signalyard.operators.series import counter_deltas, is_counter
from signalyard.operators.storage import SignalSpec, SignalStore

RESOLUTIONS = (5 * MINUTE, HOUR)

SUMMARY_SCHEMA = """
    metric string, service_name string, labels string, resolution int, window_start timestamp, samples bigint,
    min_value double, max_value double, avg_value double, last_value double, increase double"""


def downsample(
    samples: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Aggregate each series' distinct finite samples into `SUMMARY_SCHEMA` rows at each resolution (in seconds).

    A counter's `increase` is corrected for resets, and an increase between two windows is assigned to the later one.
    Samples are aggregated once at the finest resolution, then rolled up to the coarser ones.
    """
    min_resolution = min(resolutions)
    if any(seconds % min_resolution for seconds in resolutions):
        raise ValueError("every resolution must be a multiple of the shortest")
    series_cols = [*SERIES_KEYS, "label_json", "label_text"]
    grouped_samples = counter_deltas(samples).groupBy(
        *series_cols, floor_time("ts", min_resolution).alias("start")
    )
    partial_aggregates = grouped_samples.agg(
        F.count("*").alias("samples"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("value").alias("total"),
        F.max_by("value", "ts").alias("latest"),
        F.sum("delta").alias("growth"),
    )
    windows = (
        F.struct(
            F.lit(seconds).alias("resolution"),
            floor_time("start", seconds).alias("window_start"),
        )
        for seconds in resolutions
    )
    grouped_partials = partial_aggregates.select(
        "*", F.inline(F.array(*windows))
    ).groupBy(*series_cols, "resolution", "window_start")
    summaries = grouped_partials.agg(
        F.sum("samples").alias("samples"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        (F.sum("total") / F.sum("samples")).alias("avg_value"),
        F.max_by("latest", "start").alias("last_value"),
        F.when(is_counter(), F.coalesce(F.sum("growth"), F.lit(0.0))).alias("increase"),
    )
    return summaries.drop("label_json").withColumnRenamed("label_text", "labels")


def open_summary_store(spark: SparkSession, path: str) -> SignalStore:
    """Open the store of `SUMMARY_SCHEMA` rows, partitioned by resolution and day."""
    spec = SignalSpec(SUMMARY_SCHEMA, "window_start")
    return SignalStore(spark, path, spec, sections=["resolution"], sort_by=SERIES_KEYS)


def write_summaries(store: SignalStore, summaries: DataFrame) -> None:
    """Overwrite the daily partitions covered by `summaries`. Other days are kept, even after their raw samples expire."""
    store.overwrite(store.dated(summaries))
