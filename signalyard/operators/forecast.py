"""Forecast when a gauge, such as heap usage, will reach its limit, to detect leaks early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import MICROS_PER_SECOND, MINUTE
from signalyard.functions.columns import is_finite
from signalyard.operators.chunks import explode_time_blocks, chunk_series
from signalyard.operators.series import select_series
from signalyard.operators.skew import null_safe_join

_SERIES_KEYS = ("service_name", "label_json")


def forecast_exhaustion(
    samples: DataFrame,
    used_metric: str,
    limit_metric: str,
    max_gap_seconds: int = 5 * MINUTE,
    min_samples: int = 5,
    min_slope: float = 1.0,
) -> DataFrame:
    """Fit a least-squares line to each contiguous run of a series and extrapolate it to the run's limit.

    Returns `slope` per second, the `fitted` value at the end of the run, the latest `limit` within
    the run, and `seconds_to_limit`, which is null if there is no limit or the slope is below `min_slope`.
    """
    finite_samples = select_series(samples, used_metric, limit_metric).filter(
        is_finite("value")
    )
    chunks = (
        chunk_series(finite_samples)
        .withColumn("label_json", F.to_json("labels"))
        .drop("labels")
    )
    is_used_metric = F.col("metric") == used_metric
    runs = _find_runs_by_block(
        chunks.filter(is_used_metric), max_gap_seconds * MICROS_PER_SECOND
    )
    time = F.col("time")
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    points = (
        null_safe_join(chunks, runs, [*_SERIES_KEYS, "block"], "inner")
        .select("*", F.inline(F.arrays_zip("times", "values")).alias("time", "value"))
        .filter(time.between(start, end))
    )
    # Measure time relative to the run's end so that it stays small and the intercept is the fitted value.
    usage = F.when(is_used_metric, value)
    offset_seconds = (time - end) / MICROS_PER_SECOND
    is_constant = F.min(usage) == F.max(usage)
    fits = points.groupBy(*_SERIES_KEYS, "label_text", start, end).agg(
        F.count(usage).alias("samples"),
        F.when(is_constant, 0.0)
        .otherwise(F.regr_slope(usage, offset_seconds))
        .alias("slope"),
        F.when(is_constant, F.max(usage))
        .otherwise(F.regr_intercept(usage, offset_seconds))
        .alias("fitted"),
        F.max_by(value, F.when(~is_used_metric, time)).alias("limit"),
    )
    slope, limit = F.col("slope"), F.col("limit")
    headroom = F.greatest(limit - F.col("fitted"), F.lit(0))
    seconds_to_limit = F.when(
        (slope >= min_slope) & limit.isNotNull(), headroom / slope
    )
    return fits.filter(F.col("samples") >= min_samples).select(
        "service_name",
        "label_text",
        F.timestamp_micros(start).alias("start_ts"),
        F.timestamp_micros(end).alias("end_ts"),
        "samples",
        slope,
        "fitted",
        limit,
        seconds_to_limit.alias("seconds_to_limit"),
    )


def _find_runs_by_block(chunks: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return the `start` and `end` of every run, with one row per time block it overlaps.

    Chunks are first split at their internal gaps, so the window function merges segments
    rather than individual samples.
    """
    segment_starts = F.expr(
        f"filter(times, (time, at) -> coalesce(time - get(times, at - 1) > {max_gap_micros}, true))"
    )
    segment_ends = F.expr(
        f"filter(times, (time, at) -> coalesce(get(times, at + 1) - time > {max_gap_micros}, true))"
    )
    segments = chunks.select(
        *_SERIES_KEYS,
        F.inline(F.arrays_zip(segment_starts, segment_ends)).alias("opens", "closes"),
    )
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("opens")
    continues_run = (
        F.col("opens") - F.lag("closes").over(series_window) <= max_gap_micros
    )
    runs = (
        segments.withColumn(
            "start", F.when(continues_run, None).otherwise(F.col("opens"))
        )
        .withColumn("start", F.max("start").over(series_window))
        .groupBy(*_SERIES_KEYS, "start")
        .agg(F.max("closes").alias("end"))
    )
    return explode_time_blocks(runs, "start", "end")
