"""Operators over metric samples: selection, as-of lookups, rates, sums and ratios.

Samples have `metric`, `service_name`, `labels` (JSON text), `ts` and `value`. A vector has one
`value` per series and `eval_ts`, plus the label columns described in `chunks`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import MICROS_PER_SECOND, MINUTE, floor_time
from signalyard.functions.columns import (
    ColumnOrName,
    ieee_divide,
    is_finite,
    empty_if_null,
)
from signalyard.functions.labels import get_json_label, parse_labels, sorted_entries
from signalyard.operators.chunks import (
    LABEL_COLUMNS,
    SERIES_KEYS,
    TimeGrid,
    SlidingWindows,
    build_label_columns,
    chunk_series,
)
from signalyard.operators.skew import HotKeys, null_safe_join, with_row_number

LOOKBACK_SECONDS = 5 * MINUTE
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")

SERIES_COLUMNS = (*SERIES_KEYS, *LABEL_COLUMNS)


def is_counter() -> Column:
    """Check whether the metric name has a counter suffix. All other metrics are treated as gauges."""
    return reduce(
        or_, (F.col("metric").endswith(suffix) for suffix in COUNTER_SUFFIXES)
    )


def label_fullmatch(label: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire label value. A missing label is treated as an empty string."""
    return empty_if_null(label).rlike(rf"(?s)\A(?:{pattern})\z")


def select_series(
    samples: DataFrame,
    *metrics: str,
    equals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter samples by metric name and by exact (`equals`) or regex (`matches`) label matchers."""
    samples = samples.filter(F.col("metric").isin(*metrics))
    for key, pattern in (matches or {}).items():
        samples = samples.filter(
            label_fullmatch(get_json_label("labels", key), pattern)
        )
    for key, value in (equals or {}).items():
        samples = samples.filter(empty_if_null(get_json_label("labels", key)) == value)
    return samples


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and parse their labels."""
    points = chunk_series(samples).select(
        *SERIES_COLUMNS, F.inline(F.arrays_zip("times", "values"))
    )
    return points.select(
        *SERIES_COLUMNS,
        F.timestamp_micros("times").alias("ts"),
        F.col("values").alias("value"),
    )


def instant_vector(
    samples: DataFrame,
    grid: TimeGrid = TimeGrid(),
    lookback_seconds: int = LOOKBACK_SECONDS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' latest sample in (eval_ts - lookback, eval_ts], with its `sample_ts`."""
    windows = SlidingWindows(grid, lookback_seconds)
    return instant_vector_from_chunks(windows.pack(samples, keys), windows, keys)


def instant_vector_from_chunks(
    chunks: DataFrame, windows: SlidingWindows, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute `instant_vector` from samples that are already chunked."""
    return windows.each(windows.index(chunks)).selectExpr(
        *keys,
        *LABEL_COLUMNS,
        "eval_ts",
        "timestamp_micros(times[hi]) AS sample_ts",
        "values[hi] AS value",
    )


def range_vector(
    samples: DataFrame,
    grid: TimeGrid,
    range_seconds: int,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' `values` in (eval_ts - range, eval_ts], oldest first. Empty windows are omitted."""
    windows = SlidingWindows(grid, range_seconds)
    return windows.each(windows.index(windows.pack(samples, keys))).selectExpr(
        *keys, *LABEL_COLUMNS, "eval_ts", "slice(values, lo + 1, hi - lo + 1) AS values"
    )


def compute_range_aggregates(
    samples: DataFrame, grid: TimeGrid = TimeGrid(), range_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the count, min, max and mean of each series' finite samples over the trailing window."""
    total = F.aggregate("values", F.lit(0.0), lambda acc, value: acc + value)
    return range_vector(samples.filter(is_finite("value")), grid, range_seconds).select(
        *SERIES_COLUMNS,
        "eval_ts",
        F.size("values").cast("bigint").alias("samples"),
        F.array_min("values").alias("min_value"),
        F.array_max("values").alias("max_value"),
        (total / F.size("values")).alias("avg_value"),
    )


def counter_rate(
    samples: DataFrame, grid: TimeGrid = TimeGrid(), range_seconds: int = MINUTE
) -> DataFrame:
    """Compute the per-second rate of each series with at least two finite samples in the window.

    A decrease is a counter reset, so the preceding value is added back. The increase is extrapolated
    to the window boundaries, but only by half the average sample interval towards a boundary that is
    at least 1.1 intervals away, and never back past the time at which the counter would have been zero.
    """
    windows = SlidingWindows(grid, range_seconds)
    return counter_rate_from_chunks(
        windows.pack(samples.filter(is_finite("value"))), windows
    )


def counter_rate_from_chunks(chunks: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute `counter_rate` from finite samples that are already chunked."""
    window_stats = (
        windows.each(_with_reset_corrections(windows.index(chunks), windows))
        .filter("hi > lo")
        .selectExpr(
            *SERIES_COLUMNS,
            "eval_ts",
            "values[lo] AS opening",
            "values[hi] - values[lo] + coalesce(lost[tick_number], 0) AS increase",
            "times[hi] - times[lo] AS span",
            f"times[lo] - (at - {windows.seconds * MICROS_PER_SECOND}) AS head",
            "at - times[hi] AS tail",
            "hi - lo AS gaps",
        )
    )
    start_extrapolation, end_extrapolation = (
        f"if({gap_col} * gaps * 10 >= span * 11, span / gaps / 2, {gap_col})"
        for gap_col in ("head", "tail")
    )
    duration_to_zero = (
        "if(increase > 0 AND opening >= 0, span * opening / increase, NULL)"
    )
    extrapolated_span = (
        f"span + least({start_extrapolation}, {duration_to_zero}) + {end_extrapolation}"
    )
    return window_stats.selectExpr(
        *SERIES_COLUMNS,
        "eval_ts",
        f"increase * ({extrapolated_span}) / span / {windows.seconds} AS value",
    )


def _with_reset_corrections(
    indexed_chunks: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Add `lost`, the sum of pre-reset values in each evaluation window. Null if the chunk has no resets."""
    reset_indices = (
        "filter(sequence(1, size(values) - 1), at -> values[at] < values[at - 1])"
    )
    in_window = f"drop > {windows.earliest('tick_number')} AND drop <= hi"
    correction = f"aggregate(drops, 0D, (total, drop) -> if({in_window}, total + values[drop - 1], total))"
    return indexed_chunks.selectExpr(
        "*", f"if(values = sort_array(values), NULL, {reset_indices}) AS drops"
    ).selectExpr(
        "*",
        f"if(drops IS NULL, NULL, transform(latest, (hi, tick_number) -> {correction})) AS lost",
    )


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Deduplicate finite samples and add the previous sample's `prev_ts` and `prev_value`, with no lookback limit.

    Within a chunk, the previous sample is the previous array element. The window function processes
    only one row per chunk, to find the predecessor of the chunk's first sample.
    """
    chunks = chunk_series(samples.filter(is_finite("value")))
    non_first_samples = chunks.selectExpr(
        "*", "posexplode(slice(times, 2, size(times))) AS (before, time)"
    ).selectExpr(
        *SERIES_COLUMNS,
        "time",
        "values[before + 1] AS value",
        "times[before] AS prev_time",
        "values[before] AS prev_value",
    )
    series_window = Window.partitionBy(*SERIES_KEYS, "label_json").orderBy("block")
    first_samples = chunks.select(
        *SERIES_COLUMNS,
        F.col("times")[0].alias("time"),
        F.col("values")[0].alias("value"),
        F.lag(F.element_at("times", -1)).over(series_window).alias("prev_time"),
        F.lag(F.element_at("values", -1)).over(series_window).alias("prev_value"),
    )
    return non_first_samples.unionByName(first_samples).selectExpr(
        *SERIES_COLUMNS,
        "timestamp_micros(time) AS ts",
        "value",
        "timestamp_micros(prev_time) AS prev_ts",
        "prev_value",
    )


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Compute each finite sample's `delta` from the previous one. A decrease sets `is_reset` and counts from 0."""
    value = F.col("value")
    prev_value = F.col("prev_value")
    is_reset = (value < prev_value).eqNullSafe(True)
    delta_columns = {
        "delta": F.when(is_reset, value).otherwise(value - prev_value),
        "is_reset": is_reset,
    }
    return with_previous_sample(samples).withColumns(delta_columns).drop("prev_value")


def get_latest_valid_samples(samples: DataFrame) -> DataFrame:
    """Return each series' latest non-null, non-NaN sample. Labels are parsed after the first aggregation."""
    latest_aggregates = [
        F.max("ts").alias("ts"),
        F.max_by("value", "ts").alias("value"),
    ]
    valid_samples = samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    latest_by_raw_labels = valid_samples.groupBy(*SERIES_KEYS, "labels").agg(
        *latest_aggregates
    )
    latest_by_series = latest_by_raw_labels.groupBy(
        *SERIES_KEYS, sorted_entries(parse_labels("labels")).alias("entries")
    ).agg(*latest_aggregates)
    return latest_by_series.select(
        *SERIES_KEYS, *build_label_columns(F.map_from_entries("entries")), "ts", "value"
    )


def scale_vector(vector: DataFrame, factor: float) -> DataFrame:
    return vector.withColumn("value", F.col("value") * factor)


def sum_series(vector: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Sum values by `group_by` and `eval_ts`, with the number of contributing series in `series`."""
    return vector.groupBy(*group_by, "eval_ts").agg(
        F.count("*").alias("series"), F.sum("value").alias("value")
    )


def divide_vectors(dividends: DataFrame, divisors: DataFrame) -> DataFrame:
    """Divide two vectors, joining on `eval_ts`, service and all labels. Unmatched rows are dropped."""
    join_keys = ["eval_ts", "service_name", "label_json"]
    joined = null_safe_join(
        dividends,
        divisors.select(*join_keys, F.col("value").alias("divisor")),
        join_keys,
        "inner",
    )
    quotient = ieee_divide(F.col("value"), F.col("divisor"))
    return joined.select(
        "service_name", *LABEL_COLUMNS, "eval_ts", quotient.alias("value")
    )


def rank_series(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    """Rank series at each `eval_ts` by descending value, with NaN last and ties broken by service and labels.

    The sample count of the current and previous lookback periods is an upper bound on the series at an
    `eval_ts`. This detects timestamps that are too large to sort in one task without reading labels.
    """
    periods = F.array(
        *(
            F.unix_seconds(floor_time("ts", LOOKBACK_SECONDS)) + offset
            for offset in (0, LOOKBACK_SECONDS)
        )
    )
    hot_keys = HotKeys.among(samples.select(F.explode(periods).alias("period")))
    period = F.unix_seconds(floor_time("eval_ts", LOOKBACK_SECONDS)).alias("period")
    readings = instant_vector(samples, grid).select(
        "eval_ts", "service_name", "label_text", "value", period
    )
    order_by = [F.isnan("value"), F.desc("value"), "service_name", "label_text"]
    ranked = hot_keys.apart(
        readings,
        lambda subset_df, is_hot: with_row_number(
            subset_df, ["eval_ts"], order_by, "rank", is_hot
        ),
    )
    return ranked.drop("period")
