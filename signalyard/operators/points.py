"""Aggregate raw measurements into metric points and convert points to time series samples."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    DAY,
    HOUR,
    NANOS_PER_SECOND,
    ceil_time,
    floor_time,
)
from signalyard.functions.columns import ColumnOrName, to_column, is_finite, lookup
from signalyard.functions.labels import (
    sanitize_label_name,
    label_text,
    set_labels,
    resolve_key_conflicts,
)
from signalyard.operators.chunks import TimeGrid
from signalyard.operators.series import LOOKBACK_SECONDS, instant_vector, range_vector
from signalyard.operators.skew import (
    HotKeys,
    compute_exact_percentiles,
    approx_percentile_aggregates,
)

PROCESS_KEYS = ("service_name", "instance_id")
EXPORT_INTERVAL_SECONDS = 10

# Default OpenTelemetry histogram bucket bounds, in milliseconds.
DURATION_BOUNDS = (
    0,
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)

# Metric name suffix for each unit.
UNIT_SUFFIXES = {"ms": "milliseconds", "s": "seconds", "By": "bytes"}


def duration_histogram(
    requests: DataFrame,
    bounds: Sequence[float] = DURATION_BOUNDS,
    export_seconds: int = EXPORT_INTERVAL_SECONDS,
) -> DataFrame:
    """Build a cumulative histogram per process and status code for every export interval, including idle ones.

    A series runs from its first request until the last request of its process. Requests are
    pre-aggregated per interval, so the running sums process at most one row per series and interval.
    """
    duration = F.col("duration_ms")
    bucket_aggregates = {
        f"bucket_{index}": F.count_if((duration > lower) & (duration <= upper))
        for index, (lower, upper) in enumerate(pairwise([-math.inf, *bounds, math.inf]))
    }
    aggregates = {"count": F.count("*"), "sum": F.sum(duration), **bucket_aggregates}
    per_export = (
        requests.filter((duration >= 0) & is_finite(duration))
        .groupBy(
            *PROCESS_KEYS,
            "status_code",
            F.unix_seconds(ceil_time("ts", export_seconds)).alias("second"),
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    with_process_end = per_export.withColumn(
        "process_end", F.max("second").over(Window.partitionBy(*PROCESS_KEYS))
    )
    series_window = Window.partitionBy(*PROCESS_KEYS, "status_code").orderBy("second")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = with_process_end.select(
        *PROCESS_KEYS,
        "status_code",
        "second",
        F.coalesce(
            F.lead("second").over(series_window) - export_seconds, "process_end"
        ).alias("held_until"),
        F.timestamp_seconds(
            F.min("second").over(cumulative_window) - export_seconds
        ).alias("start_ts"),
        F.sum("count").over(cumulative_window).alias("count"),
        F.sum("sum").over(cumulative_window).alias("sum"),
        F.array(
            *(F.sum(name).over(cumulative_window) for name in bucket_aggregates)
        ).alias("bucket_counts"),
    )
    exports = _explode_time_steps(cumulative, "second", "held_until", export_seconds)
    return exports.select(
        *PROCESS_KEYS,
        "status_code",
        "start_ts",
        F.timestamp_seconds("second").alias("ts"),
        "count",
        "sum",
        "bucket_counts",
    )


def _explode_time_steps(
    df: DataFrame, time_col: str, end_col: str, step_seconds: int
) -> DataFrame:
    """Repeat each row at every step from `time_col` to `end_col`, exploding by day first to limit array size."""
    stride = step_seconds * max(1, DAY // step_seconds)
    daily_df = df.withColumn(
        time_col, F.explode(F.sequence(time_col, end_col, F.lit(stride)))
    )
    day_end = F.least(F.col(time_col) + (stride - step_seconds), F.col(end_col))
    return daily_df.withColumn(
        time_col, F.explode(F.sequence(time_col, day_end, F.lit(step_seconds)))
    )


def interval_percentiles(
    delays: DataFrame, export_seconds: int = EXPORT_INTERVAL_SECONDS
) -> DataFrame:
    """Compute the exact `p50_seconds` and `p99_seconds` of each process's delays in (ts - export_seconds, ts]."""
    keys = [*PROCESS_KEYS, "ts"]
    readings = delays.filter(F.col("delay_ns") >= 0).withColumn(
        "ts", ceil_time("ts", export_seconds)
    )
    quantiles = {"p50_seconds": 0.5, "p99_seconds": 0.99}
    hot_keys = HotKeys.among(readings.select(*keys))
    percentiles_ns = compute_exact_percentiles(
        readings,
        keys,
        "delay_ns",
        quantiles,
        F.count("*").alias("readings"),
        hot=hot_keys,
    )
    return percentiles_ns.withColumns(
        {name: F.col(name) / NANOS_PER_SECOND for name in quantiles}
    )


def estimate_service_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Compute approximate delay percentiles per service and hour, across all of the service's processes."""
    return (
        delays.filter(F.col("delay_ns") >= 0)
        .groupBy("service_name", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.max("delay_ns").alias("max_ns"),
            *approx_percentile_aggregates("delay_ns", {"p50_ns": 0.5, "p99_ns": 0.99}),
        )
    )


def with_series_identity(
    points: DataFrame,
    target_labels: Mapping[str, str] | None = None,
    namespace: str = "otel",
) -> DataFrame:
    """Add each point's `metric` name and its labels, both as JSON in `labels` and as `label_text`.

    Labels are applied in order: the `attributes` map with sanitized keys (the greatest value wins on
    conflict), the process keys as job and instance, then the scrape's `target_labels`, if given.
    """

    def build_label_entry(key: Column, precedence: int, value: Column) -> Column:
        return F.struct(
            key.alias("key"),
            F.lit(precedence).alias("precedence"),
            value.alias("value"),
        )

    attribute_labels = F.transform(
        F.map_entries("attributes"),
        lambda entry: build_label_entry(
            sanitize_label_name(entry["key"]), 0, entry["value"]
        ),
    )
    process_labels = [
        F.when(
            F.col(source_col).isNotNull(),
            F.array(build_label_entry(F.lit(label), 1, F.col(source_col))),
        ).otherwise(F.array())
        for label, source_col in zip(("job", "instance"), PROCESS_KEYS, strict=True)
    ]
    with_labels = points.withColumn(
        "labels", resolve_key_conflicts(F.concat(attribute_labels, *process_labels))
    )
    if target_labels:
        with_labels = attach_target_labels(with_labels, target_labels)
    counter_suffix = F.when((F.col("kind") == "sum") & F.col("is_monotonic"), "total")
    metric_name = F.concat_ws(
        "_",
        F.lit(namespace),
        sanitize_label_name("name"),
        lookup("unit", UNIT_SUFFIXES),
        counter_suffix,
    )
    return with_labels.withColumns(
        {
            "metric": metric_name,
            "labels": F.to_json("labels"),
            "label_text": label_text("labels"),
        }
    )


def metrics_to_samples(points: DataFrame) -> DataFrame:
    """Explode points from `with_series_identity` into samples, each with its own `metric`, `le` and `value`.

    A gauge or sum produces one sample. A histogram produces its count, its sum and, if the number of
    bucket counts matches its bounds, one cumulative count per bucket. Null values are dropped.
    """

    def build_sample(
        suffix: str, value: ColumnOrName, le: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(suffix).alias("suffix"),
            F.lit(le).cast("double").alias("le"),
            to_column(value).cast("double").alias("reading"),
        )

    def build_bucket_sample(le: Column, index: Column) -> Column:
        counts = F.slice("bucket_counts", 1, index + 1)
        return build_sample(
            "_bucket",
            F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count),
            le,
        )

    bounds = F.concat(F.coalesce("bounds", F.array()), F.array(F.lit(math.inf)))
    bucket_samples = F.when(
        F.size("bucket_counts") == F.size(bounds),
        F.transform(bounds, build_bucket_sample),
    ).otherwise(F.array())
    histogram_samples = F.concat(
        F.array(build_sample("_count", "count"), build_sample("_sum", "sum")),
        bucket_samples,
    )
    kind = F.col("kind")
    samples = F.when(
        kind.isin("gauge", "sum"), F.array(build_sample("", "value"))
    ).when(kind == "histogram", histogram_samples)
    return (
        points.select("*", F.inline(samples))
        .filter(F.col("reading").isNotNull())
        .withColumns(
            {"metric": F.concat("metric", "suffix"), "value": F.col("reading")}
        )
        .drop("suffix", "reading")
    )


def attach_target_labels(
    samples: DataFrame, target_labels: Mapping[str, str]
) -> DataFrame:
    """Add a scrape target's labels to the `labels` map. Conflicting labels are preserved as `exported_<key>`."""
    labels = F.col("labels")
    exported_labels = {
        f"exported_{key}": F.coalesce(labels[key], labels[f"exported_{key}"])
        for key in target_labels
    }
    target_literals = {key: F.lit(value) for key, value in target_labels.items()}
    return samples.withColumn(
        "labels", set_labels(labels, exported_labels | target_literals)
    )


def resample_series(
    points: DataFrame,
    grid: TimeGrid = TimeGrid(),
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Resample gauges and sums onto the grid by forward-filling the latest point, as a scrape does.

    Timestamp ties are broken by latest arrival, then by greatest value.
    """
    keys = ("name", *PROCESS_KEYS)
    readings = points.filter(
        F.col("kind").isin("gauge", "sum") & F.col("value").isNotNull()
    ).select(
        *keys,
        F.col("attributes").alias("labels"),
        "ts",
        F.struct("arrival_ts", "value").alias("value"),
    )
    return instant_vector(readings, grid, lookback_seconds, keys).withColumn(
        "value", F.col("value.value")
    )


def compute_scrape_readings(
    samples: DataFrame,
    grid: TimeGrid = TimeGrid(),
    expiry_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """For each series and scrape time `ts`, return the latest sample that arrived in (ts - expiry, ts].

    `reading` is a struct of event time, message id, position and value. The latest sample sorts
    highest, so results from separate batches can be merged with `max`.
    """
    keys = ("metric", "le")
    arrivals = samples.select(
        *keys,
        "labels",
        F.col("arrival_ts").alias("ts"),
        F.struct("ts_ns", "message_id", "position", "value").alias("value"),
    )
    return range_vector(arrivals, grid, expiry_seconds, keys).select(
        *keys,
        F.col("label_json").alias("labels"),
        "label_text",
        F.col("eval_ts").alias("ts"),
        F.array_max("values").alias("reading"),
    )
