"""Interpolate quantiles from cumulative histogram buckets.

Buckets with the same bound are summed, and counts are made monotonic with a running maximum.
Quantile q falls in the first bucket whose count reaches q times the total; if that is the +Inf
bucket, the highest finite bound is returned. The result is NaN if the histogram has no +Inf
bucket, fewer than two buckets or no observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, is_finite
from signalyard.operators.chunks import build_label_columns, chunk_series

# Floating-point tolerance: a bucket count within rounding error of the rank is treated as reaching it.
_NEAR_ONE = 1 - 1e-9


def parse_bucket_bound(labels: ColumnOrName = "labels") -> Column:
    """Parse the `le` label as a double, so that 100 equals 100.0. Return null if it is missing or invalid."""
    return F.nanvl(
        F.try_element_at(labels, F.lit("le")).try_cast("double"), F.lit(None)
    )


def histogram_quantile(
    buckets: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute the `value` of each quantile `q` from buckets (`le`, `value`) grouped by `keys`.

    Only one sum per bound is collected, regardless of how many series contribute to a histogram.
    """
    bucket_totals = buckets.groupBy(*keys, "le").agg(F.sum("value").alias("count"))
    bucket = F.when(F.col("le").isNotNull(), F.struct("le", "count"))
    histograms = bucket_totals.groupBy(*keys).agg(
        F.sort_array(F.collect_list(bucket)).alias("buckets")
    )
    return _interpolate_quantiles(
        histograms.filter(F.size("buckets") > 0), keys, quantiles
    )


def compute_scrape_quantiles(
    bucket_samples: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Compute histogram quantiles per scrape, grouped by service, labels other than `le`, and `ts`.

    The chunks of a histogram's buckets are merged and then split by scrape time, so individual
    samples are never shuffled or sorted with their labels.
    """
    chunks = chunk_series(bucket_samples.filter(is_finite("value"))).select(
        "service_name",
        *build_label_columns(F.map_filter("labels", lambda key, _: key != "le")),
        "block",
        F.arrays_zip(
            F.col("times").alias("time"),
            F.array_repeat(parse_bucket_bound(), F.size("times")).alias("le"),
            F.col("values").alias("count"),
        ).alias("cells"),
    )
    blocks = chunks.groupBy("label_json", "label_text", "service_name", "block").agg(
        F.expr(
            "sort_array(flatten(collect_list(cells) FILTER (WHERE cells[0].le IS NOT NULL))) AS cells"
        )
    )
    keys = ["service_name", "label_text"]
    return _interpolate_quantiles(
        _split_by_timestamp(blocks, keys), [*keys, "ts"], quantiles
    )


def _split_by_timestamp(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `cells`, a sorted array of (`time`, `le`, `count`), into one (`ts`, `buckets`) row per timestamp."""
    end_offsets = "filter(sequence(1, size(cells)), at -> get(cells, at - 1).time IS DISTINCT FROM get(cells, at).time)"
    start_offset = "coalesce(get(ends, number - 1), 0)"
    scrapes = (
        blocks.selectExpr("*", f"{end_offsets} AS ends")
        .selectExpr("*", "posexplode(coalesce(ends, array())) AS (number, end)")
        .selectExpr(
            *keys, f"slice(cells, {start_offset} + 1, end - {start_offset}) AS cells"
        )
    )
    raw_buckets = "cast(arrays_zip(cells.le, cells.count) AS array<struct<le: double, count: double>>)"
    summed_buckets = """transform(array_distinct(cells.le), le -> struct(
        le, aggregate(cells, 0D, (total, cell) -> if(cell.le = le, total + cell.count, total)) AS count))"""
    return scrapes.selectExpr(
        *keys,
        "timestamp_micros(cells[0].time) AS ts",
        f"if(size(array_distinct(cells.le)) = size(cells), {raw_buckets}, {summed_buckets}) AS buckets",
    )


def _interpolate_quantiles(
    histograms: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Interpolate quantiles from `buckets`, an array of (`le`, `count`) with distinct, ascending bounds."""
    per_quantile = histograms.selectExpr(
        *keys,
        "buckets.le AS bounds",
        "buckets.count AS counts",
        "array_max(buckets.count) AS total",
    ).withColumn("q", F.explode(F.lit(list(quantiles))))
    reaches_rank = f"transform(counts, count -> count >= q * total * {_NEAR_ONE}D)"
    with_target_bucket = per_quantile.selectExpr(
        "*", f"int(array_position({reaches_rank}, true)) - 1 AS at"
    ).selectExpr(
        "*",
        "coalesce(get(bounds, at - 1), 0) AS lower",
        "coalesce(array_max(slice(counts, 1, greatest(at, 0))), 0) AS below",
    )
    return with_target_bucket.selectExpr(
        *keys,
        "q",
        """CASE WHEN size(bounds) < 2 OR element_at(bounds, -1) != double('inf') OR total <= 0 THEN double('nan')
                WHEN at = size(bounds) - 1 THEN lower
                WHEN at = 0 AND bounds[0] <= 0 THEN bounds[0]
                ELSE lower + (bounds[at] - lower) * least(try_divide(q * total - below, counts[at] - below), 1)
           END AS value""",
    )
