"""Joins, row numbering and percentiles that stay exact and parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName
from signalyard.sources.scratch import materialize

# Maximum number of rows in one group that a single task should sort.
MAX_GROUP_ROWS_CONF = "spark.signalyard.maxRowsPerGroup"
DEFAULT_MAX_GROUP_ROWS = 500_000
MAX_TRACKED_HOT_KEYS = 10_000

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffles, which is not true of a side just grouped by the same key. Null-safe keys are
    partitioned differently from plain ones, so this join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class HotKeys:
    """Key hashes of the groups that are too large for one task when grouping by `keys`.

    `hashes` is None if there are more than `MAX_TRACKED_HOT_KEYS`, in which case all rows are treated as hot.
    """

    keys: Sequence[str]
    hashes: Sequence[int] | None = ()

    @classmethod
    def among(cls, keys_df: DataFrame) -> HotKeys:
        """Detect hot keys in a DataFrame containing only the key columns. Keys are shuffled only as hashes."""
        max_group_rows = int(
            keys_df.sparkSession.conf.get(
                MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )
        group_sizes = keys_df.groupBy(
            F.xxhash64(*keys_df.columns).alias("hash")
        ).count()
        hot_groups = (
            group_sizes.filter(F.col("count") > max_group_rows)
            .sort("hash")
            .take(MAX_TRACKED_HOT_KEYS + 1)
        )
        return cls(
            keys_df.columns,
            (
                [row.hash for row in hot_groups]
                if len(hot_groups) <= MAX_TRACKED_HOT_KEYS
                else None
            ),
        )

    def apart(
        self, df: DataFrame, compute: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Union `compute(df, is_hot)` over normal and hot groups, so only hot groups incur skew-handling overhead."""
        if not self.hashes:
            return compute(df, self.hashes is None)
        is_hot = F.xxhash64(*self.keys).isin(*self.hashes)
        return compute(df.filter(~is_hot), False).unionByName(
            compute(df.filter(is_hot), True)
        )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    hot: bool,
) -> DataFrame:
    """Add a 1-based row number within each group. Set `hot` if the groups are too large for one task."""
    if not hot:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )
    partitioned = _range_partition_and_sort(df, keys, order_by)
    partition_stats = partitioned.groupBy("_slice", *keys).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window(keys, ["_slice"])), F.lit(0)
    )
    offsets = materialize(
        partition_stats.select(
            "_slice",
            *keys,
            (preceding_count + 1 - F.col("_first_place")).alias("_shift"),
        )
    )
    numbered = null_safe_join(partitioned, offsets, ["_slice", *keys]).withColumn(
        output_col, F.col("_place") + F.col("_shift")
    )
    return numbered.drop("_slice", "_place", "_shift")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Mapping[str, str],
    hot: bool,
) -> DataFrame:
    """For each `name: column` in `value_cols`, add the column's maximum over the group's preceding rows as `name`."""
    if not hot:
        return df.withColumns(
            {
                name: F.max(value_col).over(_preceding_rows_window(keys, order_by))
                for name, value_col in value_cols.items()
            }
        )
    partitioned = _range_partition_and_sort(df, keys, order_by)
    partition_maxima = partitioned.groupBy("_slice", *keys).agg(
        *(F.max(value_col).alias(name) for name, value_col in value_cols.items())
    )
    cross_partition_window = _preceding_rows_window(keys, ["_slice"])
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    preceding_maxima = partition_maxima.withColumns(
        {name: F.max(name).over(cross_partition_window) for name in value_cols}
    ).dropna("all", subset=[*value_cols])
    local_window = _preceding_rows_window(["_slice", *keys], ["_place"])
    max_columns = {
        name: F.greatest(name, F.max(value_col).over(local_window))
        for name, value_col in value_cols.items()
    }
    return (
        null_safe_join(partitioned, F.broadcast(preceding_maxima), ["_slice", *keys])
        .withColumns(max_columns)
        .drop("_slice", "_place")
    )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggregates: Column,
    hot: HotKeys,
) -> DataFrame:
    """Compute `extra_aggregates` and the named quantiles of `value_col` per group. Values must be non-null.

    Quantile q lies at position q * (n - 1) of the sorted values, interpolated linearly. Spark's
    `percentile` holds a whole group in memory, so hot groups are ranked across tasks instead.
    """

    def interpolate_quantile(quantile: float) -> Column:
        distance = F.abs(F.col("_rank") - 1 - (F.col("_size") - 1) * quantile)
        return F.sum(F.when(distance < 1, (1 - distance) * F.col(value_col)))

    def aggregate_groups(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            percentiles = F.percentile(value_col, list(quantiles.values()))
            return subset_df.groupBy(*keys).agg(
                *extra_aggregates,
                *(
                    percentiles[index].alias(name)
                    for index, name in enumerate(quantiles)
                ),
            )
        ranked = with_row_number(subset_df, keys, [value_col], "_rank", is_hot)
        group_sizes = ranked.groupBy(*keys).agg(F.count("*").alias("_size"))
        quantile_aggregates = [
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
        return (
            null_safe_join(ranked, group_sizes, keys)
            .groupBy(*keys)
            .agg(*extra_aggregates, *quantile_aggregates)
        )

    return hot.apart(df, aggregate_groups)


def approx_percentile_aggregates(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregates that approximate the named quantiles from one mergeable sketch of bounded size.

    The sketch stores doubles, which lose precision on very large integers, so results are clamped to the true min and max.
    """
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    )
    return [
        F.least(
            F.greatest(percentiles[index], F.min(value_col)), F.max(value_col)
        ).alias(name)
        for index, name in enumerate(quantiles)
    ]


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows, adding the partition id (`_slice`) and a consecutive id within it (`_place`).

    Ties are split by source partition id, which is stable across task retries. Range boundaries
    can change on recomputation, so the result is materialized.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*keys, *order_by)
        .withColumns(position_columns)
        .drop("_origin")
    )
