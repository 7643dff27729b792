"""Helpers for staging intermediate tables on shared storage and joining filter results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.columns import document_key
from signalyard.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_stages,
)

# Maximum size in bytes of a table to broadcast. Larger tables use a shuffle join.
BROADCAST_LIMIT_SETTING = "spark.signalyard.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
NARROW_ROW_BYTES = 64


def broadcast_if_within(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to `rows` if their measured `size` in bytes is within the broadcast limit."""
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return F.broadcast(rows) if size <= limit else rows


def measured(rows: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if they fit the limit, assuming at most `row_bytes` per row."""
    materialized_df = materialize(rows)
    return broadcast_if_within(materialized_df, materialized_df.count() * row_bytes)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and clean up the intermediate tables it created."""
    path = f"{create_scratch_dir(spark, 'outcome')}/rows"
    with short_lived_stages(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's join `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def without(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in `rejected_df`, using an anti join."""
    return (
        to_keyed_rows(docs)
        .join(measured(rejected_df.select("key").distinct()), "key", "left_anti")
        .select("row.*")
    )
