"""Incrementally maintained rollup tables that tolerate late and out-of-order input.

The tables are the only state. Each micro-batch appends partial aggregates, which the stores merge.
No watermark is needed, no late data is dropped, and the cost of a batch depends only on its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import MINUTE, floor_time, from_nanos, utc_day
from signalyard.functions.severity import is_error
from signalyard.operators.intake import build_series_sketches
from signalyard.operators.logs import reject_old_logs
from signalyard.sources import schemas
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import DAILY_PARTITIONING
from signalyard.sources.store import Store
from signalyard.sources.topics import Feed
from signalyard.streaming.runner import Runner

ERROR_COUNT_SCHEMA = """
    service_name string, minute_start timestamp, records bigint, errors bigint, last_arrival timestamp, day date"""
REJECTED_RECORD_SCHEMA = f"{schemas.LOG_RECORD_SCHEMA}, age_ns bigint, day date"
ACTIVE_SERIES_SCHEMA = """
    service_name string, hour_start timestamp, samples bigint, active_series bigint, sketch binary, day date"""


def error_count_store(spark: SparkSession, path: str) -> Store:
    return Store(
        spark,
        path,
        ERROR_COUNT_SCHEMA,
        DAILY_PARTITIONING.names,
        combine=_merge_log_counts,
    )


def refused_record_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, REJECTED_RECORD_SCHEMA, DAILY_PARTITIONING.names)


def start_error_counts(
    runner: Runner, records: Feed, counts: Store, refused: Store
) -> StreamingQuery:
    """Count records and errors per service and event-time minute, updating past minutes as late data arrives."""
    job_name = "error-counts"

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        accepted_df, too_old_df = reject_old_logs(batch_df)
        refused.append(
            refused.balanced(
                too_old_df.withColumns(DAILY_PARTITIONING.columns("arrival_ts"))
            ),
            load_id,
        )
        row_counts_df = accepted_df.select(
            "service_name",
            floor_time(from_nanos("ts_ns"), MINUTE).alias("minute_start"),
            utc_day(from_nanos("ts_ns")).alias("day"),
            F.lit(1).alias("records"),
            is_error().eqNullSafe(True).cast("int").alias("errors"),
            F.col("arrival_ts").alias("last_arrival"),
        )
        counts.append(_merge_log_counts(row_counts_df), load_id)

    return runner.for_each_load(job_name, runner.read(job_name, records), write_batch)


def _merge_log_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("service_name", "minute_start", "day").agg(
        F.sum("records").alias("records"),
        F.sum("errors").alias("errors"),
        F.max("last_arrival").alias("last_arrival"),
    )


def active_series_store(spark: SparkSession, path: str) -> Store:
    return Store(
        spark,
        path,
        ACTIVE_SERIES_SCHEMA,
        DAILY_PARTITIONING.names,
        combine=_merge_series_sketches,
    )


def start_active_series(
    runner: Runner, samples: Feed, published: Store
) -> StreamingQuery:
    """Estimate the distinct series per service and hour. HLL sketches keep rows small even at high cardinality."""
    job_name = "active-series"

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        published.append(
            _with_series_estimates(build_series_sketches(batch_df)), load_id
        )

    return runner.for_each_load(
        job_name, runner.read(job_name, samples).drop("value"), write_batch
    )


def _with_series_estimates(sketches_df: DataFrame) -> DataFrame:
    return sketches_df.withColumns(
        {"active_series": F.hll_sketch_estimate("sketch"), "day": utc_day("hour_start")}
    )


def _merge_series_sketches(parts: DataFrame) -> DataFrame:
    hourly_groups = parts.groupBy("service_name", "hour_start")
    return _with_series_estimates(
        hourly_groups.agg(
            F.sum("samples").alias("samples"), F.hll_union_agg("sketch").alias("sketch")
        )
    )
