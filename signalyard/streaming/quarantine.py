"""Quarantine rows rejected during ingestion, so that data loss is visible and the rows can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.ingest import accepted, quarantined
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import DAILY_PARTITIONING
from signalyard.sources.scratch import cached
from signalyard.sources.store import Store
from signalyard.streaming.runner import BatchWriter

QUARANTINE_SCHEMA = "message_id bigint, position int, arrival_ts timestamp, reason string, value string, day date"


def quarantine_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, QUARANTINE_SCHEMA, DAILY_PARTITIONING.names)


def make_quarantine_writer(
    quarantine: Store, write_accepted: BatchWriter
) -> BatchWriter:
    """Return a batch writer that quarantines rejected rows and passes the rest to `write_accepted`."""

    def write_batch(ingested_df: DataFrame, load_id: LoadId) -> None:
        with cached(ingested_df) as cached_df:
            rejected_df = quarantined(cached_df).withColumns(
                DAILY_PARTITIONING.columns("arrival_ts")
            )
            quarantine.append(quarantine.balanced(rejected_df), load_id)
            write_accepted(accepted(cached_df), load_id)

    return write_batch
