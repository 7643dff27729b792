"""Day-partitioned signal stores and their maintenance: range scans, late data, retention and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    EPOCH,
    from_nanos,
    timestamp_literal,
    to_epoch_nanos,
    to_nanos,
    utc_day,
)
from signalyard.operators.logs import STREAM_LABELS, reject_old_logs, with_stream_labels
from signalyard.operators.skew import null_safe_join
from signalyard.operators.spans import SPAN_KEY, deduplicate_spans
from signalyard.sources import schemas
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import DAILY_PARTITIONING, TimePartitioning
from signalyard.sources.store import Store

RETENTION_DAYS = 15

# Lets a lookup by trace ID skip nearly every row group.
TRACE_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#trace_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

LOG_ENTRY_SCHEMA = """
    service_name string, deployment_environment string, ts_ns bigint, line string, day date,
    copies bigint, first_arrival timestamp, last_arrival timestamp"""


@dataclass(frozen=True)
class SignalSpec:
    """A signal's flat schema and the time column (timestamp or epoch nanoseconds) it is partitioned by."""

    schema: str
    time_column: str

    @property
    def _in_nanos(self) -> bool:
        return self.time_column.endswith("_ns")

    def nanos(self) -> Column:
        return F.col(self.time_column) if self._in_nanos else to_nanos(self.time_column)

    def timestamp(self) -> Column:
        return (
            from_nanos(self.time_column) if self._in_nanos else F.col(self.time_column)
        )

    def is_before(self, cutoff: datetime) -> Column:
        """Compare the stored column directly with `cutoff`, so the predicate can be pushed down to Parquet."""
        return F.col(self.time_column) < (
            to_epoch_nanos(cutoff) if self._in_nanos else timestamp_literal(cutoff)
        )


LOGS = SignalSpec(schemas.LOG_RECORD_SCHEMA, "ts_ns")
SAMPLES = SignalSpec(schemas.METRIC_SAMPLE_SCHEMA, "ts")
SPANS = SignalSpec(schemas.SPAN_SCHEMA, "start_ns")
LANDED_SPANS = SignalSpec(schemas.SPAN_SCHEMA, "arrival_ts")


class SignalStore(Store):
    """A store of all of a signal's columns, partitioned by the columns in `sections` and then by time.

    Additional options are passed to `Store`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        signal: SignalSpec,
        partitioning: TimePartitioning = DAILY_PARTITIONING,
        sections: Sequence[str] = (),
        **options: object,
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{signal.schema}, {partitioning.schema}",
            (*sections, *partitioning.names),
            **options,
        )
        self.signal = signal
        self.periods = partitioning

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the time partition columns. Rows with a null time go to the Unix epoch's partition."""
        return df.withColumns(
            self.periods.columns(
                F.coalesce(self.signal.timestamp(), timestamp_literal(EPOCH))
            )
        )


def append_signal(
    store: SignalStore,
    df: DataFrame,
    load_id: LoadId,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Append rows to their time partitions. Idempotent for a given `load_id`.

    Telemetry arrives roughly in time order, so each task writes to few partitions without a shuffle.
    """
    store.append(store.dated(df), load_id, marks=marks)


def list_partitions_between(
    store: SignalStore, start: datetime | None, end: datetime | None
) -> list[str]:
    """List the stored partitions that overlap [start, end). None means unbounded."""
    return [
        partition
        for partition in store.partitions()
        if (end is None or store.periods.start_of(partition) < end)
        and (start is None or start < store.periods.end_of(partition))
    ]


def scan_signal(
    store: SignalStore, start: datetime | None, end: datetime | None, section: str = ""
) -> DataFrame:
    """Return the rows with a time in [start, end), reading only overlapping partitions with the prefix `section`."""
    df = store.read(
        [
            partition
            for partition in list_partitions_between(store, start, end)
            if partition.startswith(section)
        ]
    )
    if start is not None:
        df = df.filter(~store.signal.is_before(start))
    return df if end is None else df.filter(store.signal.is_before(end))


def apply_retention(
    store: SignalStore, now: datetime, days: int = RETENTION_DAYS
) -> None:
    """Atomically delete rows from more than `days` before `now`.

    Only partitions that span the cutoff are rewritten; older ones are dropped without being read and
    newer ones are untouched. Expired files written by another process are left in `store.unused_folders()`.
    """
    cutoff = now - timedelta(days=days)
    expiring_partitions = [
        partition
        for partition in store.partitions()
        if store.periods.start_of(partition) < cutoff
    ]
    boundary_df = store.read(
        [
            partition
            for partition in expiring_partitions
            if cutoff < store.periods.end_of(partition)
        ]
    )
    retained_df = boundary_df.filter(~store.signal.is_before(cutoff))
    store.write(
        store.balanced(retained_df) if store.spread_by else retained_df,
        replacing=expiring_partitions,
    )
    store.free_space()


def upkeep(store: SignalStore, now: datetime, days: int | None = None) -> None:
    """Apply retention if `days` is given, then compact every partition that has changed."""
    if days is not None:
        apply_retention(store, now, days)
    store.compact()
    store.free_space()


def open_log_entry_store(spark: SparkSession, path: str) -> Store:
    return Store(
        spark,
        path,
        LOG_ENTRY_SCHEMA,
        DAILY_PARTITIONING.names,
        sort_by=(*STREAM_LABELS, "ts_ns"),
        combine=_merge_duplicate_entries,
    )


def merge_log_entries(store: Store, records: DataFrame, load_id: LoadId) -> None:
    """Upsert records within the age limit into a store keyed by stream, timestamp and line.

    Only day partitions that receive a record are rewritten, and an already merged load is skipped.
    """
    recent_records, _ = reject_old_logs(records)
    arrival_ts = F.col("arrival_ts")
    entries = with_stream_labels(recent_records).withColumns(
        {
            "day": utc_day(LOGS.timestamp()),
            "copies": F.lit(1),
            "first_arrival": arrival_ts,
            "last_arrival": arrival_ts,
        }
    )
    store.merge(_merge_duplicate_entries(entries), load_id)


def _merge_duplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("ts_ns", *STREAM_LABELS, "line", "day").agg(
        F.sum("copies").alias("copies"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def open_compacted_span_store(spark: SparkSession, path: str) -> Store:
    return Store(
        spark,
        path,
        f"{schemas.SPAN_SCHEMA}, {DAILY_PARTITIONING.schema}",
        DAILY_PARTITIONING.names,
        SPAN_KEY,
        TRACE_ID_BLOOM_FILTER_OPTIONS,
    )


def compact_spans(landing_store: Store, compacted_store: Store) -> None:
    """Overwrite `compacted_store` with the deduplicated landed spans, partitioned by trace start day.

    Files are replaced atomically, so an interrupted run loses no data, even when compacting in place.
    """
    spans = deduplicate_spans(landing_store.read().drop("day"))
    trace_days = spans.groupBy("trace_id").agg(
        utc_day(from_nanos(F.min("start_ns"))).alias("day")
    )
    compacted_store.replace(
        compacted_store.balanced(null_safe_join(spans, trace_days, ["trace_id"]))
    )
