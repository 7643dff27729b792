"""Ingest raw span exports into a deduplicated store that is searchable by trace ID."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import HOUR, timestamp_literal
from signalyard.operators.ingest import ingest_spans
from signalyard.operators.spans import (
    SPAN_KEY,
    TRACE_IDLE_SECONDS,
    deduplicate_spans,
    trace_summary_aggregates,
)
from signalyard.operators.storage import (
    TRACE_ID_BLOOM_FILTER_OPTIONS,
    SignalSpec,
    SignalStore,
)
from signalyard.sources import schemas
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import TimePartitioning
from signalyard.sources.store import Store
from signalyard.sources.topics import Feed
from signalyard.streaming.quarantine import make_quarantine_writer
from signalyard.streaming.runner import Runner

SPAN_PERIODS = TimePartitioning(HOUR)

# Extends the flat span schema, so that every span operator also works on the store.
STORED_SPANS_SCHEMA = f"{schemas.SPAN_SCHEMA}, message_id bigint, position int"

_DEDUP_ORDER = ("arrival_ts", "message_id", "position")


def span_store(spark: SparkSession, path: str) -> SignalStore:
    """Return the span store, partitioned by start hour, with files sorted and indexed by trace ID.

    Only the earliest copy of each span is kept. Partitioning never depends on arrival time, even for spans
    without a start time, so a resent span lands in the same partition as the original however late it arrives.
    """
    store_options = {
        "sort_by": SPAN_KEY,
        "write_options": TRACE_ID_BLOOM_FILTER_OPTIONS,
        "combine": _deduplicate_spans,
    }
    return SignalStore(
        spark,
        path,
        SignalSpec(STORED_SPANS_SCHEMA, "start_ns"),
        SPAN_PERIODS,
        **store_options,
    )


def start_trace_store(
    runner: Runner, exports: Feed, store: SignalStore, quarantine: Store
) -> StreamingQuery:
    """Append every valid span to the store. The query is stateless and does not read stored data."""
    job_name = "trace-store"

    def write_spans(spans: DataFrame, load_id: LoadId) -> None:
        store.append(
            store.balanced(store.dated(_deduplicate_spans(_to_storage_format(spans)))),
            load_id,
        )

    return runner.for_each_load(
        job_name,
        ingest_spans(runner.read(job_name, exports)),
        make_quarantine_writer(quarantine, write_spans),
    )


def read_stored_spans(store: SignalStore) -> DataFrame:
    """Read spans deduplicated across partitions, since a span resent with a new start time can land in another hour."""
    return _deduplicate_spans(store.read())


def get_idle_traces(
    store: SignalStore, now: datetime | None, idle_seconds: int = TRACE_IDLE_SECONDS
) -> DataFrame:
    """Summarize each trace idle for `idle_seconds` as of `now`. Pass None to include all traces once input has ended."""
    traces_df = (
        read_stored_spans(store)
        .groupBy("trace_id")
        .agg(
            *trace_summary_aggregates(),
            F.count_distinct("service_name").alias("service_count"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )
    if now is None:
        return traces_df
    return traces_df.filter(
        F.col("last_arrival")
        <= timestamp_literal(now - timedelta(seconds=idle_seconds))
    )


def _to_storage_format(ingested_df: DataFrame) -> DataFrame:
    events = F.transform(
        "events",
        lambda event: event.withField("attributes", F.to_json(event["attributes"])),
    )
    json_columns = {name: F.to_json(name) for name in ("attributes", "resource")}
    return ingested_df.withColumns(json_columns | {"events": events})


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    return deduplicate_spans(spans, order=_DEDUP_ORDER)
