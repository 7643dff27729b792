"""Ingest raw metric exports into a store with one row per series and scrape."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import HOUR
from signalyard.functions.labels import parse_labels, set_labels
from signalyard.operators.ingest import ingest_metrics
from signalyard.operators.points import (
    metrics_to_samples,
    with_series_identity,
    compute_scrape_readings,
)
from signalyard.operators.storage import SignalSpec, SignalStore, scan_signal
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import TimePartitioning
from signalyard.sources.scratch import materialize
from signalyard.sources.store import Store
from signalyard.sources.topics import Feed
from signalyard.streaming.quarantine import make_quarantine_writer
from signalyard.streaming.runner import Runner, BatchWriter

# Labels of the scrape target through which all exports are collected.
COLLECTOR_TARGET = {"job": "otel-collector", "instance": "otel-collector:8889"}
# Label that holds the service name, since the scrape target's own `job` label takes precedence.
SERVICE_LABEL = "exported_job"

SCRAPE_PARTITIONING = TimePartitioning(HOUR)

SCRAPE_SCHEMA = """
    metric string, labels string, label_text string, le double, ts timestamp,
    reading struct<ts_ns: bigint, message_id: bigint, position: int, value: double>"""


def scrape_store(spark: SparkSession, path: str) -> SignalStore:
    """Return a store that deduplicates across loads, keeping the latest reading per series and scrape."""
    signal_spec = SignalSpec(SCRAPE_SCHEMA, "ts")
    series_keys = ["metric", "le", "labels"]
    return SignalStore(
        spark,
        path,
        signal_spec,
        SCRAPE_PARTITIONING,
        sort_by=["metric"],
        combine=_get_latest_readings,
        spread_by=series_keys,
    )


def start_metric_store(
    runner: Runner,
    metrics: Feed,
    store: SignalStore,
    quarantine: Store,
    target: Mapping[str, str] = COLLECTOR_TARGET,
) -> StreamingQuery:
    """Start a streaming query that computes and appends the scrape readings of each micro-batch.

    Micro-batches are processed independently, without reading or rewriting stored data.
    """
    query_name = "metric-store"
    return runner.for_each_load(
        query_name,
        runner.read(query_name, metrics),
        make_export_writer(store, quarantine, target),
    )


def make_export_writer(
    store: SignalStore, quarantine: Store, target: Mapping[str, str] = COLLECTOR_TARGET
) -> BatchWriter:
    """Return a batch writer that stores scrape readings from raw metric messages and quarantines malformed ones."""

    def append_scrapes(points_df: DataFrame, load_id: LoadId) -> None:
        scrapes_df = compute_scrape_readings(
            metrics_to_samples(points_df.filter(F.col("ts_ns").isNotNull()))
        )
        store.append(store.balanced(materialize(store.dated(scrapes_df))), load_id)

    def write_batch(messages_df: DataFrame, load_id: LoadId) -> None:
        points_df = with_series_identity(ingest_metrics(messages_df), target)
        make_quarantine_writer(quarantine, append_scrapes)(
            points_df.drop("attributes", "resource", "exemplars", "label_text"), load_id
        )

    return write_batch


def stored_samples(
    store: SignalStore, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the scrapes in [start, end) in the sample table schema expected by the series operators.

    Only the hourly partitions that overlap the range are scanned.
    """
    labels, le = parse_labels("labels"), F.col("le")
    le_label = F.when(le == math.inf, "+Inf").otherwise(le.cast("string"))
    return scan_signal(store, start, end).select(
        "metric",
        labels[SERVICE_LABEL].alias("service_name"),
        F.to_json(
            set_labels(labels, {SERVICE_LABEL: F.lit(None), "le": le_label})
        ).alias("labels"),
        "ts",
        "reading.value",
    )


def _get_latest_readings(scrapes: DataFrame) -> DataFrame:
    group_keys = [
        "ts",
        "metric",
        "le",
        "labels",
        "label_text",
        *SCRAPE_PARTITIONING.names,
    ]
    return scrapes.groupBy(*group_keys).agg(F.max("reading").alias("reading"))
