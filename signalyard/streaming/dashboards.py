"""Streaming jobs that materialize the health dashboard as a table and refresh it on every trigger.

Each refresh reads only the hours that the panels display, so its cost does not grow with history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import HOUR
from signalyard.operators import dashboard
from signalyard.operators.storage import (
    SAMPLES,
    SignalStore,
    scan_signal,
    append_signal,
)
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import TimePartitioning
from signalyard.sources.store import Store
from signalyard.sources.topics import Feed
from signalyard.streaming.metric_store import make_export_writer, stored_samples
from signalyard.streaming.runner import Runner


def sample_history(spark: SparkSession, path: str) -> SignalStore:
    return SignalStore(spark, path, SAMPLES, TimePartitioning(HOUR))


def panel_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, dashboard.PANEL_SCHEMA, sort_by=("panel",))


def start_live_dashboard(
    runner: Runner, samples: Feed, history: SignalStore, panels: Store
) -> StreamingQuery:
    """Append incoming samples to `history` and refresh the panels as of the latest sample timestamp seen."""
    query_name = "live-dashboard"

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        append_signal(history, batch_df, load_id)
        _refresh_panels(panels, batch_df.select("ts"), partial(scan_signal, history))

    return runner.for_each_load(
        query_name, runner.read(query_name, samples), process_batch
    )


def start_export_dashboard(
    runner: Runner,
    metrics: Feed,
    scrapes: SignalStore,
    quarantine: Store,
    panels: Store,
) -> StreamingQuery:
    """Ingest raw metric exports into `scrapes` and refresh the panels from it as of the latest arrival time seen."""
    query_name = "export-dashboard"

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        make_export_writer(scrapes, quarantine)(batch_df, load_id)
        _refresh_panels(
            panels, batch_df.select("arrival_ts"), partial(stored_samples, scrapes)
        )

    return runner.for_each_load(
        query_name, runner.read(query_name, metrics), process_batch
    )


def _refresh_panels(
    panels: Store,
    timestamps_df: DataFrame,
    read_samples: Callable[[datetime, datetime], DataFrame],
) -> None:
    """Advance the panels' high-water mark to the batch's latest timestamp and recompute them as of that mark."""
    as_of_seconds = timestamps_df.select(
        F.greatest(
            F.unix_seconds(F.max(timestamps_df[0])), F.lit(panels.marks().get("now"))
        )
    ).first()[0]
    if as_of_seconds is not None:
        grid = dashboard.build_grid_ending_at(as_of_seconds)
        lookback_start = grid.end - timedelta(seconds=dashboard.HISTORY_SECONDS)
        samples_df = read_samples(lookback_start, grid.end + timedelta(microseconds=1))
        panels.replace(
            dashboard.health_dashboard(samples_df, grid), marks={"now": as_of_seconds}
        )
