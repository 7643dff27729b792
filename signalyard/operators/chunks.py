"""Chunked time series: one row per series and 30-minute block, with samples stored in sorted arrays.

Labels are much larger than a sample's timestamp and value, so samples are packed into arrays and
deduplicated before the shuffle, and labels are shuffled and parsed once per chunk. Chunks are bounded
by time (120 samples at the usual scrape interval), so long series are distributed across many tasks.
A sliding window is then a pair of array indexes, which avoids copying a sample for every step it falls in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_to,
    timestamp_literal,
)
from signalyard.functions.labels import label_text, parse_labels, sorted_entries

SERIES_KEYS = ("metric", "service_name")
# A series' labels as a map for lookups, as canonical JSON for comparison, and as text for display.
LABEL_COLUMNS = ("labels", "label_json", "label_text")

# Chunk duration. Reduce it for series with thousands of samples per second.
CHUNK_SECONDS_CONF = "spark.signalyard.seriesChunkSeconds"
DEFAULT_CHUNK_SECONDS = 30 * MINUTE


@dataclass(frozen=True)
class TimeGrid:
    """Evaluation timestamps for a query: multiples of the step interval, within optional bounds."""

    step_seconds: int = 15
    start: datetime | None = None
    end: datetime | None = None

    def restrict(
        self, df: DataFrame, ts_col: str, lookback_seconds: int = 0
    ) -> DataFrame:
        """Filter to rows whose `ts_col` is within the bounds, or at most `lookback_seconds` before the start."""
        if self.start:
            df = df.filter(
                F.col(ts_col)
                >= timestamp_literal(self.start - timedelta(seconds=lookback_seconds))
            )
        if self.end:
            df = df.filter(F.col(ts_col) <= timestamp_literal(self.end))
        return df


def build_label_columns(labels: Column) -> list[Column]:
    """Build the `LABEL_COLUMNS` from a map sorted by key. Spark prunes any that are unused."""
    return [
        labels.alias("labels"),
        F.to_json(labels).alias("label_json"),
        label_text(labels).alias("label_text"),
    ]


def explode_time_blocks(
    df: DataFrame, start_col: str, end_col: str, overlap_seconds: int = 0
) -> DataFrame:
    """Explode each row into one row per `block` from `start_col` to `overlap_seconds` after `end_col`."""
    chunk_micros = _get_chunk_micros(df)
    blocks = F.sequence(
        floor_to(start_col, chunk_micros),
        F.col(end_col) + overlap_seconds * MICROS_PER_SECOND,
        F.lit(chunk_micros),
    )
    return df.withColumn("block", F.explode(blocks))


def chunk_series(
    samples: DataFrame, overlap_seconds: int = 0, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Group samples into chunks with columns `keys`, `LABEL_COLUMNS`, `block`, `times` and `values`.

    A series is identified by `keys` and the JSON string `labels`, ignoring entry order. `block` is the
    chunk's start time; both it and `times` are in microseconds. Each chunk also includes the samples from
    the `overlap_seconds` before its block. Duplicate timestamps are resolved by keeping the largest value.
    """
    exploded = explode_time_blocks(
        samples.withColumn("time", F.unix_micros("ts")), "time", "time", overlap_seconds
    )
    # Spark sorts by the grouping keys to build lists. A leading hash key avoids most string comparisons.
    key_hash = F.xxhash64(*keys, "labels", "block").alias("lead")
    partial_chunks = exploded.groupBy(key_hash, *keys, "labels", "block").agg(
        F.collect_set(F.struct("time", "value")).alias("points")
    )
    # Label strings that differ only in entry order were grouped separately above, so merge them here.
    chunks = partial_chunks.groupBy(
        *keys, sorted_entries(parse_labels("labels")).alias("entries"), "block"
    ).agg(F.expr("sort_array(flatten(collect_list(points))) AS points"))
    deduplicated_points = F.expr(
        """if(size(array_distinct(points.time)) = size(points), points,
              filter(points, (point, at) -> point.time IS DISTINCT FROM get(points, at + 1).time))"""
    )
    return chunks.withColumn("points", deduplicated_points).select(
        *keys,
        *build_label_columns(F.map_from_entries("entries")),
        "block",
        F.col("points.time").alias("times"),
        F.col("points.value").alias("values"),
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows (t - seconds, t] ending at each step t of a grid.

    Time is measured in ticks, where a tick is the greatest common divisor of the step and the window length.
    """

    grid: TimeGrid
    seconds: int

    @property
    def _tick(self) -> int:
        return math.gcd(self.grid.step_seconds, self.seconds) * MICROS_PER_SECOND

    @property
    def _ticks(self) -> int:
        return self.seconds * MICROS_PER_SECOND // self._tick

    def pack(self, samples: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
        """Build the chunks needed to evaluate these windows, or any shorter ones on the same grid."""
        return chunk_series(
            self.grid.restrict(samples, "ts", self.seconds), self.seconds, keys
        )

    def index(self, chunks: DataFrame) -> DataFrame:
        """Add `latest`, an array with the index of the latest sample at each tick starting from `first_tick`.

        Each sample's index is forward-filled from its own tick to the next sample's, so no search is needed.
        """
        tick_micros = self._tick
        with_ticks = chunks.selectExpr(
            "*", f"transform(times, time -> time + pmod(-time, {tick_micros})) AS ticks"
        )
        repeat_count_sql = f"int(coalesce((get(ticks, at + 1) - tick) div {tick_micros}, {self._ticks}))"
        return with_ticks.selectExpr(
            *chunks.columns,
            "coalesce(ticks[0], block) AS first_tick",
            f"flatten(transform(ticks, (tick, at) -> array_repeat(at, {repeat_count_sql}))) AS latest",
        )

    def earliest(self, tick_number: str) -> str:
        """Return SQL for the index of the earliest sample in the window ending at position `tick_number` of `latest`."""
        return f"coalesce(get(latest, {tick_number} - {self._ticks}) + 1, 0)"

    def each(self, indexed_chunks: DataFrame) -> DataFrame:
        """Return one row per step `eval_ts` with a non-empty window, whose samples span indexes `lo` to `hi`."""
        # Use an outer generator; otherwise Spark recomputes the array to filter out empty ones.
        ticks = indexed_chunks.selectExpr(
            "*", "posexplode_outer(latest) AS (tick_number, hi)"
        ).selectExpr(
            "*",
            f"first_tick + tick_number * {self._tick}L AS at",
            f"{self.earliest('tick_number')} AS lo",
        )
        ticks_in_block = ticks.filter(
            f"at >= block AND at < block + {_get_chunk_micros(indexed_chunks)}"
        )
        steps = ticks_in_block.filter(
            f"lo <= hi AND at % {self.grid.step_seconds * MICROS_PER_SECOND} = 0"
        )
        return self.grid.restrict(
            steps.withColumn("eval_ts", F.timestamp_micros("at")), "eval_ts"
        )


def _get_chunk_micros(df: DataFrame) -> int:
    return (
        int(df.sparkSession.conf.get(CHUNK_SECONDS_CONF, str(DEFAULT_CHUNK_SECONDS)))
        * MICROS_PER_SECOND
    )
