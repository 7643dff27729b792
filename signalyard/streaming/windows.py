"""Tumbling-window totals that are emitted on time without dropping late rows.

A watermark would drop late data, so each micro-batch appends its partial sums to a small store instead.
A window's total is emitted once the window has closed, and again whenever a late row increases it.
If several totals are emitted for one window, the largest is the correct one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import EPOCH
from signalyard.operators.alerts import WINDOW_KEY, WINDOW_SUMS_SCHEMA, sum_by_label
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import DAILY_PARTITIONING
from signalyard.sources.scratch import cached
from signalyard.sources.store import Store
from signalyard.streaming.runner import (
    Runner,
    BatchWriter,
    materialize_batch,
    with_processing_time,
)

_MIN_TIMESTAMP = -(2**62)


def start_window_totals(
    runner: Runner,
    name: str,
    labelled_df: DataFrame,
    window_seconds: int,
    emit_totals: BatchWriter,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Sum `count` by `label` and arrival-time window, and pass `WINDOW_SUMS_SCHEMA` rows to `emit_totals`.

    Windows close based on the latest arrival time seen, so a replay produces the same totals.
    With `wall_clock`, processing time is used instead.
    """
    if wall_clock:

        def emit_closed_windows(totals_df: DataFrame, load_id: LoadId) -> None:
            with cached(totals_df):
                materialize_batch(totals_df)
                emit_totals(totals_df, load_id)

        return runner.for_each_load(
            name,
            sum_by_label(with_processing_time(labelled_df), window_seconds),
            emit_closed_windows,
        )
    totals_writer = _WindowTotalsWriter(runner, name, window_seconds, emit_totals)
    return runner.for_each_load(
        name, labelled_df, totals_writer.take, totals_writer.release_rest
    )


class _WindowTotalsWriter:
    """Stores partial sums and emits the totals of closed windows.

    The store's marks, in epoch seconds, hold the latest arrival time (`clock`) and the time up to which
    windows have been emitted (`released`).
    """

    def __init__(
        self, runner: Runner, name: str, window_seconds: int, emit_totals: BatchWriter
    ) -> None:
        path = f"{runner.folder}/{name}/sums"
        schema = f"{WINDOW_SUMS_SCHEMA}, {DAILY_PARTITIONING.schema}"
        self._sums = Store(
            runner.spark,
            path,
            schema,
            DAILY_PARTITIONING.names,
            combine=_merge_window_counts,
        )
        self._window_seconds = window_seconds
        self._grace_seconds = runner.grace_seconds
        self._release = emit_totals

    def take(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Emit totals before committing the partial sums, so that a batch retried after a restart sees the same state."""
        if self._sums.has(load_id):
            return
        marks = self._sums.marks()
        max_arrival = marks.get("clock", _MIN_TIMESTAMP)
        emitted_until = marks.get("released", _MIN_TIMESTAMP)
        sums_df = sum_by_label(
            batch_df, self._window_seconds, F.max("arrival_ts").alias("newest")
        )
        with cached(
            sums_df.withColumns(DAILY_PARTITIONING.columns("window_end"))
        ) as new_sums_df:
            max_arrival_by_day = dict(
                new_sums_df.groupBy("day")
                .agg(F.unix_seconds(F.max("newest")))
                .collect()
            )
            max_arrival = max([max_arrival, *max_arrival_by_day.values()])
            emit_cutoff = max(emitted_until, max_arrival - self._grace_seconds)
            partitions = {
                f"day={day}" for day in max_arrival_by_day
            } | self._days_after(emitted_until)
            partial_sums_df = self._sums.read(partitions).unionByName(
                new_sums_df, allowMissingColumns=True
            )
            totals_df = partial_sums_df.groupBy(*WINDOW_KEY).agg(
                F.sum("count").alias("count"), F.max("newest").alias("newest")
            )
            window_end = F.unix_seconds("window_end")
            is_new_or_updated = (window_end > emitted_until) | F.col(
                "newest"
            ).isNotNull()
            self._release(
                totals_df.filter((window_end <= emit_cutoff) & is_new_or_updated).drop(
                    "newest"
                ),
                load_id,
            )
            self._sums.append(
                self._sums.balanced(new_sums_df),
                load_id,
                marks={"clock": max_arrival, "released": emit_cutoff},
            )

    def release_rest(self, writer_id: str) -> None:
        marks = self._sums.marks()
        if marks and marks["released"] < (
            final_cutoff := marks["clock"] + self._window_seconds
        ):
            load_id = LoadId(writer_id, self._sums.version())
            totals_df = self._sums.read(self._days_after(marks["released"]))
            self._release(
                totals_df.filter(F.unix_seconds("window_end") > marks["released"]).drop(
                    "day"
                ),
                load_id,
            )
            self._sums.mark({"released": final_cutoff})

    def _days_after(self, epoch_seconds: int) -> set[str]:
        return {
            day
            for day in self._sums.partitions()
            if (DAILY_PARTITIONING.end_of(day) - EPOCH) / timedelta(seconds=1)
            > epoch_seconds
        }


def _merge_window_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*WINDOW_KEY, "day").agg(F.sum("count").alias("count"))
