"""Streaming jobs that sessionize spans and join them to logs, tolerating arbitrarily late data.

Neither job holds state in memory. Each micro-batch runs as a batch job over its own rows and a small set
of related stored rows, so a very large trace or span is split like any other hot key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.clock import (
    EPOCH,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
)
from signalyard.functions.severity import is_error
from signalyard.operators.correlation import ENRICHED_COLUMNS, join_logs_to_spans
from signalyard.operators.skew import null_safe_join
from signalyard.operators.spans import (
    SPAN_KEY,
    TRACE_IDLE_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from signalyard.operators.storage import (
    SignalSpec,
    SignalStore,
    list_partitions_between,
    append_signal,
)
from signalyard.sources.loads import LoadId
from signalyard.sources.periods import DAILY_PARTITIONING, TimePartitioning
from signalyard.sources.schemas import column_names
from signalyard.sources.store import Store
from signalyard.sources.topics import Feed
from signalyard.streaming.runner import Runner

TRACE_SESSIONS_SCHEMA = """
    trace_id string, first_arrival timestamp, flush_ts timestamp,
    span_count bigint, error_count bigint, start_ns bigint, end_ns bigint"""

_COMMON_SCHEMA = "arrival_ts timestamp, trace_id string, span_id string"
_ERRORS_SCHEMA = f"{_COMMON_SCHEMA}, ts_ns bigint, service_name string, body string"
_SPANS_SCHEMA = (
    f"{_COMMON_SCHEMA}, name string, status_code int, start_ns bigint, end_ns bigint"
)
_ENRICHED_ERRORS_SCHEMA = (
    f"{_ERRORS_SCHEMA}, span_name string, status_code int, duration_ns bigint"
)

_SIGNALS = ("logs", "spans")
_MIN_TIMESTAMP = -(2**62)


def session_store(spark: SparkSession, path: str) -> Store:
    """Return the session store, partitioned by `state`. Each batch appends closed sessions and overwrites the few open ones."""
    return Store(
        spark,
        path,
        f"{TRACE_SESSIONS_SCHEMA}, state string, {DAILY_PARTITIONING.schema}",
        ("state", *DAILY_PARTITIONING.names),
    )


def start_trace_assembly(
    runner: Runner, spans: Feed, sessions: Store, idle_seconds: int = TRACE_IDLE_SECONDS
) -> StreamingQuery:
    """Close each session once, when its trace goes idle. Late spans add a partial session that is merged on read."""
    job_name = "trace-assembly"

    def write_sessions(
        sessions_df: DataFrame,
        load_id: LoadId,
        is_closed: Column,
        marks: dict[str, int],
    ) -> None:
        state = F.when(is_closed, "closed").otherwise("open")
        output_df = sessions_df.withColumns(
            {"state": state, **DAILY_PARTITIONING.columns("first_arrival")}
        )
        sessions.append(
            output_df,
            load_id,
            replacing=_list_partitions_in_state(sessions, "open"),
            marks=marks,
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_max_micros = batch_df.select(
            F.coalesce(F.unix_micros(F.max("arrival_ts")), F.lit(_MIN_TIMESTAMP))
        ).first()[0]
        max_arrival = max(
            batch_max_micros, sessions.marks().get("clock", _MIN_TIMESTAMP)
        )
        open_sessions_df = sessions.read(
            _list_partitions_in_state(sessions, "open")
        ).drop("state", "day")
        merged_df = merge_sessions(
            build_partial_sessions(batch_df, idle_seconds).unionByName(open_sessions_df)
        )
        write_sessions(
            merged_df,
            load_id,
            F.unix_micros("flush_ts")
            < max_arrival - runner.grace_seconds * MICROS_PER_SECOND,
            {"clock": max_arrival},
        )

    def close_open_sessions(writer_id: str) -> None:
        if open_partitions := _list_partitions_in_state(sessions, "open"):
            write_sessions(
                sessions.read(open_partitions),
                LoadId(writer_id, sessions.version()),
                F.lit(True),
                {},
            )

    spans_df = runner.read(job_name, spans).select(
        "trace_id", "arrival_ts", "status_code", "start_ns", "end_ns"
    )
    return runner.for_each_load(job_name, spans_df, process_batch, close_open_sessions)


def read_closed_sessions(sessions: Store) -> DataFrame:
    """Read the closed sessions as `TRACE_SESSIONS_SCHEMA` rows, with late spans merged in."""
    return merge_sessions(sessions.read(_list_partitions_in_state(sessions, "closed")))


def _list_partitions_in_state(sessions: Store, state: str) -> list[str]:
    return [
        partition
        for partition in sessions.partitions()
        if partition.startswith(f"state={state}/")
    ]


class EnrichedErrors:
    """Stores error logs, the span columns that enrich them, and the joined pairs, each partitioned by arrival hour.

    Running `apply_retention` on `spans` limits how late a log can arrive and still match its span.
    """

    def __init__(
        self, spark: SparkSession, path: str, tolerance_seconds: int = MINUTE
    ) -> None:
        self.errors, self.spans, self.pairs = (
            SignalStore(
                spark,
                f"{path}/{name}",
                SignalSpec(schema, "arrival_ts"),
                TimePartitioning(HOUR),
            )
            for name, schema in (
                ("errors", _ERRORS_SCHEMA),
                ("spans", _SPANS_SCHEMA),
                ("pairs", _ENRICHED_ERRORS_SCHEMA),
            )
        )
        self._tolerance = timedelta(seconds=tolerance_seconds)

    def read(self) -> DataFrame:
        """Return all joined pairs, plus the unmatched errors whose tolerance window both streams have passed."""
        join_keys = [*SPAN_KEY, "arrival_ts"]
        # Read the stores in reverse commit order, so that an error is never visible without its pairs.
        is_due = F.unix_micros("arrival_ts") < self.spans.marks().get(
            "due", _MIN_TIMESTAMP
        )
        due_errors_df = self.errors.read().filter(is_due)
        pairs_df = self.pairs.read()
        unmatched_df = null_safe_join(
            due_errors_df,
            pairs_df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        return pairs_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            *ENRICHED_COLUMNS
        )

    def take(self, batch_df: DataFrame, load_id: LoadId, grace_seconds: int) -> None:
        """Join new errors to new and stored spans, and stored errors to new spans.

        The pairs are committed first, so a batch retried after a restart never adds matches against its own stored rows.
        """
        errors_df = batch_df.filter((F.col("signal") == "logs") & is_error()).select(
            *column_names(_ERRORS_SCHEMA)
        )
        spans_df = batch_df.filter(F.col("signal") == "spans").select(
            *column_names(_SPANS_SCHEMA)
        )
        arrival_micros = F.unix_micros("arrival_ts")
        hourly_bounds = (
            batch_df.groupBy("signal", floor_time("arrival_ts", HOUR))
            .agg(F.min(arrival_micros), F.max(arrival_micros))
            .collect()
        )
        arrival_ranges = {
            name: [
                (first, last)
                for signal, _, first, last in hourly_bounds
                if signal == name
            ]
            for name in _SIGNALS
        }
        tolerance_seconds = int(self._tolerance.total_seconds())
        new_error_pairs_df = join_logs_to_spans(
            errors_df,
            spans_df.union(self._near(self.spans, arrival_ranges["logs"])),
            tolerance_seconds,
        )
        stored_error_pairs_df = join_logs_to_spans(
            self._near(self.errors, arrival_ranges["spans"]),
            spans_df,
            tolerance_seconds,
        )

        marks = self.spans.marks()
        max_arrivals = {
            name: max(
                [
                    marks.get(name, _MIN_TIMESTAMP),
                    *(last for _, last in arrival_ranges[name]),
                ]
            )
            for name in _SIGNALS
        }
        emit_cutoff = max(
            marks.get("due", _MIN_TIMESTAMP),
            min(max_arrivals.values())
            - (tolerance_seconds + grace_seconds) * MICROS_PER_SECOND,
        )
        append_signal(
            self.pairs, new_error_pairs_df.union(stored_error_pairs_df), load_id
        )
        append_signal(self.errors, errors_df, load_id)
        append_signal(
            self.spans, spans_df, load_id, max_arrivals | {"due": emit_cutoff}
        )

    def release_rest(self, writer_id: str) -> None:
        if marks := self.spans.marks():
            self.spans.mark({"due": marks["logs"] + 1})

    def _near(
        self, store: SignalStore, arrival_ranges: list[tuple[int, int]]
    ) -> DataFrame:
        """Read stored rows within the tolerance of `arrival_ranges`. File statistics enable data skipping within each hour."""
        padding = self._tolerance + timedelta(microseconds=1)
        datetime_ranges = [
            [EPOCH + timedelta(microseconds=micros) for micros in bounds]
            for bounds in arrival_ranges
        ]
        padded_ranges = [
            (first - padding, last + padding) for first, last in datetime_ranges
        ]
        stored_df = store.read(
            {
                partition
                for start, end in padded_ranges
                for partition in list_partitions_between(store, start, end)
            }
        )
        if padded_ranges:
            stored_df = stored_df.filter(
                ~store.signal.is_before(min(padded_ranges)[0])
                & store.signal.is_before(max(padded_ranges)[1])
            )
        return stored_df.drop(*store.periods.names)


def start_error_enrichment(
    runner: Runner, records: Feed, spans: Feed, enriched: EnrichedErrors
) -> StreamingQuery:
    """Keep `enriched` up to date. If a span arrives after its error was emitted unmatched, the joined row replaces it."""
    job_name = "error-enrichment"
    logs_df = runner.read(f"{job_name}/logs", records).withColumn(
        "body", F.when(is_error(), F.col("body"))
    )
    streams = (
        logs_df.select(
            F.lit("logs").alias("signal"),
            *column_names(_ERRORS_SCHEMA),
            "severity_number",
        ),
        runner.read(f"{job_name}/spans", spans).select(
            F.lit("spans").alias("signal"), *column_names(_SPANS_SCHEMA)
        ),
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        enriched.take(batch_df, load_id, runner.grace_seconds)

    combined_df = streams[0].unionByName(streams[1], allowMissingColumns=True)
    return runner.for_each_load(
        job_name, combined_df, process_batch, enriched.release_rest
    )
