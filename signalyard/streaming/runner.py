"""Checkpointing, triggers and supervision for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import Enum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalyard.session import (
    CONCURRENT_WRITER_CONF,
    temporary_conf_defaults,
    overriding_settings,
)
from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.loads import LoadId
from signalyard.sources.scratch import resolve_output_dir, short_lived_stages
from signalyard.sources.topics import Feed, Topic

BatchWriter = Callable[[DataFrame, LoadId], object]
QueryStarter = Callable[[], StreamingQuery]

# Applied to each query unless already set on the session.
_QUERY_DEFAULTS = {
    # Use RocksDB because state, such as the deduplication digests, can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Mode(Enum):
    LIVE = "live"
    """Keep running, one micro-batch per trigger interval."""

    CATCH_UP = "catch-up"
    """Process what has arrived and stop. Open windows stay open for the next run."""

    DRAIN = "drain"
    """Catch up, and then release every open window, because the input has ended."""


@dataclass(frozen=True)
class Runner:
    """Runs named streaming jobs. Each checkpoints its offsets and state under `folder/<job_name>` and resumes from there.

    A window is emitted once a row arrives `grace_seconds` after its end. Rows that arrive even later still
    update the emitted result, so this setting only trades latency against the number of corrections.
    `batch_limit` caps the micro-batch size, in files for a folder source and in messages for a broker.
    `state_partitions` is fixed when a stateful query first starts; None uses the session's shuffle partitions.
    """

    spark: SparkSession
    folder: str
    mode: Mode = Mode.LIVE
    trigger_seconds: float = 10
    grace_seconds: int = 10
    batch_limit: int | None = None
    state_partitions: int | None = None
    _endings: dict[str, Callable[[], None]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def for_replay(cls, spark: SparkSession, folder: str = "") -> Runner:
        """Create a runner that drains bounded input, checkpointing to `folder` or a scratch directory."""
        return cls(spark, resolve_output_dir(spark, folder), Mode.DRAIN)

    def read(self, job_name: str, source: Feed) -> DataFrame:
        return source.subscribe(
            self.spark, f"{self.folder}/{job_name}", self.batch_limit
        )

    def to_folder(
        self,
        job_name: str,
        stream_df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log ensures readers see each row exactly once."""
        return self._start(
            job_name,
            stream_df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by),
        )

    def to_topic(
        self, job_name: str, messages_df: DataFrame, topic: Topic
    ) -> StreamingQuery:
        def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            if not topic.publish(batch_df, load_id):
                materialize_batch(batch_df)

        return self.for_each_load(job_name, messages_df, publish_batch)

    def for_each_load(
        self,
        job_name: str,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        on_drain: Callable[[str], None] | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch to `batch_writer`. A batch retried after a restart gets the same load ID.

        In drain mode, `wait` calls `on_drain` after the last batch, passing a writer ID for its own loads.
        """
        job_id = HadoopFileSystem(self.spark, self.folder).remember(
            f"{self.folder}/{job_name}/identity", lambda: uuid4().hex
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages(self.spark):
                batch_writer(batch_df, LoadId(f"{job_name}-{job_id}", batch_id))

        query = self._start(job_name, stream_df.writeStream.foreachBatch(write_batch))
        if on_drain and self.mode is Mode.DRAIN:
            self._endings[query.runId] = lambda: on_drain(f"{job_name}-{job_id}-end")
        return query

    def wait(
        self, *queries: StreamingQuery, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Block until the queries terminate or `until` returns True. If one fails, stop the others and raise."""
        try:
            while (
                running := [
                    query for query in queries if not query.awaitTermination(0.001)
                ]
            ) and not until():
                running[0].awaitTermination(1)
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            if (
                on_drain := self._endings.pop(query.runId, None)
            ) and query not in running:
                on_drain()

    def run(self, *stages: Sequence[QueryStarter]) -> None:
        """Run a pipeline of queries until they terminate, with each stage reading the output of earlier ones.

        In live mode, all stages run concurrently. In the other modes a query only processes the input available
        when it starts, so the stages run sequentially. If one query fails, stop the others and raise.
        """
        consumers_first = [
            start_query for stage in reversed(stages) for start_query in stage
        ]
        for query_group in [consumers_first] if self.mode is Mode.LIVE else stages:
            started_queries: list[StreamingQuery] = []
            try:
                started_queries.extend(start_query() for start_query in query_group)
                self.wait(*started_queries)
            finally:
                for query in started_queries:
                    query.stop()

    def _start(self, job_name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.mode is Mode.LIVE:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        # Tracking the state row count adds a read to every write, and only live jobs are monitored.
        metrics_conf = {
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(
                self.mode is Mode.LIVE
            )
        }
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session configuration when it starts, so temporary settings are sufficient.
        with (
            temporary_conf_defaults(
                self.spark, _QUERY_DEFAULTS | CONCURRENT_WRITER_CONF | metrics_conf
            ),
            overriding_settings(self.spark, partition_conf),
        ):
            return writer.start(
                queryName=f"{job_name}-{uuid4().hex[:8]}",
                checkpointLocation=f"{self.folder}/{job_name}/checkpoint",
            )


def materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a micro-batch with a no-op write, since a stateful query only commits state for evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


def is_drained(query: StreamingQuery) -> bool:
    """Return whether a live query has processed a micro-batch and has no open windows left in state."""
    progress = query.lastProgress
    return bool(progress and progress.stateOperators) and not any(
        s.numRowsTotal for s in progress.stateOperators
    )


def with_processing_time(stream_df: DataFrame) -> DataFrame:
    """Set `arrival_ts` to processing time, so no row is late and the watermark advances even when the source is idle.

    Each row is wrapped in a single-element array and unioned with empty heartbeats from a rate source. Spark pushes
    filters below a watermark but not below the generator that unpacks the arrays, so rows that are filtered out
    downstream still advance the watermark.
    """
    payload_columns = [name for name in stream_df.columns if name != "arrival_ts"]
    heartbeats_df = (
        stream_df.sparkSession.readStream.format("rate")
        .load()
        .select(F.col("timestamp").alias("arrival_ts"))
    )
    wrapped_df = stream_df.select(
        F.array(F.struct(*payload_columns)).alias("rows")
    ).unionByName(heartbeats_df, allowMissingColumns=True)
    watermarked_df = wrapped_df.withColumn(
        "arrival_ts", F.current_timestamp()
    ).withWatermark("arrival_ts", "0 seconds")
    return watermarked_df.select("arrival_ts", F.inline(F.coalesce("rows", F.array())))
