"""Message topics backed by Kafka or a directory, and plain Parquet streaming sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Protocol
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.loads import LoadId
from signalyard.sources.schemas import MESSAGE_SCHEMA

StartingOffsets = Literal["earliest", "latest"]

# Below this many bytes per core, Spark's 4 MB file splits leave at least half the cores idle.
_BYTES_PER_CORE = 2 * 2**20


class Feed(Protocol):
    """An input source for a streaming job."""

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, batch_limit: int | None
    ) -> DataFrame:
        """Return a streaming DataFrame for the consumer that stores its offsets in `consumer_dir`.

        `batch_limit` caps the micro-batch size, in files for a directory and in messages for a broker.
        """


class Topic(Feed, Protocol):
    """A stream source of `message_id, arrival_ts, value` rows that jobs can also publish to."""

    start: StartingOffsets

    def publish(self, messages: DataFrame, load_id: LoadId) -> bool:
        """Append the messages with at-least-once semantics. Return False if the load was skipped as a duplicate."""


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the files at `path` are too small for Spark to split that many ways.

    Telemetry compresses so well that a few megabytes can take seconds to parse. Larger inputs are
    returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if HadoopFileSystem(spark, path).holds_less_than(
            path, num_cores * _BYTES_PER_CORE
        )
        else df
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_limit: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    return reader.parquet(path)


@dataclass(frozen=True)
class ParquetFeed:
    """Streams a single Parquet file, or a directory of incoming files, from the beginning."""

    path: str
    schema: str
    spread: bool = False

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, batch_limit: int | None
    ) -> DataFrame:
        path = self.path
        if HadoopFileSystem(spark, path).is_file(path):
            # Spark's file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        stream_df = _read_parquet_stream(spark, path, self.schema, batch_limit)
        return repartition_if_small(stream_df, self.path) if self.spread else stream_df


@dataclass(frozen=True)
class DirectoryTopic:
    """A directory-backed topic with one numbered Parquet segment per published load.

    Each segment is committed by an atomic rename and has its load ID in its name, so consumers never
    see a partial segment and publishing is idempotent. `archive` is the path of a read-only table of
    older messages, which consumers starting from the earliest offset also receive.
    """

    folder: str
    start: StartingOffsets = "earliest"
    archive: str | None = None

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, batch_limit: int | None
    ) -> DataFrame:
        HadoopFileSystem(spark, self.folder).make_folder(self.folder)
        stream_df = _read_parquet_stream(
            spark, self.folder, f"{MESSAGE_SCHEMA}, segment string", batch_limit
        )
        if self.start == "latest":
            backlog_end = HadoopFileSystem(spark, consumer_dir).remember(
                f"{consumer_dir}/backlog-end", lambda: self._last_segment(spark)
            )
            return stream_df.filter(F.col("segment") > backlog_end).drop("segment")
        stream_df = stream_df.drop("segment")
        if self.archive:
            archive_df = ParquetFeed(self.archive, MESSAGE_SCHEMA).subscribe(
                spark, consumer_dir, batch_limit
            )
            return archive_df.unionByName(stream_df)
        return stream_df

    def publish(self, messages: DataFrame, load_id: LoadId) -> bool:
        spark = messages.sparkSession
        if self._last_segment(spark, str(load_id)):
            return False
        fs = HadoopFileSystem(spark, self.folder)
        staging_dir = f"{self.folder}/_draft-{uuid4().hex}"
        # Spark only creates the partition directory if there are rows, so empty segments are never published.
        messages.withColumn("segment", F.lit("new")).write.partitionBy(
            "segment"
        ).parquet(staging_dir)
        if fs.exists(f"{staging_dir}/segment=new"):
            segment_number = int(self._last_segment(spark).partition("-")[0] or 0) + 1
            fs.rename(
                f"{staging_dir}/segment=new",
                f"{self.folder}/segment={segment_number:012d}-{load_id}",
            )
        fs.remove(staging_dir)
        return True

    def read(
        self, spark: SparkSession, schema: str | StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read all published messages as a batch DataFrame. `schema` may include additional published columns."""
        if not self._last_segment(spark):
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )

    def _last_segment(self, spark: SparkSession, load_pattern: str = "*") -> str:
        """Return the latest segment whose load ID matches `load_pattern`, or an empty string if there is none."""
        name = HadoopFileSystem(spark, self.folder).last_name(
            self.folder, f"segment={'[0-9]' * 12}-{load_pattern}"
        )
        return (name or "").removeprefix("segment=")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str
    start: StartingOffsets = "latest"

    def reader_options(self, batch_limit: int | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def subscribe(
        self, spark: SparkSession, consumer_dir: str, batch_limit: int | None
    ) -> DataFrame:
        return kafka_records_to_messages(
            spark.readStream.format("kafka")
            .options(**self.reader_options(batch_limit))
            .load()
        )

    def publish(self, messages: DataFrame, load_id: LoadId) -> bool:
        """Write the messages to Kafka. The broker cannot reject duplicate loads; consumers can deduplicate by record key."""
        records = messages.select(
            F.col("message_id").cast("string").alias("key"), "value"
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save(topic=self.name)
        return True


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` packs the partition above the 48-bit offset."""
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def open_topic(address: str, start: StartingOffsets = "latest") -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, or a directory topic for any other address."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.lstrip("/"), start)
    return DirectoryTopic(address, start)
