"""Streaming jobs that fan out, copy and deduplicate messages without modifying them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions import strict_json
from signalyard.sources.loads import LoadId
from signalyard.sources.schemas import MESSAGE_SCHEMA
from signalyard.sources.scratch import cached
from signalyard.sources.topics import Feed, Topic, open_topic
from signalyard.streaming.runner import Runner

ROUTES = {
    "logs": ("log_topic", "log_store"),
    "metrics": ("metric_topic", "metric_store"),
    "traces": ("console", "trace_store"),
}
REJECTS_DESTINATION = "rejects"

ROUTED_MESSAGES_SCHEMA = f"{MESSAGE_SCHEMA}, signal string, destination string"
CONSUMED_MESSAGES_SCHEMA = f"{MESSAGE_SCHEMA}, topic string"


def route_signals(
    messages_by_signal: Mapping[str, DataFrame],
    routes: Mapping[str, Sequence[str]] = ROUTES,
) -> DataFrame:
    """Fan out each JSON object to its signal's destinations and route all other messages to `REJECTS_DESTINATION`."""

    def route_signal(signal: str) -> DataFrame:
        if not routes.get(signal):
            raise ValueError(f"no destination for {signal}")
        destinations = F.when(
            strict_json.is_object(), F.lit(list(routes[signal]))
        ).otherwise(F.lit([REJECTS_DESTINATION]))
        return strict_json.with_parsed_json(messages_by_signal[signal]).select(
            *messages_by_signal[signal].columns,
            F.lit(signal).alias("signal"),
            F.explode(destinations).alias("destination"),
        )

    return reduce(DataFrame.unionByName, map(route_signal, messages_by_signal))


@dataclass(frozen=True)
class Destinations:
    """Routing configuration. Each destination resolves to its topic in `addresses`, defaulting to one under `folder`."""

    folder: str
    routes: Mapping[str, Sequence[str]] = field(default_factory=ROUTES.copy)
    addresses: Mapping[str, str] = field(default_factory=dict)

    def topic(self, name: str) -> Topic:
        return open_topic(
            self.addresses.get(name, f"{self.folder}/destination={name}"), "earliest"
        )

    def names(self) -> list[str]:
        return sorted(
            {
                REJECTS_DESTINATION,
                *(name for names in self.routes.values() for name in names),
            }
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the messages delivered to a folder-backed destination as `ROUTED_MESSAGES_SCHEMA` rows."""
        return self.topic(name).read(spark, ROUTED_MESSAGES_SCHEMA)


def start_router(
    runner: Runner, feeds: Mapping[str, Feed], destinations: Destinations
) -> StreamingQuery:
    """Validate each message once and publish it to the topic of every destination that it is routed to."""

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df) as routed_df:
            for (destination,) in routed_df.select("destination").distinct().collect():
                destinations.topic(destination).publish(
                    routed_df.filter(F.col("destination") == destination), load_id
                )

    streams = {
        signal: runner.read(f"router/{signal}", source)
        for signal, source in feeds.items()
    }
    return runner.for_each_load(
        "router", route_signals(streams, destinations.routes), publish_batch
    )


def start_consumer(
    runner: Runner, job_name: str, topics: Mapping[str, Feed], path: str
) -> StreamingQuery:
    """Copy messages, unvalidated, to a `CONSUMED_MESSAGES_SCHEMA` table. Each `job_name` tracks its own offsets."""
    streams = (
        runner.read(f"{job_name}/{topic}", source).withColumn("topic", F.lit(topic))
        for topic, source in topics.items()
    )
    return runner.to_folder(
        job_name, reduce(DataFrame.unionByName, streams), path, ["topic"]
    )


def deduplicate_messages(
    messages_df: DataFrame, num_salt_buckets: int = 16
) -> DataFrame:
    """Return one message for each distinct non-null value.

    State holds only SHA-256 digests and never expires. A first, salted pass spreads the duplicates of a
    message over `num_salt_buckets` buckets, so that a redelivery storm does not overload a single task.
    """
    salted_df = messages_df.filter(F.col("value").isNotNull()).withColumns(
        {
            "digest": F.unhex(F.sha2("value", 256)),
            "way": F.pmod(F.xxhash64("message_id"), F.lit(num_salt_buckets)),
        }
    )
    return (
        salted_df.dropDuplicates(["digest", "way"])
        .dropDuplicates(["digest"])
        .drop("digest", "way")
    )


def start_deduplication(runner: Runner, source: Feed, target: Topic) -> StreamingQuery:
    """Publish each distinct message to `target` once, even across restarts."""
    job_name = "deduplication"
    return runner.to_topic(
        job_name, deduplicate_messages(runner.read(job_name, source)), target
    )
