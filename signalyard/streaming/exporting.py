"""Streaming jobs that batch flat rows into OTLP JSON messages and publish them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators import export
from signalyard.operators.logs import DEFAULT_RESOURCE, attach_resource, normalize_logs
from signalyard.sources.loads import LoadId
from signalyard.sources.topics import Feed, Topic
from signalyard.streaming.runner import Runner

# A window can span several micro-batches, so the key must include the payload to be unique.
_MESSAGE_KEY = (*export.BATCH_KEY, "value")


def start_span_export(runner: Runner, spans: Feed, topic: Topic) -> StreamingQuery:
    """Publish the spans of each micro-batch in messages of bounded size."""
    job_name = "span-export"

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        topic.publish(
            export.with_message_columns(
                export.batch_spans(batch_df), _MESSAGE_KEY, "window_start"
            ),
            load_id,
        )

    return runner.for_each_load(job_name, runner.read(job_name, spans), publish_batch)


def start_log_export(
    runner: Runner,
    calls: Feed,
    topic: Topic,
    resource: Mapping[str, str] = DEFAULT_RESOURCE,
) -> StreamingQuery:
    """Publish the logger calls of each micro-batch as log records with the `resource` attributes attached."""
    job_name = "log-export"

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        topic.publish(
            export.with_message_columns(
                export.batch_logs(batch_df), _MESSAGE_KEY, "last_ts"
            ),
            load_id,
        )

    records_df = attach_resource(
        normalize_logs(runner.read(job_name, calls)).drop("console_line"), resource
    )
    return runner.for_each_load(job_name, records_df, publish_batch)
