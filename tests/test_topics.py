"""Tests for topic URIs and Kafka record mapping. No broker is required; the addresses are placeholders."""

import pytest

from signalyard.sources.loads import LoadId
from signalyard.sources.topics import (
    DirectoryTopic,
    KafkaTopic,
    kafka_records_to_messages,
    open_topic,
)
from tests.support import at, make_df, make_messages_df, collect_sorted_values


def test_open_topic_selects_kafka_or_directory_by_uri_scheme():
    assert open_topic(
        "kafka://a.invalid:9092,b.invalid:9092/telemetry.logs"
    ) == KafkaTopic("a.invalid:9092,b.invalid:9092", "telemetry.logs", "latest")
    assert open_topic("hdfs:///topics/logs", "earliest") == DirectoryTopic(
        "hdfs:///topics/logs", "earliest"
    )


def test_kafka_reader_options():
    assert KafkaTopic("a.invalid:9092", "telemetry.logs").reader_options(
        batch_limit=500
    ) == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "subscribe": "telemetry.logs",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_message_ids_are_unique_across_partitions(spark):
    rows = [
        {"partition": 0, "offset": 5, "timestamp": at(1), "value": "é".encode()},
        {"partition": 1, "offset": 5, "timestamp": at(2), "value": None},
    ]
    records_df = make_df(
        spark, "partition int, offset bigint, timestamp timestamp, value binary", rows
    )
    actual = collect_sorted_values(
        kafka_records_to_messages(records_df), "message_id", "arrival_ts", "value"
    )
    assert set(actual) == {(5, at(1), "é"), (2**48 + 5, at(2), None)}


def test_directory_topic_publish_is_idempotent_and_skips_empty_segments(
    spark, tmp_path
):
    topic = DirectoryTopic(str(tmp_path))
    assert topic.read(spark).isEmpty()
    for payloads, sequence in ((["a", "a"], 1), (["a", "a"], 1), ([], 2), (["b"], 11)):
        topic.publish(make_messages_df(spark, payloads), LoadId("app", sequence))
    assert collect_sorted_values(topic.read(spark), "value") == ["a", "a", "b"]
    assert len(list(tmp_path.iterdir())) == 2


def test_load_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder name"):
        LoadId("../elsewhere")
