"""Jobs that decode, encode, route and validate OTLP messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.labels import label_text
from signalyard.operators import export, ingest, logs, points, validation
from signalyard.sources.scratch import resolve_output_dir
from signalyard.sources.store import save_table
from signalyard.sources.tables import get_data_dir_load_id, read_table, get_table_source
from signalyard.sources.topics import Feed, DirectoryTopic
from signalyard.streaming import routing
from signalyard.streaming.collector import Collector
from signalyard.streaming.runner import Runner

SIGNAL_TABLES = {
    "logs": "log_messages",
    "metrics": "metric_messages",
    "traces": "span_messages",
}


def ingest_logs(spark: SparkSession, data_dir: str, *, out_dir: str = "") -> DataFrame:
    """Flatten log messages into one row per record, and quarantine malformed messages."""
    records = _write_ingested(
        ingest.ingest_logs(read_table(spark, data_dir, "log_messages")), out_dir
    )
    return records.select(
        *(
            "message_id",
            "position",
            "arrival_ts",
            "ts_ns",
            "service_name",
            "environment",
            "scope_name",
        ),
        *("severity_number", "severity_text", "body", "trace_id", "span_id"),
        label_text("attributes").alias("attributes"),
    )


def ingest_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Flatten metric messages into one row per data point, and quarantine malformed messages."""
    data_points = _write_ingested(
        ingest.ingest_metrics(read_table(spark, data_dir, "metric_messages")), out_dir
    )
    return data_points.select(
        *(
            "message_id",
            "position",
            "service_name",
            "instance_id",
            "name",
            "unit",
            "kind",
            "is_monotonic",
            "ts_ns",
        ),
        label_text("attributes").alias("attributes"),
        *("value", "count", "sum"),
        F.concat_ws(",", F.col("bucket_counts").cast("array<string>")).alias(
            "bucket_counts"
        ),
        F.size("exemplars").alias("exemplars"),
    )


def ingest_spans(spark: SparkSession, data_dir: str, *, out_dir: str = "") -> DataFrame:
    """Flatten trace messages into one row per span; quarantine malformed messages and invalid spans."""
    spans = _write_ingested(
        ingest.ingest_spans(read_table(spark, data_dir, "span_messages")), out_dir
    )
    return spans.select(
        *(
            "message_id",
            "position",
            "trace_id",
            "span_id",
            "parent_span_id",
            "name",
            "kind",
            "start_ns",
            "end_ns",
        ),
        *("status_code", "status_message", "service_name", "scope_name"),
        label_text("attributes").alias("attributes"),
        F.concat_ws(",", "events.name").alias("event_names"),
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Write invalid messages from all four topics, with the rejection reason, to a table partitioned by signal."""
    layouts = {
        "logs": validation.LOGS,
        "metrics": validation.METRICS,
        "traces": validation.TRACES,
    }
    rejected_dfs = (
        validation.get_rejected_messages(
            read_table(spark, data_dir, table), layouts.get(signal)
        ).select(F.lit(signal).alias("signal"), "*")
        for signal, table in (SIGNAL_TABLES | {"alerts": "alert_messages"}).items()
    )
    return save_table(
        reduce(DataFrame.unionByName, rejected_dfs),
        resolve_output_dir(spark, out_dir),
        partition_by=["signal"],
    )


def route_signals(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Route each export to both destinations for its signal, and list the messages in every destination."""
    runner = Runner.for_replay(spark, out_dir)
    destinations = routing.Destinations(f"{runner.folder}/destinations")
    runner.wait(
        routing.start_router(runner, _build_signal_sources(data_dir), destinations)
    )
    size_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    routed = reduce(
        DataFrame.unionByName,
        (destinations.read(spark, name) for name in destinations.names()),
    )
    return routed.select(
        "signal", "message_id", "destination", "arrival_ts", size_bytes.alias("bytes")
    )


def collector_to_stores_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Route raw exports to topics and stores, raise and store alerts, and count the records in each sink."""
    runner = Runner.for_replay(spark, out_dir)
    collector = Collector(_build_signal_sources(data_dir), f"{runner.folder}/outputs")
    collector.run(runner)
    return collector.account(spark)


def drop_redelivered_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Deduplicate the log topic so that redelivered messages do not inflate downstream counts."""
    runner = Runner.for_replay(spark, out_dir)
    topic = DirectoryTopic(f"{runner.folder}/distinct")
    runner.wait(
        routing.start_deduplication(
            runner, get_table_source(data_dir, "log_messages"), topic
        )
    )
    return topic.read(spark).select(
        F.sha2("value", 256).alias("digest"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        "message_id",
    )


def batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch flat spans into OTLP JSON messages of at most 512 spans or five seconds."""
    return export.batch_spans(read_table(spark, data_dir, "spans"))


def app_log_export_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Convert logger calls to log records with resource attributes and publish them as OTLP JSON batches."""
    records = logs.normalize_logs(read_table(spark, data_dir, "app_logs")).drop(
        "console_line"
    )
    batches = export.batch_logs(logs.attach_resource(records))
    return _publish_batches(
        batches, ["service_name", *export.BATCH_KEY], "last_ts", data_dir, out_dir
    )


def metric_export_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Publish one OTLP JSON export per process and ten-second interval, from request timings and loop delays."""
    histograms = points.duration_histogram(
        read_table(spark, data_dir, "request_timings")
    )
    delay_percentiles = points.interval_percentiles(
        read_table(spark, data_dir, "loop_delays")
    )
    return _publish_batches(
        export.batch_metrics(histograms, delay_percentiles),
        [*points.PROCESS_KEYS, "ts"],
        "ts",
        data_dir,
        out_dir,
    )


def _build_signal_sources(data_dir: str) -> dict[str, Feed]:
    return {
        signal: get_table_source(data_dir, table)
        for signal, table in SIGNAL_TABLES.items()
    }


def _write_ingested(ingested: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted and quarantined rows to separate partitions in one pass, and return the accepted rows."""
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise(
        "quarantined"
    )
    path = resolve_output_dir(ingested.sparkSession, out_dir)
    return save_table(
        ingested.withColumn("outcome", outcome), path, ["outcome"]
    ).filter("outcome = 'accepted'")


def _publish_batches(
    batches: DataFrame,
    key_columns: Sequence[str],
    sent_at_column: str,
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Publish the batches to the topic in `out_dir`, unless a previous run already did, and read them back."""
    topic = DirectoryTopic(resolve_output_dir(batches.sparkSession, out_dir))
    messages = export.with_message_columns(batches, key_columns, sent_at_column)
    topic.publish(messages, get_data_dir_load_id(data_dir))
    return topic.read(batches.sparkSession, messages.schema).select(*batches.columns)
