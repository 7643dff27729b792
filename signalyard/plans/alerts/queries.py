"""Alerting jobs, replayed over recorded topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import to_nanos
from signalyard.operators import alerts
from signalyard.sources.console import TextFileSink
from signalyard.sources.endpoints import (
    PushTarget,
    accepting_endpoint,
    unreliable_endpoint,
)
from signalyard.sources.scratch import resolve_output_dir
from signalyard.sources.store import Store
from signalyard.sources.tables import (
    get_data_dir_load_id,
    read_table,
    get_table_source,
    table_path,
)
from signalyard.sources.topics import DirectoryTopic
from signalyard.streaming import alerting, watching
from signalyard.streaming.runner import Mode, Runner, is_drained


def label_metric_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every metric message as received or malformed, to trace parse error counts to their messages."""
    return alerts.label_metric_batches(read_table(spark, data_dir, "metric_messages"))


def classify_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every log message as ERROR, OK or PARSE_ERROR, with its error or record count."""
    return alerts.classify_log_batches(
        read_table(spark, data_dir, "log_messages")
    ).drop("arrival_ts")


def error_alerts(spark: SparkSession, data_dir: str, *, out_dir: str = "") -> DataFrame:
    """Stream the log topic and publish an alert for each minute in which error records arrived."""
    runner = Runner.for_replay(spark, out_dir)
    topic = DirectoryTopic(f"{runner.folder}/alerts")
    runner.wait(
        alerting.start_error_alerts(
            runner, get_table_source(data_dir, "log_messages"), topic
        )
    )
    return _read_published_alerts(topic.read(spark))


def wall_clock_error_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Raise error alerts using processing time, as in live operation.

    The topic is idle once its backlog is consumed, so this waits up to a minute for the wall clock
    to close the last window.
    """
    runner = Runner(
        spark, resolve_output_dir(spark, out_dir), Mode.LIVE, trigger_seconds=1
    )
    topic = DirectoryTopic(f"{runner.folder}/alerts")
    query = alerting.start_error_alerts(
        runner, get_table_source(data_dir, "log_messages"), topic, wall_clock=True
    )
    runner.wait(query, until=lambda: is_drained(query))
    return _read_published_alerts(topic.read(spark))


def metric_batch_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream the metric topic and count valid and malformed batches per ten-second window."""
    runner = Runner.for_replay(spark, out_dir)
    sink = TextFileSink(f"{runner.folder}/printed")
    runner.wait(
        alerting.start_metric_counts(
            runner, get_table_source(data_dir, "metric_messages"), sink
        )
    )
    return _get_latest_metric_lines(spark, sink).select(
        "window_start", "label", "count", "line"
    )


def forward_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream the alert topic to a log store that accepts every request, and report each delivery."""
    runner = Runner.for_replay(spark, out_dir)
    deliveries_path = f"{runner.folder}/deliveries"
    target = PushTarget(endpoint=accepting_endpoint)
    runner.wait(
        alerting.start_forwarder(
            runner,
            get_table_source(data_dir, "alert_messages"),
            target,
            deliveries_path,
        )
    )
    deliveries = spark.read.schema(alerting.DELIVERY_SCHEMA).parquet(deliveries_path)
    return deliveries.selectExpr(
        "message_id", "outcome", "labels['level'] AS level", "ts_ns", "line", "payload"
    )


def push_alert_outcomes(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Post every alert once to an unreliable endpoint and save each failure as a status row."""
    payloads = alerts.build_push_payloads(read_table(spark, data_dir, "alert_messages"))
    deliveries = alerts.push_payloads(
        payloads, PushTarget(endpoint=unreliable_endpoint)
    )
    status_store = Store(
        spark,
        resolve_output_dir(spark, out_dir),
        f"message_id bigint, {alerts.DELIVERY_SCHEMA}",
    )
    status_store.write(deliveries, get_data_dir_load_id(data_dir))
    return status_store.read().drop("failure")


def telemetry_stream_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Run all three alerting streams together and return every record written to their sinks."""
    runner = Runner.for_replay(spark, out_dir)
    topic = DirectoryTopic(
        f"{runner.folder}/alerts", archive=table_path(data_dir, "alert_messages")
    )
    sink = TextFileSink(f"{runner.folder}/printed")
    settings = alerting.AlertingSettings(
        metrics=get_table_source(data_dir, "metric_messages"),
        logs=get_table_source(data_dir, "log_messages"),
        alert_topic=topic,
        deliveries_path=f"{runner.folder}/deliveries",
        output=sink,
        target=PushTarget(endpoint=accepting_endpoint),
    )
    alerting.run_alerting(runner, settings)
    metric_lines = _get_latest_metric_lines(spark, sink)
    deliveries = spark.read.schema(alerting.DELIVERY_SCHEMA).parquet(
        settings.deliveries_path
    )
    return (
        deliveries.filter(F.col("outcome") == "OK")
        .select(F.lit("log_store").alias("sink"), "ts_ns", "line")
        .union(
            topic.read(spark).select(
                F.lit("alert_topic"), to_nanos("arrival_ts").cast("string"), "value"
            )
        )
        .union(
            metric_lines.select(
                F.lit("console"), to_nanos("window_end").cast("string"), "line"
            )
        )
    )


def write_console(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Print metric window counts, delivery statuses and all received spans, and read the output back."""
    runner = Runner.for_replay(spark, out_dir)
    sink = TextFileSink(f"{runner.folder}/printed")
    deliveries_path = f"{runner.folder}/deliveries"
    target = PushTarget(endpoint=unreliable_endpoint)
    runner.run(
        [
            partial(
                alerting.start_metric_counts,
                runner,
                get_table_source(data_dir, "metric_messages"),
                sink,
            ),
            partial(
                alerting.start_forwarder,
                runner,
                get_table_source(data_dir, "alert_messages"),
                target,
                deliveries_path,
            ),
            partial(
                watching.start_span_report,
                runner,
                get_table_source(data_dir, "span_messages"),
                sink,
            ),
        ],
        [
            partial(
                watching.start_delivery_report,
                runner,
                alerting.get_delivery_source(runner, deliveries_path),
                sink,
            )
        ],
    )
    return sink.read(spark, watching.LOG_ENTRIES_SCHEMA)


def _get_latest_metric_lines(spark: SparkSession, sink: TextFileSink) -> DataFrame:
    """Return the latest output line for each window and label."""
    metric_lines = sink.read(spark, alerting.METRIC_LINE_SCHEMA).filter(
        F.col("label").isNotNull()
    )
    return alerts.format_metric_lines(alerts.get_final_totals(metric_lines))


def _read_published_alerts(messages: DataFrame) -> DataFrame:
    """Parse the published messages and return the final alert for each window."""
    alert = F.from_json("value", alerts.ALERT_SCHEMA).withField(
        "message", F.col("value")
    )
    return (
        messages.groupBy("arrival_ts")
        .agg(F.max(alert).alias("alert"))
        .select("alert.*")
    )
