"""Streaming jobs for alerting: metric batch counts, error alerts and the alert forwarder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.severity import ERROR_SEVERITY
from signalyard.operators import alerts
from signalyard.sources.console import ConsoleSink, OutputSink
from signalyard.sources.endpoints import PushTarget
from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.loads import LoadId
from signalyard.sources.topics import Feed, ParquetFeed, Topic
from signalyard.streaming.runner import Mode, Runner, QueryStarter
from signalyard.streaming.watching import start_delivery_report
from signalyard.streaming.windows import start_window_totals

METRIC_LINE_SCHEMA = f"{alerts.WINDOW_SUMS_SCHEMA}, line string"

DELIVERY_SCHEMA = f"""
    message_id bigint, ts_ns string, labels map<string, string>, line string, payload string,
    {alerts.DELIVERY_SCHEMA}"""

_FORWARDER_NAME = "alert-forwarder"


def start_metric_counts(
    runner: Runner,
    metrics: Feed,
    output: OutputSink = ConsoleSink(),
    window_seconds: int = alerts.METRIC_WINDOW_SECONDS,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Emit valid and malformed batch counts per window as `METRIC_LINE_SCHEMA` rows, re-emitting on late data."""
    query_name = "metric-counts"

    def emit_counts(totals_df: DataFrame, load_id: LoadId) -> None:
        output.show(
            alerts.format_metric_lines(totals_df).withColumn(
                "source", F.lit("metrics")
            ),
            load_id,
        )

    labelled_df = alerts.label_metric_batches(runner.read(query_name, metrics))
    return start_window_totals(
        runner, query_name, labelled_df, window_seconds, emit_counts, wall_clock
    )


def start_error_alerts(
    runner: Runner,
    logs: Feed,
    alert_topic: Topic,
    window_seconds: int = alerts.ALERT_WINDOW_SECONDS,
    threshold: int = ERROR_SEVERITY,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Publish an alert for each window with error records, as soon as any message advances time past its end.

    Late-arriving errors trigger another alert for the same window, with the corrected count.
    """
    query_name = "error-alerts"

    def publish_alerts(totals_df: DataFrame, load_id: LoadId) -> None:
        alert_topic.publish(
            alerts.format_alerts(alerts.filter_error_batches(totals_df)), load_id
        )

    classified_df = alerts.classify_log_batches(
        runner.read(query_name, logs), threshold
    )
    return start_window_totals(
        runner, query_name, classified_df, window_seconds, publish_alerts, wall_clock
    )


def start_forwarder(
    runner: Runner, alert_topic: Feed, target: PushTarget, deliveries_path: str
) -> StreamingQuery:
    """Push each alert at least once and write one `DELIVERY_SCHEMA` row for it. Failed pushes do not stop the job."""
    payloads_df = alerts.build_push_payloads(
        runner.read(_FORWARDER_NAME, alert_topic), target.environment
    )
    return runner.to_folder(
        _FORWARDER_NAME, alerts.push_payloads(payloads_df, target), deliveries_path
    )


def get_delivery_source(runner: Runner, deliveries_path: str) -> Feed:
    """Return a source of the forwarder's committed deliveries that is safe to read before the forwarder starts."""
    # A reader only uses Spark's commit log, and so skips partially written files, if the log exists at startup.
    HadoopFileSystem(runner.spark, deliveries_path).make_folder(
        f"{deliveries_path}/_spark_metadata"
    )
    return ParquetFeed(deliveries_path, DELIVERY_SCHEMA)


@dataclass(frozen=True)
class AlertingSettings:
    """Configuration for the alerting streams. `wall_clock` windows by processing time instead of arrival time."""

    metrics: Feed
    logs: Feed
    alert_topic: Topic
    deliveries_path: str
    output: OutputSink = ConsoleSink()
    target: PushTarget = PushTarget()
    wall_clock: bool = False


def build_alerting_stages(
    runner: Runner, settings: AlertingSettings
) -> list[list[QueryStarter]]:
    """Build the stages for `Runner.run`: counts and alerts, then the forwarder, then the delivery report."""
    forwarder_stage = [
        partial(
            start_forwarder,
            runner,
            settings.alert_topic,
            settings.target,
            settings.deliveries_path,
        )
    ]
    stages = [
        [
            partial(
                start_error_alerts,
                runner,
                settings.logs,
                settings.alert_topic,
                wall_clock=settings.wall_clock,
            ),
            partial(
                start_metric_counts,
                runner,
                settings.metrics,
                settings.output,
                wall_clock=settings.wall_clock,
            ),
        ],
        forwarder_stage,
        [
            partial(
                start_delivery_report,
                runner,
                get_delivery_source(runner, settings.deliveries_path),
                settings.output,
            )
        ],
    ]
    # A forwarder starting from "latest" must record its starting offset first, or it would skip the new alerts too.
    needs_offset_init = (
        runner.mode is not Mode.LIVE and settings.alert_topic.start == "latest"
    )
    return [forwarder_stage, *stages] if needs_offset_init else stages


def run_alerting(runner: Runner, settings: AlertingSettings) -> None:
    """Run the alerting streams until they terminate. If one fails, stop the others and raise."""
    runner.run(*build_alerting_stages(runner, settings))
