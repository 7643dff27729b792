"""Entry point for the end-to-end streaming pipeline: route raw exports, raise alerts and populate the three stores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import MINUTE, floor_time, from_nanos
from signalyard.operators import alerts
from signalyard.operators.storage import SignalStore
from signalyard.sources.console import TextFileSink
from signalyard.sources.endpoints import PushTarget, accepting_endpoint
from signalyard.sources.topics import Feed
from signalyard.streaming import (
    alerting,
    log_store,
    metric_store,
    routing,
    trace_store,
    watching,
)
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Runner

ALERT_TOPIC = "alert_topic"


@dataclass(frozen=True)
class Collector:
    """Ingests log, metric and trace `feeds`, writing stores, text output and topics under `folder`.

    `addresses` overrides the address of `routing.ROUTES` destinations or `ALERT_TOPIC`, e.g. to use Kafka.
    Alerts are written to the log store under `folder`; if `target` has a real endpoint, they are pushed there first.
    """

    feeds: Mapping[str, Feed]
    folder: str
    addresses: Mapping[str, str] = field(default_factory=dict)
    target: PushTarget = PushTarget(endpoint=accepting_endpoint)

    def run(self, runner: Runner) -> None:
        """Run the router and all consumers until they terminate. Each tracks its own offsets in its own topic."""
        spark = runner.spark
        get_topic = self._destinations.topic
        output = self._output
        line_store, scrape_store, span_store = self._stores(spark)
        metric_quarantine = quarantine_store(spark, f"{self.folder}/quarantine/metrics")
        span_quarantine = quarantine_store(spark, f"{self.folder}/quarantine/traces")
        deliveries_path = f"{self.folder}/deliveries"
        settings = alerting.AlertingSettings(
            get_topic("metric_topic"),
            get_topic("log_topic"),
            get_topic(ALERT_TOPIC),
            deliveries_path,
            output,
            self.target,
        )
        *init_stages, count_stage, forwarder_stage, report_stage = (
            alerting.build_alerting_stages(runner, settings)
        )
        storage_stage = [
            partial(
                log_store.start_log_store, runner, get_topic("log_store"), line_store
            ),
            partial(
                metric_store.start_metric_store,
                runner,
                get_topic("metric_store"),
                scrape_store,
                metric_quarantine,
            ),
            partial(
                trace_store.start_trace_store,
                runner,
                get_topic("trace_store"),
                span_store,
                span_quarantine,
            ),
            partial(watching.start_span_report, runner, get_topic("console"), output),
        ]
        alert_writer = partial(
            log_store.start_alert_lines,
            runner,
            alerting.get_delivery_source(runner, deliveries_path),
            line_store,
        )
        router = partial(routing.start_router, runner, self.feeds, self._destinations)
        runner.run(
            *init_stages,
            [router],
            count_stage + storage_stage,
            forwarder_stage,
            [*report_stage, alert_writer],
        )

    def account(self, spark: SparkSession) -> DataFrame:
        """Return `records` counts per `sink`, `source` and minute, computed by reading back the outputs."""
        line_store, scrape_store, span_store = self._stores(spark)
        logs_df = log_store.read_log_store(line_store).withColumn(
            "ts", from_nanos("ts_ns")
        )
        reported_count = F.from_json("line", alerts.ALERT_SCHEMA)["count"]
        metric_counts_df = alerts.get_final_totals(
            self._output.read(spark, alerting.METRIC_LINE_SCHEMA).filter(
                "label IS NOT NULL"
            )
        )
        one = F.lit(1)
        dfs_by_sink = {
            "rejects": self._destinations.read(
                spark, routing.REJECTS_DESTINATION
            ).select("signal", "arrival_ts", one),
            "metric_counts": metric_counts_df.select("label", "window_start", "count"),
            "log_store": logs_df.filter("level IS NULL").select(
                "service_name", "ts", one
            ),
            "alert_lines": logs_df.filter("level IS NOT NULL")
            .groupBy("level", "ts")
            .agg(F.max(reported_count)),
            "metric_store": metric_store.stored_samples(scrape_store).select(
                "service_name", "ts", one
            ),
            "trace_store": trace_store.read_stored_spans(span_store).select(
                "service_name", "arrival_ts", one
            ),
        }
        tagged_dfs = (
            df.toDF("source", "ts", "records").withColumn("sink", F.lit(sink))
            for sink, df in dfs_by_sink.items()
        )
        minute_start = floor_time("ts", MINUTE).alias("minute_start")
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("sink", "source", minute_start)
            .agg(F.sum("records").alias("records"))
        )

    @property
    def _destinations(self) -> routing.Destinations:
        return routing.Destinations(f"{self.folder}/topics", addresses=self.addresses)

    @property
    def _output(self) -> TextFileSink:
        return TextFileSink(f"{self.folder}/printed")

    def _stores(
        self, spark: SparkSession
    ) -> tuple[SignalStore, SignalStore, SignalStore]:
        return (
            log_store.line_store(spark, f"{self.folder}/logs"),
            metric_store.scrape_store(spark, f"{self.folder}/scrapes"),
            trace_store.span_store(spark, f"{self.folder}/spans"),
        )
