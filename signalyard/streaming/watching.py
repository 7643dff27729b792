"""Monitoring streams that report the status of every delivery and the spans received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.columns import lookup
from signalyard.operators.ingest import accepted, ingest_spans
from signalyard.sources.console import OutputSink
from signalyard.sources.topics import Feed
from signalyard.streaming.runner import Runner

LOG_ENTRIES_SCHEMA = "source string, line string, detail string"

# Log tag for each delivery outcome. Users search the output for these strings.
DELIVERY_TAGS = {
    "OK": "[LOKI_PUSH_OK]",
    "FAIL": "[LOKI_PUSH_FAIL]",
    "HTTP_ERROR": "[LOKI_PUSH_HTTP_ERROR]",
    "ERROR": "[LOKI_PUSH_ERROR]",
}

_SPAN_DETAIL_COLUMNS = (
    *("name", "service_name", "parent_span_id", "start_ns", "end_ns"),
    *("status_code", "status_message", "attributes", "events"),
)


def format_delivery_entries(deliveries: DataFrame) -> DataFrame:
    """Format each delivery as a log entry with its outcome, status, alert text if rejected, and any error cause."""
    outcome = F.col("outcome")
    status = F.concat(F.lit("status="), F.col("status").cast("string"))
    body = F.when(outcome == "FAIL", F.concat(F.lit("body="), "line"))
    detail = F.concat(
        F.when(outcome == "HTTP_ERROR", "reason=").otherwise(""), "failure"
    )
    line = F.concat_ws(" ", lookup(outcome, DELIVERY_TAGS), status, body)
    return deliveries.select(
        F.lit("delivery").alias("source"), line.alias("line"), detail.alias("detail")
    )


def format_span_entries(spans_df: DataFrame) -> DataFrame:
    """Format each span as a log entry with its trace and span IDs, and its details as JSON."""
    line = F.concat_ws(" ", F.lit("[SPAN]"), "trace_id", "span_id")
    detail = F.to_json(F.struct(*_SPAN_DETAIL_COLUMNS), {"ignoreNullFields": "false"})
    return spans_df.select(
        F.lit("spans").alias("source"), line.alias("line"), detail.alias("detail")
    )


def start_delivery_report(
    runner: Runner, deliveries: Feed, output: OutputSink
) -> StreamingQuery:
    """Report delivery results. Reads the forwarder's delivery log rather than the alerts, so nothing is sent twice."""
    job_name = "delivery-report"
    return runner.for_each_load(
        job_name,
        format_delivery_entries(runner.read(job_name, deliveries)),
        output.show,
    )


def start_span_report(
    runner: Runner, exports: Feed, output: OutputSink
) -> StreamingQuery:
    """Report every valid span in the trace exports as it arrives."""
    job_name = "span-report"
    return runner.for_each_load(
        job_name,
        format_span_entries(accepted(ingest_spans(runner.read(job_name, exports)))),
        output.show,
    )
