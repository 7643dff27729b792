"""Ingest raw log exports into a queryable, day-partitioned store of labelled log lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.labels import build_label_map
from signalyard.operators.ingest import ingest_logs
from signalyard.operators.logs import (
    ENVIRONMENT_KEY,
    MAX_AGE_SECONDS,
    promote_labels,
    with_age,
)
from signalyard.operators.storage import (
    SignalSpec,
    SignalStore,
    scan_signal,
    append_signal,
)
from signalyard.sources.loads import LoadId
from signalyard.sources.schemas import LOG_RECORD_SCHEMA, column_names
from signalyard.sources.topics import Feed
from signalyard.streaming.runner import Runner

STORED = "stored"
TOO_OLD = "too_old"
MALFORMED = "malformed"

# Only forwarded alerts have the `level` label, which distinguishes them from other log lines.
LOG_LINE_SCHEMA = """
    message_id bigint, position int, arrival_ts timestamp, ts_ns bigint,
    service_name string, deployment_environment string, level string, line string, metadata map<string, string>,
    scope_name string, severity_number int, severity_text string, trace_id string, span_id string,
    reject_reason string, rejected_text string, outcome string"""


def line_store(spark: SparkSession, path: str) -> SignalStore:
    """Return the `LOG_LINE_SCHEMA` store, partitioned by outcome and event date and sorted by service and time."""
    return SignalStore(
        spark,
        path,
        SignalSpec(LOG_LINE_SCHEMA, "ts_ns"),
        sections=["outcome"],
        sort_by=("service_name", "ts_ns"),
    )


def start_log_store(
    runner: Runner,
    logs: Feed,
    store: SignalStore,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> StreamingQuery:
    """Store every record as a log line. Valid, too-old and malformed records share a single parse and commit."""
    job_name = "log-store"
    records_df = with_age(ingest_logs(runner.read(job_name, logs)), max_age_seconds)
    # The service name is already a label, so exclude it from the metadata.
    filtered_resource = F.map_filter("resource", lambda key, _: key != "service.name")
    lines_df = promote_labels(records_df.withColumn("resource", filtered_resource))
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), MALFORMED)
        .when(F.col("is_too_old"), TOO_OLD)
        .otherwise(STORED)
    )
    return _start_store_writer(
        runner, job_name, lines_df.withColumn("outcome", outcome), store
    )


def start_alert_lines(
    runner: Runner, deliveries: Feed, store: SignalStore
) -> StreamingQuery:
    """Write successfully forwarded alerts to the log store, marking those with out-of-range timestamps as malformed."""
    job_name = "alert-lines"
    ts_ns = F.col("ts_ns").try_cast("bigint")
    labels = F.col("labels")
    delivered_df = runner.read(job_name, deliveries).filter(F.col("outcome") == "OK")
    lines_df = delivered_df.withColumns(
        {
            "ts_ns": F.coalesce(ts_ns, F.lit(0)),
            "deployment_environment": labels["env"],
            "level": labels["level"],
            "metadata": labels,
            "reject_reason": F.when(ts_ns.isNull(), "bad_time"),
            "outcome": F.when(ts_ns.isNull(), MALFORMED).otherwise(STORED),
        }
    )
    return _start_store_writer(runner, job_name, lines_df, store)


def read_log_store(
    store: SignalStore,
    outcome: str = STORED,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the lines with the given outcome and an event time in [start, end), pruning other day partitions."""
    return scan_signal(store, start, end, section=f"outcome={outcome}")


def read_stored_records(
    store: SignalStore, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read the stored lines in the log record schema that the log operators expect, plus the `day` column."""
    resource = build_label_map({ENVIRONMENT_KEY: F.col("deployment_environment")})
    record_columns = {
        "body": F.col("line"),
        "attributes": F.to_json("metadata"),
        "resource": F.to_json(resource),
    }
    return (
        read_log_store(store, STORED, start, end)
        .withColumns(record_columns)
        .select(*column_names(LOG_RECORD_SCHEMA), "day")
    )


def _start_store_writer(
    runner: Runner, job_name: str, lines_df: DataFrame, store: SignalStore
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        append_signal(store, batch_df, load_id)

    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in store.schema
        if field.name not in lines_df.columns
    }
    return runner.for_each_load(
        job_name,
        lines_df.withColumns(missing_columns).select(*column_names(LOG_LINE_SCHEMA)),
        write_batch,
    )
