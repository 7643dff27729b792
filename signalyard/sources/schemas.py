"""Explicit schemas for the input tables. Schema inference is never used.

`attributes`, `resource` and `labels` hold JSON-encoded string maps. Columns ending in `_ns` are
epoch nanoseconds, because Spark timestamps only have microsecond precision.
"""

from pyspark.sql.types import StructType

MESSAGE_SCHEMA = "message_id bigint, arrival_ts timestamp, value string"

APP_LOG_SCHEMA = """
    ts timestamp, service_name string, level string, message string,
    payload struct<action: string, attempt: bigint, ok: boolean>,
    context string, trace_id string, span_id string"""

LOG_RECORD_SCHEMA = """
    ts_ns bigint, arrival_ts timestamp, service_name string, scope_name string,
    severity_number int, severity_text string, body string, trace_id string, span_id string,
    attributes string, resource string"""

SERVICE_LOG_SCHEMA = (
    "arrival_ts timestamp, service_name string, severity_number int, body string"
)

SPAN_SCHEMA = """
    trace_id string, span_id string, parent_span_id string, name string, kind int,
    start_ns bigint, end_ns bigint, arrival_ts timestamp, status_code int, status_message string,
    service_name string, scope_name string, attributes string, resource string,
    events array<struct<ts_ns: bigint, name: string, attributes: string>>"""

METRIC_POINT_SCHEMA = """
    name string, service_name string, instance_id string, attributes string,
    ts timestamp, start_ts timestamp, arrival_ts timestamp, unit string, kind string,
    is_monotonic boolean, value double, count bigint, sum double,
    bounds array<double>, bucket_counts array<bigint>,
    exemplars array<struct<ts_ns: bigint, value: double, trace_id: string, span_id: string>>"""

METRIC_SAMPLE_SCHEMA = (
    "metric string, service_name string, labels string, ts timestamp, value double"
)

REQUEST_TIMING_SCHEMA = "ts timestamp, service_name string, instance_id string, status_code int, duration_ms double"

LOOP_DELAY_SCHEMA = (
    "ts timestamp, service_name string, instance_id string, delay_ns bigint"
)

TABLE_SCHEMAS = {
    "log_messages": MESSAGE_SCHEMA,
    "metric_messages": MESSAGE_SCHEMA,
    "span_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "app_logs": APP_LOG_SCHEMA,
    "log_records": LOG_RECORD_SCHEMA,
    "service_logs": SERVICE_LOG_SCHEMA,
    "spans": SPAN_SCHEMA,
    "metric_points": METRIC_POINT_SCHEMA,
    "metric_samples": METRIC_SAMPLE_SCHEMA,
    "request_timings": REQUEST_TIMING_SCHEMA,
    "loop_delays": LOOP_DELAY_SCHEMA,
}


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
