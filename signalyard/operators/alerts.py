"""Count message batches, generate error alerts and push them to a log store.

The per-message operators accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import strict_json
from signalyard.functions.clock import to_nanos
from signalyard.functions.columns import with_columns_no_pushdown
from signalyard.functions.labels import build_label_map
from signalyard.functions.severity import ERROR_SEVERITY, is_error
from signalyard.operators import validation
from signalyard.sources import endpoints
from signalyard.sources.endpoints import PushTarget

METRIC_WINDOW_SECONDS = 10
ALERT_WINDOW_SECONDS = 60

# Downstream consumers match on these strings: the alert message, the metric report line, and the
# stream label that distinguishes forwarded alerts from raw logs.
ALERT_FORMAT = '{"level": "%s", "count": %s, "window_seconds": %s, "ts": %s}'
METRIC_LINE_FORMAT = "[METRICS] %s: %s batches/%ss"
FORWARDER_LABEL = "flink-alert-forwarder"

ALERT_SCHEMA = "level string, count bigint, window_seconds int, ts bigint"
WINDOW_KEY = ("window_start", "window_end", "window_seconds", "label")
WINDOW_SUMS_SCHEMA = "window_start timestamp, window_end timestamp, window_seconds int, label string, count bigint"
DELIVERY_SCHEMA = "outcome string, status int, attempts int, failure string"

# Pickle the endpoints module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(endpoints)


def label_metric_batches(messages: DataFrame) -> DataFrame:
    """Label each message metric_batches_received if it is valid JSON of any type, otherwise parse_error."""
    label = F.when(strict_json.is_json(), "metric_batches_received").otherwise(
        "parse_error"
    )
    return strict_json.with_parsed_json(messages).select(
        "message_id",
        "arrival_ts",
        label.alias("label"),
        F.lit(1).cast("bigint").alias("count"),
    )


def classify_log_batches(
    messages: DataFrame, threshold: int = ERROR_SEVERITY
) -> DataFrame:
    """Label each message ERROR with its error count, OK with its record count, or PARSE_ERROR with a count of 1."""
    errors = F.filter(
        "outline",
        lambda record: is_error(record["severityNumber"].try_cast("double"), threshold),
    )
    validated = validation.validate_messages(messages, validation.LOGS)
    with_counts = with_columns_no_pushdown(
        validated,
        is_flawed=F.col("reason").isNotNull(),
        errors=F.size(errors),
        records=F.size("outline"),
    )
    is_invalid = F.col("is_flawed")
    has_errors = F.col("errors") > 0
    count = (
        F.when(is_invalid, 1)
        .when(has_errors, F.col("errors"))
        .otherwise(F.col("records"))
    )
    return with_counts.select(
        "message_id",
        "arrival_ts",
        F.when(is_invalid, "PARSE_ERROR")
        .when(has_errors, "ERROR")
        .otherwise("OK")
        .alias("label"),
        count.cast("bigint").alias("count"),
    )


def filter_error_batches(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("label") == "ERROR")


def sum_by_label(
    labelled: DataFrame, window_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Sum `count` per label and tumbling arrival-time window, returning `WINDOW_SUMS_SCHEMA` plus `extra_aggs`."""
    sums = labelled.groupBy(
        F.window("arrival_ts", f"{window_seconds} seconds"), "label"
    ).agg(F.sum("count").alias("count"), *extra_aggs)
    return sums.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.lit(window_seconds).alias("window_seconds"),
        *sums.columns[1:],
    )


def get_final_totals(emitted_sums: DataFrame) -> DataFrame:
    """Return the final (largest) count per window and label from on-time and corrected `WINDOW_SUMS_SCHEMA` rows."""
    return emitted_sums.groupBy(*WINDOW_KEY).agg(F.max("count").alias("count"))


def format_metric_lines(sums: DataFrame) -> DataFrame:
    """Add the formatted report `line` for each window and label."""
    return sums.withColumn(
        "line", F.format_string(METRIC_LINE_FORMAT, "label", "count", "window_seconds")
    )


def format_alerts(sums: DataFrame) -> DataFrame:
    """Build one alert message per window. The window end is its timestamp and ID, so both are stable on replay."""
    ts = F.unix_seconds("window_end")
    return sums.select(
        ts.alias("message_id"),
        F.timestamp_seconds(ts).alias("arrival_ts"),
        F.format_string(ALERT_FORMAT, "label", "count", "window_seconds", ts).alias(
            "value"
        ),
    )


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Add `is_alert` (true for a single JSON object) and the alert fields, tolerating input from any producer.

    `level` is "UNKNOWN" if missing, "None" if null and JSON text if not a string. `count`,
    `window_seconds` and `ts` are decimal strings of any length, or null if not JSON integer literals.
    """
    raw_fields = F.col("_written")

    def extract_integer(name: str) -> Column:
        is_number = strict_json.is_number(
            strict_json.get_json_as("variant", f".{name}")
        )
        return F.when(
            is_number & raw_fields[name].rlike(r"\A-?[0-9]+\z"), raw_fields[name]
        )

    parsed = strict_json.with_parsed_json(messages).withColumn(
        "_written",
        F.from_json(
            "value", "level string, count string, window_seconds string, ts string"
        ),
    )
    fallback_level = F.when(
        strict_json.get_json_as("variant", ".level").isNull(), "UNKNOWN"
    ).otherwise("None")
    fields = {
        "is_alert": strict_json.is_object(),
        "level": F.coalesce(raw_fields["level"], fallback_level),
        **{name: extract_integer(name) for name in ("count", "window_seconds", "ts")},
    }
    return with_columns_no_pushdown(parsed, **fields).select(*messages.columns, *fields)


def alert_lines(messages: DataFrame, environment: str = "local") -> DataFrame:
    """Convert each message to a log `line` with `labels` and `ts_ns`. All three are null for non-alerts.

    `ts_ns` is a decimal string, taken from the alert's `ts` if that is an integer and the arrival time otherwise.
    """
    event_time_ns = F.when(F.col("ts") == "0", "0").otherwise(
        F.concat("ts", F.lit("0" * 9))
    )
    log_fields = {
        "ts_ns": F.coalesce(event_time_ns, to_nanos("arrival_ts").cast("string")),
        "labels": build_label_map(
            {
                "pipeline": F.lit(FORWARDER_LABEL),
                "env": F.lit(environment),
                "level": F.col("level"),
            }
        ),
        "line": F.col("value"),
    }
    return parse_alerts(messages).select(
        "message_id",
        *(
            F.when(F.col("is_alert"), value).alias(name)
            for name, value in log_fields.items()
        ),
    )


def build_push_payloads(messages: DataFrame, environment: str = "local") -> DataFrame:
    """Return `alert_lines` with a JSON `payload` column for the log store's push endpoint."""
    stream = F.struct(
        F.col("labels").alias("stream"),
        F.array(F.array("ts_ns", "line")).alias("values"),
    )
    payload = F.to_json(F.struct(F.array(stream).alias("streams")))
    return alert_lines(messages, environment).withColumn(
        "payload", F.when(F.col("line").isNotNull(), payload)
    )


def push_payloads(payloads: DataFrame, target: PushTarget) -> DataFrame:
    """POST each payload from the executors and add `outcome`, `status`, `attempts` and `failure`.

    Recomputing the result resends the requests, so write it once and read back the saved output.
    """

    def deliver(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for message_ids, bodies in batches:
            deliveries = map(target.deliver, message_ids, bodies)
            yield pd.DataFrame(
                deliveries,
                columns=["outcome", "status", "attempts", "failure"],
                dtype=object,
            )

    deliver_udf = F.pandas_udf(deliver, DELIVERY_SCHEMA).asNondeterministic()
    return payloads.withColumn("delivery", deliver_udf("message_id", "payload")).select(
        *payloads.columns, "delivery.*"
    )
