"""Compare reports over OTLP messages with a pure-Python reference implementation."""

import hashlib
import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from signalyard.functions.clock import EPOCH, to_epoch_nanos
from signalyard.operators import alerts, ingest
from signalyard.plans.alerts.queries import forward_alerts, write_console
from signalyard.plans.collector import queries as collector
from signalyard.plans.correlation.queries import alert_drilldown
from signalyard.plans.dashboard.queries import exports_to_dashboard_job
from signalyard.plans.storage import queries as storage
from signalyard.sources.schemas import METRIC_SAMPLE_SCHEMA
from tests import otlp_model as model
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    load_table,
    make_messages_df,
    collect_rows,
    collect_sorted_values,
)


def table(data_dir, name):
    return collect_rows(load_table(data_dir, name))


@pytest.mark.parametrize(
    ("report", "source", "expected"),
    [
        (collector.ingest_logs, "log_messages", model.log_records),
        (collector.ingest_metrics, "metric_messages", model.metric_points),
        (collector.ingest_spans, "span_messages", model.spans),
        (storage.metric_store_job, "metric_messages", model.scrapes),
        (storage.trace_store_job, "span_messages", model.stored_traces),
    ],
)
def test_report_matches_reference_model(spark, data_dir, report, source, expected):
    assert_same_rows(report(spark, data_dir), expected(table(data_dir, source)))


def test_invalid_messages_are_rejected_with_reason(spark, data_dir):
    expected = [
        {
            "signal": signal,
            "message_id": row["message_id"],
            "arrival_ts": row["arrival_ts"],
            "reason": reason,
        }
        | row
        for signal, source in (
            collector.SIGNAL_TABLES | {"alerts": "alert_messages"}
        ).items()
        for row in table(data_dir, source)
        if (reason := model.get_rejection_reason(signal, row["value"]))
    ]
    assert_same_rows(collector.rejected_messages(spark, data_dir), expected)


def test_log_store_keeps_only_records_within_max_age(spark, data_dir):
    expected = []
    for record in model.log_records(table(data_dir, "log_messages")):
        ts_ns = record["ts_ns"] or to_epoch_nanos(record["arrival_ts"])
        if ts_ns >= to_epoch_nanos(record["arrival_ts"] - timedelta(hours=168)):
            expected.append(
                {
                    "message_id": record["message_id"],
                    "position": record["position"],
                    "day": (EPOCH + timedelta(microseconds=ts_ns // 1000)).date(),
                    "ts_ns": ts_ns,
                    "service_name": record["service_name"] or "unknown_service",
                    "deployment_environment": record["environment"] or None,
                    "line": record["body"] or "",
                    "severity_number": record["severity_number"],
                    "trace_id": record["trace_id"],
                }
            )
    assert_same_rows(storage.log_store_job(spark, data_dir), expected)


def test_alert_drilldown_breaks_down_each_alert_by_service(spark, data_dir):
    received_trace_ids = {
        span["trace_id"] for span in model.spans(table(data_dir, "span_messages"))
    }
    error_counts = Counter()
    traced_counts = Counter()
    window_totals = Counter()
    for record in model.log_records(table(data_dir, "log_messages")):
        if record["severity_number"] >= 17:
            ts = int(record["arrival_ts"].timestamp()) // 60 * 60 + 60
            error_counts[ts, record["service_name"]] += 1
            traced_counts[ts, record["service_name"]] += (
                record["trace_id"] in received_trace_ids
            )
            window_totals[ts] += 1
    expected, ranks = [], Counter()
    for ts, service in sorted(
        error_counts,
        key=lambda key: (-error_counts[key], key[1] is not None, key[1] or ""),
    ):
        ranks[ts] += 1
        count = error_counts[ts, service]
        stats = {
            "errors": count,
            "share": count / window_totals[ts],
            "traced": traced_counts[ts, service],
            "rank": ranks[ts],
        }
        expected.append({"ts": ts, "service_name": service} | stats)
    assert_same_rows(alert_drilldown(spark, data_dir), expected)
    assert window_totals == {
        alert["ts"]: alert["count"]
        for alert in collect_rows(run_reference_sql(data_dir, "error_alerts"))
    }


def test_redelivered_messages_are_deduplicated(spark, data_dir):
    payloads_by_id = {
        row["message_id"]: row["value"] for row in table(data_dir, "log_messages")
    }
    deduplicated = collect_rows(collector.drop_redelivered_messages(spark, data_dir))
    assert sorted(payloads_by_id[row["message_id"]] for row in deduplicated) == sorted(
        set(payloads_by_id.values()) - {None}
    )
    for row in deduplicated:
        encoded = payloads_by_id[row["message_id"]].encode()
        assert (row["digest"], row["bytes"]) == (
            hashlib.sha256(encoded).hexdigest(),
            len(encoded),
        )


def test_every_alert_is_forwarded_as_labelled_log_line(spark, data_dir):
    alerts_by_id = {
        alert["message_id"]: alert
        for alert in collect_rows(run_reference_sql(data_dir, "parsed_alerts"))
    }
    deliveries = collect_rows(forward_alerts(spark, data_dir))
    assert sorted(row["message_id"] for row in deliveries) == sorted(
        row["message_id"] for row in table(data_dir, "alert_messages")
    )
    for row in deliveries:
        alert = alerts_by_id.get(row["message_id"], {})
        assert row["outcome"] == ("OK" if alert else "ERROR")
        assert all(
            row[field] == alert.get(field) for field in ("level", "ts_ns", "line")
        )
        labels = {
            "pipeline": "flink-alert-forwarder",
            "env": "local",
            "level": row["level"],
        }
        payload = {
            "streams": [{"stream": labels, "values": [[row["ts_ns"], row["line"]]]}]
        }
        assert json.loads(row["payload"] or "null") == (payload if alert else None)


def make_log_export_with_body(body: str) -> str:
    return (
        '{"resourceLogs":[{"scopeLogs":[{"logRecords":[{"severityNumber":17,"body":'
        + body
        + "}]}]}]}"
    )


def test_number_literals_are_preserved_and_last_duplicate_key_wins(spark):
    expected_by_body = {
        '{"doubleValue":1.5,"doubleValue":"NaN"}': "NaN",
        '{"doubleValue":"NaN","doubleValue":1.50}': "1.50",
        '{"intValue":1.0}': "1.0",
        '{"intValue": -0}': "-0",
        '{"intValue":1E2,"intValue":7}': "7",
        '{"arrayValue":{"values":[{"intValue":1.0},{"doubleValue":2.5,"doubleValue":"NaN"},{"intValue":"3.0"}]}}': (
            '{"values":[{"intValue":1.0},{"doubleValue":"NaN"},{"intValue":"3.0"}]}'
        ),
    }
    records_df = ingest.ingest_logs(
        make_messages_df(
            spark, [make_log_export_with_body(body) for body in expected_by_body]
        )
    )
    assert collect_sorted_values(records_df, "message_id", "body") == list(
        enumerate(expected_by_body.values())
    )


def test_very_long_and_deeply_nested_messages_are_validated_normally(spark):
    long_message = make_log_export_with_body(
        '{"stringValue":"' + "x" * 20_100_000 + '"}'
    )
    nested_message = make_log_export_with_body(
        '{"other":' + "[" * 1100 + "]" * 1100 + "}"
    )
    # Deliberately malformed, and long enough to trigger a second parse attempt.
    malformed_messages = [
        nested_message + " x",
        nested_message[:-1],
        nested_message.replace('"other"', "'other'"),
        nested_message.replace("17", "NaN"),
    ]
    labels = collect_sorted_values(
        alerts.classify_log_batches(
            make_messages_df(spark, [long_message, nested_message, *malformed_messages])
        ),
        "message_id",
        "label",
    )
    assert [label for _, label in labels] == ["ERROR"] * 2 + ["PARSE_ERROR"] * len(
        malformed_messages
    )
    assert (
        ingest.ingest_logs(make_messages_df(spark, [long_message]))
        .selectExpr("length(body)")
        .first()[0]
        == 20_100_000
    )


def test_oversized_message_is_quarantined_as_too_large(spark, monkeypatch):
    monkeypatch.setattr("signalyard.functions.strict_json._SURELY_FITS_BYTES", 10)
    quarantined_df = ingest.quarantined(
        ingest.ingest_logs(make_messages_df(spark, ["{cut", "{cut, and oversize"]))
    )
    assert collect_sorted_values(quarantined_df, "reason", "value") == [
        ("not_json", "{cut"),
        ("too_large", "{cut, and oversize"),
    ]


def parse_service_name(scrape: dict) -> str | None:
    match = re.search(r"(?:^|,)exported_job=([^,]*)", scrape["labels"])
    return match and match[1]


def get_accepted_log_records(data_dir) -> list[tuple[str, int]]:
    """Return the service name and timestamp (ns) of every record that the log store accepts."""
    return [
        (record["service_name"] or "unknown_service", ts_ns)
        for record in model.log_records(table(data_dir, "log_messages"))
        if (ts_ns := record["ts_ns"] or to_epoch_nanos(record["arrival_ts"]))
        >= to_epoch_nanos(record["arrival_ts"] - timedelta(hours=168))
    ]


def ns_to_datetime(ts_ns: int) -> datetime:
    return EPOCH + timedelta(microseconds=ts_ns // 1000)


def test_collector_record_counts_reconcile_for_every_sink(spark, odd_dir):
    sink_rows = [
        ("log_store", service, ns_to_datetime(ts_ns), 1)
        for service, ts_ns in get_accepted_log_records(odd_dir)
    ]
    routed = collect_rows(run_reference_sql(odd_dir, "route_signals"))
    sink_rows += [
        ("rejects", row["signal"], row["arrival_ts"], 1)
        for row in routed
        if row["destination"] == "rejects"
    ]
    metric_batches = [row for row in routed if row["destination"] == "metric_topic"]
    sink_rows += [
        ("metric_counts", "metric_batches_received", row["arrival_ts"], 1)
        for row in metric_batches
    ]
    error_alerts = collect_sorted_values(
        run_reference_sql(odd_dir, "error_alerts"), "ts", "count"
    )
    sink_rows += [
        ("alert_lines", "ERROR", ns_to_datetime(ts * 10**9), count)
        for ts, count in error_alerts
    ]
    scrapes = model.scrapes(table(odd_dir, "metric_messages"))
    sink_rows += [
        ("metric_store", parse_service_name(row), row["ts"], 1) for row in scrapes
    ]
    exports = table(odd_dir, "span_messages")
    arrival_ts_by_id = {row["message_id"]: row["arrival_ts"] for row in exports}
    sorted_spans = sorted(
        model.spans(exports),
        key=lambda s: (
            arrival_ts_by_id[s["message_id"]],
            s["message_id"],
            s["position"],
        ),
    )
    deduplicated_spans = {
        (span["trace_id"], span["span_id"]): span for span in reversed(sorted_spans)
    }.values()
    sink_rows += [
        ("trace_store", span["service_name"], arrival_ts_by_id[span["message_id"]], 1)
        for span in deduplicated_spans
    ]

    expected = Counter()
    for sink, source, event_time, record_count in sink_rows:
        expected[
            sink, source, event_time.replace(second=0, microsecond=0)
        ] += record_count
    actual = collect_sorted_values(
        collector.collector_to_stores_job(spark, odd_dir),
        "sink",
        "source",
        "minute_start",
        "records",
    )
    assert {row[:3]: row[3] for row in actual} == dict(expected)
    assert len(actual) == len(expected)


def test_upkeep_expires_old_samples_and_preserves_other_rows(spark, odd_dir, tmp_path):
    cutoff, start, end = (
        datetime(2024, 1, 30, 0, minute, tzinfo=UTC) for minute in (1, 2, 4)
    )
    stored_rows = [
        ("logs", service, ns_to_datetime(ts_ns))
        for service, ts_ns in get_accepted_log_records(odd_dir)
    ]
    stored_rows += [
        ("metrics", parse_service_name(row), row["ts"])
        for row in model.scrapes(table(odd_dir, "metric_messages"))
    ]
    expected = {}
    for signal, service, event_time in stored_rows:
        key = {"signal": signal, "day": event_time.date(), "service_name": service}
        row = expected.setdefault(
            tuple(key.values()), key | {"kept": 0, "expired": 0, "in_range": 0}
        )
        row["expired" if signal == "metrics" and event_time < cutoff else "kept"] += 1
        row["in_range"] += start <= event_time < end
    time_params = {"now": cutoff + timedelta(days=15), "start": start, "end": end}
    assert_same_rows(
        storage.store_upkeep_job(spark, odd_dir, out_dir=str(tmp_path), **time_params),
        list(expected.values()),
    )
    day_partitions = {
        file.parents[1].name for file in (tmp_path / "scrapes").rglob("*.parquet")
    }
    assert any(row["expired"] for row in expected.values()) and day_partitions == {
        "day=2024-01-30"
    }


def test_export_dashboard_includes_scrapes_up_to_latest_arrival(
    spark, tiny_dir, tmp_path
):
    exports = table(tiny_dir, "metric_messages")
    max_arrival_ts = max(row["arrival_ts"] for row in exports)
    samples = [{"metric": "clock", "labels": "{}", "ts": max_arrival_ts, "value": 0.0}]
    for scrape in model.scrapes(exports):
        labels = dict(
            pair.split("=", 1) for pair in re.split(r",(?=\w+=)", scrape["labels"])
        )
        if scrape["le"] is not None:
            labels["le"] = "+Inf" if scrape["le"] == math.inf else str(scrape["le"])
        if scrape["ts"] <= max_arrival_ts:
            samples.append(
                scrape
                | {
                    "service_name": labels.pop("exported_job", None),
                    "labels": json.dumps(labels),
                }
            )
    pq.write_table(
        make_arrow_table(METRIC_SAMPLE_SCHEMA, samples),
        tmp_path / "metric_samples.parquet",
    )
    expected = run_reference_sql(tmp_path, "health_dashboard")
    assert expected.num_rows
    assert_same_rows(exports_to_dashboard_job(spark, tiny_dir), expected)


def test_console_output_includes_all_counts_deliveries_and_spans(spark, odd_dir):
    payloads_by_id = {
        row["message_id"]: row["value"] for row in table(odd_dir, "alert_messages")
    }
    expected = [
        ("metrics", line)
        for line in collect_sorted_values(
            run_reference_sql(odd_dir, "metric_batch_counts"), "line"
        )
    ]
    spans = model.spans(table(odd_dir, "span_messages"))
    expected += [
        ("spans", f"[SPAN] {span['trace_id']} {span['span_id']}") for span in spans
    ]
    for row in collect_rows(run_reference_sql(odd_dir, "push_alert_outcomes")):
        status = f" status={row['status']}" if row["status"] else ""
        body = (
            f" body={payloads_by_id[row['message_id']]}"
            if row["outcome"] == "FAIL"
            else ""
        )
        expected.append(("delivery", f"[LOKI_PUSH_{row['outcome']}]{status}{body}"))
    console_rows = collect_rows(write_console(spark, odd_dir))
    assert collect_sorted_values(console_rows, "source", "line") == sorted(expected)
    assert all(
        (row["detail"] is not None)
        == bool(re.match(r"\[(SPAN|\w+_ERROR)]", row["line"]))
        for row in console_rows
    )
