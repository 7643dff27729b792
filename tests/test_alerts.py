"""Tests for message labelling, alert formatting and delivery. The malformed messages are synthetic."""

import json
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest

from signalyard.operators import alerts
from signalyard.sources import endpoints
from signalyard.sources.endpoints import PushTarget, unreliable_endpoint
from tests.support import (
    T0_SECONDS,
    log_export,
    make_messages_df,
    nanos,
    collect_rows,
    collect_sorted_values,
)

PARSE_ERROR_RESULT = ("PARSE_ERROR", 1)

# Each case holds the message text, whether it is valid JSON, and its expected (label, count) as a log batch.
MESSAGE_CASES = [
    (log_export(9, 17, 21), True, ("ERROR", 2)),
    (log_export(9, 16), True, ("OK", 2)),
    (log_export(99), True, ("ERROR", 1)),
    (log_export(17.5), True, ("ERROR", 1)),
    (log_export(1e30, 10**50), True, ("ERROR", 2)),
    (log_export(17, "17"), True, PARSE_ERROR_RESULT),
    (log_export(17, None), True, PARSE_ERROR_RESULT),
    (log_export(17, float("nan")), False, PARSE_ERROR_RESULT),
    ('{"resourceLogs": [{"scopeLogs": [{"logRecords": [{}]}]}]}', True, ("OK", 1)),
    (log_export(17).replace("17", 'null, "severityNumber": 17'), True, ("ERROR", 1)),
    (
        '{"resourceLogs": [{"scopeLogs": [{"logRecords": [{"severitynumber": 17}]}]}]}',
        True,
        ("OK", 1),
    ),
    (
        '{"resourceLogs": [{"scopeLogs": [{"logRecords": [7]}]}]}',
        True,
        PARSE_ERROR_RESULT,
    ),
    ('{"resourceLogs": [{"logRecords": null}], "scopeLogs": null}', True, ("OK", 0)),
    ('{"resourceLogs": null}', True, PARSE_ERROR_RESULT),
    ('{"resourceLogs": {}}', True, PARSE_ERROR_RESULT),
    ('{"a": 1, "a": 2}', True, ("OK", 0)),
    (" {}\r\n", True, ("OK", 0)),
    *((text, True, PARSE_ERROR_RESULT) for text in ("null", "42", "[]", '"{}"')),
    *(
        (text, False, PARSE_ERROR_RESULT)
        for text in (None, "", "{bad", "{} x", "{'a':1}", "{},{}", "{}]", "{},1]")
    ),
    *(
        (text, False, PARSE_ERROR_RESULT)
        for text in (
            "\ufeff{}",
            '{"a":"line\nbreak"}',
            "{} // note",
            "[",
            "-",
            '{"a":1,}',
            "01",
        )
    ),
]


def collect_in_message_order(result, *columns):
    return [
        row[1:]
        for row in sorted(
            collect_sorted_values(result, "message_id", *columns),
            key=lambda row: row[0],
        )
    ]


def test_any_valid_json_counts_as_received_metric_batch(spark):
    labelled_df = alerts.label_metric_batches(
        make_messages_df(spark, [text for text, _, _ in MESSAGE_CASES])
    )
    expected = [
        ("metric_batches_received" if is_json else "parse_error", 1)
        for _, is_json, _ in MESSAGE_CASES
    ]
    assert collect_in_message_order(labelled_df, "label", "count") == expected


def test_any_validation_error_rejects_entire_log_batch(spark):
    classified_df = alerts.classify_log_batches(
        make_messages_df(spark, [text for text, _, _ in MESSAGE_CASES])
    )
    assert collect_in_message_order(classified_df, "label", "count") == [
        expected for _, _, expected in MESSAGE_CASES
    ]


def test_alerts_use_half_open_one_minute_windows(spark):
    texts = [
        log_export(17, 21),
        log_export(17),
        log_export(17, 17, 17, 17),
        log_export(9),
        "{bad",
    ]
    errors_df = alerts.filter_error_batches(
        alerts.classify_log_batches(
            make_messages_df(spark, texts, [0, 59.999, 60, 130, 200])
        )
    )
    assert collect_sorted_values(
        alerts.format_alerts(alerts.sum_by_label(errors_df, 60)), "value"
    ) == [
        json.dumps(
            {"level": "ERROR", "count": 3, "window_seconds": 60, "ts": T0_SECONDS + 60}
        ),
        json.dumps(
            {"level": "ERROR", "count": 4, "window_seconds": 60, "ts": T0_SECONDS + 120}
        ),
    ]


def test_alert_timestamp_falls_back_to_arrival_time_unless_integer(spark):
    arrival_ns = str(nanos(0))
    cases = {
        '{"level": "warn", "ts": 5}': ("warn", "5000000000"),
        '{"level": null, "ts": 5.0}': ("None", arrival_ns),
        '{"level": 17, "ts": "5"}': ("17", arrival_ns),
        '{"level": "", "ts": 5e0}': ("", arrival_ns),
        '{"ts": true}': ("UNKNOWN", arrival_ns),
        '{"ts": 1, "ts": -2, "level": "A", "level": null}': ("None", "-2000000000"),
        '{"ts": 0}': ("UNKNOWN", "0"),
        f'{{"ts": {10**40}}}': ("UNKNOWN", str(10**49)),
    }
    for row in collect_rows(
        alerts.build_push_payloads(make_messages_df(spark, list(cases)), "staging")
    ):
        level, ts_ns = cases[row["line"]]
        labels = {"pipeline": alerts.FORWARDER_LABEL, "env": "staging", "level": level}
        assert json.loads(row["payload"]) == {
            "streams": [{"stream": labels, "values": [[ts_ns, row["line"]]]}]
        }


def test_push_records_every_failure_type_as_a_row(spark):
    payloads_df = alerts.build_push_payloads(
        make_messages_df(spark, ["{}", "{}", "{}", "{}", "[]", None])
    )
    deliveries_df = alerts.push_payloads(
        payloads_df, PushTarget(endpoint=unreliable_endpoint)
    )
    assert collect_in_message_order(deliveries_df, "outcome", "status", "attempts") == [
        ("HTTP_ERROR", 503, 1),
        ("ERROR", None, 1),
        ("FAIL", 304, 1),
        ("OK", 204, 1),
        ("ERROR", None, 0),
        ("ERROR", None, 0),
    ]


@pytest.mark.parametrize(
    ("status", "outcome"), [(200, "OK"), (299, "OK"), (300, "FAIL")]
)
def test_http_endpoint_posts_json_with_configured_timeout(status, outcome):
    response = MagicMock(**{"__enter__.return_value": SimpleNamespace(status=status)})
    with patch.object(endpoints, "urlopen", return_value=response) as urlopen:
        assert PushTarget("http://store.invalid/push", 3).deliver(1, '"é"') == (
            outcome,
            status,
            1,
            None,
        )
    (request,), kwargs = urlopen.call_args
    assert (request.get_method(), request.full_url) == (
        "POST",
        "http://store.invalid/push",
    )
    assert request.data == '"é"'.encode()
    assert (request.get_header("Content-type"), kwargs) == (
        "application/json",
        {"timeout": 3},
    )
