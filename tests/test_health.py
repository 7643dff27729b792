"""Tests for restarts, outages, clock skew and alert rates, using synthetic data with known results."""

import json

import pytest

from signalyard.operators import availability, dependencies, logs
from signalyard.sources import schemas
from tests.support import (
    T0_SECONDS,
    at,
    make_df,
    make_messages_df,
    collect_sorted_values,
)

NANOS_PER_MILLI = 10**6


def samples(spark, values_by_metric: dict[str, dict[float, float]]):
    rows = [
        {
            "metric": metric,
            "labels": '{"exported_instance":"a"}',
            "ts": at(second),
            "value": value,
        }
        for metric, values in values_by_metric.items()
        for second, value in values.items()
    ]
    return make_df(spark, schemas.METRIC_SAMPLE_SCHEMA, rows)


def test_late_or_isolated_counter_reset_is_not_a_second_restart(spark):
    counters = {
        "requests_total": {0: 50, 15: 2, 30: 9, 45: 12, 60: 20},
        "tasks_total": {0: 70, 15: 1, 30: 4, 45: 8, 60: 9},
        "idle_total": {0: 0, 15: 0, 30: 0, 45: 0, 60: 0},
        "rare_total": {0: 30, 45: 2, 60: 1},
    }
    restarts_df = availability.detect_process_restarts(samples(spark, counters))
    assert collect_sorted_values(
        restarts_df, "ts", "last_seen_ts", "counters", "reset_counters"
    ) == [(at(15), at(0), 2, 2)]


def test_scrape_gap_ends_outage(spark):
    scrapes = {
        0: 1,
        15: 0,
        30: 0,
        45: 1,
        60: 0,
        360: 0,
        9000: 0,
        9015: 1,
        9030: 0,
        20000: 1,
    }
    outages_df = availability.detect_target_outages(samples(spark, {"up": scrapes}))
    expected = {at(15): at(45), at(60): None, at(9000): at(9015), at(9030): None}
    assert (
        dict(collect_sorted_values(outages_df, "down_ts", "recovered_ts")) == expected
    )


def test_clock_skew_detects_offset_and_ignores_outlier_child_span(spark):
    rows = []
    for callee, offset_ms in (("in step", 0), ("ahead", 7), ("behind", -30)):
        for call_index in range(20):
            start_ms = 10 + offset_ms
            end_ms = (10_000 if call_index == 0 else 90) + offset_ms
            trace = {"trace_id": f"{callee} {call_index}"}
            rows.append(
                trace
                | {
                    "span_id": "p",
                    "service_name": "shop",
                    "start_ns": 0,
                    "end_ns": 100 * NANOS_PER_MILLI,
                }
            )
            child = {"span_id": "c", "parent_span_id": "p", "service_name": callee}
            rows.append(
                trace
                | child
                | {
                    "start_ns": start_ms * NANOS_PER_MILLI,
                    "end_ns": end_ms * NANOS_PER_MILLI,
                }
            )
    clock_skew_df = dependencies.estimate_clock_skew(
        make_df(spark, schemas.SPAN_SCHEMA, rows)
    )
    assert collect_sorted_values(
        clock_skew_df, "callee", "early_calls", "outlasting_calls", "skew_ms"
    ) == [
        ("ahead", 0, 1, 7.0),
        ("behind", 20, 1, -30.0),
        ("in step", 0, 1, 0.0),
    ]


def test_alert_is_counted_in_next_four_evaluation_steps(spark):
    alerts = [
        json.dumps({"level": "ERROR", "ts": T0_SECONDS + second}) for second in (15, 16)
    ]
    rates = collect_sorted_values(
        logs.compute_alert_rate(make_messages_df(spark, [*alerts, "[]"])),
        "level",
        "eval_ts",
        "alerts",
        "rate",
    )
    expected_counts = {15: 1, 30: 2, 45: 2, 60: 2, 75: 1}
    assert rates == [
        ("ERROR", at(second), count, pytest.approx(count / 60))
        for second, count in expected_counts.items()
    ]
