"""Tests for rates, range vectors, quantiles and threshold colours against hand-computed values."""

import json
import math

import pytest
from pyspark.sql import functions as F

from signalyard.functions.labels import format_legend, parse_labels
from signalyard.functions.thresholds import threshold_status
from signalyard.operators import dashboard, histograms, points, series
from signalyard.operators.chunks import TimeGrid
from signalyard.sources.schemas import METRIC_SAMPLE_SCHEMA
from tests.support import at, make_df, collect_rows, collect_sorted_values


def samples(spark, values_by_metric: dict[str, dict[float, float]]):
    rows = [
        {"metric": metric, "labels": "{}", "ts": at(second), "value": value}
        for metric, values in values_by_metric.items()
        for second, value in values.items()
    ]
    return make_df(spark, METRIC_SAMPLE_SCHEMA, rows)


def test_counter_rate(spark):
    cases = {
        "steady": ({15: 100, 30: 130, 45: 160, 60: 190}, 2.0),
        "reset": ({15: 100, 30: 130, 45: 15, 60: 60}, 2.0),
        "not stretched below zero": ({15: 0, 30: 30, 45: 60, 60: 90}, 1.5),
        "starts late": ({45: 100, 60: 130}, 0.75),
        "idle": ({15: 5, 30: 5}, 0.0),
        "left edge is open": ({0: 70, 60: 190}, None),
        "drop from outside the range": (
            {0: 900, 15: 100, 30: 130, 45: 160, 60: 190},
            2.0,
        ),
        "head of exactly 1.1 gaps": ({22: 100, 42: 120}, 0.8),
        "NaN is skipped": ({15: 100, 30: math.nan, 45: math.inf, 60: 190}, 2.0),
    }
    input_df = samples(spark, {name: values for name, (values, _) in cases.items()})
    rates = dict(
        collect_sorted_values(
            series.counter_rate(input_df, TimeGrid(15, at(60), at(60))),
            "metric",
            "value",
        )
    )
    assert rates == pytest.approx(
        {name: rate for name, (_, rate) in cases.items() if rate is not None}
    )


@pytest.mark.parametrize(
    ("step", "reach"), [(15, 300), (7, 45), (600, 300), (60, 4000)]
)
def test_range_vector_selects_samples_in_lookback_window_for_any_step(
    spark, step, reach
):
    seconds = [-1800, -0.5, 0, 14, 1499.999999, 1500, 1799, 1800, 1800.000001, 9000]
    result_df = series.range_vector(
        samples(spark, {"m": {second: second for second in seconds}}),
        TimeGrid(step),
        reach,
    )
    eval_times = (
        second for second in range(-1800, 13001) if at(second).timestamp() % step == 0
    )
    expected = {
        at(end): [second for second in seconds if end - reach < second <= end]
        for end in eval_times
    }
    assert collect_sorted_values(result_df, "eval_ts", "values") == [
        (end, values) for end, values in expected.items() if values
    ]


def test_counter_rate_handles_dense_series_with_many_resets(spark):
    sawtooth_df = spark.range(1, 60_001).selectExpr(
        "'m' AS metric",
        "'s' AS service_name",
        "'{}' AS labels",
        "timestamp_millis(id) AS ts",
        "double(id % 10 + 1) AS value",
    )
    [rate] = collect_sorted_values(
        series.counter_rate(sawtooth_df, TimeGrid(60)), "value"
    )
    assert rate == pytest.approx(1000)


def test_deduplication_keeps_distinct_label_sets_with_same_label_text(spark):
    label_jsons = ['{"a":"1","b":"2"}', '{"b": "2", "a": "\\u0031"}', '{"a":"1,b=2"}']
    input_df = make_df(
        spark,
        METRIC_SAMPLE_SCHEMA,
        [
            {"metric": "m", "labels": labels, "ts": at(0), "value": 1.0}
            for labels in label_jsons
        ],
    )
    assert collect_sorted_values(
        series.deduplicate_samples(input_df), "label_text"
    ) == ["a=1,b=2", "a=1,b=2"]


def test_histogram_quantile(spark):
    typical_counts = {50: 20, 100: 60, 250: 96, 500: 98, math.inf: 100}
    cases = {
        "usual": (typical_counts, [25, 87.5, 245.833333, 500]),
        "empty": (dict.fromkeys(typical_counts, 0), [math.nan] * 4),
        "no infinite bucket": ({50: 20, 100: 60}, [math.nan] * 4),
        "single bucket": ({math.inf: 5}, [math.nan] * 4),
        "first bound is zero": ({0: 60, 10: 100, math.inf: 100}, [0, 0, 8.75, 9.75]),
        "a count falls": ({10: 50, 20: 40, 30: 100, math.inf: 90}, [2, 10, 29, 29.8]),
    }
    rows = [
        {"name": name, "le": le, "value": n}
        for name, (counts, _) in cases.items()
        for le, n in counts.items()
    ]
    buckets_df = make_df(
        spark,
        "name string, le double, value double",
        [*rows, {"name": "unreadable", "value": 1}],
    )
    actual = collect_sorted_values(
        histograms.histogram_quantile(buckets_df, ["name"], [0.1, 0.5, 0.95, 0.99]),
        "name",
        "q",
        "value",
    )
    expected = [value for name in sorted(cases) for value in cases[name][1]]
    assert [value for _, _, value in actual] == pytest.approx(expected, nan_ok=True)


def test_threshold_status_rounds_to_six_decimals(spark):
    cases = [
        (4.99, "green"),
        (4.9999994, "green"),
        (4.9999995, "yellow"),
        (14.99, "yellow"),
        (15, "red"),
    ]
    cases += [(math.inf, "red"), (math.nan, None), (None, None)]
    input_df = make_df(
        spark,
        "value double, wanted string",
        [{"value": value, "wanted": expected} for value, expected in cases],
    )
    result_df = input_df.withColumn(
        "status", threshold_status("value", dashboard.ERROR_PERCENT_THRESHOLDS)
    )
    assert all(row["status"] == row["wanted"] for row in collect_rows(result_df))


def test_format_legend_renders_missing_labels_as_empty(spark):
    legend = format_legend(
        parse_labels(F.lit(json.dumps({"code": "503"}))), "HTTP {{ code }} on {{host}}!"
    )
    assert spark.range(1).select(legend).first()[0] == "HTTP 503 on !"


def test_attach_target_labels_prefixes_conflicting_labels(spark):
    original_labels = {
        "job": "api",
        "exported_job": "older",
        "exported_instance": "kept",
    }
    input_df = make_df(
        spark, "labels map<string, string>", [{"labels": original_labels}]
    )
    [row] = collect_rows(
        points.attach_target_labels(input_df, {"job": "collector", "instance": "c:1"})
    )
    assert row["labels"] == {
        "exported_job": "api",
        "exported_instance": "kept",
        "job": "collector",
        "instance": "c:1",
    }
