"""Check that every report with a reference SQL definition returns exactly the same rows as that query."""

import pytest

from signalyard.operators.chunks import CHUNK_SECONDS_CONF
from signalyard.plans.catalog import discover_reports
from signalyard.plans.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql

REPORTS = discover_reports()

SKEW_AWARE_REPORTS = [
    "critical_path",
    "error_origins",
    "failed_request_timelines",
    "interval_percentiles",
    "log_search_to_traces",
    "rank_series",
    "route_health",
    "span_self_time",
    "span_tree",
]


@pytest.mark.parametrize("name", [name for name in REPORTS if has_definition(name)])
def test_report_matches_reference_sql(spark, data_dir, name):
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows
    assert_same_rows(REPORTS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SKEW_AWARE_REPORTS)
@pytest.mark.usefixtures("hot_keys")
def test_hot_key_splitting_does_not_change_results(spark, data_dir, name):
    assert_same_rows(REPORTS[name](spark, data_dir), run_reference_sql(data_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "counter_deltas",
        "counter_rate",
        "heap_leak_forecast",
        "histogram_quantile",
        "instant_vector",
    ],
)
def test_series_chunk_duration_does_not_change_results(spark, odd_dir, configure, name):
    configure({CHUNK_SECONDS_CONF: "40"})
    assert_same_rows(REPORTS[name](spark, odd_dir), run_reference_sql(odd_dir, name))
