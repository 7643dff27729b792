"""Check that sketch-based approximations stay within their documented error bounds."""

import math

import pytest

from signalyard.operators import intake
from signalyard.operators.skew import approx_percentile_aggregates
from signalyard.plans.correlation.queries import ingest_lag_percentiles
from signalyard.plans.metrics import queries as metrics
from signalyard.plans.traces.queries import span_latency_percentiles
from tests.support import collect_rows, run_sql

SPAN_DURATIONS_SQL = """
    SELECT service_name, name, list(greatest(end_ns - start_ns, 0)) AS exact
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM spans ORDER BY arrival_ts) GROUP BY ALL"""

LOOP_DELAYS_SQL = """
    SELECT service_name, date_trunc('hour', ts) AS hour_start, list(delay_ns) AS exact
    FROM loop_delays WHERE delay_ns >= 0 GROUP BY ALL"""

LAGS_SQL = """
    SELECT signal, service_name, list(epoch_us(arrival_ts) * 1000 - own) AS exact
    FROM (SELECT 'logs' AS signal, service_name, arrival_ts, ts_ns AS own FROM log_records WHERE ts_ns <> 0
          UNION ALL SELECT 'traces', service_name, arrival_ts, end_ns FROM spans
          UNION ALL SELECT 'metrics', service_name, arrival_ts, epoch_us(ts) * 1000 FROM metric_points)
    GROUP BY ALL"""

LABEL_VALUES_SQL = """
    SELECT source, entry.key AS label, list(entry.value) AS exact
    FROM (SELECT source, unnest(map_entries(text::JSON::MAP(TEXT, TEXT))) AS entry
          FROM (SELECT 'log_resource' AS source, resource AS text FROM log_records
                UNION ALL SELECT 'log_attributes', attributes FROM log_records
                UNION ALL SELECT 'sample_labels', labels FROM metric_samples))
    GROUP BY ALL"""

SERIES_NAMES_SQL = """
    SELECT service_name, date_trunc('hour', ts) AS hour_start,
           list(metric || list_sort(map_entries(labels::JSON::MAP(TEXT, TEXT)))::TEXT) AS exact
    FROM metric_samples GROUP BY ALL"""


def pair_with_exact_values(result_df, data_dir, sql):
    """Pair each result row with the sorted exact values of its group. The first two columns are the grouping key."""
    values_by_key = {
        tuple(row.values())[:2]: sorted(row["exact"])
        for row in collect_rows(run_sql(data_dir, sql))
    }
    pairs = [
        (row, values_by_key.pop(tuple(row.values())[:2]))
        for row in collect_rows(result_df)
    ]
    assert pairs and not values_by_key
    return pairs


def is_within_half_a_percent_of_rank(estimate, ordered, quantile) -> bool:
    size = len(ordered)
    min_rank = math.floor((quantile - 0.005) * size)
    max_rank = math.ceil((quantile + 0.005) * size) + 1
    return ordered[max(min_rank, 1) - 1] <= estimate <= ordered[min(max_rank, size) - 1]


def is_close_count(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize(
    ("report", "sql", "count"),
    [
        (span_latency_percentiles, SPAN_DURATIONS_SQL, "span_count"),
        (metrics.service_delay_percentiles, LOOP_DELAYS_SQL, "readings"),
        (ingest_lag_percentiles, LAGS_SQL, "records"),
    ],
    ids=["spans", "delays", "lags"],
)
def test_approx_percentiles_are_within_error_bounds(
    spark, data_dir, report, sql, count
):
    for row, exact_values in pair_with_exact_values(
        report(spark, data_dir), data_dir, sql
    ):
        assert row[count] == len(exact_values)
        assert all(
            value == exact_values[-1]
            for name, value in row.items()
            if name.startswith("max")
        )
        estimates = {
            int(name[1:3]) / 100: value
            for name, value in row.items()
            if name.startswith("p")
        }
        assert list(estimates.values()) == sorted(estimates.values())
        assert all(
            is_within_half_a_percent_of_rank(value, exact_values, quantile)
            for quantile, value in estimates.items()
        )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (metrics.label_cardinality, LABEL_VALUES_SQL),
        (metrics.active_series_stream, SERIES_NAMES_SQL),
    ],
    ids=["labels", "series"],
)
def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir, report, sql):
    for row, exact_values in pair_with_exact_values(
        report(spark, data_dir), data_dir, sql
    ):
        _, _, total_count, distinct_count = row.values()
        assert total_count == len(exact_values) and is_close_count(
            distinct_count, len(set(exact_values))
        )


def test_merged_sketches_of_large_group_are_within_error_bounds(spark):
    size = 300_000
    numbers_df = spark.range(size, numPartitions=50).selectExpr(
        f"id * 7919 % {size} AS n"
    )
    estimates = numbers_df.agg(
        *approx_percentile_aggregates("n", {"p50": 0.5, "p99": 0.99})
    ).first()
    assert all(
        map(is_within_half_a_percent_of_rank, estimates, [range(size)] * 2, [0.5, 0.99])
    )
    [row] = collect_rows(
        intake.estimate_label_cardinality(
            {"ids": numbers_df.selectExpr("to_json(map('id', string(n)))")}
        )
    )
    assert is_close_count(row["distinct_values"], size)
