"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from signalyard.operators import alerts, ingest, skew, validation
from signalyard.plans.catalog import discover_reports
from signalyard.sources.tables import read_table

REPORTS = discover_reports()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "alert_drilldown",
            "correlate_spikes",
            "counter_deltas",
            "divide_vectors",
            "exemplars_to_traces",
        ),
        *(
            "failed_request_timelines",
            "health_dashboard",
            "heap_leak_forecast",
            "span_tree",
            "trace_summaries",
        ),
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition(
    spark, tiny_dir, name
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(REPORTS[name](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("get_trace", "EqualTo(trace_id,"),
        ("select_logs", "EqualTo(service_name,edge-gateway)"),
        ("select_logs", "LessThan(ts_ns,"),
        ("latency_p95", "EqualTo(metric,"),
        ("health_dashboard", "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(spark, tiny_dir, name, pushed):
    scans = re.findall(
        r"PushedFilters: .*", get_executed_plan(REPORTS[name](spark, tiny_dir))
    )
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    "name",
    [
        "span_tree",
        "service_graph",
        "slowest_requests",
        "logs_to_traces",
        "span_self_time",
    ],
)
def test_large_columns_are_pruned(spark, tiny_dir, name):
    scans = re.findall(
        r"ReadSchema: .*", get_executed_plan(REPORTS[name](spark, tiny_dir))
    )
    assert scans and not any(
        re.search("attributes|resource|events", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["span_tree", "critical_path", "error_origins", "batch_records"]
)
def test_plan_has_exactly_one_shuffle(spark, tiny_dir, name):
    assert get_executed_plan(REPORTS[name](spark, tiny_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: alerts.filter_error_batches(alerts.classify_log_batches(df)),
        lambda df: validation.get_rejected_messages(df, validation.LOGS),
        lambda df: ingest.accepted(ingest.ingest_logs(df)).filter(
            "severity_number > 16"
        ),
        lambda df: ingest.quarantined(ingest.ingest_spans(df)),
        lambda df: ingest.accepted(ingest.ingest_metrics(df)),
    ],
)
def test_messages_are_parsed_once_even_when_filtered(spark, tiny_dir, operator):
    assert (
        get_executed_plan(operator(read_table(spark, tiny_dir, "log_messages"))).count(
            "parseJson"
        )
        == 1
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    key_expr = "nullif(if(id % 3 = 0, 'hot', string(id div 6)), '7') AS key"
    df = spark.range(300_000, numPartitions=16).selectExpr("id", key_expr)
    joined_df = skew.null_safe_join(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    count_df = joined_df.agg(F.count(F.col("first") + F.col("id")))
    assert count_df.collect()[0][0] == 300_000
    assert "skew=true" in get_executed_plan(count_df)


def test_duplicate_rows_of_hot_key_are_numbered_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    duplicates_df = spark.range(20_000, numPartitions=8).selectExpr(
        "'hot' AS key", "1 AS value"
    )
    numbered_df = skew.with_row_number(
        duplicates_df, ["key"], ["value"], "number", hot=True
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 20_001))
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8000
    )


def test_only_hot_key_rows_are_materialized_to_scratch_storage(spark, configure):
    configure({skew.MAX_GROUP_ROWS_CONF: "100"})
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 'hot', string(id div 6)), 'hot') AS key"
    )
    numbered_df = skew.HotKeys.among(df.select("key")).apart(
        df,
        lambda subset_df, is_hot: skew.with_row_number(
            subset_df, ["key"], ["id"], "number", is_hot
        ),
    )
    assert (
        numbered_df.count() == 3000
        and numbered_df.agg(F.max("number")).first()[0] == 1000
    )
    assert (
        spark.read.schema("id bigint")
        .parquet(*numbered_df.inputFiles())
        .filter("id IS NOT NULL")
        .count()
        == 1000
    )


@pytest.mark.parametrize(
    "name", ["counter_rate", "latency_percentiles", "health_dashboard"]
)
def test_samples_are_scanned_once_and_never_joined(spark, tiny_dir, name):
    result_df = REPORTS[name](spark, tiny_dir)
    assert result_df.collect()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "Join" not in final_plan
