"""Tests that stores commit atomically, rewrite only affected partitions and never delete files they did not write."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signalyard.functions.clock import DAY
from signalyard.operators import storage
from signalyard.plans.catalog import discover_reports
from signalyard.session import ROWS_PER_TASK_CONF
from signalyard.sources import schemas
from signalyard.sources.loads import LoadId
from signalyard.sources.scratch import materialize, get_shared_dir
from signalyard.sources.store import Store
from signalyard.sources.tables import read_table
from signalyard.streaming.metric_store import scrape_store
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    nanos,
    collect_rows,
    collect_sorted_values,
)


def samples(spark, *seconds):
    return make_df(
        spark,
        schemas.METRIC_SAMPLE_SCHEMA,
        [{"metric": "up", "ts": at(second)} for second in seconds],
    )


def records(spark, *times):
    rows = [
        {
            "ts_ns": nanos(event_time),
            "arrival_ts": at(arrival_time),
            "body": "x",
            "resource": "{}",
        }
        for event_time, arrival_time in times
    ]
    return make_df(spark, schemas.LOG_RECORD_SCHEMA, rows)


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@pytest.fixture
def store(spark, tmp_path) -> storage.SignalStore:
    sample_store = storage.SignalStore(spark, str(tmp_path), storage.SAMPLES)
    storage.append_signal(
        sample_store,
        samples(spark, 0, DAY, DAY + 10, DAY + 10, 2 * DAY),
        LoadId("first"),
    )
    return sample_store


def test_append_is_idempotent_per_load_id(spark, store):
    reopened_store = storage.SignalStore(spark, store.path, storage.SAMPLES)
    storage.append_signal(reopened_store, samples(spark, 0), LoadId("first"))
    assert store.read().count() == 5
    storage.append_signal(reopened_store, samples(spark, 0), LoadId("second"))
    assert store.read().count() == 6


def test_range_scan_prunes_day_partitions(store):
    result_df = storage.scan_signal(store, at(DAY + 10), at(2 * DAY))
    assert collect_sorted_values(result_df, "ts") == [at(DAY + 10)] * 2
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "day=2024-01-02"
    }
    assert storage.scan_signal(store, at(9 * DAY), at(10 * DAY)).isEmpty()


def test_failed_write_leaves_store_unchanged(store):
    fail_on_last_day = F.when(
        F.col("day") > "2024-01-02", F.raise_error("stop")
    ).otherwise("x")
    with pytest.raises(PySparkException):
        store.replace(store.read().withColumn("metric", fail_on_last_day))
    assert collect_sorted_values(store.read(), "metric") == ["up"] * 5


def test_retention_rewrites_only_cutoff_partition(store):
    last_day_dirs = store.folders(["day=2024-01-03"])
    for _ in range(2):
        storage.apply_retention(store, now=at(16 * DAY + 10))
        assert collect_sorted_values(store.read(), "ts") == [
            at(DAY + 10),
            at(DAY + 10),
            at(2 * DAY),
        ]
        assert store.folders(["day=2024-01-03"]) == last_day_dirs
        assert store.unused_folders() == []


def test_files_from_previous_run_are_listed_as_unused_but_not_deleted(
    spark, store, tmp_path_factory
):
    previous_run_dir = shutil.copytree(
        store.path, tmp_path_factory.mktemp("earlier") / "store"
    )
    files_before = list_data_files(previous_run_dir)
    reopened_store = storage.SignalStore(spark, str(previous_run_dir), storage.SAMPLES)
    storage.apply_retention(reopened_store, now=at(99 * DAY))
    assert reopened_store.read().isEmpty()
    assert (
        list_data_files(previous_run_dir) == files_before
        and len(reopened_store.unused_folders()) == 3
    )


def test_maintenance_on_reopened_store_deletes_expired_data_and_keeps_unmanaged_files(
    spark, store
):
    unmanaged_file = Path(store.path) / "data" / "notes.txt"
    unmanaged_file.write_text("not the store's")
    reopened_store = storage.SignalStore(spark, store.path, storage.SAMPLES)
    storage.upkeep(reopened_store, now=at(17 * DAY), days=15)
    assert collect_sorted_values(reopened_store.read(), "ts") == [at(2 * DAY)]
    assert len(list_data_files(store.path)) == 1 and unmanaged_file.exists()
    compacted_dirs = reopened_store.folders()
    storage.upkeep(reopened_store, now=at(17 * DAY))
    assert reopened_store.folders() == compacted_dirs


def test_appends_write_only_new_rows_and_compaction_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("signalyard.sources.store.FAN_IN", 3)

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    sum_store = Store(spark, str(tmp_path), "id bigint, n bigint", combine=sum_by_id)
    dir_counts = []
    for batch_id in range(10):
        batch_df = spark.range(100 * batch_id, 100 * batch_id + 200, numPartitions=1)
        sum_store.append(batch_df.withColumn("n", F.lit(1)), LoadId("stream", batch_id))
        dir_counts.append(len(sum_store.folders()))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    appended_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("data/write=0w*/*.parquet")
    ]
    assert appended_row_counts == [200] * 10
    assert collect_sorted_values(
        sum_store.read().groupBy("n").count(), "n", "count"
    ) == [(1, 200), (2, 900)]


def test_late_load_merges_idempotently_into_affected_partitions_only(spark, tmp_path):
    store = storage.open_log_entry_store(spark, str(tmp_path))
    storage.merge_log_entries(
        store, records(spark, (0, 1), (DAY, DAY)), LoadId("first")
    )
    unaffected_dirs = store.folders(["day=2024-01-02"])
    for _ in range(2):
        late_df = records(spark, (0, 3 * DAY), (5, 3 * DAY), (0, 8 * DAY))
        storage.merge_log_entries(
            storage.open_log_entry_store(spark, str(tmp_path)),
            late_df,
            LoadId("second"),
        )
        assert collect_sorted_values(
            store.read(), "ts_ns", "day", "copies", "first_arrival", "last_arrival"
        ) == [
            (nanos(0), date(2024, 1, 1), 2, at(1), at(3 * DAY)),
            (nanos(5), date(2024, 1, 1), 1, at(3 * DAY), at(3 * DAY)),
            (nanos(DAY), date(2024, 1, 2), 1, at(DAY), at(DAY)),
        ]
    assert store.folders(["day=2024-01-02"]) == unaffected_dirs


def test_in_place_span_compaction_is_idempotent(spark, odd_dir, tmp_path):
    landing_store = storage.SignalStore(
        spark, str(tmp_path / "landed"), storage.LANDED_SPANS
    )
    compacted_store = storage.open_compacted_span_store(
        spark, str(tmp_path / "compacted")
    )
    storage.append_signal(
        landing_store, read_table(spark, odd_dir, "spans"), LoadId("spans")
    )
    storage.compact_spans(landing_store, compacted_store)
    first_pass_df = materialize(compacted_store.read())
    storage.compact_spans(compacted_store, compacted_store)
    assert (
        first_pass_df.columns == landing_store.read().columns
        and first_pass_df.count() == compacted_store.read().count()
    )
    assert first_pass_df.exceptAll(compacted_store.read()).isEmpty()
    for file in list_data_files(compacted_store.path):
        trace_ids = pq.read_table(file)["trace_id"].to_pylist()
        assert trace_ids == sorted(trace_ids)


@pytest.mark.parametrize(
    "name",
    [
        *("app_log_export_job", "downsample_series_job", "error_alerts"),
        *("merge_late_logs", "reject_old_logs", "store_and_scan_signals"),
    ],
)
def test_job_rerun_is_idempotent(spark, tiny_dir, tmp_path, name):
    first_run, second_run = (
        collect_rows(discover_reports()[name](spark, tiny_dir, out_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first_run
    assert_same_rows(second_run, first_run)


def test_new_input_directory_appends_to_existing_output(
    spark, tiny_dir, odd_dir, tmp_path
):
    for folder in (tiny_dir, odd_dir, f"{tiny_dir}/"):
        published_df = discover_reports()["app_log_export_job"](
            spark, folder, out_dir=str(tmp_path)
        )
    expected_count = sum(
        read_table(spark, folder, "app_logs").count() for folder in (tiny_dir, odd_dir)
    )
    assert sum(collect_sorted_values(published_df, "records")) == expected_count


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_skewed_scrape_hour_is_merged_and_sorted_in_bounded_tasks(
    spark, tmp_path, configure
):
    configure({ROWS_PER_TASK_CONF: "500"})
    store = scrape_store(spark, str(tmp_path))

    def make_scrapes_df(version: int, seconds=(*range(0, 300, 15), 3600)):
        reading = {
            "ts_ns": version,
            "message_id": version,
            "position": 0,
            "value": float(version),
        }
        series_rows = [
            {
                "metric": "up",
                "labels": f'{{"n":"{n}"}}' if n else None,
                "reading": reading,
            }
            for n in range(300)
        ]
        rows = [row | {"ts": at(second)} for row in series_rows for second in seconds]
        return store.dated(make_df(spark, store.signal.schema, rows))

    def get_max_rows_per_file() -> int:
        return max(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    for version in (1, 2):
        store.append(
            store.balanced(make_scrapes_df(version)), LoadId("exports", version)
        )
    assert get_max_rows_per_file() < 1000
    assert (
        max(
            collect_sorted_values(
                store.read().groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 1000
    )
    storage.upkeep(store, at(DAY + 30), days=1)
    assert get_max_rows_per_file() < 1000
    expected_df = make_scrapes_df(2, (*range(30, 300, 15), 3600))
    assert sorted(map(str, collect_rows(store.read()))) == sorted(
        map(str, collect_rows(expected_df))
    )
