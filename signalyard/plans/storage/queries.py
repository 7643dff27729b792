"""Store ingestion and maintenance jobs. Each returns a result read back from its store."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import timestamp_literal, utc_day
from signalyard.operators import logs, storage
from signalyard.sources.scratch import materialize, resolve_output_dir
from signalyard.sources.store import save_table
from signalyard.sources.tables import get_data_dir_load_id, read_table, get_table_source
from signalyard.sources.topics import DirectoryTopic
from signalyard.streaming import log_store, metric_store, rollups, trace_store
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Runner


def log_store_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream log exports into a day-partitioned store: flatten, validate, reject old records and assign labels."""
    runner = Runner.for_replay(spark, out_dir)
    store = log_store.line_store(spark, f"{runner.folder}/store")
    runner.wait(
        log_store.start_log_store(
            runner, get_table_source(data_dir, "log_messages"), store
        )
    )
    return log_store.read_log_store(store).select(
        "message_id",
        "position",
        "day",
        "ts_ns",
        *logs.STREAM_LABELS,
        "line",
        "severity_number",
        "trace_id",
    )


def metric_store_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream metric exports into a series store: rename, expand histograms, label and resample at scrape times."""
    runner = Runner.for_replay(spark, out_dir)
    store = metric_store.scrape_store(spark, f"{runner.folder}/store")
    quarantine = quarantine_store(spark, f"{runner.folder}/quarantine")
    runner.wait(
        metric_store.start_metric_store(
            runner, get_table_source(data_dir, "metric_messages"), store, quarantine
        )
    )
    return store.read().selectExpr(
        "metric", "label_text AS labels", "le", "ts", "day", "reading.value AS value"
    )


def trace_store_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Stream span exports into a trace store, merging late and duplicate spans, and return the stored traces."""
    runner = Runner.for_replay(spark, out_dir)
    store = trace_store.span_store(spark, f"{runner.folder}/store")
    quarantine = quarantine_store(spark, f"{runner.folder}/quarantine")
    runner.wait(
        trace_store.start_trace_store(
            runner, get_table_source(data_dir, "span_messages"), store, quarantine
        )
    )
    return trace_store.get_idle_traces(store, now=None).select(
        "trace_id",
        "span_count",
        "error_count",
        "service_count",
        "start_ns",
        "end_ns",
        "first_arrival",
        "last_arrival",
    )


def store_and_scan_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 1, 28, 12, 0, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 31, 0, 20, tzinfo=UTC),
    out_dir: str = "",
) -> DataFrame:
    """Write logs, samples and spans partitioned by day, then summarize a time range using partition pruning."""
    signals = {
        "logs": ("log_records", storage.LOGS),
        "metrics": ("metric_samples", storage.SAMPLES),
        "traces": ("spans", storage.SPANS),
    }
    scanned_dfs = (
        storage.scan_signal(
            _build_signal_store(spark, data_dir, out_dir, table, signal), start, end
        ).select(
            F.lit(name).alias("signal"),
            "day",
            "service_name",
            signal.nanos().alias("ns"),
        )
        for name, (table, signal) in signals.items()
    )
    return (
        reduce(DataFrame.unionByName, scanned_dfs)
        .groupBy("signal", "day", "service_name")
        .agg(
            F.count("*").alias("records"),
            F.min("ns").alias("first_ns"),
            F.max("ns").alias("last_ns"),
        )
    )


def reject_old_logs(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Write logs partitioned by outcome and count each outcome per service and arrival day.

    Records more than seven days old on arrival are marked `refused`; the rest are `accepted`.
    """
    logs_df = logs.with_age(read_table(spark, data_dir, "log_records"))
    outcome = F.when(F.col("is_too_old"), "refused").otherwise("accepted")
    saved_df = save_table(
        logs_df.withColumn("outcome", outcome),
        resolve_output_dir(spark, out_dir),
        partition_by=["outcome"],
    )
    return saved_df.groupBy(
        "service_name", utc_day("arrival_ts").alias("arrival_day")
    ).agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "refused").alias("refused"),
        F.max("age_ns").alias("max_age_ns"),
    )


def merge_late_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    second_load_from: datetime = datetime(2024, 1, 24, 6, 50, tzinfo=UTC),
    out_dir: str = "",
) -> DataFrame:
    """Merge an incremental load of late and redelivered records into a log store, deduplicating log lines."""
    logs_df = read_table(spark, data_dir, "log_records")
    is_second_load = F.col("arrival_ts") >= timestamp_literal(second_load_from)
    store = storage.open_log_entry_store(spark, resolve_output_dir(spark, out_dir))
    storage.merge_log_entries(
        store, logs_df.filter(~is_second_load), get_data_dir_load_id(data_dir, 1)
    )
    storage.merge_log_entries(
        store, logs_df.filter(is_second_load), get_data_dir_load_id(data_dir, 2)
    )
    return store.read()


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2024, 1, 31, 0, 30, tzinfo=UTC),
    days: int = storage.RETENTION_DAYS,
    out_dir: str = "",
) -> DataFrame:
    """Apply retention to a day-partitioned store and count retained and expired samples per day and metric."""
    store = _build_signal_store(
        spark, data_dir, out_dir, "metric_samples", storage.SAMPLES
    )
    before_df = materialize(
        store.read().groupBy("day", "metric").agg(F.count("*").alias("stored"))
    )
    storage.apply_retention(store, now, days)
    after_df = (
        store.read()
        .groupBy("day", "metric")
        .agg(F.count("*").alias("kept"), F.min("ts").alias("oldest_ts"))
    )
    comparison_df = before_df.join(after_df, ["day", "metric"], "left").fillna(
        {"kept": 0}
    )
    return comparison_df.selectExpr(
        "day", "metric", "kept", "stored - kept AS expired", "oldest_ts"
    )


def compact_span_store(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Compact the landing store, deduplicating spans and writing each trace to a single day partition."""
    landing_store = _build_signal_store(
        spark, data_dir, out_dir, "spans", storage.LANDED_SPANS
    )
    compacted_store = storage.open_compacted_span_store(
        spark, f"{resolve_output_dir(spark, out_dir)}/compacted"
    )
    storage.compact_spans(landing_store, compacted_store)
    landed_days = F.count_distinct("day").cast("int")
    before_df = (
        landing_store.read()
        .groupBy("trace_id")
        .agg(F.count("*").alias("rows"), landed_days.alias("landed_days"))
    )
    after_df = (
        compacted_store.read()
        .groupBy("trace_id")
        .agg(F.min("day").alias("day"), F.count("*").alias("span_count"))
    )
    return after_df.join(before_df, "trace_id").selectExpr(
        "trace_id", "day", "span_count", "rows - span_count AS removed", "landed_days"
    )


def service_error_counts_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Maintain error counts per service and event-time minute, updating earlier minutes as late data arrives."""
    runner = Runner.for_replay(spark, out_dir)
    count_store = rollups.error_count_store(spark, f"{runner.folder}/counts")
    rejected_store = rollups.refused_record_store(spark, f"{runner.folder}/refused")
    runner.wait(
        rollups.start_error_counts(
            runner,
            get_table_source(data_dir, "log_records"),
            count_store,
            rejected_store,
        )
    )
    return count_store.read().drop("day")


def store_upkeep_job(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2024, 1, 31, 0, 30, tzinfo=UTC),
    start: datetime = datetime(2024, 1, 28, 12, 0, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 31, 0, 20, tzinfo=UTC),
    batches: int = 3,
    out_dir: str = "",
) -> DataFrame:
    """Stream into the log and series stores, then reopen and compact them, expire samples and scan a time range."""
    runner = Runner.for_replay(spark, out_dir)
    line_path = f"{runner.folder}/logs"
    scrape_path = f"{runner.folder}/scrapes"
    _stream_in_batches(runner, data_dir, batches, line_path, scrape_path)
    line_store = log_store.line_store(spark, line_path)
    scrape_store = metric_store.scrape_store(spark, scrape_path)
    group_keys = ["signal", "day", "service_name"]

    def count_records(
        label: str, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        logs_df = log_store.read_log_store(line_store, start=since, end=until).select(
            F.lit("logs"), "day", "service_name"
        )
        samples_df = metric_store.stored_samples(scrape_store, since, until).select(
            F.lit("metrics"), utc_day("ts"), group_keys[-1]
        )
        return (
            logs_df.union(samples_df)
            .toDF(*group_keys)
            .groupBy(*group_keys)
            .count()
            .withColumn("read", F.lit(label))
        )

    before_df = materialize(count_records("held"))
    storage.upkeep(line_store, now)
    storage.upkeep(scrape_store, now, storage.RETENTION_DAYS)
    counts_df = before_df.union(count_records("kept")).union(
        count_records("in_range", start, end)
    )
    pivoted_df = (
        counts_df.groupBy(*group_keys)
        .pivot("read", ["held", "kept", "in_range"])
        .sum("count")
        .fillna(0)
    )
    return pivoted_df.selectExpr(
        *group_keys, "kept", "held - kept AS expired", "in_range"
    )


def _stream_in_batches(
    runner: Runner, data_dir: str, num_batches: int, line_path: str, scrape_path: str
) -> None:
    """Publish the recorded logs and metrics to topics in `num_batches` batches, running the store jobs after each."""
    spark = runner.spark
    topics = {
        table: DirectoryTopic(f"{runner.folder}/{table}")
        for table in ("log_messages", "metric_messages")
    }
    line_store = log_store.line_store(spark, line_path)
    scrape_store = metric_store.scrape_store(spark, scrape_path)
    quarantine = quarantine_store(spark, f"{runner.folder}/quarantine")
    for batch_index in range(num_batches):
        for table, topic in topics.items():
            batch_df = read_table(spark, data_dir, table).filter(
                F.pmod(F.xxhash64("message_id"), num_batches) == batch_index
            )
            topic.publish(batch_df, get_data_dir_load_id(data_dir, batch_index))
        runner.wait(
            log_store.start_log_store(runner, topics["log_messages"], line_store),
            metric_store.start_metric_store(
                runner, topics["metric_messages"], scrape_store, quarantine
            ),
        )


def _build_signal_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    table: str,
    signal: storage.SignalSpec,
) -> storage.SignalStore:
    store = storage.SignalStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/{table}", signal
    )
    storage.append_signal(
        store, read_table(spark, data_dir, table), get_data_dir_load_id(data_dir)
    )
    return store
