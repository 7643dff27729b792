"""Reports over raw measurements, metric points and series samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import empty_if_null
from signalyard.functions.labels import parse_labels
from signalyard.operators import (
    availability,
    downsampling,
    forecast,
    intake,
    points,
    series,
)
from signalyard.operators.dashboard import (
    HEAP_LIMIT,
    HEAP_USED,
    LOOP_DELAY_P99,
    REQUEST_BUCKETS,
    REQUEST_COUNT,
)
from signalyard.operators.histograms import compute_scrape_quantiles
from signalyard.sources.scratch import resolve_output_dir
from signalyard.sources.tables import read_table, get_table_source
from signalyard.streaming import rollups
from signalyard.streaming.runner import Runner


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request durations into a cumulative histogram per process and ten-second export interval."""
    histograms_df = points.duration_histogram(
        read_table(spark, data_dir, "request_timings")
    )
    bucket_counts_csv = F.concat_ws(",", F.col("bucket_counts").cast("array<string>"))
    return histograms_df.drop("start_ts").withColumn("bucket_counts", bucket_counts_csv)


def interval_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event loop delays into p50 and p99 gauges per process and ten-second export interval."""
    return points.interval_percentiles(read_table(spark, data_dir, "loop_delays"))


def service_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per service and hour, which cannot be derived from per-process gauges."""
    return points.estimate_service_delay_percentiles(
        read_table(spark, data_dir, "loop_delays")
    )


def metrics_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert points into named series samples, expanding histograms into buckets, count and sum."""
    points_df = read_table(spark, data_dir, "metric_points", spread=True)
    series_points_df = points.with_series_identity(
        points_df.withColumn("attributes", parse_labels("attributes"))
    )
    return points.metrics_to_samples(series_points_df).select(
        "metric", _label_text_column(), "le", "ts", "value"
    )


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample gauges and sums from the 10-second push interval to the 15-second scrape interval by forward fill."""
    return points.resample_series(
        read_table(spark, data_dir, "metric_points")
    ).selectExpr(
        "name",
        *points.PROCESS_KEYS,
        "label_text AS attributes",
        "eval_ts AS scrape_ts",
        "sample_ts AS point_ts",
        "value",
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the collector's 5xx response counters by metric name, label equality and label regex."""
    filtered_df = series.select_series(
        _samples(spark, data_dir),
        REQUEST_COUNT,
        equals={"job": "otel-collector"},
        matches={"http_status_code": "5.."},
    )
    return series.deduplicate_samples(filtered_df).select(
        "service_name", _label_text_column(), "ts", "value"
    )


def instant_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series at each evaluation step, with a five-minute lookback."""
    vector_df = series.instant_vector(_samples(spark, data_dir))
    return vector_df.select(
        "metric", "service_name", _label_text_column(), "eval_ts", "sample_ts", "value"
    )


def range_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each gauge over a trailing five-minute window at each evaluation step."""
    return series.compute_range_aggregates(
        _samples(spark, data_dir).filter(~series.is_counter())
    ).select(
        "metric",
        "service_name",
        _label_text_column(),
        "eval_ts",
        "samples",
        "min_value",
        "max_value",
        "avg_value",
    )


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase between consecutive counter samples and flag counter resets."""
    return series.counter_deltas(
        _samples(spark, data_dir).filter(series.is_counter())
    ).select(
        "metric",
        "service_name",
        _label_text_column(),
        "ts",
        "value",
        "prev_ts",
        "delta",
        "is_reset",
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a one-minute sliding window, adjusted for resets."""
    rates_df = series.counter_rate(
        _samples(spark, data_dir).filter(series.is_counter())
    )
    return rates_df.select(
        "metric", "service_name", _label_text_column(), "eval_ts", "value"
    )


def sum_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum heap usage across all processes, grouped by heap space."""
    heap_space = empty_if_null(F.col("labels")["v8js_heap_space_name"]).alias("space")
    return series.sum_series(_readings(spark, data_dir, HEAP_USED), heap_space)


def divide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heap usage as a percentage of the heap limit for each series."""
    scaled_usage_df = series.scale_vector(_readings(spark, data_dir, HEAP_USED), 100)
    usage_percent_df = series.divide_vectors(
        scaled_usage_df, _readings(spark, data_dir, HEAP_LIMIT)
    )
    return usage_percent_df.select(
        "service_name", _label_text_column(), "eval_ts", "value"
    )


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid sample of each series, as shown in a dashboard stat panel."""
    return series.get_latest_valid_samples(_samples(spark, data_dir)).select(
        "metric", "service_name", _label_text_column(), "ts", "value"
    )


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank processes by descending event loop delay at each evaluation step."""
    ranked_df = series.rank_series(
        series.select_series(_samples(spark, data_dir), LOOP_DELAY_P99)
    )
    return ranked_df.select(
        "eval_ts",
        "service_name",
        _label_text_column(),
        "value",
        F.col("rank").cast("int"),
    )


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each process's latency quantiles since startup from the histogram buckets of each scrape."""
    buckets_df = series.select_series(_samples(spark, data_dir), REQUEST_BUCKETS)
    return compute_scrape_quantiles(buckets_df, [0.5, 0.95, 0.99]).select(
        "service_name", _label_text_column(), "ts", "q", "value"
    )


def heap_leak_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each process's heap usage and forecast when it will reach the limit."""
    column_mapping = {
        "label_text": "labels",
        "slope": "bytes_per_second",
        "fitted": "fitted_bytes",
        "limit": "limit_bytes",
    }
    return forecast.forecast_exhaustion(
        _samples(spark, data_dir), HEAP_USED, HEAP_LIMIT
    ).withColumnsRenamed(column_mapping)


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outage intervals per scrape target, to distinguish missing data from an idle service."""
    return availability.detect_target_outages(
        _samples(spark, data_dir)
    ).withColumnRenamed("label_text", "labels")


def process_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect process restarts from counters that reset in the same scrape."""
    return availability.detect_process_restarts(_samples(spark, data_dir))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each label and attribute, to find keys that must not be indexed."""
    logs_df = read_table(spark, data_dir, "log_records")
    return intake.estimate_label_cardinality(
        {
            "log_resource": logs_df.select("resource"),
            "log_attributes": logs_df.select("attributes"),
            "sample_labels": _samples(spark, data_dir).select("labels"),
        }
    )


def active_series_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Count distinct series per service and hour from the sample stream, to detect cardinality explosions."""
    runner = Runner.for_replay(spark, out_dir)
    store = rollups.active_series_store(spark, f"{runner.folder}/published")
    runner.wait(
        rollups.start_active_series(
            runner, get_table_source(data_dir, "metric_samples"), store
        )
    )
    return store.read().select("service_name", "hour_start", "samples", "active_series")


def downsample_series_job(
    spark: SparkSession, data_dir: str, *, out_dir: str = ""
) -> DataFrame:
    """Downsample each series into stored five-minute and hourly rollups, retained longer than the raw samples."""
    store = downsampling.open_summary_store(spark, resolve_output_dir(spark, out_dir))
    downsampling.write_summaries(
        store, downsampling.downsample(_samples(spark, data_dir))
    )
    return store.read().drop("day")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _readings(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return series.instant_vector(
        series.select_series(_samples(spark, data_dir), metric)
    )


def _label_text_column() -> Column:
    return F.col("label_text").alias("labels")
