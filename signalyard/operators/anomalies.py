"""Detect abnormally slow spans using a log-normal latency model per operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.skew import null_safe_join
from signalyard.operators.spans import SPAN_KEY, duration_ns
from signalyard.sources.store import Store

OPERATION_KEY = ("service_name", "name")
MODEL_SCHEMA = (
    "service_name string, name string, spans bigint, mean double, deviation double"
)


def model_store(spark: SparkSession, path: str) -> Store:
    """Return the store of trained models, used to score new spans without retraining."""
    return Store(spark, path, MODEL_SCHEMA)


def train_latency_models(spans: DataFrame, min_spans: int = 5) -> DataFrame:
    """Fit the mean and standard deviation of log duration per operation with enough spans and nonzero variance."""
    log_duration = F.log("duration_ns")
    models = (
        _with_positive_duration(spans)
        .groupBy(*OPERATION_KEY)
        .agg(
            F.count("*").alias("spans"),
            F.avg(log_duration).alias("mean"),
            F.stddev_samp(log_duration).alias("deviation"),
            (F.min("duration_ns") < F.max("duration_ns")).alias("varies"),
        )
    )
    return models.filter(F.col("varies") & (F.col("spans") >= min_spans)).drop("varies")


def score_latency(
    spans: DataFrame, models: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Compute each span's `score` as the z-score of its log duration, or null if its operation has no model."""
    z_score = F.try_divide(F.log("duration_ns") - F.col("mean"), "deviation")
    return null_safe_join(_with_positive_duration(spans), models, OPERATION_KEY).select(
        *SPAN_KEY,
        *OPERATION_KEY,
        "duration_ns",
        F.exp("mean").alias("typical_ns"),
        z_score.alias("score"),
        F.coalesce(z_score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def _with_positive_duration(spans: DataFrame) -> DataFrame:
    return spans.withColumn("duration_ns", duration_ns()).filter("duration_ns > 0")
