"""Detect scrape target outages and process restarts from metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import MICROS_PER_SECOND
from signalyard.operators.series import (
    LOOKBACK_SECONDS,
    is_counter,
    select_series,
    with_previous_sample,
)

# The series that is 1 after a successful scrape and 0 after a failed one.
SCRAPE_HEALTH_METRIC = "up"


def detect_target_outages(
    samples: DataFrame, max_gap_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return one row per run of failed scrapes, from the first failure to the successful scrape at `recovered_ts`.

    A gap of more than `max_gap_seconds` between scrapes ends a run, since the target's state during the gap
    is unknown. `recovered_ts` is null in that case, and also when there is no later scrape. Only samples that
    start or end a run are passed to the window function.
    """
    is_down = F.col("value") == 0
    is_within_gap = (
        F.unix_micros("ts") - F.unix_micros("prev_ts")
        <= max_gap_seconds * MICROS_PER_SECOND
    )
    continues_run = is_within_gap & (is_down == (F.col("prev_value") == 0))
    transitions = with_previous_sample(
        select_series(samples, SCRAPE_HEALTH_METRIC)
    ).filter(~continues_run.eqNullSafe(True))
    series_window = Window.partitionBy("service_name", "label_json").orderBy("ts")
    return (
        transitions.withColumn(
            "recovered_ts",
            F.lead(F.when(is_within_gap, F.col("ts"))).over(series_window),
        )
        .filter(is_down)
        .select(
            "service_name", "label_text", F.col("ts").alias("down_ts"), "recovered_ts"
        )
    )


def detect_process_restarts(samples: DataFrame) -> DataFrame:
    """Return the scrapes where most of a process's `counters` reset since its previous scrape at `last_seen_ts`.

    Only counters that were above zero at that previous scrape are considered. A counter that reappears
    after a gap may be lower because of a much earlier restart.
    """
    process_keys = ["service_name", "instance_id"]
    instance_id = F.col("labels")["exported_instance"]
    counters = with_previous_sample(samples.filter(is_counter())).withColumn(
        "instance_id", instance_id
    )
    was_positive = F.col("prev_value") > 0
    reset_counts = counters.groupBy(
        *process_keys, "ts", F.col("prev_ts").alias("last_seen_ts")
    ).agg(
        F.count_if(was_positive).alias("counters"),
        F.count_if(was_positive & (F.col("value") < F.col("prev_value"))).alias(
            "reset_counters"
        ),
    )
    preceding_window = (
        Window.partitionBy(*process_keys)
        .orderBy(F.unix_micros("ts"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    scrapes = reset_counts.withColumn(
        "previous_scrape", F.max("ts").over(preceding_window)
    )
    return scrapes.filter(
        "last_seen_ts = previous_scrape AND 2 * reset_counters > counters"
    ).drop("previous_scrape")
