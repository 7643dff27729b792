"""Compute the nine panels of the service health dashboard for all services."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import EPOCH, MINUTE
from signalyard.functions.columns import (
    ieee_divide,
    is_finite,
    lookup,
    with_columns_no_pushdown,
)
from signalyard.functions.labels import format_legend
from signalyard.functions.thresholds import Thresholds, threshold_status
from signalyard.operators import histograms, series
from signalyard.operators.chunks import TimeGrid, SlidingWindows

# The metrics that the panels read.
REQUEST_COUNT = "otel_http_client_duration_milliseconds_count"
REQUEST_BUCKETS = "otel_http_client_duration_milliseconds_bucket"
LOOP_DELAY_P50 = "otel_nodejs_eventloop_delay_p50_seconds"
LOOP_DELAY_P99 = "otel_nodejs_eventloop_delay_p99_seconds"
HEAP_USED = "otel_v8js_memory_heap_used_bytes"
HEAP_LIMIT = "otel_v8js_memory_heap_limit_bytes"

# Legends for panels with multiple series.
STATUS_LEGEND = "HTTP {{http_status_code}}"
LATENCY_LEGENDS = {0.5: "p50 (median)", 0.95: "p95", 0.99: "p99"}
LOOP_DELAY_LEGENDS = {LOOP_DELAY_P50: "p50", LOOP_DELAY_P99: "p99"}
HEAP_LEGENDS = {HEAP_USED: "Heap Used", HEAP_LIMIT: "Heap Limit"}

# Panel colour thresholds, in requests per second, percent, errors per second and milliseconds.
THROUGHPUT_THRESHOLDS = Thresholds("blue", ((0.1, "green"),))
ERROR_PERCENT_THRESHOLDS = Thresholds("green", ((5, "yellow"), (15, "red")))
ERROR_RATE_THRESHOLDS = Thresholds("green", ((0.01, "red"),))
LATENCY_THRESHOLDS = Thresholds("green", ((100, "yellow"), (500, "red")))
LOOP_DELAY_THRESHOLDS = Thresholds("green", ((10, "yellow"), (50, "red")))

DISPLAY_WINDOW_SECONDS = 30 * MINUTE
# Lookback window for each metric at every step.
RANGE_SECONDS = {
    REQUEST_COUNT: MINUTE,
    REQUEST_BUCKETS: 5 * MINUTE,
    **dict.fromkeys([*LOOP_DELAY_LEGENDS, *HEAP_LEGENDS], series.LOOKBACK_SECONDS),
}
# Total sample history the dashboard needs before its end time.
HISTORY_SECONDS = DISPLAY_WINDOW_SECONDS + max(RANGE_SECONDS.values())

PANEL_SCHEMA = """
    panel int, service_name string, labels string, legend string, eval_ts timestamp, value double, status string"""


@dataclass(frozen=True)
class Panel:
    """A dashboard panel. Tiles show only the latest value of each series; other panels show every step."""

    title: str
    colours: Thresholds | None = None
    is_tile: bool = False


PANELS = {
    1: Panel("requests per second", THROUGHPUT_THRESHOLDS, is_tile=True),
    2: Panel("error rate percent", ERROR_PERCENT_THRESHOLDS, is_tile=True),
    3: Panel("latency p95", LATENCY_THRESHOLDS, is_tile=True),
    4: Panel("event loop p99", LOOP_DELAY_THRESHOLDS, is_tile=True),
    5: Panel("throughput by status"),
    6: Panel("server errors per second", ERROR_RATE_THRESHOLDS),
    7: Panel("latency percentiles"),
    8: Panel("event loop delay", LOOP_DELAY_THRESHOLDS),
    9: Panel("heap used vs limit"),
}


class _PanelSeriesBuilder:
    """Build panel series for the given metrics, scanning and chunking their samples only once."""

    def __init__(self, samples: DataFrame, grid: TimeGrid, *metrics: str) -> None:
        # Gauges may display NaN, but counter rates skip non-finite values.
        valid_samples = series.select_series(samples, *metrics).filter(
            ~series.is_counter() | is_finite("value")
        )
        chunks = SlidingWindows(
            grid, max(RANGE_SECONDS[metric] for metric in metrics)
        ).pack(valid_samples)
        # Prevent pushdown of each series' metric filter to the scan, so all series can reuse one shuffle.
        self._chunks = with_columns_no_pushdown(
            chunks.withColumnRenamed("metric", "name"), metric=F.col("name")
        )
        self._grid = grid

    def request_rates(self) -> DataFrame:
        return self._rates(REQUEST_COUNT).withColumns(
            {
                "legend": format_legend("labels", STATUS_LEGEND),
                "is_failure": series.label_fullmatch(
                    F.col("labels")["http_status_code"], "5.."
                ),
            }
        )

    def latency(self, legends: Mapping[float, str] = LATENCY_LEGENDS) -> DataFrame:
        buckets = self._rates(REQUEST_BUCKETS).withColumn(
            "le", histograms.parse_bucket_bound()
        )
        return histograms.histogram_quantile(
            buckets, ["eval_ts", "service_name"], list(legends)
        ).select(
            "service_name", lookup("q", legends).alias("legend"), "eval_ts", "value"
        )

    def loop_delay(self, legends: Mapping[str, str] = LOOP_DELAY_LEGENDS) -> DataFrame:
        delays = series.scale_vector(self._readings(*legends), 1000)
        labeled_delays = delays.withColumns(
            {"labels": F.col("label_text"), "legend": lookup("metric", legends)}
        )
        return labeled_delays.select(
            "service_name", "labels", "legend", "eval_ts", "value"
        )

    def heap(self) -> DataFrame:
        legend = lookup("metric", HEAP_LEGENDS).alias("legend")
        return series.sum_series(
            self._readings(*HEAP_LEGENDS), "service_name", legend
        ).drop("series")

    def _rates(self, metric: str) -> DataFrame:
        return series.counter_rate_from_chunks(
            self._of(metric), SlidingWindows(self._grid, RANGE_SECONDS[metric])
        )

    def _readings(self, *metrics: str) -> DataFrame:
        return series.instant_vector_from_chunks(
            self._of(*metrics), SlidingWindows(self._grid, series.LOOKBACK_SECONDS)
        )

    def _of(self, *metrics: str) -> DataFrame:
        return self._chunks.filter(F.col("metric").isin(*metrics))


def requests_per_second(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    """Compute each service's throughput. Rates are computed per series first, since summing would mask counter resets."""
    totals = series.sum_series(_compute_request_rates(samples, grid), "service_name")
    return _with_threshold_status(totals.drop("series"), THROUGHPUT_THRESHOLDS)


def error_rate_percent(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    """Compute each service's 5xx percentage. Returns no row without a 5xx series, and NaN when there is no traffic."""
    traffic = (
        _compute_request_rates(samples, grid)
        .groupBy("service_name", "eval_ts")
        .agg(*_traffic_aggregates())
    )
    error_rates = traffic.filter(F.col("failed").isNotNull()).select(
        "service_name", "eval_ts", _error_percent().alias("value")
    )
    return _with_threshold_status(error_rates, ERROR_PERCENT_THRESHOLDS)


def throughput_by_status(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    return series.sum_series(
        _compute_request_rates(samples, grid), "service_name", "legend"
    ).drop("series")


def server_errors_per_second(
    samples: DataFrame, grid: TimeGrid = TimeGrid()
) -> DataFrame:
    failures = _compute_request_rates(samples, grid).filter("is_failure")
    return _with_threshold_status(
        series.sum_series(failures, "service_name").drop("series"),
        ERROR_RATE_THRESHOLDS,
    )


def latency_percentiles(
    samples: DataFrame,
    grid: TimeGrid = TimeGrid(),
    legends: Mapping[float, str] = LATENCY_LEGENDS,
) -> DataFrame:
    """Compute each service's latency in milliseconds at the quantiles in `legends`, in one pass over the buckets."""
    return _PanelSeriesBuilder(samples, grid, REQUEST_BUCKETS).latency(legends)


def latency_p95(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    return _with_threshold_status(
        latency_percentiles(samples, grid, {0.95: "p95"}).drop("legend"),
        LATENCY_THRESHOLDS,
    )


def event_loop_delay(
    samples: DataFrame,
    grid: TimeGrid = TimeGrid(),
    legends: Mapping[str, str] = LOOP_DELAY_LEGENDS,
) -> DataFrame:
    """Return each process's event loop delay in milliseconds. Percentiles are not additive, so series are not summed."""
    return _with_threshold_status(
        _PanelSeriesBuilder(samples, grid, *legends).loop_delay(legends),
        LOOP_DELAY_THRESHOLDS,
    )


def event_loop_p99(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    return event_loop_delay(samples, grid, {LOOP_DELAY_P99: "p99"}).drop("legend")


def heap_used_vs_limit(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    """Compute each service's heap usage and limit in bytes, summed over its processes and heap spaces."""
    return _PanelSeriesBuilder(samples, grid, *HEAP_LEGENDS).heap()


def get_latest_grid(
    samples: DataFrame,
    window_seconds: int = DISPLAY_WINDOW_SECONDS,
    step_seconds: int = 15,
) -> TimeGrid:
    """Return the display grid ending at the latest sample. Explicit bounds let the subsequent scan skip old data."""
    return build_grid_ending_at(
        samples.select(F.unix_seconds(F.max("ts"))).first()[0] or 0,
        window_seconds,
        step_seconds,
    )


def build_grid_ending_at(
    epoch_second: int,
    window_seconds: int = DISPLAY_WINDOW_SECONDS,
    step_seconds: int = 15,
) -> TimeGrid:
    """Build the display grid ending at `epoch_second`, rounded down to a step boundary."""
    end = EPOCH + timedelta(seconds=epoch_second - epoch_second % step_seconds)
    return TimeGrid(step_seconds, end - timedelta(seconds=window_seconds), end)


def health_dashboard(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute all `PANELS` as one DataFrame, in a single pass over the samples."""
    builder = _PanelSeriesBuilder(samples, grid, *RANGE_SECONDS)
    legend, value = F.col("legend"), F.col("value")
    # The grouping sets produce one series per status code, plus service totals with a null legend.
    group_keys = ["service_name", "eval_ts"]
    traffic = builder.request_rates().groupingSets(
        [[*group_keys, "legend"], group_keys], *group_keys, "legend"
    )
    is_total = legend.isNull()
    has_failures = is_total & F.col("failed").isNotNull()
    panel_series = [
        union_targets(
            traffic.agg(*_traffic_aggregates()),
            _target(1, "req/s", F.col("total"), is_total),
            _target(2, "error %", _error_percent(), has_failures),
            _target(5, legend, F.col("total"), ~is_total),
            _target(6, "5xx errors/s", F.col("failed"), has_failures),
        ),
        union_targets(
            builder.latency(),
            _target(3, legend, value, legend == "p95"),
            _target(7, legend, value),
        ),
        union_targets(
            builder.loop_delay(),
            _target(4, "p99 ms", value, legend == "p99"),
            _target(8, legend, value),
        ),
        union_targets(builder.heap(), _target(9, legend, value)),
    ]
    panel = F.col("panel")
    is_tile = panel.isin(
        [panel_id for panel_id, spec in PANELS.items() if spec.is_tile]
    )
    panel_values = (
        reduce(DataFrame.unionByName, panel_series)
        .filter(~(is_tile & F.isnan(value)))
        .groupBy(
            "panel",
            "service_name",
            "labels",
            "legend",
            F.when(~is_tile, F.col("eval_ts")).alias("step"),
        )
        .agg(
            F.max("eval_ts").alias("eval_ts"), F.max_by(value, "eval_ts").alias("value")
        )
    )
    status_exprs = [
        F.when(panel == panel_id, threshold_status(value, spec.colours))
        for panel_id, spec in PANELS.items()
        if spec.colours
    ]
    return panel_values.drop("step").withColumn("status", F.coalesce(*status_exprs))


def union_targets(df: DataFrame, *targets: Column) -> DataFrame:
    """Emit one row per input row and applicable panel target, without recomputing `df` for each target."""
    labels = F.col("labels") if "labels" in df.columns else F.lit("").alias("labels")
    return df.select(
        "service_name", labels, "eval_ts", F.inline(F.array_compact(F.array(*targets)))
    )


def detect_error_rate_incidents(
    samples: DataFrame, grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Return one row per run of consecutive steps where a service's error rate is red."""
    red_steps = error_rate_percent(samples, grid).filter(F.col("status") == "red")
    # Gaps and islands: time and row number advance together within a run, so their difference identifies it.
    row_number = F.row_number().over(
        Window.partitionBy("service_name").orderBy("eval_ts")
    )
    runs = red_steps.withColumn(
        "run", F.unix_seconds("eval_ts") - row_number * grid.step_seconds
    )
    incidents = runs.groupBy("service_name", "run").agg(
        F.min("eval_ts").alias("start_ts"),
        F.max("eval_ts").alias("end_ts"),
        F.count("*").alias("red_steps"),
        F.max("value").alias("peak_percent"),
        F.avg("value").alias("avg_percent"),
    )
    return incidents.drop("run")


def _compute_request_rates(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    return _PanelSeriesBuilder(samples, grid, REQUEST_COUNT).request_rates()


def _traffic_aggregates() -> list[Column]:
    """Return the `total` and `failed` rate aggregates. `failed` is null, not 0, when no 5xx series has a rate."""
    return [
        F.sum("value").alias("total"),
        F.sum(F.when(F.col("is_failure"), F.col("value"))).alias("failed"),
    ]


def _error_percent() -> Column:
    return ieee_divide(100 * F.col("failed"), F.col("total"))


def _target(
    panel_id: int, legend: Column | str, value: Column, condition: Column | bool = True
) -> Column:
    target = F.struct(
        F.lit(panel_id).alias("panel"),
        F.lit(legend).alias("legend"),
        value.alias("value"),
    )
    return F.when(F.lit(condition), target)


def _with_threshold_status(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    return df.withColumn("status", threshold_status("value", thresholds))
