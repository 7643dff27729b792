"""End-to-end pipeline tests on synthetic telemetry. Each job reads only the output of its upstream job."""

import json
import re
from dataclasses import replace

import pytest

from signalyard.functions.clock import DAY
from signalyard.operators import correlation, export, logs, points
from signalyard.sources import schemas
from signalyard.sources.loads import LoadId
from signalyard.sources.topics import DirectoryTopic, ParquetFeed
from signalyard.streaming import (
    alerting,
    dashboards,
    exporting,
    log_store,
    metric_store,
    routing,
    trace_store,
)
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Mode, Runner
from tests.support import (
    T0_SECONDS,
    make_arrow_table,
    at,
    deliver,
    make_df,
    log_export,
    make_messages_df,
    nanos,
    collect_sorted_values,
)

TRACE = "0123456789abcdef" * 2


@pytest.fixture
def runner(spark, tmp_path) -> Runner:
    return Runner.for_replay(spark, str(tmp_path))


def test_raw_exports_are_routed_to_dashboard_and_alerts(spark, runner, tmp_path):
    # Ten requests per second for nine minutes. Each takes 60 ms, and one in five fails.
    process = {"service_name": "shop", "instance_id": "shop-1"}
    requests = [
        process
        | {"ts": at(i / 10), "status_code": 200 if i % 5 else 503, "duration_ms": 60.0}
        for i in range(1, 5401)
    ]
    delays = [
        process | {"ts": at(second), "delay_ns": 12_000_000} for second in range(1, 541)
    ]
    exports_df = export.batch_metrics(
        points.duration_histogram(
            make_df(spark, schemas.REQUEST_TIMING_SCHEMA, requests)
        ),
        points.interval_percentiles(make_df(spark, schemas.LOOP_DELAY_SCHEMA, delays)),
    )
    source_topics = {
        signal: DirectoryTopic(str(tmp_path / signal)) for signal in ("metrics", "logs")
    }
    source_topics["metrics"].publish(
        export.with_message_columns(exports_df, ["ts"], "ts"), LoadId("shop")
    )
    source_topics["logs"].publish(
        make_messages_df(spark, [log_export(17), log_export(9)], [0, 540]),
        LoadId("shop"),
    )
    destinations = routing.Destinations(
        str(tmp_path / "topics"), addresses={"log_topic": str(tmp_path / "elsewhere")}
    )
    stores = metric_store.scrape_store(
        spark, str(tmp_path / "scrapes")
    ), quarantine_store(spark, str(tmp_path / "bad"))
    panel_store = dashboards.panel_store(spark, str(tmp_path / "panels"))
    alert_topic = DirectoryTopic(str(tmp_path / "alerts"))
    catch_up_runner = replace(runner, mode=Mode.CATCH_UP)
    catch_up_runner.wait(
        routing.start_router(catch_up_runner, source_topics, destinations)
    )
    catch_up_runner.wait(
        dashboards.start_export_dashboard(
            catch_up_runner, destinations.topic("metric_store"), *stores, panel_store
        ),
        alerting.start_error_alerts(
            catch_up_runner, DirectoryTopic(str(tmp_path / "elsewhere")), alert_topic
        ),
    )

    assert collect_sorted_values(alert_topic.read(spark), "arrival_ts") == [at(60)]
    assert metric_store.stored_samples(stores[0], start=at(3600)).inputFiles() == []
    panel_values = collect_sorted_values(
        panel_store.read().filter("panel <= 4"),
        "panel",
        "service_name",
        "status",
        "value",
    )
    # The scrapes at 495 s and 540 s read the exports from 490 s and 540 s, giving 500 requests in 45 s.
    assert panel_values == [
        (1, "shop", "green", pytest.approx(500 / 45)),
        (2, "shop", "red", pytest.approx(20)),
        (3, "shop", "green", pytest.approx(50 + 0.95 * 25)),
        (4, "shop", "yellow", pytest.approx(12)),
    ]


def test_error_log_triggers_alert_and_correlates_with_trace(spark, runner, tmp_path):
    def make_source(table: str, rows: list[dict]) -> ParquetFeed:
        deliver(tmp_path / table, make_arrow_table(schemas.TABLE_SCHEMAS[table], rows))
        return ParquetFeed(str(tmp_path / table), schemas.TABLE_SCHEMAS[table])

    def make_span(index: int, parent_id: str | None, name: str) -> dict:
        timestamps = {"start_ns": nanos(index), "end_ns": nanos(5), "arrival_ts": at(6)}
        defaults = {"attributes": "{}", "resource": "{}", "events": []}
        return (
            {
                "trace_id": TRACE,
                "span_id": f"{index:016x}",
                "parent_span_id": parent_id,
                "name": name,
            }
            | timestamps
            | defaults
        )

    app_logs = [
        {
            "ts": at(3),
            "service_name": "shop",
            "level": "error",
            "message": "lookup failed",
            "trace_id": TRACE,
        },
        {"ts": at(4), "service_name": "shop", "level": "log", "message": "ready"},
    ]
    spans = [make_span(1, None, "GET /users"), make_span(2, f"{1:016x}", "lookup")]
    log_topic, span_topic, alert_topic = (
        DirectoryTopic(str(tmp_path / f"topic-{i}")) for i in range(3)
    )
    runner.wait(
        exporting.start_log_export(
            runner, make_source("app_logs", app_logs), log_topic
        ),
        exporting.start_span_export(runner, make_source("spans", spans), span_topic),
    )
    span_store = trace_store.span_store(spark, str(tmp_path / "traces"))
    line_store = log_store.line_store(spark, str(tmp_path / "lines"))
    runner.wait(
        alerting.start_error_alerts(runner, log_topic, alert_topic),
        log_store.start_log_store(runner, log_topic, line_store),
        trace_store.start_trace_store(
            runner,
            span_topic,
            span_store,
            quarantine_store(spark, str(tmp_path / "bad")),
        ),
    )

    [alert] = map(json.loads, collect_sorted_values(alert_topic.read(spark), "value"))
    assert alert == {
        "level": "ERROR",
        "count": 1,
        "window_seconds": 60,
        "ts": T0_SECONDS + 60,
    }
    records_df = logs.select_logs(
        log_store.read_stored_records(line_store),
        service="shop",
        start=at(0),
        end=at(60),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*day",
        records_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert log_store.read_stored_records(line_store, start=at(DAY)).inputFiles() == []
    waterfall_df = correlation.get_waterfalls_for_logs(
        logs.filter_lines(records_df, "failed"),
        trace_store.read_stored_spans(span_store),
    )
    assert collect_sorted_values(waterfall_df, "depth", "name", "offset_ns") == [
        (0, "GET /users", 0),
        (1, "lookup", 10**9),
    ]
