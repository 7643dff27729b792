"""Tests that streaming results are independent of batch boundaries and restarts, at default settings.

All messages, including the malformed ones, are synthetic.
"""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from signalyard.operators.correlation import enrich_logs_with_spans
from signalyard.operators.spans import assemble_traces, get_trace
from signalyard.sources import schemas
from signalyard.sources.console import TextFileSink
from signalyard.sources.endpoints import (
    PushTarget,
    accepting_endpoint,
    unreliable_endpoint,
)
from signalyard.sources.loads import LoadId
from signalyard.sources.tables import read_table, read_tables
from signalyard.sources.topics import DirectoryTopic, ParquetFeed
from signalyard.streaming import (
    alerting,
    dashboards,
    exporting,
    log_store,
    metric_store,
    rollups,
    routing,
    trace_store,
    traces,
)
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Mode, Runner, is_drained
from tests import otlp_model as model
from tests.support import (
    T0_SECONDS,
    make_arrow_table,
    assert_same_rows,
    at,
    run_reference_sql,
    deliver,
    load_table,
    log_export,
    make_message_rows,
    make_messages_df,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


@pytest.fixture
def runner(spark, tmp_path) -> Runner:
    return Runner(spark, str(tmp_path / "state"), Mode.CATCH_UP)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def delete_last_commit(runner: Runner) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the output was written."""
    for commits_dir in Path(runner.folder).glob("*/checkpoint/commits"):
        if batch_ids := [
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        ]:
            for name in (f"{max(batch_ids)}", f".{max(batch_ids)}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(runner, odd_dir, tmp_path):
    """Run a job on three random splits of its input, restarting after each and simulating a crash after the second."""

    def run(job, *table_names: str) -> None:
        sources = [
            ParquetFeed(str(tmp_path / name), schemas.TABLE_SCHEMAS[name])
            for name in table_names
        ]
        for split_index, mode in enumerate([Mode.CATCH_UP, Mode.CATCH_UP, Mode.DRAIN]):
            for name in table_names:
                table = load_table(odd_dir, name)
                shuffled_indices = random.Random(1).sample(
                    range(table.num_rows), table.num_rows
                )
                deliver(tmp_path / name, table.take(shuffled_indices[split_index::3]))
            split_runner = replace(runner, mode=mode)
            if query := job(split_runner, *sources):
                split_runner.wait(query)
            if split_index == 1:
                delete_last_commit(runner)

    return run


def test_alerting_is_exactly_once_across_restarts(spark, run_in_pieces, odd_dir, out):
    sink = TextFileSink(f"{out}/printed")

    def job(runner, metric_source, log_source, alert_source):
        topic = DirectoryTopic(f"{out}/alerts", archive=alert_source.path)
        target = PushTarget(endpoint=accepting_endpoint)
        settings = alerting.AlertingSettings(
            metric_source, log_source, topic, f"{out}/sent", sink, target
        )
        alerting.run_alerting(runner, settings)

    run_in_pieces(job, "metric_messages", "log_messages", "alert_messages")
    printed_rows = collect_rows(
        sink.read(spark, alerting.METRIC_LINE_SCHEMA).filter("label IS NOT NULL")
    )
    columns = ("window_start", "label", "count", "line")
    final_lines = {
        row[:2]: row for row in collect_sorted_values(printed_rows, *columns)
    }
    assert list(final_lines.values()) == collect_sorted_values(
        run_reference_sql(odd_dir, "metric_batch_counts"), *columns
    )

    published = collect_sorted_values(
        DirectoryTopic(f"{out}/alerts").read(spark), "value"
    )
    sorted_by_count = sorted(
        published, key=lambda payload: json.loads(payload)["count"]
    )
    final_alerts = {json.loads(payload)["ts"]: payload for payload in sorted_by_count}
    assert sorted(final_alerts.values()) == collect_sorted_values(
        run_reference_sql(odd_dir, "error_alerts"), "message"
    )
    assert (
        len(final_alerts) < len(published) == len(set(published))
    ), "released early, corrected, never repeated"

    pushed = collect_sorted_values(
        spark.read.parquet(f"{out}/sent").filter("outcome = 'OK'"), "line"
    )
    assert pushed == sorted(
        published
        + collect_sorted_values(run_reference_sql(odd_dir, "parsed_alerts"), "line")
    )


def test_router_resumes_from_checkpoint(spark, run_in_pieces, odd_dir, out):
    def job(runner, *sources):
        return routing.start_router(
            runner,
            dict(zip(routing.ROUTES, sources, strict=True)),
            routing.Destinations(out),
        )

    run_in_pieces(job, "log_messages", "metric_messages", "span_messages")
    columns = ("signal", "message_id", "destination")
    assert collect_sorted_values(
        spark.read.parquet(out), *columns
    ) == collect_sorted_values(run_reference_sql(odd_dir, "route_signals"), *columns)
    assert len(list(Path(out).glob("destination=*"))) == 7


def test_deduplication_state_persists_across_restarts(
    spark, run_in_pieces, odd_dir, out
):
    run_in_pieces(
        lambda runner, source: routing.start_deduplication(
            runner, source, DirectoryTopic(out)
        ),
        "log_messages",
    )
    distinct_values = set(
        collect_sorted_values(load_table(odd_dir, "log_messages"), "value")
    ) - {None}
    assert collect_sorted_values(DirectoryTopic(out).read(spark), "value") == sorted(
        distinct_values
    )


def test_log_store_accounts_for_every_record_and_message(
    spark, run_in_pieces, odd_dir, out
):
    store = log_store.line_store(spark, out)
    run_in_pieces(
        lambda runner, source: log_store.start_log_store(runner, source, store),
        "log_messages",
    )
    input_rows = collect_rows(load_table(odd_dir, "log_messages"))
    stored, too_old, malformed = (
        collect_rows(log_store.read_log_store(store, outcome))
        for outcome in (log_store.STORED, log_store.TOO_OLD, log_store.MALFORMED)
    )
    assert too_old and any(line["metadata"] for line in stored)
    columns = ("message_id", "position")
    assert collect_sorted_values(stored + too_old, *columns) == collect_sorted_values(
        model.log_records(input_rows), *columns
    )
    invalid_rows = [
        row for row in input_rows if model.get_rejection_reason("logs", row["value"])
    ]
    assert collect_sorted_values(
        malformed, "message_id", "rejected_text"
    ) == collect_sorted_values(invalid_rows, "message_id", "value")


def test_metric_store_keeps_one_row_per_series_and_scrape(
    spark, run_in_pieces, odd_dir, out
):
    store = metric_store.scrape_store(spark, out)
    quarantine = quarantine_store(spark, f"{out}-quarantine")
    run_in_pieces(
        lambda runner, source: metric_store.start_metric_store(
            runner, source, store, quarantine
        ),
        "metric_messages",
    )
    input_rows = collect_rows(load_table(odd_dir, "metric_messages"))
    scrapes_df = store.read().selectExpr(
        "metric", "label_text AS labels", "le", "ts", "day", "reading.value"
    )
    assert_same_rows(scrapes_df, model.scrapes(input_rows))
    invalid_rows = [
        row for row in input_rows if model.get_rejection_reason("metrics", row["value"])
    ]
    assert collect_sorted_values(
        quarantine.read(), "message_id", "value"
    ) == collect_sorted_values(invalid_rows, "message_id", "value")


def test_trace_store_keeps_earliest_duplicate_regardless_of_input_order(
    spark, run_in_pieces, odd_dir, out
):
    store = trace_store.span_store(spark, out)
    quarantine = quarantine_store(spark, f"{out}-quarantine")
    run_in_pieces(
        lambda runner, source: trace_store.start_trace_store(
            runner, source, store, quarantine
        ),
        "span_messages",
    )
    expected = model.stored_traces(collect_rows(load_table(odd_dir, "span_messages")))
    assert_same_rows(
        trace_store.get_idle_traces(store, None).select(*expected[0]), expected
    )
    assert {"invalid_id", "not_json"} <= set(
        collect_sorted_values(quarantine.read(), "reason")
    )
    trace = expected[0]
    assert (
        get_trace(
            trace_store.read_stored_spans(store), trace["trace_id"].upper()
        ).count()
        == trace["span_count"]
    )
    for idle_seconds, is_readable in ((9, False), (10, True)):
        now = trace["last_arrival"] + (at(idle_seconds) - at(0))
        assert (
            trace["trace_id"]
            in collect_sorted_values(
                trace_store.get_idle_traces(store, now), "trace_id"
            )
        ) is is_readable


@pytest.mark.usefixtures("hot_keys")
def test_span_export_publishes_each_span_once_and_cleans_up_temp_files(
    spark, run_in_pieces, odd_dir, out
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    run_in_pieces(
        lambda runner, source: exporting.start_span_export(
            runner, source, DirectoryTopic(out)
        ),
        "spans",
    )
    columns = ("trace_id", "span_id", "start_ns", "end_ns")
    published = model.spans(collect_rows(DirectoryTopic(out).read(spark)))
    assert collect_sorted_values(published, *columns) == collect_sorted_values(
        load_table(odd_dir, "spans"), *columns
    )
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_open_trace_sessions_persist_across_restarts(
    spark, run_in_pieces, odd_dir, out
):
    session_store = traces.session_store(spark, out)
    run_in_pieces(
        lambda runner, source: traces.start_trace_assembly(
            runner, source, session_store
        ),
        "spans",
    )
    for result_df in (
        traces.read_closed_sessions(session_store),
        assemble_traces(read_table(spark, odd_dir, "spans")),
    ):
        assert_same_rows(result_df, run_reference_sql(odd_dir, "assemble_traces"))


def test_error_enrichment_joins_across_batches(spark, run_in_pieces, odd_dir, out):
    enrichment_store = traces.EnrichedErrors(spark, out)
    table_names = ("log_records", "spans")
    run_in_pieces(
        lambda runner, *sources: traces.start_error_enrichment(
            runner, *sources, enrichment_store
        ),
        *table_names,
    )
    records_df, spans_df = read_tables(spark, odd_dir, *table_names)
    for result_df in (
        enrichment_store.read(),
        enrich_logs_with_spans(records_df.filter("severity_number >= 17"), spans_df),
    ):
        assert_same_rows(
            result_df, run_reference_sql(odd_dir, "error_logs_with_spans_stream")
        )


def test_late_records_update_published_minute_counts(
    spark, run_in_pieces, odd_dir, out
):
    count_store = rollups.error_count_store(spark, out)
    rejected_store = rollups.refused_record_store(spark, f"{out}-refused")
    run_in_pieces(
        lambda runner, source: rollups.start_error_counts(
            runner, source, count_store, rejected_store
        ),
        "log_records",
    )
    assert_same_rows(
        count_store.read().drop("day"),
        run_reference_sql(odd_dir, "service_error_counts_stream"),
    )
    assert rejected_store.read().count() == sum(
        collect_sorted_values(run_reference_sql(odd_dir, "reject_old_logs"), "refused")
    )


def test_active_series_merges_sketches_across_batches(
    spark, run_in_pieces, odd_dir, out
):
    store = rollups.active_series_store(spark, out)
    run_in_pieces(
        lambda runner, source: rollups.start_active_series(runner, source, store),
        "metric_samples",
    )
    exact_sql = """SELECT service_name, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
                      count(DISTINCT (metric, list_sort(map_entries(labels::JSON::MAP(TEXT, TEXT))))) AS active_series
               FROM metric_samples GROUP BY ALL"""
    assert_same_rows(store.read().drop("sketch", "day"), run_sql(odd_dir, exact_sql))


def test_live_dashboard_converges_to_batch_result(spark, run_in_pieces, odd_dir, out):
    history_store = dashboards.sample_history(spark, f"{out}-samples")
    panel_store = dashboards.panel_store(spark, out)
    run_in_pieces(
        lambda runner, source: dashboards.start_live_dashboard(
            runner, source, history_store, panel_store
        ),
        "metric_samples",
    )
    assert_same_rows(panel_store.read(), run_reference_sql(odd_dir, "health_dashboard"))
    assert (
        history_store.read().count() == load_table(odd_dir, "metric_samples").num_rows
    )


def make_spans_table(*arrivals: tuple[str, float]):
    rows = [
        {"trace_id": trace_id, "span_id": "s", "name": "GET", "arrival_ts": at(second)}
        for trace_id, second in arrivals
    ]
    return make_arrow_table(schemas.SPAN_SCHEMA, rows)


def test_session_closes_after_idle_timeout_and_merges_late_span(
    spark, runner, tmp_path, out
):
    session_store = traces.session_store(spark, out)

    def process_batch(*arrivals):
        deliver(tmp_path / "spans", make_spans_table(*arrivals))
        runner.wait(
            traces.start_trace_assembly(
                runner,
                ParquetFeed(str(tmp_path / "spans"), schemas.SPAN_SCHEMA),
                session_store,
            )
        )
        return collect_sorted_values(
            traces.read_closed_sessions(session_store),
            "trace_id",
            "flush_ts",
            "span_count",
        )

    assert process_batch(("a", 0), ("b", 5)) == []
    assert process_batch(("a", 10), ("a", 26)) == [("b", at(15), 1)]
    assert process_batch(("c", 50)) == [
        ("a", at(20), 2),
        ("a", at(36), 1),
        ("b", at(15), 1),
    ]
    assert collect_sorted_values(session_store.read(), "state") == ["closed"] * 3 + [
        "open"
    ]
    assert process_batch(("a", 18)) == [("a", at(36), 4), ("b", at(15), 1)]


def test_unmatched_error_is_emitted_after_join_window_and_updated_by_late_span(
    spark, runner, tmp_path, out
):
    sources = [
        ParquetFeed(str(tmp_path / name), schemas.TABLE_SCHEMAS[name])
        for name in ("log_records", "spans")
    ]
    enrichment_store = traces.EnrichedErrors(spark, out)

    def process_batch(
        second: float,
        severity: int,
        log_trace_ids: list[str],
        *spans: tuple[str, float],
    ):
        base_record = {
            "span_id": "s",
            "severity_number": severity,
            "arrival_ts": at(second),
        }
        records = [base_record | {"trace_id": trace_id} for trace_id in log_trace_ids]
        deliver(
            tmp_path / "log_records",
            make_arrow_table(schemas.LOG_RECORD_SCHEMA, records),
        )
        deliver(tmp_path / "spans", make_spans_table(*spans))
        runner.wait(traces.start_error_enrichment(runner, *sources, enrichment_store))
        return collect_sorted_values(enrichment_store.read(), "trace_id", "span_name")

    assert process_batch(0, 17, ["found", "lost"], ("found", 60), ("lost", 60.001)) == [
        ("found", "GET")
    ]
    assert process_batch(75, 9, ["other"], ("other", 75)) == [
        ("lost", None),
        ("found", "GET"),
    ]
    assert process_batch(80, 9, ["other"], ("lost", -60)) == [
        ("found", "GET"),
        ("lost", "GET"),
    ]


def test_span_without_start_time_is_deduplicated_when_resent_hours_later(
    spark, runner, tmp_path, out
):
    store = trace_store.span_store(spark, out)
    quarantine = quarantine_store(spark, f"{out}-quarantine")
    payload = json.dumps(
        {
            "resourceSpans": [
                {"scopeSpans": [{"spans": [{"traceId": "a" * 32, "spanId": "b" * 16}]}]}
            ]
        }
    )
    for second in (0, 7200):
        deliver(
            tmp_path / "in",
            make_arrow_table(
                schemas.MESSAGE_SCHEMA, make_message_rows([payload], [second])
            ),
        )
    single_file_runner = replace(runner, batch_limit=1)
    source = ParquetFeed(str(tmp_path / "in"), schemas.MESSAGE_SCHEMA)
    single_file_runner.wait(
        trace_store.start_trace_store(single_file_runner, source, store, quarantine)
    )
    assert store.version() == 2 and collect_sorted_values(
        store.read(), "arrival_ts"
    ) == [at(0)]
    store.compact()
    assert spark.read.parquet(*store.folders()).count() == 1


class AlertJobHarness:
    """Test harness that runs the error alert job against an input directory of log messages."""

    def __init__(self, runner: Runner, folder: Path) -> None:
        self.runner = runner
        self.inbox = folder / "logs"
        self.feed = ParquetFeed(str(self.inbox), schemas.MESSAGE_SCHEMA)
        self.topic = DirectoryTopic(str(folder / "alerts"))

    def deliver(self, arrivals: dict[float, str]) -> None:
        deliver(
            self.inbox,
            make_arrow_table(
                schemas.MESSAGE_SCHEMA,
                make_message_rows(list(arrivals.values()), list(arrivals)),
            ),
        )

    def receive(self, arrivals: dict[float, str]) -> list[tuple[int, int]]:
        self.deliver(arrivals)
        self.runner.wait(
            alerting.start_error_alerts(self.runner, self.feed, self.topic)
        )
        return self.alerts()

    def alerts(self) -> list[tuple[int, int]]:
        published = map(
            json.loads,
            collect_sorted_values(self.topic.read(self.runner.spark), "value"),
        )
        return sorted((alert["ts"] - T0_SECONDS, alert["count"]) for alert in published)


@pytest.fixture
def rig(runner, tmp_path) -> AlertJobHarness:
    return AlertJobHarness(runner, tmp_path)


def test_any_later_message_advances_watermark_and_emits_alert(rig):
    assert (
        rig.receive(
            {0: log_export(17, 21), 59.999: log_export(17), 69.999: log_export(9)}
        )
        == []
    )
    assert rig.receive({70: log_export(17, 17, 17, 17)}) == [(60, 3)]
    assert rig.receive({130: log_export(9), 131: log_export(9)}) == [(60, 3), (120, 4)]
    assert rig.receive({140: log_export(17), 200: "{bad"}) == [
        (60, 3),
        (120, 4),
        (180, 1),
    ]


def test_late_errors_emit_corrected_alert(rig):
    assert rig.receive({0: log_export(17), 75: log_export(9)}) == [(60, 1)]
    assert rig.receive({59: log_export(17, 17)}) == [(60, 1), (60, 3)]


def test_drain_mode_respects_batch_limit_and_flushes_last_window(rig):
    for second in (0, 30, 100):
        rig.deliver({second: log_export(17)})
    drain_runner = replace(rig.runner, mode=Mode.DRAIN, batch_limit=1)
    query = alerting.start_error_alerts(drain_runner, rig.feed, rig.topic)
    drain_runner.wait(query)
    assert query.lastProgress.batchId == 2 and dict(rig.alerts()) == {60: 2, 120: 1}


def test_console_prints_window_counts_and_push_failures(spark, rig, tmp_path, capsys):
    rig.deliver({0: log_export(9), 1: "{bad", 2: "[]", 25: "{}"})
    rig.topic.publish(
        make_messages_df(spark, ["{}", "{}", '{"level":\n"WARN"}', "{}"]),
        LoadId("elsewhere"),
    )
    target = PushTarget(endpoint=unreliable_endpoint)
    settings = alerting.AlertingSettings(
        rig.feed, rig.feed, rig.topic, str(tmp_path / "sent"), target=target
    )
    alerting.run_alerting(rig.runner, settings)
    assert sorted(capsys.readouterr().out.replace(':\n"', ':"').splitlines()) == [
        "[LOKI_PUSH_ERROR] TimeoutError('no reply within 2.0 s')",
        '[LOKI_PUSH_FAIL] status=304 body={"level":"WARN"}',
        "[LOKI_PUSH_HTTP_ERROR] status=503 reason=Service Unavailable",
        "[LOKI_PUSH_OK] status=204",
        "[METRICS] metric_batches_received: 2 batches/10s",
        "[METRICS] parse_error: 1 batches/10s",
    ]


def test_state_partition_count_is_configurable(rig):
    rig.deliver({0: "{}"})
    two_partition_runner = replace(rig.runner, state_partitions=2)
    two_partition_runner.wait(
        query := routing.start_deduplication(two_partition_runner, rig.feed, rig.topic)
    )
    assert {
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    } == {2}


def test_processing_time_window_closes_without_new_input(rig):
    rig.deliver({0: log_export(17, 9), 3600: log_export(21)})
    live_runner = replace(rig.runner, mode=Mode.LIVE, trigger_seconds=0.5)
    query = alerting.start_error_alerts(
        live_runner, rig.feed, rig.topic, window_seconds=2, wall_clock=True
    )
    live_runner.wait(query, until=lambda: is_drained(query))
    [(alert_offset_seconds, count)] = rig.alerts()
    assert count == 2 and alert_offset_seconds > 86400


def test_failed_query_raises_and_stops_other_queries(spark, rig, tmp_path):
    class FailingTopic(DirectoryTopic):
        def publish(self, messages, load):
            raise ConnectionError("the broker is down")

    rig.deliver({0: log_export(17), 75: log_export(9)})
    settings = alerting.AlertingSettings(
        rig.feed, rig.feed, FailingTopic(rig.topic.folder), str(tmp_path / "sent")
    )
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        alerting.run_alerting(replace(rig.runner, mode=Mode.LIVE), settings)
    assert spark.streams.active == []


def test_consumer_skips_backlog_only_on_first_start(spark, runner, tmp_path):
    topic = DirectoryTopic(str(tmp_path / "topic"), start="latest")

    def consume(name: str) -> list[str]:
        runner.wait(
            routing.start_consumer(runner, name, {"logs": topic}, str(tmp_path / name))
        )
        return collect_sorted_values(
            spark.read.schema(routing.CONSUMED_MESSAGES_SCHEMA).parquet(
                str(tmp_path / name)
            ),
            "value",
        )

    assert consume("early") == []
    topic.publish(make_messages_df(spark, ["backlog"]), LoadId("z-producer"))
    assert consume("late") == []
    topic.publish(make_messages_df(spark, ["fresh", None]), LoadId("a-producer"))
    topic.publish(make_messages_df(spark, ["fresh", None]), LoadId("a-producer"))
    assert consume("late") == consume("late") == [None, "fresh"]
    assert consume("early") == [None, "backlog", "fresh"]


def test_starting_query_leaves_session_config_unchanged(spark, rig):
    rig.receive({0: log_export(9)})
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_micro_batches_use_adaptive_execution_for_skew_handling(rig):
    plans = []

    def capture_plan(batch_df, load_id):
        plans.append(
            batch_df.groupBy("value")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    rig.deliver({0: "{}"})
    rig.runner.wait(
        rig.runner.for_each_load(
            "plans", rig.runner.read("plans", rig.feed), capture_plan
        )
    )
    assert plans[0].startswith("AdaptiveSparkPlan")
