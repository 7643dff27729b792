"""Check that records serialized to OTLP messages round-trip unchanged."""

import json
from collections import defaultdict
from itertools import batched

from signalyard.functions.clock import to_epoch_nanos
from signalyard.operators import export, ingest, logs
from signalyard.plans.collector import queries as collector
from signalyard.sources.tables import read_table
from tests import otlp_model as model
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    load_table,
    make_messages_df,
    collect_rows,
    collect_sorted_values,
)


def batches_to_messages(batches):
    return [
        {"message_id": i, "arrival_ts": None, "value": row["value"]}
        for i, row in enumerate(batches)
    ]


def cut(rows, group, order, size):
    groups = defaultdict(list)
    for row in sorted(rows, key=order):
        groups[group(row)].append(row)
    return [
        (key, batch_no, batch)
        for key in groups
        for batch_no, batch in enumerate(batched(groups[key], size))
    ]


def get_window_start(ts):
    return ts.replace(second=ts.second // 5 * 5, microsecond=0)


def test_spans_round_trip(spark, data_dir):
    batches_df = collector.batch_records(spark, data_dir)
    expected = collect_rows(load_table(data_dir, "spans"))
    actual = collect_rows(
        ingest.ingest_spans(
            make_messages_df(spark, collect_sorted_values(batches_df, "value"))
        )
    )
    for span in expected:
        for span_or_event in (span, *span["events"]):
            span_or_event["attributes"] = json.loads(span_or_event["attributes"])
        service_attrs = (
            {}
            if span["service_name"] is None
            else {"service.name": span["service_name"]}
        )
        span.update(
            parent_span_id=span["parent_span_id"] or None,
            resource=json.loads(span["resource"]) | service_attrs,
        )
    fields = [name for name in expected[0] if name != "arrival_ts"]

    def to_sorted_json(spans):
        return sorted(
            json.dumps([span[name] for name in fields], sort_keys=True)
            for span in spans
        )

    assert to_sorted_json(actual) == to_sorted_json(expected)


def test_spans_are_batched_in_arrival_order(spark, data_dir, with_and_without_hot_keys):
    expected_batches = cut(
        collect_rows(load_table(data_dir, "spans")),
        group=lambda span: get_window_start(span["arrival_ts"]),
        order=lambda span: (span["arrival_ts"], span["trace_id"], span["span_id"]),
        size=4,
    )
    expected = [
        {
            "window_start": window_start,
            "batch_no": batch_no,
            "span_count": len(batch),
            "error_count": sum(span["status_code"] == 2 for span in batch),
            "service_count": len({span["service_name"] for span in batch} - {None}),
            "first_span_id": batch[0]["span_id"],
            "last_span_id": batch[-1]["span_id"],
        }
        for window_start, batch_no, batch in expected_batches
    ]
    assert_same_rows(
        export.batch_spans(read_table(spark, data_dir, "spans"), size=4).drop("value"),
        expected,
    )


def test_log_records_round_trip(spark, data_dir):
    batches = collect_rows(collector.app_log_export_job(spark, data_dir))
    expected = [
        record
        | {
            "ts_ns": to_epoch_nanos(record["ts"]),
            "service_name": record["service_name"] or "unknown_service",
        }
        for record in collect_rows(run_reference_sql(data_dir, "normalize_logs"))
    ]
    fields = (
        "ts_ns",
        "service_name",
        "severity_number",
        "severity_text",
        "body",
        "attributes",
    )
    assert collect_sorted_values(
        model.log_records(batches_to_messages(batches)), *fields
    ) == collect_sorted_values(expected, *fields)
    resource, _, _ = model.parse_items("logs", batches[0]["value"])[0]
    assert resource == {
        "service.name": batches[0]["service_name"],
        "service.version": "1.0.0",
    }


def test_logs_are_batched_per_service(spark, data_dir, with_and_without_hot_keys):
    expected_batches = cut(
        collect_rows(run_reference_sql(data_dir, "normalize_logs")),
        group=lambda record: (
            record["service_name"] or "unknown_service",
            get_window_start(record["ts"]),
        ),
        order=lambda record: (record["ts"], record["severity_number"]),
        size=3,
    )
    expected = [
        {
            "service_name": service,
            "window_start": window_start,
            "batch_no": batch_no,
            "records": len(batch),
            "error_records": sum(record["severity_number"] >= 17 for record in batch),
            "first_ts": batch[0]["ts"],
            "last_ts": batch[-1]["ts"],
        }
        for (service, window_start), batch_no, batch in expected_batches
    ]
    records_df = logs.attach_resource(
        logs.normalize_logs(read_table(spark, data_dir, "app_logs")), {}
    )
    assert_same_rows(export.batch_logs(records_df, size=3).drop("value"), expected)


def test_attach_resource_overwrites_only_matching_keys(spark):
    input_df = make_df(
        spark,
        "service_name string, resource string",
        [{"resource": '{"host":"h","service.version":"0"}'}],
    )
    [row] = collect_rows(logs.attach_resource(input_df, {"service.version": "2"}))
    assert row["resource"] == {
        "host": "h",
        "service.name": "unknown_service",
        "service.version": "2",
    }


def test_metric_points_round_trip(spark, data_dir):
    exports = collect_rows(collector.metric_export_job(spark, data_dir))
    defaults = {
        "attributes": "",
        "value": None,
        "count": None,
        "sum": None,
        "bucket_counts": "",
    }

    def make_point(row, name, unit, **fields):
        key_fields = {
            "service_name": row["service_name"],
            "instance_id": row["instance_id"],
            "ts_ns": to_epoch_nanos(row["ts"]),
        }
        return key_fields | {"name": name, "unit": unit} | defaults | fields

    expected = [
        make_point(
            row,
            "http.client.duration",
            "ms",
            attributes=(
                ""
                if row["status_code"] is None
                else f"http.status_code={row['status_code']}"
            ),
            **{field: row[field] for field in ("count", "sum", "bucket_counts")},
        )
        for row in collect_rows(run_reference_sql(data_dir, "duration_histogram"))
    ] + [
        make_point(
            row,
            f"nodejs.eventloop.delay.{percentile}",
            "s",
            value=row[f"{percentile}_seconds"],
        )
        for row in collect_rows(run_reference_sql(data_dir, "interval_percentiles"))
        for percentile in ("p50", "p99")
    ]
    actual = model.metric_points(batches_to_messages(exports))
    assert_same_rows(
        [{field: row[field] for field in expected[0]} for row in actual], expected
    )

    assert len(exports) == len(
        set(collect_sorted_values(expected, "service_name", "instance_id", "ts_ns"))
    )
    for row in exports:
        export_points = model.metric_points(batches_to_messages([row]))
        p99 = next(
            (
                point["value"]
                for point in export_points
                if point["name"].endswith("p99")
            ),
            None,
        )
        request_count = sum(point["count"] or 0 for point in export_points)
        assert (row["points"], row["requests"], row["p99_seconds"]) == (
            len(export_points),
            request_count,
            p99,
        )
