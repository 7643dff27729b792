"""Pure-Python reference implementation that parses OTLP JSON message by message to verify the Spark operators."""

import json
import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

from signalyard.functions.clock import EPOCH, to_epoch_micros

SIGNAL_PATHS = {
    "logs": ("resourceLogs", "scopeLogs", "logRecords"),
    "metrics": ("resourceMetrics", "scopeMetrics", "metrics"),
    "traces": ("resourceSpans", "scopeSpans", "spans"),
}
UNIT_SUFFIXES = {"ms": "_milliseconds", "s": "_seconds", "By": "_bytes"}


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


class InvalidMessageError(Exception):
    """Raised with the rejection reason when a message fails validation."""


def parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    if text is None or not text.strip(" \t\r\n"):
        raise InvalidMessageError("empty")
    try:
        document = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        raise InvalidMessageError("not_json") from None
    if not isinstance(document, dict):
        raise InvalidMessageError("not_object")
    return document


def get_objects(parent, key):
    elements = parent.get(key, [])
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        raise InvalidMessageError("bad_shape")
    return elements


def part(parent, key):
    return parent[key] if isinstance(parent.get(key), dict) else {}


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def text_of(value):
    content = next(iter(value.values()), "")
    return str(content) if isinstance(content, str) else compact(content)


def parse_attributes(parent):
    return {
        pair["key"]: text_of(pair.get("value", {}))
        for pair in parent.get("attributes") or []
    }


def format_labels(labels):
    return ",".join(f"{key}={value}" for key, value in sorted(labels.items()))


def whole(text):
    is_integer = isinstance(text, str) and re.fullmatch(r"-?\d+", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def real(text):
    return None if text is None else float(text)


def normalize_hex_id(text):
    return text.lower() if text else None


def parse_items(signal, text):
    """Return the (resource, scope name, record) tuples in a message, or raise `InvalidMessageError`."""
    document = parse_object(text)
    if signal not in SIGNAL_PATHS:
        return []
    resources_key, scopes_key, records_key = SIGNAL_PATHS[signal]
    items = [
        (
            parse_attributes(part(resource, "resource")),
            part(scope, "scope").get("name"),
            record,
        )
        for resource in get_objects(document, resources_key)
        for scope in get_objects(resource, scopes_key)
        for record in get_objects(scope, records_key)
    ]
    if signal == "logs" and not all(
        isinstance(item[2].get("severityNumber", RawJsonNumber(0)), RawJsonNumber)
        for item in items
    ):
        raise InvalidMessageError("bad_severity")
    if signal == "metrics":
        return [
            (resource, scope, (metric, kind, point))
            for resource, scope, metric in items
            for kind in ("gauge", "sum", "histogram")
            for point in get_objects(part(metric, kind), "dataPoints")
        ]
    return items


def get_rejection_reason(signal, text):
    try:
        parse_items(signal, text)
    except InvalidMessageError as error:
        return str(error)
    return None


def iter_valid_items(signal, messages):
    for message in messages:
        if not get_rejection_reason(signal, message["value"]):
            for position, item in enumerate(parse_items(signal, message["value"])):
                yield message, {
                    "message_id": message["message_id"],
                    "position": position,
                }, *item


def log_records(messages):
    return [
        record_key
        | {
            "arrival_ts": message["arrival_ts"],
            "ts_ns": whole(record.get("timeUnixNano")) or None,
            "service_name": resource.get("service.name"),
            "environment": resource.get("deployment.environment"),
            "scope_name": scope,
            "severity_number": int(float(record.get("severityNumber", 0))),
            "severity_text": record.get("severityText"),
            "body": text_of(record["body"]) if "body" in record else None,
            "trace_id": normalize_hex_id(record.get("traceId")),
            "span_id": normalize_hex_id(record.get("spanId")),
            "attributes": format_labels(parse_attributes(record)),
        }
        for message, record_key, resource, scope, record in iter_valid_items(
            "logs", messages
        )
    ]


def metric_points(messages):
    return [
        record_key
        | {
            "service_name": resource.get("service.name"),
            "instance_id": resource.get("service.instance.id"),
            "name": metric.get("name"),
            "unit": metric.get("unit"),
            "kind": kind,
            "is_monotonic": (
                metric[kind].get("isMonotonic", False) if kind == "sum" else None
            ),
            "ts_ns": whole(point.get("timeUnixNano")),
            "attributes": format_labels(parse_attributes(point)),
            "value": real(point.get("asDouble", point.get("asInt"))),
            "count": whole(point.get("count")),
            "sum": real(point.get("sum")),
            "bucket_counts": ",".join(point.get("bucketCounts", [])),
            "exemplars": len(point.get("exemplars", [])),
        }
        for _, record_key, resource, _, (metric, kind, point) in iter_valid_items(
            "metrics", messages
        )
    ]


def spans(messages):
    def is_valid_id(text, digits):
        return re.fullmatch(f"[0-9a-fA-F]{{{digits}}}", text) and int(text, 16)

    return [
        record_key
        | {
            "trace_id": normalize_hex_id(span["traceId"]),
            "span_id": normalize_hex_id(span["spanId"]),
            "parent_span_id": normalize_hex_id(span.get("parentSpanId")),
            "name": span.get("name"),
            "kind": int(span.get("kind", 0)),
            "start_ns": whole(span.get("startTimeUnixNano")),
            "end_ns": whole(span.get("endTimeUnixNano")),
            "status_code": int(part(span, "status").get("code", 0)),
            "status_message": part(span, "status").get("message"),
            "service_name": resource.get("service.name"),
            "scope_name": scope,
            "attributes": format_labels(parse_attributes(span)),
            "event_names": ",".join(event["name"] for event in span.get("events", [])),
        }
        for _, record_key, resource, scope, span in iter_valid_items("traces", messages)
        if is_valid_id(span.get("traceId", ""), 32)
        and is_valid_id(span.get("spanId", ""), 16)
    ]


def scrapes(messages):
    """Return the latest sample per series at each 15-second scrape, expanding each sample to the 20 scrapes it covers."""

    def sanitize_name(name):
        return re.sub("[^A-Za-z0-9]", "_", name)

    candidates_by_key = defaultdict(list)
    for message, record_key, resource, _, (metric, kind, point) in iter_valid_items(
        "metrics", messages
    ):
        if whole(point.get("timeUnixNano")) is None:
            continue
        labels = dict(
            sorted(
                (sanitize_name(key), value)
                for key, value in parse_attributes(point).items()
            )
        )
        for label, resource_attribute in (
            ("job", "service.name"),
            ("instance", "service.instance.id"),
        ):
            if (
                exported := resource.get(resource_attribute, labels.get(label))
            ) is not None:
                labels[f"exported_{label}"] = exported
        labels |= {"job": "otel-collector", "instance": "otel-collector:8889"}
        name = (
            "otel_"
            + sanitize_name(metric["name"])
            + UNIT_SUFFIXES.get(metric.get("unit"), "")
        )
        if kind == "histogram":
            samples = [
                ("_count", None, point.get("count")),
                ("_sum", None, point.get("sum")),
            ]
            bounds, counts = [
                *map(float, point.get("explicitBounds", [])),
                math.inf,
            ], point.get("bucketCounts", [])
            if len(bounds) == len(counts):
                cumulative_counts = accumulate(map(int, counts))
                samples += [
                    ("_bucket", le, total)
                    for le, total in zip(bounds, cumulative_counts, strict=True)
                ]
        else:
            suffix = (
                "_total" if kind == "sum" and metric[kind].get("isMonotonic") else ""
            )
            samples = [(suffix, None, point.get("asDouble", point.get("asInt")))]
        first_scrape = -(-to_epoch_micros(message["arrival_ts"]) // 15_000_000)
        sort_key = (whole(point["timeUnixNano"]), *record_key.values())
        for suffix, le, value in samples:
            for scrape in (
                range(first_scrape, first_scrape + 20) if value is not None else ()
            ):
                ts = EPOCH + timedelta(seconds=15 * scrape)
                candidates_by_key[name + suffix, format_labels(labels), le, ts].append(
                    (sort_key, float(value))
                )
    return [
        {
            "metric": metric,
            "labels": labels,
            "le": le,
            "ts": ts,
            "day": ts.date(),
            "value": max(candidates)[1],
        }
        for (metric, labels, le, ts), candidates in candidates_by_key.items()
    ]


def stored_traces(messages):
    arrivals = {message["message_id"]: message["arrival_ts"] for message in messages}
    traces = defaultdict(dict)
    for span in sorted(
        spans(messages),
        key=lambda s: (arrivals[s["message_id"]], s["message_id"], s["position"]),
    ):
        traces[span["trace_id"]].setdefault(
            span["span_id"], span | {"arrival_ts": arrivals[span["message_id"]]}
        )

    def non_null_values(trace, field):
        return [span[field] for span in trace.values() if span[field] is not None]

    return [
        {
            "trace_id": trace_id,
            "span_count": len(trace),
            "error_count": non_null_values(trace, "status_code").count(2),
            "service_count": len(set(non_null_values(trace, "service_name"))),
            "start_ns": min(non_null_values(trace, "start_ns"), default=None),
            "end_ns": max(non_null_values(trace, "end_ns"), default=None),
            "first_arrival": min(non_null_values(trace, "arrival_ts")),
            "last_arrival": max(non_null_values(trace, "arrival_ts")),
        }
        for trace_id, trace in traces.items()
    ]
