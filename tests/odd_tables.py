"""Generate small input tables that exercise edge cases. All data is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from signalyard.functions.clock import to_epoch_nanos
from signalyard.operators import dashboard
from signalyard.sources.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table

# Start shortly before midnight so that rows cross day, hour and series chunk boundaries.
BASE_TIME = datetime(2024, 1, 29, 23, 55, tzinfo=UTC)
SERVICES = ["edge-gateway", "Edge-Gateway", "käse", "", None, "😀", "￮"]
TRACE_IDS = [
    "5eed7ace0ddba11fa11bac4c0ffee042",
    *(f"{number:032x}" for number in range(1, 12)),
]
STATUS_CODES = ["200", "503", "5000", None]
SPAN_IDS = [f"{number:016x}" for number in range(1, 25)]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        for name, schema in TABLE_SCHEMAS.items():
            rows = list(getattr(self, name)())
            if not name.endswith("_messages"):
                rows += self.random.sample(rows, len(rows) // 10)
            self.random.shuffle(rows)
            pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
        return str(folder)

    def pick(self, *choices):
        return self.random.choice(choices)

    def moment(self, seconds: int = 600) -> datetime:
        """Return a random timestamp on a five-second boundary, one microsecond off it, or at an arbitrary offset."""
        offset = self.pick(0, 0, 1, -1, self.random.randrange(5_000_000))
        return BASE_TIME + timedelta(
            seconds=self.random.randrange(0, seconds, 5), microseconds=offset
        )

    def text_of(self, labels: dict) -> str:
        """Serialize the non-null labels as JSON with random key order, escaping and whitespace."""
        entries = [entry for entry in labels.items() if entry[1] is not None]
        self.random.shuffle(entries)
        return json.dumps(
            dict(entries),
            ensure_ascii=self.pick(True, False),
            separators=self.pick((",", ":"), None),
        )

    def some(self, **fields) -> dict:
        return {
            key: value for key, value in fields.items() if self.random.random() < 0.85
        }

    def app_logs(self):
        for _ in range(80):
            yield {
                "ts": self.moment(20),
                "service_name": self.pick(*SERVICES),
                "level": self.pick(
                    "verbose",
                    "debug",
                    "log",
                    "warn",
                    "error",
                    "fatal",
                    "ERROR",
                    " warn",
                    "",
                ),
                "message": self.pick("done", "", None, None, "two\nlines 100%"),
                "payload": self.pick(
                    None,
                    {},
                    {"action": 'say "hé"', "attempt": 2, "ok": False},
                    {"ok": True},
                ),
                "context": self.pick("Users", "", None),
                "trace_id": self.pick(TRACE_IDS[1], "", None),
                "span_id": self.pick(SPAN_IDS[0], "", None),
            }

    def log_records(self):
        for _ in range(400):
            arrival_ts = self.moment()
            trace_id = self.pick(*TRACE_IDS[:9], "f" * 32)
            age_ns = self.pick(
                0, 1, 999, -(10**9), 168 * 3600 * 10**9, 168 * 3600 * 10**9 + 1
            )
            body_prefix = self.pick(
                "trace_id={} ",
                '"traceID":"{}"',
                "traceid={}ff",
                "traceId={}",
                "trace_id: {}",
                "",
            )
            attributes = {
                "a.b": "dot",
                "a_b": "bar",
                "a😀b": "",
                "service.version": "x",
            }
            resource = {
                "deployment.environment": self.pick("prod", "Prod", ""),
                "service.version": "1",
                "a-b": "r",
            }
            yield {
                "ts_ns": self.pick(0, *[to_epoch_nanos(arrival_ts) - age_ns] * 15),
                "arrival_ts": arrival_ts,
                "service_name": self.pick(*SERVICES),
                "severity_number": self.pick(
                    None, -3, 0, 1, 9, 16, 17, 17, 24, 25, 2**31 - 1
                ),
                "body": self.pick(
                    None,
                    "",
                    *[
                        body_prefix.format(self.pick(trace_id, trace_id.upper()))
                        + "ERROR é1x a2\n"
                    ]
                    * 6,
                ),
                "trace_id": self.pick(trace_id, trace_id, trace_id, None, ""),
                "span_id": self.pick(*SPAN_IDS, None),
                "attributes": self.text_of(self.some(**attributes)),
                "resource": self.text_of(self.some(**resource)),
            }

    def service_logs(self):
        for record in self.log_records():
            yield record | {"service_name": self.pick("käse", None)}

    def spans(self):
        """Yield spans with random parents, producing cycles, orphans and multiple roots."""
        for trace_id in TRACE_IDS:
            for index, span_id in enumerate(SPAN_IDS[: self.random.randrange(1, 25)]):
                parent_ids = [
                    None,
                    "",
                    self.pick(*SPAN_IDS),
                    SPAN_IDS[0],
                    *[SPAN_IDS[index - 1]] * 4,
                ]
                for arrival_ts in sorted(
                    {self.moment(200) for _ in range(self.pick(1, 1, 2))}
                ):
                    start_ns = (
                        to_epoch_nanos(BASE_TIME)
                        + self.pick(0, 400 * 10**9)
                        + self.random.randrange(8) * 10
                    )
                    yield {
                        "trace_id": trace_id,
                        "span_id": span_id,
                        "parent_span_id": self.pick(*parent_ids),
                        "name": self.pick("GET", "load"),
                        "kind": self.pick(1, 2, 2),
                        "start_ns": start_ns,
                        "end_ns": start_ns + self.pick(-10, 0, 10, 20, 30, 50, 80),
                        "arrival_ts": arrival_ts,
                        "status_code": self.pick(0, 1, 2, 2),
                        "service_name": self.pick(*SERVICES),
                        "scope_name": self.pick(
                            None, "app", "@opentelemetry/instrumentation-fs"
                        ),
                        "attributes": self.text_of(
                            {"http.route": self.pick("/a", "", None)}
                        ),
                        "resource": self.text_of(
                            {"service.version": "1", "host": self.pick("ü", None)}
                        ),
                        "events": [
                            self._event(start_ns) for _ in range(self.pick(0, 1, 5))
                        ],
                    }

    def _event(self, start_ns: int) -> dict:
        return {
            "ts_ns": self.pick(None, start_ns, start_ns + 3, start_ns + 9),
            "name": self.pick(
                "db.query.start", "db.query.end", "exception", "Exception"
            ),
            "attributes": self.text_of(
                self.some(**{"exception.type": "Oops", "exception.message": "a,b=c"})
            ),
        }

    def metric_points(self):
        for _ in range(250):
            ts = self.moment()
            exemplar = {
                "ts_ns": self.pick(None, to_epoch_nanos(ts), to_epoch_nanos(ts) + 1),
                "value": self.pick(None, 1.5, math.nan),
                "trace_id": self.pick(*TRACE_IDS, "", None, "f" * 32),
                "span_id": self.pick(*SPAN_IDS[:4], None),
            }
            yield {
                "name": self.pick("http.client.duration", "bytes-read/ü"),
                "service_name": self.pick("edge-gateway", None),
                "instance_id": self.pick("edge-gateway", None),
                "attributes": self.text_of(
                    self.some(**{"job": "nightly", "a.b": "1", "a-b": "2"})
                ),
                "ts": ts,
                "arrival_ts": ts + timedelta(seconds=self.pick(1, 2)),
                "unit": self.pick("ms", "s", "By", "", None),
                "kind": self.pick("gauge", "sum", "histogram", "summary"),
                "is_monotonic": self.pick(True, False, None),
                "value": self.pick(None, math.nan, 0.0, 2.5, -1.0),
                "count": self.pick(None, 6),
                "sum": self.pick(None, 7.5),
                "bounds": self.pick(None, [], [1.0, 5.0], [1.0, 5.0]),
                "bucket_counts": self.pick(None, [], [6], [1, 2, 3], [1, 2, 3]),
                "exemplars": self.pick([], [exemplar], [exemplar, exemplar]),
            }

    def metric_samples(self):
        gauges = [
            dashboard.LOOP_DELAY_P50,
            dashboard.LOOP_DELAY_P99,
            dashboard.HEAP_USED,
            dashboard.HEAP_LIMIT,
        ]
        for service in ("edge-gateway", "käse", None):
            for process in ("a", 'b "é"'):
                # Combine dense samples, sparse samples and a cluster from two days earlier.
                timestamps = sorted(
                    {self.moment() for _ in range(25)}
                    | {self.moment(1500) for _ in range(6)}
                    | {self.moment(60) - timedelta(days=2) for _ in range(6)}
                )
                series = [
                    (
                        metric,
                        {"v8js_heap_space_name": "old" if process == "a" else None},
                    )
                    for metric in gauges
                ]
                series += [
                    (dashboard.REQUEST_COUNT, {"http_status_code": code})
                    for code in STATUS_CODES
                ]
                bounds = [
                    "0",
                    "10",
                    "100",
                    "100.0",
                    "ten",
                    None,
                    self.pick("+Inf", "+Inf", "250"),
                ]
                series += [
                    (dashboard.REQUEST_BUCKETS, {"le": bound}) for bound in bounds
                ]
                for metric, labels in [*series, ("up", {})]:
                    running_total = self.pick(0.0, 50.0)
                    for ts in timestamps:
                        running_total = self.pick(
                            0.0,
                            running_total,
                            *[running_total + self.random.randrange(40) / 4] * 12,
                        )
                        value = self.pick(math.nan, math.inf, *[running_total] * 30)
                        if self.random.random() < 0.9:
                            labels_json = self.text_of(
                                labels | {"job": "otel-collector", "process": process}
                            )
                            yield {
                                "metric": metric,
                                "service_name": service,
                                "labels": labels_json,
                                "ts": ts,
                                "value": value,
                            }
        # Simulate a process whose only counter resets on restart.
        reset_series = {"metric": "tasks_total", "labels": '{"exported_instance":"c"}'}
        for second, value in ((0, 9.0), (15, 1.0), (30, 4.0)):
            yield reset_series | {
                "ts": BASE_TIME + timedelta(seconds=second),
                "value": value,
            }

    def request_timings(self):
        for _ in range(150):
            duration = self.pick(
                None, math.nan, math.inf, -1.0, 0.0, 5.0, 5.01, 10000.0, 1e9
            )
            yield self._process() | {
                "status_code": self.pick(200, 500, None),
                "duration_ms": duration,
            }

    def loop_delays(self):
        for _ in range(200):
            yield self._process() | {
                "delay_ns": self.pick(None, -1, 0, self.random.randrange(10**9), 7)
            }

    def _process(self) -> dict:
        return {
            "ts": self.moment(120),
            "service_name": self.pick("a", None),
            "instance_id": self.pick("a", None),
        }

    def _messages(self, make_document):
        """Yield mostly valid JSON messages, with some deliberately malformed and some redelivered."""
        value = None
        for message_id in range(-20, 130):
            text = json.dumps(
                make_document(),
                ensure_ascii=self.pick(True, False),
                indent=self.pick(None, 1),
            )
            duplicate_key_text = text[: text.find(":") + 1] + "null," + text[1:]
            edge_cases = [
                None,
                "",
                " \n",
                text[:-1],
                text + " x",
                text + text,
                f"[{text}]",
                "null",
                f"{text},1",
                value,
            ]
            value = self.pick(
                text,
                text,
                text,
                f" {text}\n",
                duplicate_key_text,
                self.pick(*edge_cases),
            )
            yield {
                "message_id": message_id,
                "arrival_ts": self.moment(),
                "value": value,
            }

    def _list(self, make_element):
        valid_items = [make_element() for _ in range(self.pick(0, 1, 2, 2))]
        return (
            valid_items
            if self.random.random() < 0.97
            else self.pick(None, {}, "", [*valid_items, None], [*valid_items, []])
        )

    def _any_value(self):
        nested = {"values": [{"doubleValue": 2.0}, {"stringValue": 'é"'}]}
        scalars = [
            {"stringValue": " a=b,\n"},
            {"intValue": "7"},
            {"intValue": 7},
            {"boolValue": False},
        ]
        return self.pick(
            {},
            *scalars,
            {"doubleValue": 1.0},
            {"doubleValue": 1e-07},
            {"arrayValue": nested},
        )

    def _attributes(self):
        keys = self.random.choices(["a.b", "a_b", "job", "é"], k=self.pick(0, 3))
        return [{"key": key, "value": self._any_value()} for key in keys]

    def _time(self):
        nanos = to_epoch_nanos(self.moment()) + self.pick(0, 1, -169 * 3600 * 10**9)
        return self.pick(
            nanos,
            str(nanos),
            str(nanos),
            self.pick("0", "soon", 2**63 - 1, -(2**63), 2**63),
        )

    def _export(
        self, resources_key: str, scopes_key: str, records_key: str, make_record
    ):
        def make_scope():
            return self.some(
                scope=self.some(name="lib"), **{records_key: self._list(make_record)}
            )

        def make_resource():
            keys = [
                "service.name",
                "service.name",
                "service.instance.id",
                "deployment.environment",
            ]
            attributes = [
                {"key": key, "value": {"stringValue": self.pick("a", "B", "")}}
                for key in keys
            ]
            return self.some(
                resource=self.some(attributes=attributes),
                **{scopes_key: self._list(make_scope)},
            )

        return self._messages(lambda: {resources_key: self._list(make_resource)})

    def log_messages(self):
        def make_record():
            return self.some(
                timeUnixNano=self._time(),
                severityNumber=self.pick(
                    *[9, 16.9, 17, 17.5, 99, -2.5] * 6, None, "17", True
                ),
                severityText="INFO",
                body=self._any_value(),
                traceId=self.pick(*TRACE_IDS[:3], TRACE_IDS[0].upper(), ""),
                attributes=self._attributes(),
            )

        return self._export("resourceLogs", "scopeLogs", "logRecords", make_record)

    def metric_messages(self):
        def make_point():
            value_field = self.pick(
                {"asDouble": 0.5}, {"asDouble": "NaN"}, {"asInt": "3"}, {"asInt": 4}, {}
            )
            buckets = {
                "explicitBounds": [1, 2.5],
                "bucketCounts": self.pick(["1", 2, "3"], ["1"]),
                "exemplars": [{}],
            }
            totals = {"count": "6", "sum": 9}
            return self.some(
                timeUnixNano=self._time(),
                attributes=self._attributes(),
                **value_field,
                **buckets,
                **totals,
            )

        def make_metric():
            data = self.some(
                isMonotonic=self.pick(True, False), dataPoints=self._list(make_point)
            )
            return {
                "name": "x.y",
                self.pick("gauge", "sum", "histogram", "summary"): data,
            } | self.some(unit="ms")

        return self._export("resourceMetrics", "scopeMetrics", "metrics", make_metric)

    def span_messages(self):
        def make_span():
            return self.some(
                traceId=self.pick(
                    *TRACE_IDS[:2], TRACE_IDS[0].upper(), "0" * 32, TRACE_IDS[1] + "\n"
                ),
                spanId=self.pick(*SPAN_IDS, "abc", "0" * 16),
                parentSpanId=self.pick("", "00000000000000AB"),
                name="GET",
                kind=2,
                startTimeUnixNano=self._time(),
                endTimeUnixNano=self._time(),
                status=self.some(code=self.pick(1, 2), message="no"),
                attributes=self._attributes(),
                events=[{"name": "exception"}] * self.pick(0, 2),
            )

        return self._export("resourceSpans", "scopeSpans", "spans", make_span)

    def alert_messages(self):
        def make_alert():
            ts = int(self.moment().timestamp())
            return {"note": "x"} | self.some(
                level=self.pick(
                    "ERROR",
                    "ERROR",
                    "ERROR",
                    "error",
                    None,
                    17,
                    True,
                    {"z": 1, "a": [2]},
                ),
                count=self.pick(3, 4, 2.0, "3"),
                window_seconds=self.pick(60, 60, 60, 60.0, 300),
                ts=self.pick(ts, ts, ts, 0, float(ts), str(ts), None),
            )

        return self._messages(make_alert)
