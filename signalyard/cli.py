"""Command-line interface to list reports, run a report on a data folder, run a streaming job, or maintain a store."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql.streaming import StreamingQuery

from signalyard.operators import storage
from signalyard.plans.catalog import Report, discover_reports
from signalyard.session import build_session
from signalyard.sources import schemas
from signalyard.sources.console import open_sink
from signalyard.sources.endpoints import PushTarget, accepting_endpoint, http_endpoint
from signalyard.sources.topics import Feed, ParquetFeed, Topic, open_topic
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
    watching,
)
from signalyard.streaming.collector import Collector
from signalyard.streaming.quarantine import quarantine_store
from signalyard.streaming.runner import Mode, Runner

TOPIC_OPTIONS = ("logs", "metrics", "traces", "alerts")
TABLE_OPTIONS = {
    "calls": schemas.APP_LOG_SCHEMA,
    "records": schemas.LOG_RECORD_SCHEMA,
    "spans": schemas.SPAN_SCHEMA,
    "samples": schemas.METRIC_SAMPLE_SCHEMA,
}
STORE_FACTORIES = {
    "logs": log_store.line_store,
    "scrapes": metric_store.scrape_store,
    "spans": trace_store.span_store,
    "samples": dashboards.sample_history,
}


class StreamJobs:
    """Jobs for the `stream` command, with sources and sinks configured from the command-line options."""

    def __init__(self, runner: Runner, options: argparse.Namespace) -> None:
        self._runner = runner
        self._options = options

    def alerting(self) -> None:
        options = self._options
        settings = alerting.AlertingSettings(
            metrics=self._topic("metrics"),
            logs=self._topic("logs"),
            alert_topic=self._topic("alerts"),
            deliveries_path=f"{options.out}/deliveries",
            output=open_sink(options.print_to),
            target=self._target(),
            wall_clock=options.wall_clock,
        )
        alerting.run_alerting(self._runner, settings)

    def route(self) -> None:
        options = self._options
        destinations = routing.Destinations(
            options.out, routing.ROUTES | dict(options.route), dict(options.address)
        )
        self._run(routing.start_router, self._signals(), destinations)

    def collector(self) -> None:
        Collector(
            self._signals(),
            self._options.out,
            dict(self._options.address),
            self._target(),
        ).run(self._runner)

    def print_spans(self) -> None:
        options = self._options
        output_dir = (
            None if options.console else options.print_to or f"{options.out}/printed"
        )
        self._run(
            watching.start_span_report, self._topic("traces"), open_sink(output_dir)
        )

    def deduplicate(self) -> None:
        self._run(
            routing.start_deduplication,
            self._topic("logs"),
            open_topic(self._options.out),
        )

    def export_logs(self) -> None:
        self._run(
            exporting.start_log_export,
            self._table("calls"),
            open_topic(self._options.out),
        )

    def export_spans(self) -> None:
        self._run(
            exporting.start_span_export,
            self._table("spans"),
            open_topic(self._options.out),
        )

    def log_store(self) -> None:
        self._run(
            log_store.start_log_store,
            self._topic("logs"),
            *self._stores(logs=log_store.line_store),
        )

    def metric_store(self) -> None:
        stores = self._stores(
            scrapes=metric_store.scrape_store, quarantine=quarantine_store
        )
        self._run(metric_store.start_metric_store, self._topic("metrics"), *stores)

    def trace_store(self) -> None:
        stores = self._stores(spans=trace_store.span_store, quarantine=quarantine_store)
        self._run(trace_store.start_trace_store, self._topic("traces"), *stores)

    def assemble_traces(self) -> None:
        self._run(
            traces.start_trace_assembly,
            self._table("spans"),
            *self._stores(sessions=traces.session_store),
        )

    def enrich_errors(self) -> None:
        sources = self._table("records"), self._table("spans")
        self._run(
            traces.start_error_enrichment,
            *sources,
            *self._stores(enriched=traces.EnrichedErrors),
        )

    def error_counts(self) -> None:
        stores = self._stores(
            counts=rollups.error_count_store, refused=rollups.refused_record_store
        )
        self._run(rollups.start_error_counts, self._table("records"), *stores)

    def active_series(self) -> None:
        self._run(
            rollups.start_active_series,
            self._table("samples"),
            *self._stores(hours=rollups.active_series_store),
        )

    def dashboard(self) -> None:
        stores = self._stores(
            samples=dashboards.sample_history, panels=dashboards.panel_store
        )
        self._run(dashboards.start_live_dashboard, self._table("samples"), *stores)

    def metric_dashboard(self) -> None:
        factories = {
            "scrapes": metric_store.scrape_store,
            "quarantine": quarantine_store,
            "panels": dashboards.panel_store,
        }
        self._run(
            dashboards.start_export_dashboard,
            self._topic("metrics"),
            *self._stores(**factories),
        )

    def _run(self, start_query: Callable[..., StreamingQuery], *args: object) -> None:
        self._runner.wait(start_query(self._runner, *args))

    def _address(self, option: str) -> str:
        if not (address := getattr(self._options, option)):
            raise SystemExit(f"{self._options.job} needs --{option}")
        return address

    def _topic(self, option: str) -> Topic:
        return open_topic(self._address(option), self._options.start)

    def _signals(self) -> dict[str, Feed]:
        return {signal: self._topic(signal) for signal in routing.ROUTES}

    def _target(self) -> PushTarget:
        options = self._options
        endpoint = accepting_endpoint if options.dry_run else http_endpoint
        return PushTarget(
            options.push_url, options.push_timeout, options.environment, endpoint
        )

    def _table(self, option: str) -> Feed:
        return ParquetFeed(self._address(option), TABLE_OPTIONS[option])

    def _stores(self, **factories: Callable) -> list:
        return [
            factory(self._runner.spark, f"{self._options.out}/{name}")
            for name, factory in factories.items()
        ]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_reports(options: argparse.Namespace) -> None:
    for name, report in discover_reports().items():
        print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")


def _run_report(options: argparse.Namespace) -> None:
    report = discover_reports()[options.name]
    parameters = dict(
        _parse_report_parameter(report, assignment) for assignment in options.set
    )
    result_df = report(build_session(options.local), options.data, **parameters)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=80)


def _parse_report_parameter(report: Report, assignment: str) -> tuple[str, object]:
    """Parse `name=value`, casting the value to the type of the parameter's default. Naive datetimes are UTC."""
    name, _, raw_value = assignment.partition("=")
    defaults = report.__kwdefaults__ or {}
    if name not in defaults:
        raise SystemExit(
            f"{report.__name__} has no parameter {name!r}; it has {sorted(defaults)}"
        )
    if isinstance(defaults[name], datetime):
        dt = datetime.fromisoformat(raw_value)
        return name, dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return name, type(defaults[name])(raw_value)


def _run_stream(options: argparse.Namespace) -> None:
    runner_args = (
        options.trigger,
        options.grace,
        options.batch_limit,
        options.state_partitions,
    )
    runner = Runner(
        build_session(options.local), options.state, Mode(options.mode), *runner_args
    )
    getattr(StreamJobs(runner, options), options.job)()


def _run_upkeep(options: argparse.Namespace) -> None:
    store = STORE_FACTORIES[options.kind](build_session(options.local), options.store)
    storage.upkeep(store, datetime.now(UTC), options.keep_days)
    for folder in store.unused_folders():
        print(folder)


def _route(text: str) -> tuple[str, list[str]]:
    signal, _, destinations = text.partition("=")
    if signal not in routing.ROUTES or not destinations:
        raise argparse.ArgumentTypeError(
            f"expected one of {list(routing.ROUTES)}, `=` and its destinations"
        )
    return signal, destinations.split(",")


def _named_address(text: str) -> tuple[str, str]:
    name, _, address = text.partition("=")
    if not address:
        raise argparse.ArgumentTypeError("expected a destination, `=` and its topic")
    return name, address


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("signalyard", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show all reports").set_defaults(
        command=_list_reports
    )

    report_parser = subparsers.add_parser(
        "report", help="run a report over a data folder"
    )
    report_parser.set_defaults(command=_run_report)
    report_parser.add_argument("name", choices=discover_reports(), metavar="NAME")
    report_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    report_parser.add_argument(
        "--out", help="a new folder for the result; without it the first rows are shown"
    )
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )

    maintenance_parser = subparsers.add_parser(
        "upkeep",
        help="expire and compact a store, and print the folders it no longer needs",
    )
    maintenance_parser.set_defaults(command=_run_upkeep)
    maintenance_parser.add_argument("kind", choices=STORE_FACTORIES)
    maintenance_parser.add_argument(
        "--store",
        required=True,
        help="the store's folder; its stream must not be running",
    )
    maintenance_parser.add_argument(
        "--keep-days", type=int, help="without it nothing expires"
    )

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument(
        "job", choices=[name for name in vars(StreamJobs) if not name.startswith("_")]
    )
    stream_parser.add_argument(
        "--state", required=True, help="the shared folder that the job resumes from"
    )
    stream_parser.add_argument("--out", required=True, help="where the job writes")
    for option in TOPIC_OPTIONS:
        stream_parser.add_argument(
            f"--{option}",
            metavar="TOPIC",
            help="kafka://servers/name, or a folder topic",
        )
    for option in TABLE_OPTIONS:
        stream_parser.add_argument(
            f"--{option}",
            metavar="FOLDER",
            help="a folder that flat Parquet files arrive in",
        )
    stream_parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="latest",
        help="a new job's place in topics",
    )
    stream_parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Runner.mode.value
    )
    stream_parser.add_argument(
        "--trigger", type=float, default=Runner.trigger_seconds, metavar="SECONDS"
    )
    stream_parser.add_argument(
        "--grace",
        type=int,
        default=Runner.grace_seconds,
        help="seconds that a window is held back",
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed by a stateful job's first run"
    )
    output_group = stream_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--print-to",
        metavar="FOLDER",
        help="print to text files here; spans default to OUT/printed",
    )
    output_group.add_argument(
        "--console",
        action="store_true",
        help="print spans to standard output, through one process",
    )
    stream_parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most files or broker messages in a micro-batch",
    )
    stream_parser.add_argument(
        "--route",
        type=_route,
        action="append",
        default=[],
        metavar="SIGNAL=DESTINATION,...",
    )
    stream_parser.add_argument(
        "--address",
        type=_named_address,
        action="append",
        default=[],
        metavar="DESTINATION=TOPIC",
    )
    alerting_group = stream_parser.add_argument_group("alerting")
    alerting_group.add_argument("--push-url", default=PushTarget.url)
    alerting_group.add_argument(
        "--push-timeout",
        type=float,
        default=PushTarget.timeout_seconds,
        metavar="SECONDS",
    )
    alerting_group.add_argument("--environment", default=PushTarget.environment)
    alerting_group.add_argument(
        "--dry-run", action="store_true", help="record deliveries without sending them"
    )
    alerting_group.add_argument(
        "--wall-clock",
        action="store_true",
        help="window by processing time, not arrival time",
    )
    return parser
