"""In-process tests for the command-line interface."""

import pytest

from signalyard.cli import main
from signalyard.plans.catalog import discover_reports
from signalyard.sources.loads import LoadId
from signalyard.sources.tables import read_table, table_path
from signalyard.sources.topics import DirectoryTopic


def test_list_describes_every_report(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_reports())
    assert all(line.endswith(".") for line in lines)


def test_report_accepts_parameters_and_never_overwrites_output(
    spark, tiny_dir, tmp_path
):
    command = [
        "report",
        "latest_lines",
        "--data",
        tiny_dir,
        "--out",
        str(tmp_path / "out"),
    ]
    main([*command, "--set", "limit=7"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
    with pytest.raises(Exception, match="already exists"):
        main(command)
    with pytest.raises(SystemExit, match="no parameter"):
        main([*command, "--set", "lines=7"])


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir, tmp_path_factory) -> list[str]:
    topics_dir = tmp_path_factory.mktemp("topics")
    options = []
    for option in ("logs", "metrics", "traces", "alerts"):
        table = "span_messages" if option == "traces" else f"{option[:-1]}_messages"
        DirectoryTopic(str(topics_dir / option)).publish(
            read_table(spark, tiny_dir, table), LoadId("recording")
        )
        options += [f"--{option}", str(topics_dir / option)]
    flat_tables = {
        "calls": "app_logs",
        "records": "log_records",
        "spans": "spans",
        "samples": "metric_samples",
    }
    for option, table in flat_tables.items():
        options += [f"--{option}", table_path(tiny_dir, table)]
    return options


@pytest.mark.parametrize(
    "job",
    [
        *("alerting", "route", "deduplicate", "export_logs", "export_spans"),
        *("log_store", "metric_store", "trace_store"),
        *(
            "assemble_traces",
            "enrich_errors",
            "error_counts",
            "active_series",
            "dashboard",
        ),
    ],
)
def test_every_stream_job_writes_output(inputs, tmp_path, job):
    path_args = ["--state", str(tmp_path / "state"), "--out", str(tmp_path / "out")]
    main(
        [
            "stream",
            job,
            *path_args,
            *inputs,
            "--start",
            "earliest",
            "--mode",
            "drain",
            "--dry-run",
        ]
    )
    assert any((tmp_path / "out").rglob("*.parquet"))


def test_print_spans_writes_text_files_unless_console_flag_is_set(
    spark, inputs, tmp_path, capsys
):
    command = [
        "stream",
        "print_spans",
        "--out",
        str(tmp_path),
        *inputs,
        "--start",
        "earliest",
        "--mode",
        "drain",
    ]
    main([*command, "--state", str(tmp_path / "files")])
    assert capsys.readouterr().out.count("[SPAN]") == 0
    main([*command, "--state", str(tmp_path / "console"), "--console"])
    written_count = spark.read.text(
        str(tmp_path / "printed"), recursiveFileLookup=True
    ).count()
    assert capsys.readouterr().out.count("[SPAN]") == written_count > 0


def test_upkeep_deletes_expired_stream_output(inputs, tmp_path):
    path_args = ["--state", str(tmp_path / "state"), "--out", str(tmp_path / "out")]
    main(
        [
            "stream",
            "metric_dashboard",
            *path_args,
            *inputs,
            "--start",
            "earliest",
            "--mode",
            "catch-up",
        ]
    )
    assert all(
        any((tmp_path / "out" / store).rglob("*.parquet"))
        for store in ("scrapes", "panels")
    )
    main(
        [
            "upkeep",
            "scrapes",
            "--store",
            str(tmp_path / "out" / "scrapes"),
            "--keep-days",
            "15",
        ]
    )
    assert not any((tmp_path / "out" / "scrapes").rglob("*.parquet"))


def test_routes_are_configurable(inputs, tmp_path):
    path_args = ["--state", str(tmp_path / "state"), "--out", str(tmp_path / "out")]
    main(
        [
            "stream",
            "route",
            *path_args,
            *inputs,
            "--start",
            "earliest",
            "--mode",
            "drain",
            "--route",
            "traces=archive",
        ]
    )
    destinations = {
        path.name.removeprefix("destination=")
        for path in (tmp_path / "out").glob("destination=*")
    }
    assert {
        "archive",
        "log_topic",
    } <= destinations and "trace_store" not in destinations
