"""Tests for log pattern mining, using synthetic log lines generated from known templates."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalyard.operators import patterns
from signalyard.plans.logs.queries import incident_log_patterns, log_pattern_mining
from signalyard.session import ROWS_PER_TASK_CONF
from signalyard.sources.schemas import LOG_RECORD_SCHEMA
from tests.support import at, make_df, load_table, collect_rows, collect_sorted_values

LOG_TEMPLATES = [
    "user {word} logged in from {word}",
    "user {word} logged out",
    "cache miss for {word}:{number}",
    "Größe für {word} geändert\n  at step{number}",
    "served {word} in {number} ms",
    "started",
    "stopped",
    "paused",
    "resumed",
    "",
]
WORDS = ["amber", "birch", "cedar", "dune", "élan", "fern", "grove", "森"]


def lines(spark, seed: int, count: int):
    rng = random.Random(seed)

    def render_template(template: str) -> str:
        while "{word}" in template:
            template = template.replace("{word}", rng.choice(WORDS), 1)
        return template.format(number=rng.randrange(1000))

    templates = rng.choices(LOG_TEMPLATES, k=count)
    return make_df(
        spark,
        LOG_RECORD_SCHEMA,
        [
            {"body": render_template(template), "scope_name": template}
            for template in templates
        ],
    )


def test_held_out_lines_are_assigned_their_source_template(spark):
    patterns_df = patterns.learn_patterns(lines(spark, seed=1, count=1500))
    assigned = collect_rows(
        patterns.assign_patterns(lines(spark, seed=2, count=500), patterns_df)
    )
    # Whole tokens are masked, so "step{number}" becomes a single wildcard.
    correct_count = sum(
        row["pattern"] == re.sub(r"\w*\{\w+\}", "#", row["scope_name"])
        for row in assigned
    )
    assert len(assigned) == 500 and correct_count >= 0.97 * 500


def test_tokens_of_long_lines_are_distributed_across_partitions(
    spark, configure, monkeypatch
):
    configure({ROWS_PER_TASK_CONF: "2000"})
    original_tokenize = patterns._words_in_context
    partition_sizes = []

    def spy_tokenize(distinct_df):
        tokens_df = original_tokenize(distinct_df)
        partition_sizes.extend(
            collect_sorted_values(
                tokens_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        return tokens_df

    monkeypatch.setattr(patterns, "_words_in_context", spy_tokenize)
    rng = random.Random(3)
    long_lines = [" ".join(rng.choices(WORDS, k=100)) for _ in range(100)]
    bodies = [*long_lines[1:], *(f"{long_lines[0]} {word}" for word in WORDS)]
    patterns_df = patterns.learn_patterns(
        make_df(spark, LOG_RECORD_SCHEMA, [{"body": body} for body in bodies])
    )
    assert set(collect_sorted_values(patterns_df, "pattern")) == {
        *long_lines[1:],
        f"{long_lines[0]} #",
    }
    assert max(partition_sizes) <= 2000


def test_only_patterns_first_seen_during_error_spike_are_flagged_new(spark):
    log_entries = [
        (0, 9, "all is well"),
        (60, 9, "a quiet debut"),
        (120, 9, f"trace_id={'1f' * 16} all is well"),
    ]
    log_entries += [(125, 17, "disk is full")] * 3
    rows = [
        {"arrival_ts": at(second), "severity_number": severity, "body": body}
        for second, severity, body in log_entries
    ]
    records_df = make_df(spark, LOG_RECORD_SCHEMA, rows)
    patterns_df = patterns.learn_patterns(records_df)
    flagged_df = patterns.flag_new_patterns(records_df, patterns_df)
    assert collect_sorted_values(
        flagged_df, "pattern", "in_incident", "is_new_in_incident"
    ) == [
        ("a quiet debut", False, False),
        ("all is well", False, False),
        ("all is well", True, False),
        *[("disk is full", True, True)] * 3,
    ]
    summary_df = patterns.summarize_new_patterns_by_incident(records_df, patterns_df)
    assert collect_sorted_values(
        summary_df, "minute_start", "example", "lines", "errors"
    ) == [(at(120), "disk is full", 3, 3)]


def test_every_line_matches_its_assigned_pattern(spark, data_dir):
    assigned = collect_rows(log_pattern_mining(spark, data_dir))
    assert collect_sorted_values(assigned, "ts_ns", "body") == collect_sorted_values(
        load_table(data_dir, "log_records"), "ts_ns", "body"
    )
    for row in assigned:
        remainder = row["body"] or ""
        for literal in filter(None, row["pattern"].split(patterns.WILDCARD)):
            _, matched, remainder = remainder.partition(literal)
            assert matched
    assert len({row["pattern"] for row in assigned}) < len(assigned) / 10


def test_incident_patterns_are_unique_and_log_bodies_are_not_checkpointed(
    spark, fleet_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    incident_patterns = collect_sorted_values(
        incident_log_patterns(spark, fleet_dir), "service_name", "pattern"
    )
    assert incident_patterns and len(incident_patterns) == len(set(incident_patterns))
    assert not any(
        "body" in pq.read_schema(file).names
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
