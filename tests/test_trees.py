"""Tests for trace graph edge cases: deep chains, high fan-out and cycles."""

import pytest

from signalyard.operators import dependencies, trees
from signalyard.operators.ancestry import TRACE_LIMIT_SETTING
from signalyard.operators.spans import span_self_time
from signalyard.sources.schemas import SPAN_SCHEMA
from tests.support import at, make_df, collect_sorted_values


def make_trace_df(spark, parents: dict[str, str | None], **overrides: dict):
    defaults = {
        "trace_id": "t",
        "start_ns": 0,
        "end_ns": 100,
        "arrival_ts": at(0),
        "status_code": 2,
    }
    rows = [
        defaults
        | {"span_id": span_id, "parent_span_id": parent_id}
        | {
            field: values[span_id]
            for field, values in overrides.items()
            if span_id in values
        }
        for span_id, parent_id in parents.items()
    ]
    return make_df(spark, SPAN_SCHEMA, rows)


@pytest.fixture(params=["in arrays", "by joins"])
def either_method(request, configure):
    configure({TRACE_LIMIT_SETTING: "1" if request.param == "by joins" else "1000"})


@pytest.mark.usefixtures("either_method")
def test_span_tree_depth_is_unbounded_and_null_for_cycles(spark):
    chain = {f"s{depth:03}": f"s{depth - 1:03}" for depth in range(257)}
    cyclic_parents = {"self": "self", "x": "y", "y": "z", "z": "x", "below": "x"}
    tree_df = trees.span_tree(make_trace_df(spark, chain | cyclic_parents))
    actual = {
        span_id: rest
        for span_id, *rest in collect_sorted_values(
            tree_df, "span_id", "depth", "path", "is_orphan"
        )
    }
    expected = {
        span_id: [depth, "/".join(list(chain)[: depth + 1]), depth == 0]
        for depth, span_id in enumerate(chain)
    }
    assert actual == expected | dict.fromkeys(cyclic_parents, [None, None, False])


@pytest.mark.usefixtures("either_method")
def test_critical_path_follows_last_finishing_child(spark):
    parents = {
        "root": None,
        "a": "root",
        "b": "root",
        "c": "root",
        "a1": "a",
        "b1": "b",
        "loop": "loop",
    }
    path_df = trees.critical_path(
        make_trace_df(spark, parents, end_ns={"a": 50, "b": 120, "c": 120, "a1": 999})
    )
    assert collect_sorted_values(path_df, "step", "span_id", "is_last") == [
        (0, "root", False),
        (1, "b", False),
        (2, "b1", True),
    ]


@pytest.mark.usefixtures("either_method")
def test_errors_propagate_only_through_failed_parents(spark):
    parents = {
        "root": "",
        "ok": "root",
        "mid": "ok",
        "leaf": "mid",
        "loop": "loop",
        "tail": "loop",
    }
    origins_df = trees.error_origins(
        make_trace_df(spark, parents, status_code={"ok": 1})
    )
    assert set(collect_sorted_values(origins_df, "span_id", "top_span_id", "hops")) == {
        ("root", "root", 0),
        ("leaf", "mid", 1),
        ("tail", None, None),
    }


def test_self_time_subtracts_overlapping_child_intervals_once(spark):
    parents = {
        "p": "p",
        "early": "p",
        "long": "p",
        "inside": "p",
        "empty": "p",
        "late": "p",
    }
    starts = {"early": -50, "long": 20, "inside": 30, "empty": 80, "late": 90}
    ends = {"early": 10, "long": 60, "inside": 40, "empty": 70, "late": 500}
    self_time_df = span_self_time(
        make_trace_df(spark, parents, start_ns=starts, end_ns=ends)
    ).filter("span_id = 'p'")
    assert collect_sorted_values(
        self_time_df, "children", "duration_ns", "self_ns"
    ) == [(5, 100, 40)]


def test_blast_radius_finds_shortest_paths_in_cyclic_graph(spark):
    cycle_edges = [{"caller": f"s{i}", "callee": f"s{(i + 1) % 12}"} for i in range(12)]
    result_df = dependencies.compute_blast_radius(
        make_df(spark, "caller string, callee string", cycle_edges)
    )
    expected = [
        (f"s{dst}", f"s{src}", (dst - src) % 12)
        for dst in range(12)
        for src in range(12)
        if dst != src
    ]
    assert collect_sorted_values(
        result_df, "service_name", "dependent", "hops"
    ) == sorted(expected)
