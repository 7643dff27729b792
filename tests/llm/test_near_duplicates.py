"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from signalyard.llm import near_duplicates, queries
from signalyard.llm.chosen_paths import ChosenPathIndex
from signalyard.llm.components import (
    EDGE_LIMIT_SETTING,
    EDGES_SCHEMA,
    connected_components,
)
from signalyard.llm.near_duplicates import find_near_duplicate_groups
from signalyard.llm.staging import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support import make_df, load_table, collect_rows, collect_sorted_values

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs: list[dict]) -> list[tuple]:
    shingle_sets = {
        doc["doc_id"]: set(map(hash, shingles(doc["text"]))) for doc in docs
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        return bool(a) and not a.isdisjoint(b) and 100 * len(a & b) >= 85 * len(a | b)

    roots = reference_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_job_matches_brute_force(spark, tiny_dir):
    expected = brute_force_near_duplicates(
        collect_rows(load_table(tiny_dir, "documents"))
    )
    assert (
        collect_sorted_values(queries.duplicate_groups(spark, tiny_dir), *COLUMNS)
        == expected
    )


def test_finds_all_duplicates_with_oversized_nodes_small_blocks_and_edge_case_rows(
    spark, configure
):
    rng = random.Random(4)
    base_words, passage, long_words = (
        generate_prose(rng, size).split() for size in (150, 60, 3000)
    )

    def apply_random_edits(words: list[str], n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            rng.choice("xyz") if i in edit_positions else word
            for i, word in enumerate(words)
        )

    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *(apply_random_edits(base_words, rng.randrange(7)) for _ in range(120)),
        *(
            " ".join([generate_prose(rng, rng.randint(3, 60)), *passage])
            for _ in range(80)
        ),
        *(apply_random_edits(long_words, n_edits) for n_edits in (0, 20, 300)),
        # A transitive chain with disjoint ends, then pairs sharing 17/20 shingles (exactly the threshold) and 16/20.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 120, 6)),
        *(
            " ".join(unique_words[start:end])
            for start, end in [(300, 324), (300, 321), (350, 374), (350, 370)]
        ),
        *(
            "Two  Words",
            "two\twords",
            "two words two",
            "É",
            "é",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    docs = make_documents(rng.sample(texts, len(texts)))
    duplicate_doc = next(doc for doc in docs if doc["text"] == "É")
    null_id_docs = [{"doc_id": None, "text": text} for text in ("É", "nobody's text")]
    configure({BROADCAST_LIMIT_SETTING: "0"})
    input_df = table(spark, [*docs, duplicate_doc, *null_id_docs])
    actual = collect_sorted_values(
        find_near_duplicate_groups(
            input_df, ChosenPathIndex(0.85, leaf_size=12), block_size=16
        ),
        *COLUMNS,
    )
    expected_extra = [
        (duplicate_doc["doc_id"], 1, duplicate_doc["doc_id"], False),
        (None, 1, duplicate_doc["doc_id"], False),
        (None, 1, None, True),
    ]
    assert sorted(actual, key=str) == sorted(
        brute_force_near_duplicates(docs) + expected_extra, key=str
    )


def test_adds_trees_when_search_exceeds_planned_depth(spark, monkeypatch):
    # A planned depth of zero simulates a corpus whose nodes stay oversized for many levels.
    monkeypatch.setattr("signalyard.llm.chosen_paths._PLANNED_LEVELS", 0)
    original_candidate_links = ChosenPathIndex.candidate_links
    paths_by_node = defaultdict(set)

    def spy_candidate_links(self, sets):
        for node, paths in sets.select("node", "paths").collect():
            paths_by_node[node].update(paths)
        return original_candidate_links(self, sets)

    monkeypatch.setattr(ChosenPathIndex, "candidate_links", spy_candidate_links)
    rng = random.Random(6)
    index = ChosenPathIndex(0.85, leaf_size=24)
    passage = generate_prose(rng, 80)
    texts = [f"{passage} {generate_prose(rng, 25)}" for _ in range(25)]
    docs = make_documents(
        [*texts, *(f"{text} {generate_prose(rng, 17)}" for text in texts)]
    )
    assert collect_sorted_values(
        find_near_duplicate_groups(table(spark, docs), index), *COLUMNS
    ) == brute_force_near_duplicates(docs)
    assert max(map(len, paths_by_node.values())) > index.n_trees


@pytest.mark.parametrize("task_size", [30, 1000])
def test_extra_trees_search_only_sets_in_oversized_nodes_and_reuse_signatures(
    spark, monkeypatch, task_size
):
    monkeypatch.setattr("signalyard.llm.chosen_paths._PLANNED_LEVELS", 0)
    original_candidate_links = ChosenPathIndex.candidate_links
    input_counts = []
    sign_spy = Mock(wraps=near_duplicates._sign)

    def spy_candidate_links(self, sets):
        input_counts.append(sets.count())
        return original_candidate_links(self, sets)

    monkeypatch.setattr(ChosenPathIndex, "candidate_links", spy_candidate_links)
    monkeypatch.setattr(near_duplicates, "_sign", sign_spy)
    rng = random.Random(7)
    index = ChosenPathIndex(0.85, leaf_size=24, task_size=task_size)
    passage = generate_prose(rng, 80)
    texts = [
        *(f"{passage} {generate_prose(rng, 25)}" for _ in range(25)),
        *(generate_prose(rng, 105) for _ in range(25)),
    ]
    docs = make_documents(
        [*texts, *(f"{text} {generate_prose(rng, 17)}" for text in texts)]
    )
    assert collect_sorted_values(
        find_near_duplicate_groups(table(spark, docs), index), *COLUMNS
    ) == brute_force_near_duplicates(docs)
    assert (
        sign_spy.call_count == 1
        and input_counts[0] == 100
        and 0 < max(input_counts[1:]) <= 50
    )


def test_connected_components_by_contraction_match_reference(spark, configure):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, node) for node in range(1001, 1100)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    configure({EDGE_LIMIT_SETTING: "60"})
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, EDGES_SCHEMA, [{"a": a, "b": b} for a, b in edges * 2])
    for node, component in collect_sorted_values(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component[component].add(node)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: min(members)
        for members in nodes_by_component.values()
        for node in members
    } == expected


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathIndex(1.0).n_trees
        == 1
        < ChosenPathIndex(0.85, 0.9).n_trees
        < ChosenPathIndex(0.85).n_trees
    )
    assert ChosenPathIndex(0.85).n_trees < ChosenPathIndex(0.6).n_trees
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathIndex(0.2)
