"""Test source mixing against iteratively computed reference targets and the tokens actually emitted."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from signalyard.llm import queries
from signalyard.llm.mixing import MixSettings, mix_sources, permute_index
from tests.llm.corpus import make_documents, generate_prose, table, split_words
from tests.support import (
    make_df,
    load_table,
    collect_rows,
    measure_shuffle_bytes,
    collect_sorted_values,
)

SMALL_MIX_SETTINGS = MixSettings(block_length=8, shard_blocks=32)


def reference_targets(docs: list[dict]) -> dict[str | None, float]:
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_tokens = sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_tokens * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source, share in shares.items()
                if share > 3 * sizes[source]
            }
        ):
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_meets_targets(usage: list[dict], docs: list[dict]) -> None:
    targets = reference_targets(docs)
    tokens_per_source = Counter()
    for row in usage:
        tokens_per_source[row["source"]] += row["taken"]
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["taken"] <= 3 * row["size"]
        )
    assert dict(tokens_per_source) == pytest.approx(targets, abs=0.5)
    assert {row["doc_id"]: row["size"] for row in usage} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }


@pytest.fixture(scope="module")
def docs() -> list[dict]:
    """Return documents in which each word encodes its document index and position."""
    rng = random.Random(9)
    sizes = [("big", rng.randrange(60)) for _ in range(60)] + [
        ("big", 3000),
        ("Tiny", 5),
        ("é", 700),
        (None, 900),
    ]
    rows = [
        {
            "doc_id": i or None,
            "source": source,
            "text": " ".join(f"{i}:{position}" for position in range(size)),
        }
        for i, (source, size) in enumerate(sizes)
    ]
    return [
        *rows,
        {"doc_id": 98, "source": "empty", "text": None},
        {"doc_id": 99, "source": "big", "text": " "},
    ]


@pytest.fixture(scope="module")
def mix(spark, docs):
    input_df = table(spark, docs + docs[:5])
    return mix_sources(
        input_df, queries.assign_cyclic_weights(input_df), SMALL_MIX_SETTINGS
    )


def test_job_meets_every_target(spark, tiny_dir):
    assert_meets_targets(
        collect_rows(queries.source_mix(spark, tiny_dir)),
        collect_rows(load_table(tiny_dir, "documents")),
    )


def test_blocks_and_documents_match_reported_usage(mix, docs):
    usage = collect_rows(mix.usage())
    blocks = collect_rows(mix.blocks())
    mixed_docs = collect_rows(mix.documents())
    assert_meets_targets(usage, docs)
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert max(token_counts.values()) == 3 and token_counts == Counter(
        word for doc in mixed_docs for word in split_words(doc["text"])
    )
    tokens_per_doc = Counter(
        int(token.split(":")[0]) or None for token in token_counts.elements()
    )
    assert tokens_per_doc == {
        row["doc_id"]: row["taken"] for row in usage if row["taken"]
    }
    assert {doc["size"] for doc in mixed_docs} == {"clash"}

    assert collect_sorted_values(blocks, "shard", "slot") == [
        divmod(i, 32) for i in range(len(blocks))
    ]
    assert sum(len(block["tokens"]) != 8 for block in blocks) <= 12
    big_fraction = sum(block["source"] == "big" for block in blocks) / len(blocks)
    big_blocks_per_shard = Counter(
        block["shard"] for block in blocks if block["source"] == "big"
    )
    full_shard_counts = [
        big_blocks_per_shard[shard] for shard in range(len(blocks) // 32)
    ]
    assert len(set(full_shard_counts)) > 3 and all(
        abs(count - 32 * big_fraction) < 12 for count in full_shard_counts
    )


def test_usage_counts_only_tokens_packed_into_blocks(mix):
    filtered_mix = replace(
        mix, rows=mix.rows.filter(~F.col("key.source").eqNullSafe("é"))
    )
    n_packed_tokens = sum(
        map(len, collect_sorted_values(filtered_mix.blocks(), "tokens"))
    )
    assert (
        sum(collect_sorted_values(filtered_mix.usage(), "taken"))
        == n_packed_tokens
        < sum(collect_sorted_values(mix.pieces, "n_tokens"))
    )


def test_block_packing_shuffles_at_most_about_twice_the_text_size(spark):
    rng = random.Random(3)
    texts = [generate_prose(rng, 2000) for _ in range(20)]
    input_df = table(spark, make_documents(texts, source="web"))
    usage_df = mix_sources(input_df, queries.assign_cyclic_weights(input_df)).usage()
    assert (
        sum(map(len, texts))
        < measure_shuffle_bytes(usage_df)
        < 2.5 * sum(map(len, texts))
    )
    assert collect_sorted_values(usage_df, "taken") == [2000] * 20


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, docs):
    input_df = table(spark, docs[::-1]).repartition(5)
    assert (
        mix_sources(
            input_df, queries.assign_cyclic_weights(input_df), SMALL_MIX_SETTINGS
        )
        .pieces.exceptAll(mix.pieces)
        .isEmpty()
    )


def test_supports_custom_tokens_and_excludes_unweighted_sources(spark):
    input_df = table(
        spark,
        [
            {"doc_id": 1, "text": "abcde", "source": "a"},
            {"doc_id": 2, "text": "xyz", "source": "b"},
        ],
    )
    weights_df = make_df(
        spark, "source string, weight double", [{"source": "a", "weight": 0.5}]
    )
    blocks_df = mix_sources(
        input_df, weights_df, SMALL_MIX_SETTINGS, tokens=F.split("text", "")
    ).blocks()
    assert collect_sorted_values(blocks_df, "tokens") == [list("abc"), list("abcde")]


def test_permute_index_yields_a_permutation_for_any_size(spark):
    for size in (1, 2, 97):
        columns = [
            permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(key)
            for key in "ab"
        ]
        rows = collect_rows(spark.range(size).select(columns))
        assert (
            collect_sorted_values(rows, "a")
            == collect_sorted_values(rows, "b")
            == list(range(size))
        )
    assert sum(row["a"] == row["b"] for row in rows) < 8
