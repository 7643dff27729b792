"""Test spaced-seed decontamination against a brute-force sliding-window comparison of every item and document."""

import random
import re
from itertools import combinations

import pytest

from signalyard.llm import queries
from signalyard.llm.decontamination import (
    SpacedSeeds,
    find_overlaps,
    flag_contamination,
)
from signalyard.llm.staging import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
)
from tests.support import load_table, collect_rows, collect_sorted_values


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").upper())


def is_contaminated(text: str | None, item_text: str | None) -> bool:
    doc_words = reference_tokenize(text)
    item_words = reference_tokenize(item_text)
    for offset in range(
        -len(item_words), len(doc_words) if len(item_words) >= 8 else -len(item_words)
    ):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            4 * sum(matches[i : i + 16]) >= 3 * min(len(item_words), 16)
            for i in range(len(item_words))
        ):
            return True
    return False


def test_seed_masks_tolerate_any_four_substitutions():
    seeds = SpacedSeeds()
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in seeds.masks
        for start in range(seeds.window - len(mask) + 1)
    ]
    for substituted in combinations(
        range(seeds.window), seeds.window - seeds.min_equal
    ):
        assert any(positions.isdisjoint(substituted) for positions in placements)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_overlaps_match_brute_force(spark, configure, broadcast_limit):
    rng = random.Random(8)
    items = [generate_prose(rng, size) for size in (16, 20, 40, 40)] + [
        "la " * 30,
        "far too short",
        None,
        "",
    ]

    def generate_text_with_excerpt() -> str:
        words = rng.choice(items[:5]).split()
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        excerpt = words[rng.randrange(8) :][: rng.randint(9, 40)]
        passage = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        return " ".join(
            [
                generate_prose(rng, rng.choice([0, 20])),
                *passage,
                generate_prose(rng, rng.choice([0, 20])),
            ]
        )

    docs = make_documents(
        [
            *(generate_text_with_excerpt() for _ in range(80)),
            "it is far too short",
            *EDGE_CASE_TEXTS,
        ]
    )
    benchmark_rows = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(items + items[:1])
    ]
    configure(
        {
            BROADCAST_LIMIT_SETTING: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    overlaps_df = find_overlaps(
        table(spark, docs), table(spark, benchmark_rows, BENCHMARK_SCHEMA)
    )
    expected = {
        (doc["doc_id"], item_id)
        for doc in docs
        for item_id, item in enumerate(items)
        if is_contaminated(doc["text"], item)
    }
    assert (
        20 < len(expected) < 70
        and set(collect_sorted_values(overlaps_df, "doc_id", "item_id")) == expected
    )


def test_detects_items_shorter_than_window_with_any_allowed_substitutions(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(8, 16)}
    variants = [
        (
            size,
            " ".join(
                "other" if i in substituted else word for i, word in enumerate(words)
            ),
        )
        for size, words in items.items()
        for substituted in combinations(range(size), size // 4)
    ]
    benchmark_df = table(
        spark,
        [{"item_id": size, "text": " ".join(words)} for size, words in items.items()],
        BENCHMARK_SCHEMA,
    )
    overlaps_df = find_overlaps(
        table(spark, make_documents(text for _, text in variants)), benchmark_df
    )
    assert collect_sorted_values(overlaps_df, "doc_id", "item_id") == [
        (doc_id, size) for doc_id, (size, _) in enumerate(variants)
    ]


def test_detects_short_items_when_copied_in_full(spark):
    # These questions are synthetic.
    items = [
        "Which river crosses Quillfeather?",
        "哪一条河流穿过这座古老的城市",
        "yes or no",
    ]
    texts = [
        "So: WHICH river, crosses quillfeather",
        f"请问{items[1]}呢",
        "which river crosses it",
        items[1][:-1],
    ]
    benchmark_df = table(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    overlaps_df = find_overlaps(
        table(spark, make_documents([*texts, "yes or no", *EDGE_CASE_TEXTS])),
        benchmark_df,
    )
    assert collect_sorted_values(
        overlaps_df, "doc_id", "item_id", "first_word", "end_word"
    ) == [(0, 0, 1, 5), (1, 1, 2, 16)]


def test_locates_contamination_in_rows_with_duplicate_or_null_ids(spark):
    item = "Which große city lies on both banks of the river?"
    contaminated_text = f"One, two: {item.upper().replace(' ', ' | ')} three"
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            (1, contaminated_text),
            (1, contaminated_text),
            (1, None),
            (None, contaminated_text),
        ]
    ]
    flagged_df = flag_contamination(
        table(spark, rows),
        table(spark, [{"item_id": None, "text": item}], BENCHMARK_SCHEMA),
    )
    actual = collect_sorted_values(
        flagged_df, "doc_id", "contaminated", "first_word", "end_word"
    )
    assert actual == [
        (None, True, 2, 12),
        (1, False, None, None),
        (1, True, 2, 12),
        (1, True, 2, 12),
    ]


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, fleet_dir):
    items = [
        " ".join(reference_tokenize(text))
        for text in collect_sorted_values(load_table(fleet_dir, "benchmark"), "text")
    ]
    texts = {
        doc["doc_id"]: " ".join(reference_tokenize(doc["text"]))
        for doc in collect_rows(load_table(fleet_dir, "documents"))
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_values(
                queries.benchmark_leaks(spark, fleet_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )
