"""Test quality counts against a reference implementation, and filter decisions against held-out labels."""

import math
import random
import unicodedata
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from signalyard.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support import load_table, collect_rows, collect_sorted_values

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(doc: dict) -> dict:
    text = doc["text"] or ""
    words = split_words(doc["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return dict(
        zip(
            COUNT_COLUMNS,
            (
                doc["doc_id"],
                *counts,
                len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
            ),
            strict=True,
        )
    )


def reference_class_shares(text: str) -> list[float]:
    categories = [
        ("Ll",),
        ("N",),
        ("Z",),
        ("Lu", "Lt"),
        ("L", "M"),
        ("Pd", "Pi", "Pf"),
        ("",),
    ]
    class_overrides = dict.fromkeys("\t\n\x0b\x0c\r", 2) | dict.fromkeys(
        ".,;:'\"()、。，", 5
    )

    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        return class_overrides.get(
            character,
            next(
                i
                for i, prefixes in enumerate(categories)
                if category.startswith(prefixes)
            ),
        )

    classes = list(map(classify_character, text))
    counts = Counter(classes)
    counts[1] = sum(class_id == 1 for class_id, _ in groupby(filter(None, classes)))
    return [counts[class_id] / counts.total() for class_id in range(len(categories))]


def test_job_matches_reference_counts_and_agrees_with_labels(spark, fleet_dir):
    results = collect_rows(queries.document_quality(spark, fleet_dir))
    docs = collect_rows(load_table(fleet_dir, "documents"))
    assert collect_sorted_values(results, *COUNT_COLUMNS) == collect_sorted_values(
        list(map(plain_counts, docs)), *COUNT_COLUMNS
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)
    labels = dict(
        collect_sorted_values(load_table(fleet_dir, "labels"), "doc_id", "quality")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in results
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_drops_junk_and_keeps_prose_when_most_rows_are_duplicated_junk(spark):
    rng = random.Random(6)
    junk_texts = [
        generate_prose(rng, 200).upper(),
        " | ".join(generate_prose(rng, 200).split()),
        " ".join(f"{n}" for n in range(200)),
    ]
    junk_texts.append(
        " ".join(word for word in generate_prose(rng, 300).split() if len(word) > 4)
    )
    line = generate_prose(rng, 12)
    ngram = "a b c d e f g h"
    repetitive_texts = [
        f"{line}\n \n \n{line}\n{line} \n{generate_prose(rng, 200)}",
        f"{ngram} {generate_prose(rng, 37)} {ngram} i",
    ]
    valid_texts = [
        *(generate_prose(rng, size) for size in [20, 25, 49, 50, 20_000, *[300] * 20]),
        *repetitive_texts,
    ]
    rows = make_documents(
        [
            *valid_texts,
            *junk_texts,
            *EDGE_CASE_TEXTS,
            "on " * 9,
            f"{ngram} {generate_prose(rng, 37)} {ngram}",
        ],
        lang="en",
    )
    rows += [rows[len(valid_texts)]] * 60 + [
        {"doc_id": None, "text": valid_texts[5], "lang": lang} for lang in (None, "xx")
    ]
    results = collect_rows(quality.evaluate_quality(table(spark, rows)))
    assert collect_sorted_values(results, *COUNT_COLUMNS) == collect_sorted_values(
        list(map(plain_counts, rows)), *COUNT_COLUMNS
    )
    assert collect_sorted_values([row for row in results if row["kept"]], "doc_id") == [
        None,
        None,
        *range(len(valid_texts)),
    ]


def test_character_class_shares_match_reference(spark):
    suffixes = [
        "1a2 3 4,5 6B7 ½ ٣٤ 10km",
        "a\u00a0b\u2028c\u0085d  e",
        "ǅ «so» – 森、林。 €#",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    texts = {
        f"l{i}": f"{generate_prose(random.Random(i), 60)} {suffix}"
        for i, suffix in enumerate(suffixes)
    }
    docs_df = table(
        spark,
        [{"doc_id": 1, "text": text, "lang": lang} for lang, text in texts.items()],
    )
    references = quality.fit_references(
        docs_df, quality.QualityRules(min_reference_documents=1)
    )
    expected = {
        lang: pytest.approx(reference_class_shares(text), abs=4e-4)
        for lang, text in texts.items()
    }
    assert {
        reference.lang: reference.class_shares for reference in references
    } == expected


def test_rarest_of_many_languages_uses_its_own_reference(spark):
    rng = random.Random(8)
    translation_table = str.maketrans("etaoinshrdlu", "bcfgjkmpqvwx")
    texts = [generate_prose(rng, 200) for _ in range(6)]
    rows = [
        {"doc_id": -1, "text": text, "lang": f"l{i}"}
        for i in range(256)
        for text in texts
    ]
    rows += make_documents(
        [text.translate(translation_table) for text in texts[:5]], lang="rare"
    )
    result_df = quality.evaluate_quality(table(spark, rows)).filter("doc_id >= 0")
    assert (
        collect_sorted_values(result_df, "reference_lang", "kept")
        == [("rare", True)] * 5
    )


def test_applies_only_base_rules_without_references(spark):
    docs_df = table(
        spark, make_documents([generate_prose(random.Random(7), 100).upper(), "short"])
    )
    result_df = quality.evaluate_quality(
        docs_df, references=quality.fit_references(docs_df)
    )
    assert collect_sorted_values(result_df, "doc_id", "kept", "character_distance") == [
        (0, True, None),
        (1, False, None),
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([10**9, 0], [0.0, 1.0]),
        ([10**9, 0], [0.5, 0.5]),
        ([31, 29], [0.5, 0.5]),
        ([9, 0], [0.5, 0.5]),
    ]
    distances = [
        quality.jensen_shannon_distance(F.lit(counts), F.lit(shares), 10)
        for counts, shares in cases
    ]
    distance_to_uniform = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert spark.range(1).select(*distances).first() == (
        pytest.approx(1),
        pytest.approx(distance_to_uniform),
        0,
        None,
    )
