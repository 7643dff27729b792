"""Test language identification for held-out accuracy and against exact n-gram sets."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import queries
from signalyard.llm.language import identify_languages, train_language_filters
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table
from tests.support import load_table, collect_rows, collect_sorted_values

# Ten synthetic languages with disjoint alphabets, enough that the language bitmask spans more than one byte.
ALPHABETS = {
    f"l{lang_index}": [
        chr(0x4E00 + 30 * lang_index + i) for i in range(3 + 2 * lang_index)
    ]
    for lang_index in range(10)
}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=5)) for _ in range(n_words))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(10)
    rows = [
        {"lang": lang, "text": generate_text(rng, lang, 900 - len(ALPHABETS[lang]))}
        for lang in ALPHABETS
    ]
    return table(
        spark,
        [*rows, {"lang": None, "text": "unlabelled"}, {"lang": "l0", "text": None}],
    )


def test_job_is_accurate_on_held_out_documents(spark, fleet_dir):
    labels = dict(
        collect_sorted_values(load_table(fleet_dir, "documents"), "doc_id", "lang")
    )
    predictions = collect_rows(queries.document_languages(spark, fleet_dir))
    assert collect_sorted_values(predictions, "doc_id", "held_out") == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, training
):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 'l1', 2000)} {generate_text(rng, 'l2', 3000)}",
    ]
    rows = (
        make_documents(texts)
        + [{"doc_id": None, "text": generate_text(rng, "l9", 5)}] * 2
    )
    predictions = collect_sorted_values(
        identify_languages(table(spark, rows), train_language_filters(training)),
        "doc_id",
        "lang_pred",
    )
    assert predictions[:2] == [(None, "l9")] * 2 and predictions[-1][1] == "l2"
    for (_, lang), text in zip(predictions[2:], texts, strict=True):
        assert lang in (ALPHABETS if any(map(str.isalpha, text or "")) else ["und"])


def test_measures_and_corrects_for_false_positives_of_saturated_filters(training):
    filters = train_language_filters(training, slot_bits=13)
    unseen_hashes = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    hit_rates = np.unpackbits(
        filters.masks(unseen_hashes), axis=1, count=10, bitorder="little"
    ).mean(axis=0)
    assert (
        hit_rates == pytest.approx(filters.false_positive_rates, abs=0.01)
        and hit_rates.max() > 0.5
    )

    rng = random.Random(12)
    unknown_text = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)
    )
    unknown_result, mixed_result = filters.classify(
        pa.array([unknown_text, f"{unknown_text} {generate_text(rng, 'l0', 400)}"])
    ).to_pylist()
    assert unknown_result["score"] < 0.15 and mixed_result["lang_pred"] == "l0"


def test_predicts_undetermined_without_training_data(spark):
    filters = train_language_filters(table(spark, []))
    assert (
        filters.classify(pa.array(["word", ""])).to_pylist()
        == [{"lang_pred": "und", "score": 0}] * 2
    )
