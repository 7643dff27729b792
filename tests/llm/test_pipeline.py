"""Test the pipeline stages on a corpus with injected defects, and every job on empty tables."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from signalyard.llm import chosen_paths, near_duplicates, queries
from signalyard.llm.__main__ import JOBS, main
from signalyard.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    split_words,
    write_data_dir,
)
from tests.support import collect_rows, collect_sorted_values


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = [generate_prose(rng, 300) for _ in range(30)]
    item = generate_prose(rng, 30)
    perturbed_item = " ".join(
        "other" if i % 5 == 4 else word for i, word in enumerate(item.split())
    )
    texts_by_label = {
        "clean": clean_texts,
        "quality": [
            *EDGE_CASE_TEXTS,
            generate_prose(rng, 300).upper(),
            "buy now " * 100,
        ],
        "near_duplicates": [clean_texts[0], f"{clean_texts[1]} And a few more words."],
        "decontamination": [
            f"{generate_prose(rng, 200)} {passage}"
            for passage in (item, perturbed_item)
        ],
    }
    labeled_texts = [
        (label, text) for label, texts in texts_by_label.items() for text in texts
    ]
    rows = make_documents((text for _, text in labeled_texts), lang="en")
    rows = [row | {"source": ["a", "b", None][row["doc_id"] % 3]} for row in rows]
    input_dir = write_data_dir(
        tmp_path, documents=[*rows, rows[2]], benchmark=[{"item_id": 0, "text": item}]
    )

    docs_df = input_df = queries.read_corpus_table(spark, input_dir)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        results[name] = collect_rows(docs_df)
        assert name == "token_files" or docs_df.dtypes == input_df.dtypes

    def get_ids_excluding(*excluded_labels: str) -> list[int]:
        return [
            doc_id
            for doc_id, (label, _) in enumerate(labeled_texts)
            if label not in excluded_labels
        ]

    assert collect_sorted_values(results["quality"], "doc_id") == sorted(
        [2, *get_ids_excluding("quality")]
    )
    assert collect_sorted_values(
        results["near_duplicates"], "doc_id"
    ) == get_ids_excluding("quality", "near_duplicates")
    assert collect_sorted_values(results["decontamination"], "doc_id", "text") == list(
        enumerate(clean_texts)
    )
    words_per_source = Counter(
        doc["source"] for doc in results["mixing"] for _ in split_words(doc["text"])
    )
    assert words_per_source == {"a": 1500, "b": 3000, None: 4500}
    assert collect_sorted_values(
        results["token_files"], "doc_id"
    ) == collect_sorted_values(results["mixing"], "doc_id")


def test_shared_passage_needs_one_signature_pass_and_no_join_based_traversal(
    spark, monkeypatch
):
    sign_spy = Mock(wraps=near_duplicates._sign)
    measured_spy = Mock(wraps=chosen_paths.measured)
    monkeypatch.setattr(near_duplicates, "_sign", sign_spy)
    monkeypatch.setattr(chosen_paths, "measured", measured_spy)
    rng = random.Random(18)
    passage = generate_prose(rng, 80)
    texts = [f"{passage} {generate_prose(rng, 25)}" for _ in range(200)]
    docs_df = table(
        spark,
        make_documents(
            [*texts, *(f"{text} {generate_prose(rng, 24)}" for text in texts)]
        ),
    )
    assert collect_sorted_values(
        corpus_pipeline.deduplicate(spark, docs_df, ""), "doc_id"
    ) == list(range(200))
    assert sign_spy.call_count == 1 and not measured_spy.called


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [job.__name__ for job in JOBS])
def test_job_writes_empty_result_for_empty_tables(spark, tmp_path, job):
    main([job, "--data", write_data_dir(tmp_path), "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "result")).isEmpty()
