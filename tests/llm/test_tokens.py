"""Tests for token files and the token ledger, using direct tokenizer output as the reference."""

import os
import random
import struct
import zlib
from collections import Counter
from itertools import chain, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalyard.llm import queries, token_files
from signalyard.llm.token_files import SequenceLayout, TokenFile
from signalyard.llm.token_ledger import TokenLedger
from signalyard.sources.loads import LoadId
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    write_data_dir,
)
from tests.support import make_df, load_table, collect_rows, collect_sorted_values

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x85  ́Σİ'sé9😀.",
    "'ll",
    "<|endoftext|>",
    "the",
    "e",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr("signalyard.llm.tokenizer._MAX_REMEMBERED_BYTES", 2000)
    encoder = queries.load_encoder(spark, tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_token_sequences_lists_every_document(spark, tiny_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in collect_sorted_values(
        load_table(tiny_dir, "documents"), "doc_id", "text"
    ):
        ids = [*ids_of(text), 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert (
        collect_sorted_values(
            queries.token_sequences(spark, tiny_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_with_zero_copy_reads(
    spark, configure, tmp_path, ids_of, end_id
):
    rng = random.Random(13)
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS[:6],
            "#1 ## #",
            *(generate_prose(rng, rng.randrange(80)) for _ in range(40)),
        ]
    )
    rows = [{"doc_id": None, "text": "first"}, *rows[:20], rows[19], *rows[20:]]
    path = str(tmp_path / "token files")
    layout = SequenceLayout(
        end_id, sequence_length=16, batch_sequences=4, file_tokens=500
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    token_files.write_token_files(
        table(spark, rng.sample(rows, len(rows))),
        path,
        queries.load_encoder(spark),
        layout,
    )

    expected = [(row["doc_id"], [*ids_of(row["text"]), end_id]) for row in rows]
    actual_rows = collect_rows(token_files.read_token_files(spark, path, with_ids=True))
    assert [
        (row["doc_id"], row["ids"])
        for row in sorted(actual_rows, key=lambda row: row["start"])
    ] == expected

    files = [
        TokenFile(location)
        for _, location in collect_sorted_values(
            token_files.read_manifest(spark, path), "first_token", "location"
        )
    ]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before and len(files) > 4
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    unpadded = chain(*(ids.filter(mask).to_pylist() for ids, mask in sequences))
    assert list(unpadded) == [token for _, ids in expected for token in ids]


def test_ledger_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    columns = ("doc_id", "source", "lang", "tokenizer", "n_tokens")

    def commit(load_number: int, *changes: tuple) -> list[tuple]:
        ledger = TokenLedger(spark, str(tmp_path))
        schema = "doc_id int, source string, lang string, tokenizer string"
        rows = [dict(zip(columns, change, strict=True)) for change in changes]
        ledger.commit(
            LoadId("edits", load_number),
            make_df(spark, f"{schema}, n_tokens bigint", rows),
        )
        return collect_sorted_values(
            ledger.totals(), "source", "lang", "tokenizer", "n_documents", "n_tokens"
        )

    null_key_change = (None, None, None, "v1", 0)
    first_batch = (
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 5),
        (1, "web", "en", "v2", 7),
        null_key_change,
    )
    assert commit(0, *first_batch) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 7),
    ]
    second_batch = (
        (1, "web", "de", "v1", 12),
        (2, "web", "en", "v1", 5),
        (None, "", "", "v1", None),
        (9, "", "", "v1", None),
    )
    expected_totals = [
        ("web", "de", "v1", 1, 12),
        ("web", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 7),
    ]
    assert (
        commit(1, *second_batch)
        == commit(1, *second_batch)
        == commit(0, *first_batch)
        == expected_totals
    )
    assert collect_sorted_values(
        TokenLedger(spark, str(tmp_path)).journal(), "n_tokens"
    ) == [-10, 0, 0, 5, 7, 10, 12]


def test_totals_match_full_recount_after_corpus_update(
    spark, tiny_dir, tmp_path, ids_of
):
    queries.token_totals(spark, tiny_dir, str(tmp_path))
    docs = (
        collect_rows(load_table(tiny_dir, "documents"))[50:120]
        + make_documents(EDGE_CASE_TEXTS) * 2
    )
    doc_counts = Counter((doc.get("source"), doc.get("lang")) for doc in docs)
    token_counts = Counter()
    for doc in docs:
        token_counts[doc.get("source"), doc.get("lang")] += len(ids_of(doc["text"]))
    totals = collect_rows(
        queries.token_totals(
            spark, write_data_dir(tmp_path, documents=docs), str(tmp_path)
        )
    )
    actual = {
        (row["source"], row["lang"]): (row["n_documents"], row["n_tokens"])
        for row in totals
    }
    assert actual == {
        group: (count, token_counts[group]) for group, count in doc_counts.items()
    }
