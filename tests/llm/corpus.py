"""Helpers for building small test corpora. All texts, people and addresses are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
}

# Column names the operators use internally. Every test table includes them to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "count",
        "kept",
        "node",
        "words",
        "tokens",
        "spans",
        "start",
        "weight",
        "score",
    ),
    *(
        "seed",
        "shift",
        "host",
        "path",
        "rule",
        "digest",
        "payload",
        "target",
        "n_tokens",
        "tokenizer",
        "draw",
    ),
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "😀 ́  \x00",
    "12 34 ?!",
    "a" * 200_000,
    "İß ΑΣ 森林\x1c ok",
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    stop_words = ["the"] * 6 + ["of"] * 3 + ["and", "and", "to", "in", "is"]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices("etaoinshrdlu", k=rng.randint(4, 9)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_documents(texts, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def table(spark, rows: list[dict], schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame from the rows, with all `CONFLICTING_COLUMNS` added."""
    return make_df(
        spark,
        _add_conflicting_columns(schema),
        [dict.fromkeys(CONFLICTING_COLUMNS, "clash") | row for row in rows],
    )


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write each table to `folder` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(_add_conflicting_columns(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _add_conflicting_columns(schema: str) -> str:
    return ", ".join([schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)])
