"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the schema of `docs`. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.llm.decontamination import drop_contaminated
from signalyard.llm.mixing import mix_sources
from signalyard.llm.near_duplicates import drop_near_duplicates
from signalyard.llm.quality import drop_low_quality
from signalyard.llm.queries import (
    assign_cyclic_weights,
    encode_to_files,
    read_corpus_table,
)
from signalyard.llm.staging import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or match no corpus language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or paraphrased passage from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents may be repeated under the same id or partially kept."""
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write every row, including duplicates, to token files and return the rows as stored in those files."""
    return encode_to_files(docs, out_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str = "") -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage.

    Token files are written to `out_dir`, or to a scratch directory if it is not set.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        options = {"out_dir": out_dir} if stage is encode else {}
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir, **options)
        )
    return docs
