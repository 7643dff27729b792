"""Predefined corpus jobs. Each takes `(spark, data_dir)` and processes the full tables in that directory.

Jobs that produce files write them under `out_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    token_files,
    url_filter,
    warc,
)
from signalyard.llm.archive import ContentArchive
from signalyard.llm.chosen_paths import ChosenPathIndex
from signalyard.llm.pii import tagger
from signalyard.llm.pii.patterns import PATTERN_KINDS
from signalyard.llm.token_ledger import TokenLedger, count_tokens
from signalyard.llm.tokenizer import TextEncoder
from signalyard.llm.url_filter import UrlRule
from signalyard.sources.scratch import resolve_output_dir
from signalyard.sources.tables import get_data_dir_load_id, table_path
from signalyard.sources.topics import repartition_if_small

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return repartition_if_small(df, path) if table_name == "documents" else df


def load_encoder(spark: SparkSession, tokenizer_path: str = "") -> TextEncoder:
    """Load the tokenizer from `tokenizer_path`, defaulting to `TOKENIZER_FILE` under `$TOKENIZER_DIR`."""
    return TextEncoder(
        spark,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1... to the sources, ordered by name with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def encode_to_files(
    docs: DataFrame, out_dir: str = "", tokenizer_path: str = ""
) -> DataFrame:
    """Write the documents to token files, then read back each document's offset and checksum."""
    spark = docs.sparkSession
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    layout = token_files.SequenceLayout(END_OF_DOCUMENT_ID)
    token_files.write_token_files(
        docs, path, load_encoder(spark, tokenizer_path), layout
    )
    return token_files.read_token_files(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, their digest, and all spans including the CRF's."""
    docs = read_corpus_table(spark, data_dir)
    tagged_docs = tagger.find_personal_data(
        docs, tagger.train_tagger(tagger.sample_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return tagged_docs.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_added"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized mix, using `assign_cyclic_weights`."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.mix_sources(docs, assign_cyclic_weights(docs)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_sequences(
    spark: SparkSession, data_dir: str, out_dir: str = "", tokenizer_path: str = ""
) -> DataFrame:
    """Write all documents to token files and read back one row per document."""
    return encode_to_files(read_corpus_table(spark, data_dir), out_dir, tokenizer_path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage, and report where it occurs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Archive every page as a WARC record, then read back each record's metadata."""
    archive = ContentArchive(spark, f"{resolve_output_dir(spark, out_dir)}/archive")
    archive.add(
        warc.build_page_records(read_corpus_table(spark, data_dir, "pages")),
        get_data_dir_load_id(data_dir),
    )
    header = F.col("head")
    return archive.captures().select(
        warc.extract_page_id(warc.get_header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("content").cast("bigint").alias("payload_bytes"),
        F.sha1("content").alias("payload_digest"),
        warc.get_header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.get_header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def token_totals(
    spark: SparkSession, data_dir: str, out_dir: str = "", tokenizer_path: str = ""
) -> DataFrame:
    """Reconcile the token ledger with the corpus snapshot in `data_dir` and return its totals."""
    ledger = TokenLedger(spark, f"{resolve_output_dir(spark, out_dir)}/ledger")
    counts = count_tokens(
        read_corpus_table(spark, data_dir), load_encoder(spark, tokenizer_path)
    )
    ledger.reconcile(get_data_dir_load_id(data_dir), counts)
    return ledger.totals()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances to the language reference, and its `kept` flag."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir)).drop("key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from labelled pages.

    A page is labelled by its matching rule. If no rule matches, the label comes from the rating of the document
    whose id is the last number in the URL path: blocked if that document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url = F.col("url")
    host = url_filter.url_host(url)
    path = url_filter.url_path(url)
    doc_id = F.regexp_extract(path, r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1).try_cast(
        "bigint"
    )
    blocked_by_rule = (
        url_filter.find_longest_matching_rule(host, path, URL_RULES)["verdict"]
        == "block"
    )
    blocked_by_rating = (F.col("toxic") == 1) | (F.col("quality") == 0)
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", blocked_by_rating.alias("by_rating")
    )
    labelled_pages = pages.select(
        url, doc_id.alias("doc_id"), blocked_by_rule.alias("by_rule")
    ).join(ratings, "doc_id", "left")
    mined_rules = url_filter.mine_rules(
        labelled_pages.select(url, F.coalesce("by_rule", "by_rating").alias("blocked"))
    )
    return url_filter.classify_urls(pages, URL_RULES, mined_rules)


def duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicates.find_near_duplicate_groups(
        docs, ChosenPathIndex(threshold)
    ).drop("key")
