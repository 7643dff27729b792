"""Text and array column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark regexes, \s matches the space and ASCII characters 9 to 13. An explicit character class is slower.
WHITESPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences and converting null to an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null join key from the document id and text hash. Joins on it treat null ids as equal."""
    # Cast to the exact type the key has when read from a table, so a join can reuse an aggregation's shuffle.
    return F.struct("doc_id", F.xxhash64(sanitize_text())).cast(
        "struct<doc_id bigint, text_hash bigint>"
    )


def total(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def exact_floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Exact division of non-negative integers, rounded down."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Exact division of non-negative integers, rounded up."""
    return exact_floor_div(dividend + divisor - 1, divisor)
