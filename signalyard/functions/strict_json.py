"""Strict JSON parsing built on Spark's variant type.

`from_json` accepts single quotes and cannot distinguish null from a missing key, and `try_parse_json` ignores
trailing content after the first value. The input is therefore parsed as `[<text>, <hash of text>]`, with the hash
as a sentinel: it is the second element only if the text is exactly one JSON value. This needs only one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column

_PARSED_COLUMN = "_parsed"
_SENTINEL = "_seal"

# `try_parse_json` has limits of 20 million characters per string, 1,000 digits per number and 1,000 nesting
# levels. Rejected input that is long enough to have hit a limit is retried with `from_json` and these options.
_MIN_PARSER_LIMIT = 1000
_JSON_READER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": "5000",
    "maxNestingDepth": "2000",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A parsed variant is limited to 128 MiB, so input over half that size may fail to parse even if it is valid.
_SURELY_FITS_BYTES = 64 * 2**20


def with_parsed_json(df: DataFrame, json_col: ColumnOrName = "value") -> DataFrame:
    """Parse `json_col` and add the internal columns required by the other functions in this module.

    As a side effect, enables `spark.sql.variant.allowDuplicateKeys` on the session, so the last duplicate key is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.concat(
        F.lit("["), "_text", F.lit(","), F.col(_SENTINEL).cast("string"), F.lit("]")
    )
    fallback = F.when(
        F.octet_length("_text") > _MIN_PARSER_LIMIT,
        F.from_json(wrapped_json, "variant", _JSON_READER_OPTIONS),
    )
    return (
        df.withColumn("_text", to_column(json_col))
        .withColumn(_SENTINEL, F.xxhash64("_text"))
        .withColumn(
            _PARSED_COLUMN, F.coalesce(F.try_parse_json(wrapped_json), fallback)
        )
    )


def is_json() -> Column:
    """Check whether the input is exactly one JSON value of any type."""
    return F.try_variant_get(_PARSED_COLUMN, "$[1]", "bigint").eqNullSafe(
        F.col(_SENTINEL)
    )


def is_oversize() -> Column:
    """Check whether the input is so large that a parse failure does not imply invalid JSON."""
    return F.octet_length("_text") > _SURELY_FITS_BYTES


def is_object() -> Column:
    return is_json() & get_json_as("struct<>").isNotNull()


def get_json_as(data_type: str, path: str = "") -> Column:
    """Cast the document, or the value at a path such as `.key`, to `data_type`. Incompatible values become null.

    A nested `variant` field is SQL null only if the key is missing, not if its value is JSON null.
    """
    return F.try_variant_get(_PARSED_COLUMN, f"$[0]{path}", data_type)


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number. Return null if the value is missing."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")
