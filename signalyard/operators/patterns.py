"""Unsupervised mining of recurring patterns in log lines.

Lines are first normalized to distinct templates by stripping a leading trace id and masking words
that contain digits. A word is then treated as a variable if several templates differ only in that
word. These templates are grouped by a hash of their remaining tokens, which avoids pairwise
comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import MINUTE, floor_time
from signalyard.functions.columns import ColumnOrName, empty_if_null
from signalyard.functions.lines import extract_line_template, strip_trace_prefix
from signalyard.functions.severity import is_error
from signalyard.operators.logs import detect_spike_minutes
from signalyard.operators.skew import null_safe_join
from signalyard.session import compute_num_partitions
from signalyard.sources.scratch import materialize

WILDCARD = "#"

# Match both words and separators, so that concatenating the tokens reproduces the line.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}" + WILDCARD
_TOKEN_REGEX = f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"

_TEMPLATE_MINUTE_KEYS = ("template_id", "service_name", "minute_start")


def learn_patterns(records: DataFrame, min_variants: int = 4) -> DataFrame:
    """Map each `template_id` to its `pattern`: the template with variable words replaced by wildcards.

    A token position is variable once it has at least `min_variants` distinct words. Merging can
    reveal further variables, so it is repeated until the pattern count converges.
    """
    templates = records.select(_extract_template().alias("pattern")).distinct()
    learned_patterns = materialize(
        templates.withColumn("template_id", _hash_text("pattern"))
    )
    pattern_count = learned_patterns.count()
    previous_count = None
    while pattern_count != previous_count:
        learned_patterns = materialize(_mask_variables(learned_patterns, min_variants))
        pattern_count, previous_count = (
            learned_patterns.select("pattern").distinct().count(),
            pattern_count,
        )
    return learned_patterns


def _mask_variables(learned_patterns: DataFrame, min_variants: int) -> DataFrame:
    with_ids = learned_patterns.withColumn("pattern_id", _hash_text("pattern"))
    num_partitions = _estimate_token_partitions(learned_patterns)
    words = _words_in_context(
        with_ids.select("pattern_id", "pattern")
        .repartition(num_partitions, "pattern_id")
        .distinct()
    )
    variable_contexts = (
        words.repartition(num_partitions, "context")
        .groupBy("context")
        .count()
        .filter(F.col("count") >= min_variants)
    )
    variable_positions = (
        null_safe_join(words, variable_contexts, ["context"], "left_semi")
        .groupBy("pattern_id")
        .agg(F.collect_list("place").alias("variable_places"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(
            F.array_contains("variable_places", position), WILDCARD
        ).otherwise(token)

    masked_pattern = F.when(
        F.col("variable_places").isNotNull(),
        F.array_join(F.transform(_tokenize_pattern(), mask_token), ""),
    )
    joined = null_safe_join(with_ids, variable_positions, ["pattern_id"])
    return joined.select(
        F.coalesce(masked_pattern, "pattern").alias("pattern"), "template_id"
    )


def _estimate_token_partitions(patterns: DataFrame) -> int:
    """Estimate the partition count for one row per word, given at most one word per two characters.

    Spark would size partitions by the compressed patterns, sending millions of words from long lines to one task.
    """
    spark = patterns.sparkSession
    total_chars = patterns.select(F.sum(F.length("pattern") + 1)).first()[0] or 0
    return max(
        compute_num_partitions(spark, total_chars // 2),
        spark.sparkContext.defaultParallelism,
    )


def _words_in_context(patterns: DataFrame) -> DataFrame:
    """Return each literal word's position (`place`) and a hash of the pattern's other tokens (`context`)."""

    def build_token_struct(token: Column, position: Column) -> Column:
        is_word = token.rlike(r"\p{L}")
        return F.struct(
            position.alias("place"),
            F.xxhash64(position, token).alias("hash"),
            is_word.alias("is_word"),
        )

    tokenized = patterns.withColumn(
        "tokens", F.transform(_tokenize_pattern(), build_token_struct)
    ).select(
        "pattern_id",
        "tokens",
        F.aggregate(
            "tokens.hash",
            F.lit(0).cast("bigint"),
            lambda acc, token_hash: acc.bitwiseXOR(token_hash),
        ).alias("whole"),
        F.size(F.array_remove("tokens.is_word", False)).alias("words"),
    )
    # Keep at least one literal word per pattern, or unrelated short lines would merge into one pattern.
    words = tokenized.select("*", F.inline_outer("tokens")).filter(
        "if(is_word, words, 0) > 1"
    )
    return words.select(
        "pattern_id", "place", F.col("whole").bitwiseXOR(F.col("hash")).alias("context")
    )


def _tokenize_pattern() -> Column:
    return F.regexp_extract_all("pattern", F.lit(_TOKEN_REGEX), 0)


def assign_patterns(records: DataFrame, learned_patterns: DataFrame) -> DataFrame:
    """Add `pattern` and `pattern_id` to each record, falling back to its template if no pattern was learned."""
    with_templates = records.withColumn("template", _extract_template())
    joined = null_safe_join(
        with_templates.withColumn("template_id", _hash_text("template")),
        learned_patterns,
        ["template_id"],
    )
    with_patterns = joined.withColumn(
        "pattern", F.coalesce("pattern", "template")
    ).drop("template", "template_id")
    return with_patterns.withColumn("pattern_id", _hash_text("pattern"))


def flag_new_patterns(records: DataFrame, learned_patterns: DataFrame) -> DataFrame:
    """Add the `assign_patterns` columns, `in_incident` and `is_new_in_incident`, joining the records only once.

    An incident is an arrival-time minute in which the record's service had an error spike. A pattern
    is new in an incident if that service had not logged it in any earlier minute.
    """
    flags = _flag_template_minutes(records, learned_patterns).drop("lines", "errors")
    flagged = null_safe_join(
        _with_template_minute_keys(records), flags, _TEMPLATE_MINUTE_KEYS
    ).withColumn("pattern", F.coalesce("pattern", _extract_template()))
    pattern_id = _hash_text("pattern").alias("pattern_id")
    return flagged.select(
        *records.columns, "pattern", pattern_id, "in_incident", "is_new_in_incident"
    )


def summarize_new_patterns_by_incident(
    records: DataFrame, learned_patterns: DataFrame
) -> DataFrame:
    """Return one row per incident and new pattern. Only example lines are shuffled, not every log body."""
    new_patterns = _flag_template_minutes(records, learned_patterns).filter(
        "is_new_in_incident"
    )
    examples = (
        _with_template_minute_keys(records)
        .groupBy(*_TEMPLATE_MINUTE_KEYS)
        .agg(F.min("body").alias("body"))
    )
    return (
        null_safe_join(new_patterns, examples, _TEMPLATE_MINUTE_KEYS, "inner")
        .groupBy(
            "service_name",
            "minute_start",
            F.coalesce("pattern", _extract_template()).alias("pattern"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("errors").alias("errors"),
            F.min("body").alias("example"),
        )
    )


def _flag_template_minutes(
    records: DataFrame, learned_patterns: DataFrame
) -> DataFrame:
    """Return counts, the learned `pattern` (if any) and both incident flags per template, service and minute."""
    aggregates = F.count("*").alias("lines"), F.count_if(is_error()).alias("errors")
    counts = materialize(
        _with_template_minute_keys(records)
        .groupBy(*_TEMPLATE_MINUTE_KEYS)
        .agg(*aggregates)
    )
    minute_keys = ["service_name", "minute_start"]
    incidents = detect_spike_minutes(
        counts.groupBy(*minute_keys).agg(F.sum("errors").alias("errors"))
    ).select(*minute_keys, "is_spike")
    with_patterns = null_safe_join(
        counts, learned_patterns, ["template_id"]
    ).withColumn("kind", F.coalesce(_hash_text("pattern"), "template_id"))
    first_seen = with_patterns.groupBy("kind", "service_name").agg(
        F.min("minute_start").alias("first_minute")
    )
    is_new = F.col("is_spike") & (F.col("minute_start") == F.col("first_minute"))
    return null_safe_join(
        null_safe_join(with_patterns, first_seen, ["kind", "service_name"]),
        incidents,
        minute_keys,
    ).select(
        *counts.columns,
        "pattern",
        F.col("is_spike").alias("in_incident"),
        is_new.alias("is_new_in_incident"),
    )


def _with_template_minute_keys(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "template_id": _hash_text(_extract_template()),
            "minute_start": floor_time("arrival_ts", MINUTE),
        }
    )


def _extract_template() -> Column:
    return extract_line_template(strip_trace_prefix(empty_if_null("body")))


def _hash_text(text: ColumnOrName) -> Column:
    return F.md5(text)
