"""Document quality filtering by distribution divergence, using only built-in Spark functions.

Each document is summarized by two histograms: one of character classes, and one of a language's most common
words. It is rejected if either is too far from the language's reference distribution in Jensen-Shannon
distance. References are medians over the whole corpus, which makes them robust to low-quality outliers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import let
from signalyard.llm.columns import (
    WORD_PATTERN,
    document_key,
    find_all,
    total,
    sanitize_text,
)
from signalyard.llm.staging import without
from signalyard.sources.scratch import materialize

NUMBER_PATTERN = r"\p{N}[\p{N}\p{Ll}]*"

# Listing a-z first, here and below, avoids a Unicode category lookup for most characters.
PLAIN_WORD_PATTERN = r"[a-z\p{L}\p{M}]+"

# In order: lowercase letters and spaces, digits, whitespace, uppercase letters, uncased letters and marks, and
# sentence punctuation. All remaining characters fall into a final class: symbols.
CHARACTER_CLASSES = (
    r"[a-z \p{Ll}]+",
    r"\p{N}+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"[\p{L}\p{M}]+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
)
MARKUP_SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
UNKNOWN_LANGUAGE = "und"

_REFERENCES_TYPE = "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>>"

# Shares are quantized to this many steps to bound the memory used by an exact median.
_SHARE_RESOLUTION = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents and fitting language references.

    Each distance is divided by its threshold and the two are combined as a Euclidean norm, so two distances
    just under their thresholds also reject a document. Histograms with fewer observations than
    `min_judged_characters` or `min_judged_words` are ignored. A reference is fitted for every language with
    at least `min_reference_documents` usable documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.21
    max_word_distance: float = 0.33
    min_judged_characters: int = 50
    min_judged_words: int = 50
    common_words: int = 24
    min_reference_documents: int = 5


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical character class and word distributions. The last word share covers all other words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit language references on all `doc_id, text, lang` rows, for use in evaluating another corpus."""
    vocabulary = _find_common_words(docs, rules)
    return _build_median_references(
        _profile_documents(docs, vocabulary, rules), vocabulary, rules
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return counts, distances and a `kept` flag for each `doc_id, text, lang` row, including duplicates.

    If `references` is omitted, they are fitted on `docs`. A document fails the base rules if it is too short
    (including null and empty texts) or has too many words in repeated 8-grams. Otherwise it is kept if it is
    close to the reference for its own language, falling back to any other since `lang` may be null or
    wrong. If there are no references at all, distances are null and only the base rules apply.
    """
    vocabulary = (
        _find_common_words(docs, rules)
        if references is None
        else {ref.lang: ref.words for ref in references}
    )
    profiles = _profile_documents(docs, vocabulary, rules)
    if references is None:
        references = _build_median_references(profiles, vocabulary, rules)
    all_references = _typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_TYPE
    )
    lang_match = _distances_to_nearest_reference(
        F.filter(all_references, lambda reference: reference["lang"] == F.col("lang")),
        rules,
    )
    best_match = let(
        lang_match,
        lambda match: F.when(match["excess"] <= 1, match).otherwise(
            _distances_to_nearest_reference(all_references, rules)
        ),
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("match.excess") <= 1, F.lit(True)
    )
    return profiles.withColumn("match", best_match).select(
        *(
            "key.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        *(
            is_kept.alias("kept"),
            "match.reference_lang",
            "match.character_distance",
            "match.word_distance",
            "key",
        ),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Duplicates are kept or dropped together."""
    return without(docs, evaluate_quality(docs, rules).filter(~F.col("kept")))


def jensen_shannon_distance(counts: Column, shares: Column, min_total: int) -> Column:
    """Return the distance (0 to 1) between a histogram and reference shares, or null below `min_total` observations.

    The divergence expected from sampling noise at this sample size is subtracted, so short texts are not
    penalized for their length.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column, sample_size: Column) -> Column:
        observed = F.transform(histogram, lambda count: count / sample_size)
        terms = F.zip_with(
            observed, shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
        )
        sampling_bias = (F.size(F.filter(shares, lambda share: share > 0)) - 1) / (
            8 * math.log(2) * sample_size
        )
        return F.when(
            sample_size >= max(min_total, 1),
            F.sqrt(F.greatest(total(terms, "double") - sampling_bias, F.lit(0.0))),
        )

    return let(
        counts,
        lambda histogram: let(
            total(histogram),
            lambda sample_size: compute_distance(histogram, sample_size),
        ),
    )


def _language_or_unknown() -> Column:
    return F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def _extract_plain_words(text: Column) -> Column:
    return find_all(F.lower(text), PLAIN_WORD_PATTERN)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_common_words(docs: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the top words by document frequency for each language with enough documents."""
    lang_counts = (
        docs.groupBy(_language_or_unknown())
        .count()
        .filter(F.col("count") >= rules.min_reference_documents)
    )
    vocabulary = {row.lang: [] for row in lang_counts.collect()}
    texts = docs.select(_language_or_unknown(), sanitize_text().alias("text")).filter(
        F.col("lang").isin(list(vocabulary))
    )
    doc_words = texts.select(
        "lang",
        F.explode(F.array_distinct(_extract_plain_words(F.col("text")))).alias("word"),
    )
    # Spark applies the rank limit in each task before the shuffle, so no single task has to sort a whole language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        doc_words.groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    for row in sorted(top_words.collect(), key=lambda row: row.rank):
        vocabulary[row.lang].append(row.word)
    return vocabulary


def _profile_documents(
    docs: DataFrame, vocabulary: Mapping[str, Sequence[str]], rules: QualityRules
) -> DataFrame:
    """Compute all per-document statistics needed downstream, in a single pass with no shuffle."""
    common_words = sorted({word for words in vocabulary.values() for word in words})
    text = F.col("text")
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = docs.select(
        document_key().alias("key"),
        _language_or_unknown(),
        sanitize_text().alias("text"),
    ).select(
        "key",
        "lang",
        let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )
        .cast("bigint")
        .alias("n_dup_lines"),
        let(find_all(text, WORD_PATTERN), _compute_word_stats).alias("words"),
        _compute_character_stats(text).alias("characters"),
        let(
            _extract_plain_words(text),
            lambda words: _count_common_words(words, common_words),
        ).alias("usage"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flat_stats = stats.select(
        "key", "lang", "n_dup_lines", "words.*", "characters.*", "usage.*"
    )
    return materialize(
        flat_stats.withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
        )
    )


def _compute_word_stats(words: Column) -> Column:
    n_ngrams = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        let(
            F.slice(_hash_ngrams(words, REPEAT_WINDOW), 1, n_ngrams),
            _count_repeated_ngram_words,
        ).alias("n_repeat_words"),
    )


def _hash_ngrams(words: Column, width: int) -> Column:
    """Hash the `width`-word n-gram starting at each word by recursively combining the hashes of its two halves."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        return F.zip_with(
            half_hashes,
            F.slice(half_hashes, width // 2 + 1, F.size(half_hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    return let(_hash_ngrams(words, (width + 1) // 2), combine_halves)


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Each one is counted only up to the start of the next repeated
    n-gram, so overlaps are not counted twice.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, ngram_size),
            )
        )

    sorted_ngrams = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats, let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _compute_character_stats(text: Column) -> Column:
    """Count characters per class by stripping each class in turn, largest first, and measuring the length change.

    Spaces count as whitespace but are stripped with the lowercase letters, so one regex match consumes a whole
    phrase. Each number counts as one character; otherwise a single phone or card number would make a short
    text look low quality.
    """

    def strip_classes(
        remaining: Column, removed_counts: list[Column], patterns: Sequence[str]
    ) -> Column:
        def strip_next(stripped: Column) -> Column:
            return strip_classes(
                stripped,
                [*removed_counts, F.length(remaining) - F.length(stripped)],
                patterns[1:],
            )

        def build_stats(n_spaces: Column) -> Column:
            n_lower_and_spaces, n_digits, n_other_whitespace, *other_counts = (
                removed_counts
            )
            n_numbers = F.when(
                n_digits > 0, F.regexp_count(text, F.lit(NUMBER_PATTERN))
            ).otherwise(0)
            counts = F.array(
                n_lower_and_spaces - n_spaces,
                n_numbers,
                n_other_whitespace + n_spaces,
                *other_counts,
                F.length(remaining),
            )
            n_symbols = F.regexp_count(remaining, F.lit(MARKUP_SYMBOL_PATTERN)).cast(
                "bigint"
            )
            return F.struct(counts.alias("class_counts"), n_symbols.alias("n_symbols"))

        if patterns:
            return let(F.regexp_replace(remaining, patterns[0], ""), strip_next)
        return let(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
            build_stats,
        )

    return strip_classes(text, [], CHARACTER_CLASSES)


def _count_common_words(words: Column, common_words: list[str]) -> Column:
    """Count the occurrences of each common word in `words` by sorting and run-length encoding them."""

    def run_length_encode(sorted_words: Column) -> Column:
        def build_count_map(ends: Column) -> Column:
            run_lengths = F.transform(
                ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            )
            return F.map_from_arrays(
                F.transform(ends, lambda end: sorted_words[end]), run_lengths
            )

        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return let(F.array_compact(run_ends), build_count_map)

    counts = let(
        F.sort_array(F.filter(words, lambda word: word.isin(common_words))),
        run_length_encode,
    )
    return F.struct(F.size(words).alias("n_plain_words"), counts.alias("word_counts"))


def _word_histogram(words: Column) -> Column:
    """Return a profile's count for each of `words`, followed by the total count of all other words."""
    word_counts = F.transform(
        words, lambda word: F.coalesce(F.try_element_at("word_counts", word), F.lit(0))
    )
    return let(
        word_counts,
        lambda counts: F.array_append(
            counts, F.col("n_plain_words") - total(counts, "int")
        ),
    )


def _build_median_references(
    profiles: DataFrame, vocabulary: Mapping[str, Sequence[str]], rules: QualityRules
) -> list[LanguageReference]:
    def median_shares(counts_col: str, n_bins: int, total_col: str) -> Column:
        quantized = (
            F.round(F.get(counts_col, i) / F.col(total_col) * _SHARE_RESOLUTION).cast(
                "int"
            )
            for i in range(n_bins)
        )
        return F.array(
            *(F.median(share) / _SHARE_RESOLUTION for share in quantized)
        ).alias(counts_col)

    words = F.try_element_at(
        _typed_literal(vocabulary, "map<string, array<string>>"), "lang"
    )
    is_usable = (
        ~F.col("base_failed")
        & (F.col("n_plain_words") >= max(rules.min_judged_words, 1))
        & words.isNotNull()
    )
    histograms = profiles.filter(is_usable).select(
        *(
            "lang",
            "key.text_hash",
            "class_counts",
            total(F.col("class_counts")).alias("n_characters"),
        ),
        *(_word_histogram(words).alias("word_counts"), "n_plain_words"),
    )
    # Deduplicate so that repeated texts count only once towards the median.
    lang_medians = (
        histograms.distinct()
        .groupBy("lang")
        .agg(
            median_shares("class_counts", len(CHARACTER_CLASSES) + 1, "n_characters"),
            median_shares("word_counts", rules.common_words, "n_plain_words"),
            F.count("*").alias("n_documents"),
        )
    )
    references = []
    for lang, class_medians, word_medians, n_documents in sorted(
        lang_medians.collect()
    ):
        if n_documents >= rules.min_reference_documents and any(class_medians):
            common_shares = word_medians[: len(vocabulary[lang])]
            word_shares = _normalize_shares(
                [*common_shares, max(1 - sum(common_shares), 0)]
            )
            references.append(
                LanguageReference(
                    lang,
                    _normalize_shares(class_medians),
                    vocabulary[lang],
                    word_shares,
                )
            )
    return references


def _normalize_shares(shares: Sequence[float]) -> list[float]:
    return [share / sum(shares) for share in shares]


def _distances_to_nearest_reference(references: Column, rules: QualityRules) -> Column:
    """Return a profile's distances to the nearest reference. `excess` is above 1 if they are jointly too large."""

    def build_match(lang: Column, distances: Column) -> Column:
        char_distance = distances[0]
        word_distance = distances[1]
        threshold_ratios = (
            char_distance / rules.max_character_distance,
            word_distance / rules.max_word_distance,
        )
        excess = F.hypot(*(F.coalesce(ratio, F.lit(0.0)) for ratio in threshold_ratios))
        fields = {
            "excess": excess,
            "reference_lang": lang,
            "character_distance": char_distance,
            "word_distance": word_distance,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def compare_to_reference(reference: Column) -> Column:
        word_counts = _word_histogram(reference["words"])
        distances = F.array(
            jensen_shannon_distance(
                F.col("class_counts"),
                reference["class_shares"],
                rules.min_judged_characters,
            ),
            jensen_shannon_distance(
                word_counts, reference["word_shares"], rules.min_judged_words
            ),
        )
        return let(distances, lambda values: build_match(reference["lang"], values))

    return F.array_min(F.transform(references, compare_to_reference))
