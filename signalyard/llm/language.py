"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table, in which every slot has one bit per language. The bitwise AND of an n-gram's
slots is the mask of all languages that contain it. A text's hits are counted per language and corrected for
each filter's false positive rate, and the language with the highest score is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.batches import (
    Batches,
    TokenizedTexts,
    to_string_list,
    map_batches,
    lengths_to_offsets,
    pieces,
    splitmix64,
)
from signalyard.llm.columns import exact_floor_div, sanitize_text
from signalyard.sources.scratch import materialize, short_lived_stages

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 512

# Bit offsets at which an n-gram's slot indices are extracted from its 64-bit hash.
_PROBE_SHIFTS = (0, 21, 42)
_MAX_SLOT_BITS = 21


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters for `languages`, largest corpus first. `table` has one row per slot, with bit i for language i."""

    languages: list[str]
    table: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that all bits are set for an n-gram that is not in the filter."""
        set_bit_counts = [
            np.count_nonzero(_is_bit_set(self.table, lang_index))
            for lang_index in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / len(self.table)) ** len(_PROBE_SHIFTS)

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages that may contain it."""
        probes = (
            (ngrams >> shift).astype(np.int64) & (len(self.table) - 1)
            for shift in _PROBE_SHIFTS
        )
        return np.bitwise_and.reduce([self.table[slots] for slots in probes])

    def classify(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        ngrams, word_indices = _hash_ngrams(words.distinct)

        def count_per_text(selected_word_indices: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(
                selected_word_indices, minlength=len(words.distinct)
            )
            return np.diff(
                lengths_to_offsets(counts_per_word[words.codes])[words.offsets]
            )

        ngram_counts = count_per_text(word_indices)
        masks = self.masks(ngrams)
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.full(len(texts), -np.inf)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            hit_rate = count_per_text(
                word_indices[_is_bit_set(masks, lang_index)]
            ) / np.maximum(ngram_counts, 1)
            corrected_rate = (
                (hit_rate - fp_rate) / (1 - fp_rate)
                if fp_rate < 1
                else np.zeros(len(texts))
            )
            is_better = (corrected_rate > scores) & (ngram_counts > 0)
            best_indices[is_better], scores[is_better] = (
                lang_index,
                corrected_rate[is_better],
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores.clip(0, 1)}
        ).to_struct_array()


def train_language_filters(
    docs: DataFrame,
    slot_bits: int = 20,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.25,
) -> LanguageBloomFilters:
    """Build the filters from the n-gram counts of all `text, lang` rows. Rows with a null `lang` are skipped.

    In a large corpus, almost any n-gram occurs at least once in every language. An n-gram is therefore added to
    a language's filter only if its relative frequency is at least `min_rate`, and at least `min_relative_rate`
    times its highest frequency in any language. Only the table of 2 ** `slot_bits` slots is collected to the driver.
    """
    if not 1 <= slot_bits <= _MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must be from 1 to {_MAX_SLOT_BITS}")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    with short_lived_stages(docs.sparkSession):
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, gram bigint, uses bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        lang_sizes = (
            counts.groupBy("lang")
            .agg(F.sum("uses").alias("size"))
            .orderBy(F.desc("size"), "lang")
        )
        totals = dict(lang_sizes.take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        table = np.zeros((2**slot_bits, -(-len(totals) // 8)), np.uint8)
        if totals:
            lang_ngrams = materialize(
                _select_language_ngrams(counts, totals, min_rate, min_relative_rate)
            )
            for byte_index in range(table.shape[1]):
                slots = _build_filter_slots(
                    lang_ngrams.filter(
                        exact_floor_div(F.col("number"), 8) == byte_index
                    ),
                    slot_bits,
                ).toArrow()
                table[slots["slot"].to_numpy(), byte_index] = slots["bits"].to_numpy()
    return LanguageBloomFilters(list(totals), table)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Return `doc_id, lang_pred, score` for each `doc_id, text` row, based solely on its full text.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives.
    Ties go to the language with the larger training corpus. A text that is null or has no letters gets `und` with
    score 0, as does every text if no language was trained. Null and duplicate ids pass through.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def classify_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                predictions = pa.RecordBatch.from_struct_array(
                    broadcast_filters.value.classify(batch["text"][chunk])
                )
                yield predictions.add_column(0, "doc_id", batch["doc_id"][chunk])

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_batches(
        texts, classify_batches, "doc_id bigint, lang_pred string, score double"
    )


def _select_language_ngrams(
    counts: DataFrame, totals: dict[str, int], min_rate: float, min_relative_rate: float
) -> DataFrame:
    """Return `gram, number` for each n-gram that meets both frequency thresholds; `number` is the language index."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    rate = F.col("uses") / F.get(
        F.lit([float(size) for size in totals.values()]), lang_index
    )
    frequent_ngrams = counts.select(
        "gram", lang_index.alias("number"), rate.alias("rate")
    ).filter(F.col("rate") >= min_rate)
    with_max_rate = frequent_ngrams.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    return with_max_rate.filter(
        F.col("rate") >= min_relative_rate * F.col("highest")
    ).select("gram", "number")


def _build_filter_slots(lang_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    slots = F.array(
        *(
            F.shiftrightunsigned("gram", shift).bitwiseAND(2**slot_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    lang_bit = F.call_function("shiftleft", F.lit(1), F.col("number") % 8)
    probes = lang_ngrams.select(F.explode(slots).alias("slot"), lang_bit.alias("bit"))
    return probes.groupBy("slot").agg(F.bit_or("bit").alias("bits"))


def _is_bit_set(masks: np.ndarray, bit_index: int) -> np.ndarray:
    return masks[:, bit_index // 8] & (1 << bit_index % 8) > 0


def _count_ngrams(batches: Batches) -> Batches:
    for lang, texts in _group_by_language(batches):
        words = TokenizedTexts.of(texts)
        ngrams, word_indices = _hash_ngrams(words.distinct)
        occurrences = np.bincount(words.codes, minlength=len(words.distinct))[
            word_indices
        ]
        encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy(), occurrences).astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "gram": encoded.dictionary,
                "uses": counts,
            }
        )


def _group_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            yield from ((lang, texts[chunk]) for chunk in pieces(texts))


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every lowercase letter n-gram, including boundaries at either end."""
    lowercase_words = pc.utf8_lower(words)
    code_points = np.frombuffer(
        " ".join(["", *to_string_list(lowercase_words), ""]).encode("utf-32-le"),
        np.uint32,
    )
    is_letter = np.char.isalpha(code_points.view("U1"))
    symbols = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    position_to_word = np.repeat(
        np.arange(len(words), dtype=np.int32),
        pc.utf8_length(lowercase_words).to_numpy() + 1,
    )
    hashes, is_valid = splitmix64(symbols), is_letter
    ngrams, word_indices = [], []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        starts = np.flatnonzero(is_valid)
        ngrams.append(hashes[starts])
        word_indices.append(position_to_word[starts])
        hashes = splitmix64(hashes[:-1] + symbols[length:])
        # A bigram must contain at least one letter; a longer n-gram must extend one that ends in a letter.
        is_valid = (
            is_valid[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )
    return np.concatenate(ngrams), np.concatenate(word_indices)
