"""Detect benchmark passages in training documents with spaced-seed hashing, using built-in Spark functions.

A seed hashes only the words at the 1 positions of a mask, so it still matches when a word at a 0 position
has been substituted. Documents and benchmark items are joined on their seeds, and each hit is then verified
by aligning the two texts around it. Items of only a few words require an exact match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import let
from signalyard.llm.columns import exact_ceil_div, document_key, find_all, sanitize_text
from signalyard.llm.staging import broadcast_if_within, measured, without
from signalyard.sources.scratch import materialize

_SEED_BYTES = 48
_WORD_BYTES = 16

_LETTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
_WORD_PATTERN = f"{_LETTER_PATTERN}+"

# In scripts without spaces, a match can start or end inside a run of letters, so each letter is its own token.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
_UNSPACED_CHAR_CLASS = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
_TEXT_UNIT_PATTERN = (
    f"[{_LETTER_PATTERN}&&[^{_UNSPACED_CHAR_CLASS}]]+|{_LETTER_PATTERN}"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed settings. Contamination is `window` aligned words of which at least `min_equal` match.

    The default masks are lossless: for any four substitutions in sixteen words, at least one mask avoids
    them all. Items shorter than the window must match in the same fraction of their words, and extra masks
    are generated for them as needed. An item with fewer than `min_item_words` words must match exactly. If it
    also has fewer than `min_item_characters` letters and digits, it is ignored because it could match by
    chance; for this cutoff, each letter of a script without spaces counts as a word.
    """

    masks: tuple[str, ...] = ("111101", "1010111", "10110011")
    window: int = 16
    min_equal: int = 12
    min_item_words: int = 8
    min_item_characters: int = 20

    def __post_init__(self) -> None:
        if not self.masks or any(
            mask.strip("01") or "1" not in mask for mask in self.masks
        ):
            raise ValueError("masks must consist of ones and zeros")
        if not (
            0 < self.min_equal <= self.window
            and self.span <= min(self.window, self.min_item_words)
        ):
            raise ValueError(
                "min_equal must fit the window, and masks both the window and the shortest item"
            )

    @property
    def span(self) -> int:
        return max(map(len, self.masks))

    def masks_for(self, item_sizes: Iterable[int]) -> list[str]:
        """Return the configured masks plus any needed to cover all allowed substitutions in items of these sizes."""
        shapes = [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]
        weight = min(map(len, shapes))

        def ensure_coverage(
            match_positions: list[int], size: int, min_matches: int
        ) -> None:
            if any(
                all(start + pos in match_positions for pos in shape)
                for shape in shapes
                for start in match_positions
            ):
                return
            if len(match_positions) < min_matches:
                for position in range(
                    match_positions[-1] + 1 if match_positions else 0,
                    size - min_matches + len(match_positions) + 1,
                ):
                    ensure_coverage([*match_positions, position], size, min_matches)
            else:
                runs = (
                    match_positions[first : first + weight]
                    for first in range(max(min_matches - weight, 0) + 1)
                )
                shortest_run = min(runs, key=lambda run: run[-1] - run[0])
                shapes.append([position - shortest_run[0] for position in shortest_run])

        for size in sorted(item_sizes):
            ensure_coverage([], size, -(-size * self.min_equal // self.window))
        extra_shapes = shapes[len(self.masks) :]
        return [
            *self.masks,
            *(
                "".join("01"[pos in shape] for pos in range(shape[-1] + 1))
                for shape in extra_shapes
            ),
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the verified overlaps between documents (`doc_id, text`) and benchmark items (`item_id, text`).

    The result has one row of `doc_id, item_id, first_word, end_word, n_equal, item_words, key` per alignment.
    Words are case-insensitive runs of letters and digits, indexed from 0, and `end_word` is exclusive. Null and
    empty texts never match. Documents are deduplicated, as are items with the same words, which keep their
    smallest id. Null ids are preserved. For items that must match exactly, positions and sizes count each
    letter of a script without spaces as a word.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    is_short = (
        F.size(find_all(F.upper(sanitize_text()), _WORD_PATTERN)) < seeds.min_item_words
    )
    item_size = F.size("item")
    items = _deduplicate_items(benchmark.filter(~is_short), _WORD_PATTERN)
    masks = seeds.masks_for(
        items.filter(item_size < seeds.window).agg(F.collect_set(item_size)).first()[0]
    )
    seed_index = _explode_seeds(
        items.select("item_key", F.col("item").alias("words")), masks
    )
    overlaps = _align_on_seeds(
        texts, items, seed_index, masks, _WORD_PATTERN, _verify_alignment(seeds)
    )

    n_units, n_letters = (
        F.regexp_count(sanitize_text(), F.lit(pattern))
        for pattern in (_TEXT_UNIT_PATTERN, _LETTER_PATTERN)
    )
    short_items = benchmark.filter(
        is_short
        & ((n_units >= seeds.min_item_words) | (n_letters >= seeds.min_item_characters))
    )
    return (
        overlaps
        if short_items.isEmpty()
        else overlaps.unionByName(
            _find_exact_matches(texts, short_items, seeds.min_item_words)
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id, contaminated, n_overlaps` for each input row, plus the item and span of its largest overlap."""
    detail_cols = "n_equal", "item_id", "first_word", "end_word"
    overlaps_by_doc = find_overlaps(docs, benchmark, seeds).groupBy("key")
    overlap_stats = measured(
        overlaps_by_doc.agg(
            F.count("*").alias("n_overlaps"),
            F.max(F.struct(*detail_cols)).alias("largest"),
        ),
        128,
    )
    doc_stats = (
        docs.select(document_key().alias("key"))
        .join(overlap_stats, "key", "left")
        .fillna(0, ["n_overlaps"])
    )
    return doc_stats.select(
        "key.doc_id",
        (F.col("n_overlaps") > 0).alias("contaminated"),
        "n_overlaps",
        "largest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents for which `find_overlaps` reports an overlap, preserving all columns."""
    return without(docs, find_overlaps(docs, benchmark, seeds))


def _deduplicate_items(benchmark: DataFrame, word_pattern: str) -> DataFrame:
    hashed_items = benchmark.select(
        "item_id", _hash_words(sanitize_text(), word_pattern).alias("item")
    )
    items = hashed_items.groupBy("item").agg(F.min("item_id").alias("item_id"))
    return materialize(items.withColumn("item_key", F.xxhash64("item")))


def _find_exact_matches(
    texts: DataFrame, benchmark: DataFrame, max_seed_units: int
) -> DataFrame:
    """Find exact matches of whole items, indexing each item by one prefix seed of up to `max_seed_units` tokens."""
    items = _deduplicate_items(benchmark, _TEXT_UNIT_PATTERN)
    item_size = F.size("item")
    shift = F.col("shift")
    width = F.least(item_size, F.lit(max_seed_units))
    masks = [
        "1" * length
        for length in sorted(
            items.agg(F.collect_set(F.greatest(width, F.lit(1)))).first()[0]
        )
    ]
    seeds_by_width = (
        F.when(width == len(mask), _hash_seed(mask_id, mask))
        for mask_id, mask in enumerate(masks)
    )
    prefixes = items.withColumn(
        "run", F.get(_sliding_windows(F.col("item"), max_seed_units), 0)
    )
    seed_index = prefixes.select(
        "item_key", F.lit(0).alias("at"), F.coalesce(*seeds_by_width).alias("seed")
    )
    overlap = F.struct(
        shift.alias("first_word"),
        (shift + item_size).alias("end_word"),
        item_size.alias("n_equal"),
    )
    is_exact_match = F.transform(
        "item", lambda _, pos: F.get("words", pos + shift)
    ) == F.col("item")
    return _align_on_seeds(
        texts,
        items,
        seed_index,
        masks,
        _TEXT_UNIT_PATTERN,
        F.when(is_exact_match, F.array(overlap)),
    )


def _align_on_seeds(
    texts: DataFrame,
    items: DataFrame,
    seed_index: DataFrame,
    masks: Sequence[str],
    word_pattern: str,
    verified_overlaps: Column,
) -> DataFrame:
    """Align texts with items wherever they share a seed in `seed_index`, and explode `verified_overlaps` into rows."""
    n_words = items.agg(F.sum(F.size("item"))).first()[0] or 0
    seed_index = materialize(seed_index.withColumnRenamed("at", "item_at"))
    seed_index = broadcast_if_within(seed_index, n_words * len(masks) * _SEED_BYTES)

    word_hashes = _hash_words(F.col("text"), word_pattern).alias("words")
    hits = _explode_seeds(texts.select("key", word_hashes), masks).join(
        seed_index, "seed"
    )
    alignments = hits.groupBy(
        "key", "item_key", (F.col("at") - F.col("item_at")).alias("shift")
    )
    candidates = measured(
        alignments.agg(
            F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit")
        )
    )

    candidate_docs = (
        texts.join(candidates.select("key"), "key", "left_semi")
        .select("key", word_hashes)
        .dropDuplicates(["key"])
    )
    pairs = candidate_docs.join(candidates, "key").join(
        broadcast_if_within(items, n_words * _WORD_BYTES), "item_key"
    )
    return pairs.select(
        "key.doc_id",
        "item_id",
        F.inline(verified_overlaps),
        F.size("item").alias("item_words"),
        "key",
    )


def _hash_words(text: Column, word_pattern: str) -> Column:
    # Normalize to uppercase because, unlike lowercasing, it also makes "ß" (U+00DF) match the "SS" in all-caps text.
    return F.transform(
        find_all(F.upper(text), word_pattern), lambda word: F.xxhash64(word)
    )


def _explode_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return the first column of `df` plus `at, seed`, with one row per mask and position in `words`."""
    key_col = df.columns[0]
    windows = df.select(
        key_col,
        F.posexplode(_sliding_windows(F.col("words"), max(map(len, masks)))).alias(
            "at", "run"
        ),
    )
    hashes = F.array(*(_hash_seed(mask_id, mask) for mask_id, mask in enumerate(masks)))
    return windows.select(key_col, "at", F.explode(hashes).alias("seed")).filter(
        F.col("seed").isNotNull()
    )


def _hash_seed(mask_id: int, mask: str) -> Column:
    selected_words = [
        F.col("run")[str(pos)] for pos, bit in enumerate(mask) if bit == "1"
    ]
    return F.when(
        selected_words[-1].isNotNull(), F.xxhash64(F.lit(mask_id), *selected_words)
    )


def _sliding_windows(values: Column, width: int) -> Column:
    """Return the window starting at each element as a struct with fields "0", "1", ..., null-padded at the end."""
    return F.arrays_zip(
        *(
            F.slice(values, offset + 1, F.size(values)).alias(str(offset))
            for offset in range(width)
        )
    )


def _verify_alignment(seeds: SpacedSeeds) -> Column:
    """Return an array with the single overlap around an alignment's hits, or an empty array for a false positive."""
    item, shift = F.col("item"), F.col("shift")
    min_matches = exact_ceil_div(
        F.least(F.size(item), F.lit(seeds.window)) * seeds.min_equal, seeds.window
    ).cast("int")
    search_range = F.sequence(
        F.col("first_hit") - seeds.window, F.col("last_hit") + seeds.window
    )
    match_positions = F.filter(
        search_range, lambda pos: F.get(item, pos) == F.get("words", pos + shift)
    )

    def find_overlap(positions: Column) -> Column:
        def build_overlap_struct(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts) + min_matches - 1
            return F.struct(
                (F.get(positions, first) + shift).alias("first_word"),
                (F.get(positions, last) + shift + 1).alias("end_word"),
                (last - first + 1).alias("n_equal"),
            )

        def index_if_window_start(pos: Column, index: Column) -> Column:
            return F.when(
                F.get(positions, index + min_matches - 1) - pos < seeds.window, index
            )

        return let(F.transform(positions, index_if_window_start), build_overlap_struct)

    return F.filter(
        F.array(let(match_positions, find_overlap)),
        lambda overlap: overlap["n_equal"].isNotNull(),
    )
