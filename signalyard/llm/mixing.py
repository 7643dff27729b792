"""Mix sources to target weights in blocks of tokens, using only built-in Spark functions.

Each source's documents are packed into fixed-length blocks. Every output shard samples a block count per
source, a pseudorandom permutation maps a source's n-th draw to a block index, and a join on that index
fetches the block. Planning uses only document sizes; tokens are shuffled only when output is requested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.functions.columns import let
from signalyard.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    exact_ceil_div,
    document_key,
    find_all,
    exact_floor_div,
    total,
    sanitize_text,
)
from signalyard.operators.skew import null_safe_join
from signalyard.sources.scratch import materialize

# Each source is packed in buckets of about this many documents, and each bucket is sorted by a single task.
_DOCUMENTS_PER_BUCKET = 100_000
_MIN_BUCKETS = 1024
_DRAWS_PER_ROW = 4096
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration: output `budget` times the corpus's token count, with at most `max_epochs` per source."""

    budget: float = 1.0
    max_epochs: int = 3
    block_length: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing `rows`, each of which has a `key`, its `tokens` and the full input `row`.

    `sources` has columns `source, source_size, target`, and `sizes` has `key, source, size` per document.
    Each row of `pieces` maps `n_tokens` of document `key`, starting at `first_token`, to `offset` in the block
    at `slot` of `shard`, for one `epoch` of its source. `of_words` is true if the tokens are the text's words.
    """

    rows: DataFrame
    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame
    of_words: bool = False

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` for each document.

        `taken` counts the document's tokens in the output blocks, including repeats.
        """
        parts = self._filled_blocks().select(F.inline("parts"))
        token_counts = parts.groupBy("key").agg(F.sum(F.size("part")).alias("taken"))
        doc_usage = null_safe_join(
            self.sizes.join(token_counts, "key", "left").fillna(0, ["taken"]),
            self.sources,
            ["source"],
        )
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return `shard, slot, source, tokens` for every block in the mix."""
        return self._filled_blocks().select(
            "shard", "slot", "source", F.flatten("parts.part").alias("tokens")
        )

    def _filled_blocks(self) -> DataFrame:
        """Return `shard, slot, source, parts`, with each document's `key` and token slice (`part`) in block order.

        A word array is several times larger than its text, so words go through both shuffles as strings.
        """
        pieces_by_doc = self.pieces.groupBy("key").agg(
            F.collect_list(F.struct("*").dropFields("key")).alias("pieces")
        )
        unique_docs = self.rows.select(
            "key", "row.text" if self.of_words else "tokens"
        ).dropDuplicates(["key"])

        def fill_pieces(tokens: Column) -> Column:
            def with_part(piece: Column) -> Column:
                part = _slice_tokens(tokens, piece)
                return piece.withField(
                    "part", F.array_join(part, " ") if self.of_words else part
                )

            return F.transform("pieces", with_part)

        filled_pieces = (
            let(find_all(sanitize_text(), WORD_PATTERN), fill_pieces)
            if self.of_words
            else fill_pieces(F.col("tokens"))
        )
        parts = unique_docs.join(pieces_by_doc, "key").select(
            "key", F.inline(filled_pieces)
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "key", "part")))
        if self.of_words:
            sorted_parts = F.transform(
                sorted_parts,
                lambda piece: piece.withField("part", F.split(piece["part"], " ")),
            )
        return parts.groupBy("shard", "slot", "source").agg(sorted_parts.alias("parts"))

    def documents(self) -> DataFrame:
        """Return a word-level mix in the input schema, with one row per document and epoch that samples from it.

        In a source's final, partial epoch, `text` and `n_chars` cover only the words in the sampled blocks.
        """
        ranges = F.sort_array(
            F.collect_list(F.struct("first_token", "n_tokens"))
        ).alias("ranges")
        epoch_ranges = self.pieces.groupBy("key", "epoch", "size").agg(ranges)
        sampled_docs = (
            self.rows.select("key", "row")
            .dropDuplicates(["key"])
            .join(epoch_ranges, "key")
        )

        def build_excerpt(words: Column) -> Column:
            return F.concat_ws(
                "",
                F.flatten(
                    F.transform(
                        "ranges", lambda token_range: _slice_tokens(words, token_range)
                    )
                ),
            )

        def with_text(text: Column) -> Column:
            row = F.col("row").withField("text", text)
            row_schema = self.rows.schema["row"].dataType
            if "n_chars" not in row_schema.names:
                return row
            return row.withField(
                "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
            )

        excerpt_row = let(
            let(
                find_all(
                    sanitize_text("row.text"), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"
                ),
                build_excerpt,
            ),
            with_text,
        )
        is_complete = total(F.col("ranges.n_tokens")) == F.col("size")
        return sampled_docs.select(
            F.inline(F.array(F.when(is_complete, F.col("row")).otherwise(excerpt_row)))
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> MixPlan:
    """Plan a weighted mix of `doc_id, text, source` rows, given one `source, weight` row per source.

    `tokens` is an array column that depends only on the text, and defaults to its words. Each source contributes
    its target rounded to a whole token, so its last block, and the last block of each epoch, may be short. A null
    source is treated like any other, and a source without a positive weight contributes nothing. Null and empty
    texts have size 0. Rows are deduplicated on id, text and source. Partitioning does not affect the result.
    """
    use_words = tokens is None
    tokens = find_all(sanitize_text(), WORD_PATTERN) if use_words else tokens
    key = document_key().withField("source", F.col("source")).alias("key")
    rows = docs.select(key, tokens.alias("tokens"), F.struct("*").alias("row"))
    size = F.coalesce(F.array_size("tokens"), F.lit(0)).cast("bigint").alias("size")
    sizes = materialize(rows.select("key", "key.source", size).distinct())
    sources = materialize(_compute_source_targets(sizes, weights, settings))
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(sources, settings), sources, settings
    )

    block_start = F.col("block") * settings.block_length
    piece_start = F.greatest("start", block_start)
    piece_end = F.least(F.col("start") + F.col("size"), block_start + F.col("length"))
    pieces = null_safe_join(
        _pack_documents(sizes, settings), slots, ["source", "block"], "inner"
    ).select(
        *(
            "shard",
            "slot",
            (piece_start - block_start).alias("offset"),
            "source",
            "epoch",
            "key",
            "size",
        ),
        *(
            (piece_start - F.col("start")).cast("int").alias("first_token"),
            (piece_end - piece_start).cast("int").alias("n_tokens"),
        ),
    )
    targets = sources.select("source", "source_size", "target")
    return MixPlan(
        rows,
        targets,
        sizes,
        materialize(pieces.filter(F.col("n_tokens") > 0)),
        use_words,
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed pseudorandom permutation of 0..size-1, using the swap-or-not shuffle, which supports any size."""

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - current, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _slice_tokens(tokens: Column, piece: Column) -> Column:
    # Inside a lambda, `slice` would copy the whole document for every piece.
    indices = F.sequence(
        piece["first_token"], piece["first_token"] + piece["n_tokens"] - 1
    )
    return F.transform(indices, lambda i: tokens[i])


def _exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's token `target` and its range within `all_draws`: `n_draws` starting at `first_draw`.

    Uses water-filling: sources saturate in order of capacity per unit of weight. Assuming that all preceding
    sources are saturated gives a lower bound on tokens per unit of weight, and the largest bound is the true level.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * settings.max_epochs
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    remaining_tokens = F.sum("source_size").over(
        global_window
    ) * settings.budget - _exclusive_cumsum(capacity, saturation_window)
    remaining_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, saturation_window
    )
    bounds = null_safe_join(source_sizes, source_weights, ["source"]).withColumn(
        "level", F.when(weight > 0, remaining_tokens / remaining_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    targets = bounds.select(
        "source",
        "source_size",
        F.least(capacity.cast("double"), level * weight).alias("target"),
    )

    quota = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    full_epoch_draws = exact_floor_div(quota, size) * exact_ceil_div(
        size, settings.block_length
    )
    n_draws = full_epoch_draws + exact_ceil_div(quota % size, settings.block_length)
    return targets.withColumns({"quota": quota, "n_draws": n_draws}).withColumns(
        {
            "first_draw": _exclusive_cumsum("n_draws", global_window.orderBy("source")),
            "all_draws": F.sum("n_draws").over(global_window),
        }
    )


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return `source, shard, count`: a multinomial sample per shard, conditioned on the totals meeting the targets.

    This is equivalent to sampling without replacement from all the blocks that the sources must contribute.
    """
    n_draws = F.col("n_draws")
    chunk_start = F.col("begin")
    chunk_starts = F.explode(
        F.sequence(F.lit(0), n_draws - 1, F.lit(_DRAWS_PER_ROW))
    ).alias("begin")
    chunks = (
        sources.filter(n_draws > 0)
        .select("*", chunk_starts)
        .repartition("source", "begin")
    )
    draw_indices = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _DRAWS_PER_ROW, n_draws) - 1)
    ).alias("number")
    position = permute_index(
        F.col("first_draw") + F.col("number"), F.col("all_draws"), F.lit(settings.seed)
    )
    draws = chunks.select("*", draw_indices).select(
        "source", exact_floor_div(position, settings.shard_blocks).alias("shard")
    )
    return draws.groupBy("source", "shard").count()


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return `shard, slot, source, epoch, block, length` for each draw. Draws are numbered in shard order per
    source, so no block repeats until its source is exhausted. The short block stays last in each epoch.
    """
    shard_offsets = counts.withColumn(
        "before",
        _exclusive_cumsum("count", Window.partitionBy("source").orderBy("shard")),
    )
    draw_indices = F.explode(
        F.sequence("before", F.col("before") + F.col("count") - 1)
    ).alias("draw")
    draws = (
        null_safe_join(shard_offsets, sources, ["source"])
        .repartition("shard")
        .select("*", draw_indices)
    )

    size = F.col("source_size")
    block_length = settings.block_length
    epoch = F.col("epoch")
    index_in_epoch = F.col("turn")
    n_blocks = exact_ceil_div(size, block_length)
    n_full_blocks = exact_floor_div(size, block_length)
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "source", "draw"), "source", "draw"
    )
    epoch_draws = draws.withColumns(
        {
            "epoch": exact_floor_div(F.col("draw"), n_blocks),
            "turn": F.col("draw") % n_blocks,
        }
    )
    permuted_index = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64(F.lit(settings.seed), "source", epoch)
    )
    return epoch_draws.select(
        *(
            "shard",
            (F.row_number().over(slot_window) - 1).alias("slot"),
            "source",
            "epoch",
        ),
        F.when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.least(
            F.lit(block_length),
            F.col("quota") - epoch * size - index_in_epoch * block_length,
        ).alias("length"),
    )


def _pack_documents(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Pack each source's documents in pseudorandom order, returning each one's `start` once per `block` it spans."""
    n_buckets = max(_MIN_BUCKETS, sizes.count() // _DOCUMENTS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "key"), n_buckets)
    bucketed_docs = sizes.filter(F.col("size") > 0).withColumn("stretch", bucket)
    bucket_sizes = bucketed_docs.groupBy("source", "stretch").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = _exclusive_cumsum(
        "size", Window.partitionBy("source").orderBy("stretch")
    )
    offset_in_bucket = _exclusive_cumsum(
        "size", Window.partitionBy("source", "stretch").orderBy("key")
    )
    with_offsets = null_safe_join(
        bucketed_docs,
        bucket_sizes.select("source", "stretch", bucket_offset.alias("before")),
        ["source", "stretch"],
    )
    packed = with_offsets.select(
        "key", "source", "size", (F.col("before") + offset_in_bucket).alias("start")
    )
    first_token = F.col("start")
    last_token = F.col("start") + F.col("size") - 1
    blocks = F.sequence(
        exact_floor_div(first_token, settings.block_length),
        exact_floor_div(last_token, settings.block_length),
    )
    return packed.withColumn("block", F.explode(blocks))
