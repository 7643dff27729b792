"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

Identical shingle sets are deduplicated first. The chosen-path trees then connect candidates into components,
and every edge within a component is verified against the full sets. There are therefore no false positives,
and a true match is missed only if the trees leave its two documents unconnected.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm import shingles
from signalyard.llm.batches import map_texts
from signalyard.llm.chosen_paths import ChosenPathIndex, find_first_level_collisions
from signalyard.llm.columns import exact_ceil_div, document_key, sanitize_text
from signalyard.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from signalyard.llm.staging import (
    NARROW_ROW_BYTES,
    broadcast_if_within,
    to_keyed_rows,
    measured,
    materialize_with_cleanup,
)
from signalyard.operators.skew import null_safe_join
from signalyard.sources.scratch import materialize

# Approximate upper limit on the shingles in a block of sets. Each task compares two blocks.
_SHINGLES_PER_BLOCK = 2**19


def find_near_duplicate_groups(
    docs: DataFrame,
    index: ChosenPathIndex = ChosenPathIndex(),
    shingle_words: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Return one `doc_id, n_shingles, component_id, kept, key` row for each `doc_id, text` row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `index.threshold`.
    `component_id` is the smallest id in the connected component. Exactly one row per component is `kept`: a row
    with that id, even if the id is duplicated. A null or empty text has no shingles and is never linked.
    A row with a null id is linked like any other, but is kept only if every id in its component is null.
    `block_size` is the number of sets per comparison block and does not affect the result.
    """

    def build_groups() -> DataFrame:
        texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        signatures = _sign(texts, shingle_words, index.n_trees)
        exact_duplicates = _find_exact_duplicates(signatures)
        unique_signatures = signatures.filter(F.col("n_shingles") > 0).join(
            exact_duplicates, "node", "left_anti"
        )
        candidates = _assign_anchors(*_find_candidate_pairs(unique_signatures, index))
        threshold = Fraction(index.threshold).limit_denominator(10**6)
        verified_edges = _verify_candidates(
            _with_shingles(candidates, texts, shingle_words), threshold, block_size
        )
        return _assign_group_ids(
            signatures, connected_components(verified_edges.union(exact_duplicates))
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, index: ChosenPathIndex = ChosenPathIndex(), shingle_words: int = 5
) -> DataFrame:
    """Return the kept row of each group from `find_near_duplicate_groups`, with all columns of `docs`."""
    kept_keys = (
        find_near_duplicate_groups(docs, index, shingle_words)
        .filter("kept")
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(kept_keys, "key")
        .select("row.*")
    )


def _sign(texts: DataFrame, width: int, n_trees: int) -> DataFrame:
    """Compute signatures and give each a surrogate `node` id, since document ids may be null or duplicated."""
    compute_signatures = partial(shingles.signatures, width=width, n_tokens=n_trees)
    signatures = texts.select(
        "key",
        map_texts(
            texts.sparkSession,
            F.col("text"),
            compute_signatures,
            shingles.SIGNATURE_SCHEMA,
        ).alias("set"),
    )
    return materialize(
        signatures.select(F.monotonically_increasing_id().alias("node"), "key", "set.*")
    )


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return `node, original` for all but one of the rows that share a non-empty shingle set."""
    non_empty = rows.filter(F.col("n_shingles") > 0)
    fingerprint_groups = non_empty.groupBy("fingerprint").agg(
        F.min("node").alias("original"), F.count("*").alias("rows")
    )
    duplicates = null_safe_join(
        non_empty,
        fingerprint_groups.filter(F.col("rows") > 1),
        ["fingerprint"],
        "inner",
    )
    return measured(
        duplicates.filter(F.col("node") != F.col("original")).select("node", "original")
    )


def _find_candidate_pairs(
    rows: DataFrame, index: ChosenPathIndex
) -> tuple[DataFrame, DataFrame]:
    """Return the colliding sets and their candidate edges, adding trees until there are enough for their depth."""
    colliding_sets = find_first_level_collisions(rows)
    n_trees = index.n_trees
    edges, levels = index.candidate_links(colliding_sets)
    while (required_trees := index.trees_for(levels)) > n_trees:
        new_edges, levels = index.candidate_links(
            index.in_further_trees(colliding_sets, range(n_trees, required_trees))
        )
        edges = edges.unionByName(new_edges)
        n_trees = required_trees
    return colliding_sets, edges


def _with_component_min_rank(
    rows: DataFrame, components: DataFrame, rank: Column
) -> DataFrame:
    """Return `node, key, least` for each row in a component, where `least` is the component's minimum rank.

    No intermediate table has more rows than `components`, so its count drives every broadcast decision.
    """
    maybe_broadcast = partial(
        broadcast_if_within, size=components.count() * NARROW_ROW_BYTES
    )
    members = rows.join(maybe_broadcast(components), "node")
    min_ranks = members.groupBy("component").agg(F.min(rank).alias("least"))
    return maybe_broadcast(
        null_safe_join(members, maybe_broadcast(min_ranks), ["component"]).select(
            "node", "key", "least"
        )
    )


def _assign_anchors(sets: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """Return `node, key, anchor` per candidate. A component's anchor is the member with the most token collisions."""
    ranked = _with_component_min_rank(
        sets, connected_components(candidate_edges), F.struct(-F.col("company"), "node")
    )
    return ranked.select("node", "key", F.col("least.node").alias("anchor"))


def _with_shingles(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute shingles for the candidates, which is cheaper than storing them for every document."""
    candidate_texts = texts.join(candidates, "key").dropDuplicates(["node"])
    shingle_sets = map_texts(
        texts.sparkSession,
        F.col("text"),
        partial(shingles.shingle_arrays, width=width),
        "array<bigint>",
    )
    return materialize(
        candidate_texts.select("node", "anchor", shingle_sets.alias("shingles"))
    )


def _verify_candidates(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return edges that connect exactly the similar sets within each candidate component.

    Members that match the anchor are marked `settled` and need not be compared with each other. A group of
    duplicates therefore costs one comparison per member, and only unmatched members are compared with all others.
    """
    anchors = sets.filter(F.col("node") == F.col("anchor")).select(
        "anchor", F.col("shingles").alias("anchor_shingles")
    )
    intersection_size = F.size(F.array_intersect("shingles", "anchor_shingles")).cast(
        "bigint"
    )
    matches_anchor = _meets_jaccard_threshold(
        threshold,
        intersection_size,
        F.size("shingles").cast("bigint") + F.size("anchor_shingles"),
    )
    columns = (
        "node",
        "anchor",
        F.size("shingles").alias("size"),
        matches_anchor.alias("settled"),
    )
    anchor_comparisons = materialize(sets.join(anchors, "anchor").select(*columns))

    def compare_tile(tile: pa.Table) -> pa.Table:
        intersection_sizes = shingles.compute_intersection_sizes(
            tile["shingles"].combine_chunks()
        )
        sizes = intersection_sizes.diagonal()
        nodes = tile["node"].to_numpy()
        left, right = np.nonzero(
            np.triu(
                _meets_jaccard_threshold(
                    threshold, intersection_sizes, sizes[:, None] + sizes
                ),
                1,
            )
        )
        return pa.table(build_spanning_forest(nodes[left], nodes[right]))

    tiles = (
        _assign_block_pairs(anchor_comparisons, block_size)
        .join(sets, "node")
        .select("anchor", F.inline("tiles"), "node", "shingles")
    )
    pairwise_edges = tiles.groupBy("anchor", "low", "high").applyInArrow(
        compare_tile, EDGES_SCHEMA
    )
    return pairwise_edges.union(
        anchor_comparisons.filter("settled").select("node", "anchor")
    )


def _meets_jaccard_threshold[Counts: (Column, np.ndarray)](
    threshold: Fraction, intersection_size: Counts, size_sum: Counts
) -> Counts:
    """Check intersection_size / (size_sum - intersection_size) >= threshold using exact integer arithmetic."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _assign_block_pairs(anchor_comparisons: DataFrame, block_size: int) -> DataFrame:
    """Return each `node` with its `tiles`: block pairs in which at least one block does not match the anchor."""

    def count_blocks(condition: Column) -> Column:
        total_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.greatest(
            exact_ceil_div(F.count_if(condition), block_size),
            exact_ceil_div(total_shingles, _SHINGLES_PER_BLOCK),
        )

    matches_anchor = F.col("settled")
    n_unmatched_blocks = F.col("n_open")
    n_matched_blocks = F.col("n_settled")
    block_counts = anchor_comparisons.groupBy("anchor").agg(
        count_blocks(~matches_anchor).alias("n_open"),
        count_blocks(matches_anchor).alias("n_settled"),
    )
    node_hash = F.xxhash64("node")
    node_block = F.when(
        matches_anchor, n_unmatched_blocks + F.pmod(node_hash, n_matched_blocks)
    ).otherwise(F.pmod(node_hash, n_unmatched_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(matches_anchor, n_unmatched_blocks).otherwise(
            n_unmatched_blocks + n_matched_blocks
        )
        - 1,
    )

    def build_tile(paired_block: Column) -> Column:
        return F.struct(
            F.least(node_block, paired_block).alias("low"),
            F.greatest(node_block, paired_block).alias("high"),
        )

    with_block_counts = anchor_comparisons.join(
        measured(block_counts.filter(n_unmatched_blocks > 0)), "anchor"
    )
    return with_block_counts.select(
        "node", F.transform(paired_blocks, build_tile).alias("tiles")
    )


def _assign_group_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    doc_id = F.col("key.doc_id")
    rank = F.struct(doc_id.isNull(), doc_id, F.col("key.text_hash"), "node")
    ranked = rows.join(
        _with_component_min_rank(rows, components, rank).drop("key"), "node", "left"
    )
    is_kept = F.coalesce(F.col("least.node") == F.col("node"), F.lit(True))
    component_id = F.coalesce("least.doc_id", doc_id)
    return ranked.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "key",
    )
