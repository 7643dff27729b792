"""Candidate generation for the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set traverses several independent trees. A tree node samples MinHash tokens and routes each set to
the children keyed by its values for those tokens, so two sets follow the same branch with probability equal
to their Jaccard similarity. Small nodes compare their sketches pairwise. A large node is split again, unless
its members are too similar for a split to separate them, in which case they all become candidates.

Joins split a node only until it fits in one task, which then traverses the subtree without another shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.batches import Batches, map_batches, splitmix64
from signalyard.llm.components import EDGES_SCHEMA, find_component_roots
from signalyard.llm.shingles import SKETCH_SIZE, to_sketch_matrix
from signalyard.llm.staging import measured
from signalyard.operators.skew import null_safe_join
from signalyard.sources.scratch import materialize

# Nodes too large for one task are expanded by up to this many levels before node sizes are recomputed.
_LEVELS_PER_STEP = 4

# The initial trees meet the recall target down to this depth. Deeper traversals require additional trees.
_PLANNED_LEVELS = 8

_SCORES_SCHEMA = "path bigint, node bigint, sketch binary, pivot bigint, below array<bigint>, agreement bigint"


@dataclass(frozen=True)
class ChosenPathIndex:
    """Chosen-path trees that find a pair of similarity `threshold` with probability `recall`.

    A node of up to `task_size` sets is searched, along with its entire subtree, by a single task.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 128
    task_size: int = 16_384

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 0
        ):
            raise ValueError(
                "threshold must be in [0.5, 1], recall in (0, 1) and leaf_size positive"
            )

    @property
    def second_branch(self) -> float:
        """Probability of sampling a second token, chosen so a pair at the threshold shares one path on average."""
        return 1 / self.threshold - 1

    @property
    def n_trees(self) -> int:
        """Initial number of trees for a search."""
        return self.trees_for(_PLANNED_LEVELS)

    def trees_for(self, levels: int) -> int:
        """Return the number of trees needed to reach `recall` for a pair that must share a path of depth `levels`."""
        survival_prob = 1.0
        for _ in range(levels):
            loss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - loss_prob * (
                1 - self.second_branch + self.second_branch * loss_prob
            )
        miss_prob = 1 - self.threshold * survival_prob
        return next(
            (
                count
                for count in range(1, SKETCH_SIZE)
                if miss_prob**count <= 1 - self.recall
            ),
            SKETCH_SIZE,
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch bytes for a candidate pair. This cutoff uses 1% of the false negative budget."""
        return self._least_equal(SKETCH_SIZE)

    def _least_equal(self, n_tokens: int) -> int:
        """Return the minimum matches out of `n_tokens` to require, using at most 1% of the false negative budget."""
        binomial_pmf = (
            math.comb(n_tokens, matches)
            * self.threshold**matches
            * (1 - self.threshold) ** (n_tokens - matches)
            for matches in range(n_tokens + 1)
        )
        return next(
            matches
            for matches, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > (1 - self.recall) / 100
        )

    def in_further_trees(self, sets: DataFrame, trees: range) -> DataFrame:
        """Return the sets whose matches a deep traversal may have missed, with new `paths` in `trees`.

        `sets` is the output of `find_first_level_collisions`. A set that only appeared in leaves has already been
        compared with every set it collided with, and one with no collision in most of the initial trees has no
        similar set. The new roots branch on the sketch, which avoids rereading the text.
        """
        needs_retry = (F.col("crowd") > self.leaf_size) & (
            F.size("paths") >= self._least_equal(self.n_trees)
        )
        paths = F.array(
            *(
                F.xxhash64(F.lit(tree), F.substring("sketch", tree + 1, 1))
                for tree in trees
            )
        )
        return sets.filter(needs_retry).withColumn("paths", paths)

    def candidate_links(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Return edges `a, b` that connect every candidate pair, and an upper bound on the traversal depth.

        `sets` holds `node, sketch, paths` rows from `find_first_level_collisions`. A tree node emits at most
        one edge per member rather than one per pair.
        """
        members = sets.select(F.explode("paths").alias("path"), "node", "sketch")
        task_sized_dfs, edge_dfs = [], []
        while not self._too_large(members).isEmpty():
            oversized_nodes = self._crowded_nodes(members)
            task_sized_dfs.append(members.join(oversized_nodes, "path", "left_anti"))
            oversized_members = members.join(oversized_nodes, "path").withColumn(
                "below", self._descendants()
            )
            scores = materialize(
                map_batches(oversized_members, _score_against_pivots, _SCORES_SCHEMA)
            )
            is_candidate = F.col("agreement") >= self.least_agreement
            avg_agreement = scores.groupBy("path").agg(
                F.avg("agreement").alias("agreement")
            )
            node_density = measured(
                avg_agreement.select("path", is_candidate.alias("dense"))
            )
            pivot_matches = scores.join(node_density, "path", "left").filter(
                F.col("dense") | is_candidate
            )
            edge_dfs.append(pivot_matches.select("node", "pivot").toDF("a", "b"))
            members_to_split = scores.join(
                node_density.filter("NOT dense"), "path", "left_semi"
            )
            members = materialize(
                members_to_split.select(
                    F.explode("below").alias("path"), "node", "sketch"
                )
            )
        partitioned = (
            reduce(DataFrame.unionByName, task_sized_dfs, members)
            .repartition("path")
            .sortWithinPartitions("path")
        )
        subtree_edges = materialize(
            map_batches(partitioned, self._walk_down, f"{EDGES_SCHEMA}, levels bigint")
        )
        levels = len(edge_dfs) * _LEVELS_PER_STEP + (
            subtree_edges.select(F.max("levels")).first()[0] or 0
        )
        # Round the depth up to a multiple of the step size so that trees are not added one at a time.
        return (
            reduce(DataFrame.unionByName, edge_dfs, subtree_edges.drop("levels")),
            levels + -levels % _LEVELS_PER_STEP,
        )

    def _too_large(self, members: DataFrame, *aggregates: Column) -> DataFrame:
        nodes = members.groupBy("path").agg(F.count("*").alias("size"), *aggregates)
        return nodes.filter(F.col("size") > max(self.task_size, self.leaf_size))

    def _crowded_nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes that are too large for one task, each with a pseudorandom member as its pivot."""
        sampled_member = F.min(F.struct(F.xxhash64("path", "sketch"), "sketch", "node"))
        pivot_cols = F.col("drawn.node").alias("pivot"), F.col("drawn.sketch").alias(
            "pivot_sketch"
        )
        return measured(
            self._too_large(members, sampled_member.alias("drawn")).select(
                "path", *pivot_cols
            ),
            SKETCH_SIZE + 64,
        )

    def _descendants(self) -> Column:
        """Return the descendant paths that a member of an oversized node reaches in the next step.

        Most members follow the same branch as the pivot. A branch that diverges from it is probably small,
        so it is not expanded further until its size has been computed.
        """

        def build_child(path: Column, branch: int) -> Column:
            branch_hash = F.xxhash64(path, F.lit(branch))
            position = (F.pmod(branch_hash, SKETCH_SIZE) + 1).cast("int")
            token = F.substring("sketch", position, 1)
            pivot_token = F.substring("pivot_sketch", position, 1)
            return F.struct(
                F.xxhash64(branch_hash, token).alias("path"),
                (token != pivot_token).alias("has_parted"),
            )

        def expand_node(parent: Column) -> Column:
            first, second = (build_child(parent["path"], branch) for branch in range(2))
            has_second_branch = (
                F.pmod(parent["path"], 2**20) < self.second_branch * 2**20
            )
            children = F.when(has_second_branch, F.array(first, second)).otherwise(
                F.array(first)
            )
            return F.when(parent["has_parted"], F.array(parent)).otherwise(children)

        frontier = F.array(F.struct("path", F.lit(False).alias("has_parted")))
        for _ in range(_LEVELS_PER_STEP):
            frontier = F.flatten(F.transform(frontier, expand_node))
        return frontier["path"]

    def _walk_down(self, batches: Batches) -> Batches:
        """Traverse each node's subtree breadth-first and emit an edge from each member to its component root."""
        for batch in filter(len, _rebatch_by_path(batches)):
            nodes, first_indices, rows = np.unique(
                batch["node"].to_numpy(), return_index=True, return_inverse=True
            )
            paths = batch["path"].to_numpy().view(np.uint64)
            sketches = to_sketch_matrix(batch["sketch"])[first_indices]
            sketch_hashes = splitmix64(sketches.view(np.uint64)).sum(axis=1)
            roots = np.arange(len(nodes))
            levels = -1
            while len(rows):
                order = np.lexsort([splitmix64(paths + sketch_hashes[rows]), paths])
                paths = paths[order]
                rows = rows[order]
                levels = levels + 1
                _, starts, group_ids, sizes = np.unique_all(paths)
                is_internal = sizes[group_ids] > self.leaf_size
                pivots = rows[starts[group_ids]]
                agreement = _count_sketch_matches(sketches[rows], sketches[pivots])
                is_dense = (
                    np.bincount(group_ids, agreement) >= self.least_agreement * sizes
                )[group_ids]
                matches_pivot = is_internal & (
                    is_dense | (agreement >= self.least_agreement)
                )
                roots = _union_components(
                    roots, rows[matches_pivot], pivots[matches_pivot]
                )
                roots = self._compare_leaves(
                    paths[~is_internal], rows[~is_internal], sketches, roots
                )
                paths, rows = self._children(
                    paths[is_internal & ~is_dense],
                    rows[is_internal & ~is_dense],
                    sketches,
                )
            # Always emit the first set, even if it has no edge, so that the depth is reported.
            output_rows = np.union1d(np.flatnonzero(nodes != nodes[roots]), [0])
            depth = np.full(len(output_rows), levels)
            yield pa.record_batch(
                {
                    "a": nodes[output_rows],
                    "b": nodes[roots[output_rows]],
                    "levels": depth,
                }
            )

    def _compare_leaves(
        self,
        paths: np.ndarray,
        rows: np.ndarray,
        sketches: np.ndarray,
        roots: np.ndarray,
    ) -> np.ndarray:
        """Compare all row pairs within each leaf by increasing offset, skipping pairs that already share a root."""
        remaining_in_leaf = (
            np.searchsorted(paths, paths, side="right") - np.arange(len(paths)) - 1
        )
        for offset in range(1, remaining_in_leaf.max(initial=0) + 1):
            pairs = rows[np.flatnonzero(remaining_in_leaf >= offset) + [[0], [offset]]]
            a, b = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            is_candidate = (
                _count_sketch_matches(sketches[a], sketches[b]) >= self.least_agreement
            )
            roots = _union_components(roots, a[is_candidate], b[is_candidate])
        return roots

    def _children(
        self, paths: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_second_branch = paths % 2**20 < self.second_branch * 2**20
        branch_hashes = splitmix64(np.concatenate([paths, ~paths[has_second_branch]]))
        rows = np.concatenate([rows, rows[has_second_branch]])
        return (
            splitmix64(branch_hashes + sketches[rows, branch_hashes % SKETCH_SIZE]),
            rows,
        )


def find_first_level_collisions(sets: DataFrame) -> DataFrame:
    """Return the sets that collide with another set at the first level of any tree, with the colliding `paths`.

    `sets` must contain `node` and `tokens`; other columns pass through. Most sets have no collision and are
    dropped here. `company` is the total size of a set's colliding nodes, and `crowd` is the size of the largest.
    """
    tokens = sets.select("node", F.posexplode("tokens").alias("tree", "token"))
    paths = tokens.select(F.xxhash64("tree", "token").alias("path"), "node")
    collisions = null_safe_join(
        paths,
        paths.groupBy("path").count().filter(F.col("count") > 1),
        ["path"],
        "inner",
    )
    size_aggs = F.sum("count").alias("company"), F.max("count").alias("crowd")
    collisions_by_set = collisions.groupBy("node").agg(
        F.collect_list("path").alias("paths"), *size_aggs
    )
    return materialize(sets.drop("tokens").join(collisions_by_set, "node"))


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).sum(axis=1)


def _score_against_pivots(batches: Batches) -> Batches:
    for batch in batches:
        agreement = _count_sketch_matches(
            to_sketch_matrix(batch["sketch"]), to_sketch_matrix(batch["pivot_sketch"])
        )
        yield batch.select(["path", "node", "sketch", "pivot", "below"]).append_column(
            "agreement", agreement
        )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges from `a` to `b` and return each row's new root, the smallest row in its component."""
    if not len(a):
        return roots
    root_mapping = np.arange(len(roots))
    old_roots, new_roots = find_component_roots(roots[a], roots[b])
    root_mapping[old_roots] = new_roots
    return root_mapping[roots]


def _rebatch_by_path(batches: Batches) -> Batches:
    """Rebatch input that is sorted by `path` so that no tree node spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        paths = rows["path"].to_numpy()
        last_node_start = int(np.searchsorted(paths, paths[-1]))
        yield rows[:last_node_start]
        pending = [rows[last_node_start:]]
    yield from pending
