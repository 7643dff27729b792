"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalyard.llm.batches import (
    TokenizedTexts,
    to_string_list,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
)

SKETCH_SIZE = 256
SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, tokens array<bigint>, sketch binary"
)

_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and a text with no words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(to_string_list(words.distinct))[words.codes]
    ngram_hashes = [splitmix64(word_hashes)]
    for shift in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1] + word_hashes[shift:]))
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            yield ngram_hashes[end - start - 1][start : min(start + 1, end)]
        else:
            sorted_hashes = np.sort(ngram_hashes[-1][start : end - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def shingle_arrays(texts: pa.Array, width: int) -> pa.Array:
    """Return the output of `compute_shingle_sets` as arrays that Spark can intersect."""
    shingle_sets = list(compute_shingle_sets(texts, width))
    offsets = lengths_to_offsets(np.array([len(shingles) for shingles in shingle_sets]))
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(shingle_sets).view(np.int64)
    )


def signatures(texts: pa.Array, width: int, n_tokens: int) -> pa.Array:
    """Compute the signature of each text's shingle set.

    A signature holds the set size, a 128-bit fingerprint, the first `n_tokens` MinHash tokens in full, and a
    sketch made of the low byte of every MinHash token.
    """
    shingle_sets = list(compute_shingle_sets(texts, width))
    minhashes = np.stack(
        [_compute_minhash_tokens(shingles) for shingles in shingle_sets]
    )
    fields = {
        "n_shingles": pa.array(
            [len(shingles) for shingles in shingle_sets], pa.int64()
        ),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        "tokens": pa.array(
            list(minhashes[:, :n_tokens].view(np.int64)), pa.list_(pa.int64())
        ),
        "sketch": pa.array(
            [row.tobytes() for row in minhashes.astype(np.uint8)], pa.binary()
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, SKETCH_SIZE)


def compute_intersection_sizes(shingle_sets: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection size matrix for a bounded number of sets, with set sizes on the diagonal."""
    sizes = pc.list_value_length(shingle_sets).to_numpy()
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    counts = np.zeros((len(shingle_sets), len(shingle_sets)))
    for batch_start in range(0, int(is_shared.sum()), _SHINGLE_BATCH_SIZE):
        in_batch = (batch_start <= columns) & (
            columns < batch_start + _SHINGLE_BATCH_SIZE
        )
        membership = np.zeros((len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32)
        membership[set_ids[in_batch], columns[in_batch] - batch_start] = 1
        counts += membership @ membership.T
    np.fill_diagonal(counts, sizes)
    return counts.astype(np.int64)


def _compute_minhash_tokens(shingles: np.ndarray) -> np.ndarray:
    """Return the lowest-ranked shingle under each of `SKETCH_SIZE` pseudorandom permutations."""
    if not len(shingles):
        return np.zeros(SKETCH_SIZE, np.uint64)
    if len(shingles) > _SHINGLE_BATCH_SIZE:
        chunks = np.array_split(shingles, -(-len(shingles) // _SHINGLE_BATCH_SIZE))
        chunk_minhashes = np.stack(
            [_compute_minhash_tokens(chunk) for chunk in chunks], axis=1
        )
        return chunk_minhashes[
            np.arange(SKETCH_SIZE),
            _compute_permutation_ranks(chunk_minhashes).argmin(axis=1),
        ]
    return shingles[_compute_permutation_ranks(shingles).argmin(axis=1)]


def _compute_permutation_ranks(shingles: np.ndarray) -> np.ndarray:
    return _MULTIPLIERS * (shingles >> 32).astype(np.uint32)
