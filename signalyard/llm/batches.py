"""Helpers for running NumPy and Arrow code on executors over size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.scratch import create_scratch_dir

# Working memory is tens of times the input text size, so each task processes this many bytes at a time.
CHUNK_BYTES = 3 * 2**20

Batches = Iterator[pa.RecordBatch]


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute this library to the executors so they can import it even if it is not installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive, which spark-submit already distributes to the executors.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.builder.getOrCreate()
    zip_path = f"{create_scratch_dir(spark, 'library')}/{package_dir.name}.zip"
    HadoopFileSystem(spark, zip_path).create_bytes(zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession.sparkContext)

    def convert_batches(batches: Batches) -> Batches:
        with _manage_worker_memory():
            yield from func(batches)

    return df.mapInArrow(convert_batches, schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF to a column of non-null texts, passing it one chunk of whole texts at a time."""
    ship_library(spark.sparkContext)

    def convert_texts(texts: pa.Array) -> pa.Array:
        with _manage_worker_memory():
            return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    # Mark the UDF as nondeterministic so Spark does not duplicate the expensive call in pushed-down filters.
    return F.arrow_udf(convert_texts, return_type).asNondeterministic()(text)


@contextmanager
def _manage_worker_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory to the OS on exit.

    Otherwise each allocator retains its peak allocation, and an idle worker holds both through all later stages.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        for pool in (default_pool, system_pool):
            pool.release_unused()


def pieces(texts: pa.Array) -> list[slice]:
    """Return slices that split `texts` into contiguous chunks, each at most `CHUNK_BYTES` plus one text in size."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(start_offsets // CHUNK_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Equivalent to `to_pylist`, but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded, so per-word operations run once, on `distinct`.

    Text i consists of the words `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word, in word order."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
