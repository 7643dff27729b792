"""Store token ids in Arrow files of fixed-length sequences, for zero-copy reads by training data loaders.

Files use the Arrow IPC format, with a footer that indexes every record batch. Each row is one sequence:
`input_ids` and `attention_mask` are fixed-size lists, and `doc_ids` and `doc_offsets` record which documents
start in it and where. Documents are packed end to end, so only a file's last sequence is padded. The Parquet
table `manifest` lists the files in order and is committed only after all of them are written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm import task_files
from signalyard.llm.batches import Batches, map_batches, lengths_to_offsets, pieces
from signalyard.llm.columns import sanitize_text
from signalyard.llm.tokenizer import TextEncoder
from signalyard.sources.files import HadoopFileSystem

MANIFEST_SCHEMA = "task bigint, part bigint, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. `end_id` terminates each document, and files roll over at about `file_tokens` ids."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 2**24


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, layout: SequenceLayout
) -> None:
    """Tokenize each `doc_id, text` row and write the token ids to a new directory, in ascending `doc_id` order.

    A null or empty text is encoded as just the end id. Duplicate rows are all written, rows with the same
    `doc_id` are ordered by text hash, and null ids sort first. An empty input produces an empty manifest.
    Token ids are stored in 16 bits if the vocabulary fits.
    """
    folder = HadoopFileSystem(docs.sparkSession, path).qualified(path)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # Salt with the input partition id so that a heavily duplicated row can be spread across tasks.
    salted_df = texts.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = salted_df.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    write_fn = partial(_write_partition, folder=folder, encoder=encoder, layout=layout)
    map_batches(
        sorted_df.select("doc_id", "text"), write_fn, MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its `location` and its global `first_token` and `first_sequence` offsets."""
    preceding_window = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumns(
        {
            "location": F.concat(
                F.lit(f"{HadoopFileSystem(spark, path).qualified(path)}/"), "file"
            ),
            "first_token": F.coalesce(
                F.sum("n_tokens").over(preceding_window), F.lit(0)
            ),
            "first_sequence": F.coalesce(
                F.sum("n_sequences").over(preceding_window), F.lit(0)
            ),
        }
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = False
) -> DataFrame:
    """Read `doc_id, start, n_tokens, ids_crc32` for each stored document, plus `ids` if `with_ids` is set.

    `start` is the number of tokens in all preceding documents, excluding padding. The checksum is computed over
    the document's token ids as little-endian 32-bit integers.
    """

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield TokenFile(entry["location"]).documents(
                    entry["first_token"], with_ids
                )

    manifest = read_manifest(spark, path).select("location", "first_token")
    repartitioned_df = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        repartitioned_df,
        read_files,
        f"{DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else DOCUMENTS_SCHEMA,
    )


class TokenFile:
    """Random-access reader for the sequences in one token file. Does not require a Spark session."""

    def __init__(self, location: str) -> None:
        self._reader = pa.ipc.open_file(task_files.open_file(location))
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])
        self._n_sequences = int(self._reader.schema.metadata[b"n_sequences"])

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch_index, row_index = divmod(number, self._batch_sequences)
        sequences = self._reader.get_batch(batch_index)
        return (
            sequences["input_ids"][row_index].values,
            sequences["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int, with_ids: bool) -> pa.RecordBatch:
        table = self._reader.read_all()
        ids = (
            pc.list_flatten(table["input_ids"])
            .filter(pc.list_flatten(table["attention_mask"]))
            .to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["doc_offsets"]).to_numpy()
        )
        starts = (
            row_indices * table["input_ids"].type.list_size
            + pc.list_flatten(table["doc_offsets"]).to_numpy()
        )
        offsets = np.append(starts, len(ids))
        columns = {
            "doc_id": pc.list_flatten(table["doc_ids"]).combine_chunks(),
            "start": first_token + starts,
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        return pa.record_batch(columns)


@dataclass(frozen=True)
class _EncodedChunk:
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _write_partition(
    batches: Batches, folder: str, encoder: TextEncoder, layout: SequenceLayout
) -> Batches:
    for part, chunks in enumerate(_encode_file_chunks(batches, encoder, layout)):
        table = _pack_sequences(chunks, layout)
        metadata = {
            "tokenizer": encoder.version,
            "n_sequences": len(table),
            **vars(layout),
        }
        schema = table.schema.with_metadata(
            {key: str(value) for key, value in metadata.items()}
        )
        file_name = task_files.new_file_name(part, ".arrow")
        with task_files.create_file(f"{folder}/{file_name}") as file, pa.ipc.new_file(
            file, schema
        ) as writer:
            writer.write_table(table, max_chunksize=layout.batch_sequences)
        counts = {
            "n_documents": sum(len(chunk.doc_ids) for chunk in chunks),
            "n_sequences": len(table),
            "n_tokens": sum(len(chunk.ids) for chunk in chunks),
        }
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "task": task_files.get_partition_id(),
                    "part": part,
                    "file": file_name,
                    **counts,
                }
            ]
        )


def _encode_file_chunks(
    batches: Batches, encoder: TextEncoder, layout: SequenceLayout
) -> Iterator[list[_EncodedChunk]]:
    id_dtype = (
        np.uint16
        if max(encoder.max_id, layout.end_id, layout.pad_id) < 2**16
        else np.uint32
    )
    chunks: list[_EncodedChunk] = []
    for batch in batches:
        for row_slice in pieces(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], layout.end_id)
            # Copy the document ids, since a slice would keep the batch's texts in memory.
            chunks.append(
                _EncodedChunk(
                    pa.concat_arrays([batch["doc_id"][row_slice]]),
                    np.diff(offsets) + 1,
                    terminated_ids,
                )
            )
            if sum(len(chunk.ids) for chunk in chunks) >= layout.file_tokens:
                yield chunks
                chunks = []
    if chunks:
        yield chunks


def _pack_sequences(chunks: list[_EncodedChunk], layout: SequenceLayout) -> pa.Table:
    seq_len = layout.sequence_length
    offsets = lengths_to_offsets(np.concatenate([chunk.lengths for chunk in chunks]))
    starts, n_tokens = offsets[:-1], int(offsets[-1])
    padding = np.full(-n_tokens % seq_len, layout.pad_id, chunks[0].ids.dtype)
    ids = np.concatenate([*(chunk.ids for chunk in chunks), padding])
    mask = pa.concat_arrays([pa.repeat(True, n_tokens), pa.repeat(False, len(padding))])
    doc_list_offsets = np.searchsorted(starts, np.arange(0, len(ids) + 1, seq_len))
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": pa.ListArray.from_arrays(
                doc_list_offsets, pa.concat_arrays([chunk.doc_ids for chunk in chunks])
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                doc_list_offsets, (starts % seq_len).astype(np.int32)
            ),
        }
    )
