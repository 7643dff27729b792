"""Tokenize text on executors using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from signalyard.llm.batches import TokenizedTexts, to_string_list, lengths_to_offsets

# Synthetic text that yields different IDs when encoded word by word if the tokenizer encodes or merges across whitespace.
_PROBE_TEXT = " It's the  end of\tthe\r\nline ,\x0b12 34\x0ć ?! . \n"
_SEPARATOR = "\n"
_WORDS_PER_CALL = 256
_MAX_REMEMBERED_BYTES = 20 * 2**20

# Per-process engine cache, keyed by version. Python workers are reused, so the cache persists across tasks.
_engine_cache: dict[str, _FullTextEngine | _WordCachingEngine] = {}


class TextEncoder:
    """Encode text with the tokenizer file at `path`, which only needs to exist on the driver.

    Texts are encoded in full: no special tokens are added, and the file's truncation and padding are ignored.
    `version` combines the file name with a hash of its content.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.version = (
            f"{Path(path).stem}@{sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets at which each text starts."""
        if self.version not in _engine_cache:
            _engine_cache[self.version] = _load_engine(self._definition.value)
        return _engine_cache[self.version].encode(texts)

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(self.encode(texts)[1]))


def _load_engine(definition: str) -> _FullTextEngine | _WordCachingEngine:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_ids, *ids_per_word = _ids(tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()])
    return (
        _WordCachingEngine(tokenizer)
        if full_text_ids == list(chain(*ids_per_word))
        else _FullTextEngine(tokenizer)
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_to_array(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(_ids(tokenizer, [text])[0], np.uint32)


class _FullTextEngine:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            _encode_to_array(self._tokenizer, text) for text in to_string_list(texts)
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )


class _WordCachingEngine:
    """Encode each distinct word once and cache its token IDs. Only valid for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._separator_id = tokenizer.token_to_id(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        ids_per_word = self._look_up(words.distinct).take(words.codes)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy().astype(np.int64)[words.offsets],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(words.take(cache_misses))
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids

    def _learn(self, words: pa.Array) -> None:
        lines = (
            _SEPARATOR.join(chunk) + _SEPARATOR
            for chunk in batched(to_string_list(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [_encode_to_array(self._tokenizer, line) for line in lines]
        )
        ends = np.flatnonzero(ids == self._separator_id)
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(ends, prepend=-1) - 1), np.delete(ids, ends)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, id_lists])
