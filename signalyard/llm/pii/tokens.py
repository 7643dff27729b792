"""Extract the tokens, features and edges of the conditional random field (CRF) from texts.

A candidate token is a word with a digit, an `@`, a leading capital, or an inner dot or bracket. Any word that
is similar to a pattern match or to a name following a title in the same text is also a candidate. All other
words are always treated as non-PII and only provide context for their neighbours.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalyard.llm.batches import (
    TokenizedTexts,
    to_string_list,
    hash_strings,
    splitmix64,
)
from signalyard.llm.columns import WORD_PATTERN
from signalyard.llm.pii.examples import NAME_CUES
from signalyard.llm.pii.patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)

KINDS = (*PATTERN_KINDS, "name")
LABELS = ("none", *KINDS)
EDGE_PUNCTUATION = ".,;:!?\"'<>"

_CAPITALIZED_PATTERN = r"^\PL*\p{Lu}"
_CANDIDATE_TOKEN_PATTERN = rf"{_CAPITALIZED_PATTERN}|[0-9@]|\pL[._(\[]\pL"
_WORD_PATTERN = re.compile(WORD_PATTERN, re.ASCII)
_AT_SIGN_PATTERN = re.compile(r"@|[(\[]at[)\]]")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_NON_ASCII_LETTER_PATTERN = re.compile(r"[^\W\x00-\x7f]")
_ASCII_SHAPES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)
_SUFFIX_DIGITS = 4


class Tokens:
    """Candidate tokens for a batch of texts. `places` holds their indices among all words in the batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = to_string_list(texts)
        self._words = TokenizedTexts.of(texts)
        distinct = self._words.distinct
        codes = self._words.codes
        prefilter_mask = _matches_regex(texts, "[0-9@]")
        self.patterns = [
            find_pattern_spans(text) if may_match else []
            for text, may_match in zip(self.texts, prefilter_mask, strict=True)
        ]
        cores = pc.ascii_trim(distinct, EDGE_PUNCTUATION)
        word_labels = self._word_labels(self.patterns)
        is_token = _matches_regex(distinct, _CANDIDATE_TOKEN_PATTERN)[codes]
        is_token[
            self._echoes(
                cores,
                np.concatenate([np.flatnonzero(word_labels), *self._cued_names()]),
            )
        ] = True
        self.places = np.flatnonzero(is_token)
        self.text_numbers = self._text_numbers(self.places)
        self.pattern_labels = word_labels[self.places]
        unique_codes, self._core_numbers = np.unique(
            codes[self.places], return_inverse=True
        )
        self._cores = to_string_list(cores.take(unique_codes))

    def features(self) -> np.ndarray:
        """Return hashed features per token: its shape, its pattern label, the previous two words and the next word."""
        distinct = self._words.distinct
        lowercase_hashes = hash_strings(to_string_list(pc.utf8_lower(distinct)))
        ends_clause = _matches_regex(distinct, "[.,;!?]$").astype(np.uint64) + 1
        columns = [
            self._hashed(map(_word_shape, self._cores)),
            self.pattern_labels.astype(np.uint64),
            self._nearby(ends_clause, -1),
            *(self._nearby(lowercase_hashes, distance) for distance in (-2, -1, 1)),
        ]
        return np.stack(
            [
                splitmix64(splitmix64(values) + np.uint64(i))
                for i, values in enumerate(columns)
            ],
            axis=1,
        )

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return chain edges between adjacent tokens in a clause, and skip edges to the next similar token in a text."""
        text_indices = self.text_numbers
        positions = self.places
        continues_clause = ~_matches_regex(self._words.distinct, "[.,;:!?]$")[
            self._words.codes[positions[:-1]]
        ]
        chain_src = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(text_indices) == 0) & continues_clause
        )
        keys = self._hashed(map(_similarity_key, self._cores))
        order = np.argsort(keys, kind="stable")
        src, dst = order[:-1], order[1:]
        is_similar = (keys[src] == keys[dst]) & (text_indices[src] == text_indices[dst])
        is_skip_edge = is_similar & (positions[dst] - positions[src] > 1)
        return np.stack([chain_src, chain_src + 1]), np.stack(
            [src[is_skip_edge], dst[is_skip_edge]]
        )

    def labels(self, spans: Sequence[Iterable[Span]]) -> np.ndarray:
        """Return each token's index in `LABELS`, taken from the first span in its text that overlaps it."""
        return self._word_labels(spans)[self.places]

    def bounds(self, text_index: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the start and end character offsets of the given tokens within text `text_index`."""
        return self._word_bounds(text_index)[
            self.places[token_indices] - self._words.offsets[text_index]
        ]

    def _word_labels(self, spans: Sequence[Iterable[Span]]) -> np.ndarray:
        labels = np.zeros(len(self._words.codes), np.int64)
        for text_index, text_spans in enumerate(spans):
            if text_spans := list(text_spans):
                starts, ends = self._word_bounds(text_index).T
                text_labels = labels[self._words.offsets[text_index] :]
                for span in reversed(text_spans):
                    overlap = slice(
                        np.searchsorted(ends, span.start, side="right"),
                        np.searchsorted(starts, span.end),
                    )
                    text_labels[overlap] = LABELS.index(span.kind)
        return labels

    def _text_numbers(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._words.offsets, positions, side="right") - 1

    def _cued_names(self) -> Iterator[np.ndarray]:
        """Yield positions of capitalized words following a title in the same clause: first words, then second, etc."""
        distinct = self._words.distinct
        codes = self._words.codes
        is_cue = _matches_regex(
            distinct, rf"(?i)^\PL*({'|'.join(map(re.escape, NAME_CUES))})$"
        )
        positions = np.flatnonzero(is_cue[codes])
        while len(positions := np.setdiff1d(positions + 1, self._words.offsets)):
            positions = positions[
                _matches_regex(distinct.take(codes[positions]), _CAPITALIZED_PATTERN)
            ]
            yield positions
            positions = positions[
                ~_matches_regex(distinct.take(codes[positions]), r"[,;:!?]$|..\.$")
            ]

    def _echoes(self, cores: pa.Array, mentions: np.ndarray) -> np.ndarray:
        """Return the positions of words that match the similarity key of one of the `mentions` in the same text."""
        codes = self._words.codes
        keys = [
            _similarity_key(core)
            for core in to_string_list(cores.take(codes[mentions]))
        ]
        unique_keys = pa.array(sorted(set(keys) - {""}), pa.string())
        mention_key_ids = (
            pc.index_in(pa.array(keys, pa.string()), unique_keys)
            .fill_null(len(unique_keys))
            .to_numpy()
        )
        word_key_ids = (
            pc.index_in(pc.utf8_lower(cores), unique_keys).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((word_key_ids >= 0)[codes])
        stride = len(unique_keys) + 1
        composite_keys = (
            self._text_numbers(positions) * stride + word_key_ids[codes[positions]]
        )
        return positions[
            np.isin(
                composite_keys, self._text_numbers(mentions) * stride + mention_key_ids
            )
        ]

    def _word_bounds(self, text_index: int) -> np.ndarray:
        return np.array(
            [word.span() for word in _WORD_PATTERN.finditer(self.texts[text_index])]
        ).reshape(-1, 2)

    def _hashed(self, core_values: Iterable[str]) -> np.ndarray:
        return hash_strings(core_values)[self._core_numbers]

    def _nearby(self, word_values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value for the word `distance` positions from each token, or 0 if that is outside its text."""
        offsets = self._words.offsets
        positions = self.places + distance
        in_bounds = (offsets[self.text_numbers] <= positions) & (
            positions < offsets[self.text_numbers + 1]
        )
        return np.where(
            in_bounds, word_values[self._words.codes.take(positions, mode="clip")], 0
        )


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _word_shape(core: str) -> str:
    """Return the word shape, e.g. `Aa` for a capitalized word or `9-9` for two numbers joined by a dash."""
    if core.isalpha():
        return (
            "Aa"
            if core.istitle()
            else "A" if core.isupper() else "a" if core.islower() else "aA"
        )
    normalized = _NON_ASCII_LETTER_PATTERN.sub(
        lambda match: "A" if match[0].isupper() else "a",
        _AT_SIGN_PATTERN.sub("@", core),
    )
    return _REPEATED_CHAR_PATTERN.sub(r"\1", normalized.translate(_ASCII_SHAPES))


def _similarity_key(core: str) -> str:
    """Return the key that similar tokens share.

    Numbers match on their last digits, regardless of formatting. A word matches an email address whose local
    part is that word.
    """
    if core.isalpha():
        return core.lower()
    if _LETTER_PATTERN.search(core):
        return _AT_SIGN_PATTERN.split(core.lower().lstrip("@"), maxsplit=1)[0]
    return extract_digits(core)[-_SUFFIX_DIGITS:]
