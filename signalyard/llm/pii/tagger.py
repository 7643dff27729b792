"""Detect and mask PII in documents.

Regex patterns find emails, IP addresses, card numbers and international phone numbers. The CRF then adds PII
that can only be identified from context: names after a title, local phone numbers, obfuscated addresses, and
distant mentions of anything already identified as PII in the same document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import let
from signalyard.llm.batches import map_texts
from signalyard.llm.columns import WORD_PATTERN, find_all, sanitize_text
from signalyard.llm.components import find_component_roots
from signalyard.llm.pii import crf
from signalyard.llm.pii.examples import LabeledExample, generate_synthetic_examples
from signalyard.llm.pii.tokens import EDGE_PUNCTUATION, KINDS, LABELS, Tokens

SPANS_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean, probability double>>"

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_pattern": pa.bool_(),
    "probability": pa.float64(),
}

# Features seen on fewer training tokens than this share the out-of-vocabulary weights.
_MIN_FEATURE_COUNT = 3


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. It adds a span wherever a PII kind has a probability of at least `min_probability`."""

    known_features: np.ndarray
    weights: crf.Weights
    min_probability: float = 0.7

    def spans(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        spans_by_text = [
            [(*span, True, 1.0) for span in spans] for spans in tokens.patterns
        ]
        graph = _build_graph(tokens, self.known_features)
        beliefs = crf.compute_marginals(graph, self.weights) * self._rooted_labels(
            graph
        )
        is_pii = beliefs[:, 1:].max(axis=1) >= self.min_probability
        pii_indices = np.flatnonzero(is_pii & (tokens.pattern_labels == 0))
        for token_indices in filter(
            len,
            np.split(
                pii_indices,
                np.flatnonzero(np.diff(tokens.text_numbers[pii_indices])) + 1,
            ),
        ):
            spans = spans_by_text[tokens.text_numbers[token_indices[0]]]
            spans += _merge_spans(tokens, token_indices, beliefs[token_indices, 1:])
            spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
        return pa.array(spans_by_text, pa.list_(pa.struct(_SPAN_FIELDS)))

    def _rooted_labels(self, graph: crf.Graph) -> np.ndarray:
        """Return a token-by-label mask of whether any connected token gets the label from its own features alone.

        Without this mask, mutually reinforcing messages could label a frequently repeated word as a name.
        """
        component_ids = np.arange(len(graph.features))
        linked_tokens, roots = find_component_roots(
            *np.concatenate(graph.edges, axis=1)
        )
        component_ids[linked_tokens] = roots
        confident_tokens, labels = np.nonzero(
            crf.compute_unary_marginals(graph, self.weights) >= self.min_probability
        )
        has_evidence = np.zeros((len(component_ids), len(LABELS)), bool)
        has_evidence[component_ids[confident_tokens], labels] = True
        return has_evidence[component_ids]


def train_tagger(
    examples: Sequence[LabeledExample], steps: int = 80, penalty: float = 0.1
) -> Tagger:
    """Train the CRF on a bounded list of labelled texts, either hand-annotated or from `sample_examples`."""
    tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
    features, counts = np.unique(tokens.features(), return_counts=True)
    known_features = features[counts >= _MIN_FEATURE_COUNT]
    labels = tokens.labels([example.spans for example in examples])
    return Tagger(
        known_features,
        crf.fit(
            _build_graph(tokens, known_features),
            labels,
            len(known_features) + 1,
            len(LABELS),
            steps,
            penalty,
        ),
    )


def sample_examples(
    docs: DataFrame, n_examples: int = 1000, passage_characters: int = 300
) -> list[LabeledExample]:
    """Generate `n_examples` synthetic examples from pseudorandomly sampled passages, reusing them if too few."""
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("draw"), sanitize_text().alias("text")
    )
    sampled_texts = texts.filter(
        F.pmod("draw", max(docs.count() // (2 * n_examples), 1)) == 0
    )
    start = (
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("text") - passage_characters, F.lit(1)),
        ).cast("int")
        + 1
    )
    words = find_all(F.substring("text", start, passage_characters), WORD_PATTERN)
    sampled_rows = (
        sampled_texts.select("draw", words.alias("words"))
        .distinct()
        .sort("draw")
        .take(n_examples)
    )
    passages = [row.words for row in sampled_rows]
    return generate_synthetic_examples(islice(cycle(passages or [[]]), n_examples))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id, spans, masked_text` for each `doc_id, text` row, scanning the full text without a shuffle.

    Spans are end-exclusive code point ranges, sorted by kind and then start. Every pattern match is included,
    so spans of different kinds can overlap. A null text is treated as empty and has no spans. Null ids and
    duplicate rows pass through.
    """
    spans = map_texts(docs.sparkSession, F.col("text"), tagger.spans, SPANS_TYPE)
    tagged = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "spans", spans
    )
    return tagged.select(
        "doc_id",
        "spans",
        mask_spans(F.col("text"), F.col("spans")).alias("masked_text"),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `[KIND]` placeholder. Overlapping spans share one placeholder."""

    def apply_mask(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced_chars = F.transform(
                F.sequence(start, end - 1), lambda i: characters[i]
            )
            return F.when(start < end, F.concat_ws("", sliced_chars)).otherwise("")

        def append_span(acc: Column, span: Column) -> Column:
            segment = F.concat(
                slice_text(acc["end"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            parts = F.when(
                span["start"] >= acc["end"], F.array_append(acc["parts"], segment)
            ).otherwise(acc["parts"])
            return F.struct(
                parts.alias("parts"), F.greatest(acc["end"], span["end"]).alias("end")
            )

        def finish(acc: Column) -> Column:
            return F.concat_ws(
                "", acc["parts"], slice_text(acc["end"], F.size(characters))
            )

        sorted_spans = F.array_sort(
            spans, lambda left, right: left["start"] - right["start"]
        )
        initial_acc = F.struct(
            F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end")
        )
        return F.aggregate(sorted_spans, initial_acc, append_span, finish)

    return F.when(
        F.size(spans) > 0, let(find_all(text, "(?s)."), apply_mask)
    ).otherwise(text)


def _build_graph(tokens: Tokens, known_features: np.ndarray) -> crf.Graph:
    features = tokens.features()
    feature_indices = np.searchsorted(known_features, features)
    is_known = np.append(known_features, np.uint64(0))[feature_indices] == features
    return crf.Graph(
        np.where(is_known, feature_indices, len(known_features)), tokens.edges()
    )


def _merge_spans(
    tokens: Tokens, token_indices: np.ndarray, beliefs: np.ndarray
) -> Iterator[tuple]:
    """Yield one span per run of adjacent same-kind tokens in a single text, trimming surrounding punctuation."""
    text_index = tokens.text_numbers[token_indices[0]]
    kinds = beliefs.argmax(axis=1)
    text = tokens.texts[text_index]
    bounds = tokens.bounds(text_index, token_indices).tolist()
    split_points = (
        np.flatnonzero(
            (np.diff(tokens.places[token_indices]) > 1) | (np.diff(kinds) != 0)
        )
        + 1
    )
    for run in np.split(np.arange(len(token_indices)), split_points):
        start, end = bounds[run[0]][0], bounds[run[-1]][1]
        start = end - len(text[start:end].lstrip(EDGE_PUNCTUATION))
        end = start + len(text[start:end].rstrip(EDGE_PUNCTUATION))
        yield KINDS[kinds[run[0]]], start, end, False, float(
            beliefs[run].max(axis=1).min()
        )
