"""Test PII patterns against reference regexes and the CRF against brute force. All personal data is synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import queries
from signalyard.llm.pii import crf, tagger
from signalyard.llm.pii.examples import generate_synthetic_examples
from signalyard.llm.pii.patterns import find_pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, table
from tests.support import load_table, collect_rows, collect_sorted_values


def is_luhn_valid(digits: str) -> bool:
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def examples(seed: int, count: int):
    rng = random.Random(seed)
    return generate_synthetic_examples(
        [generate_prose(rng, 50).split() for _ in range(count)], seed
    )


@pytest.fixture(scope="module")
def field() -> tagger.Tagger:
    return tagger.train_tagger(examples(1, 1000))


def get_non_pattern_spans(model: tagger.Tagger, text: str) -> list[tuple[str, str]]:
    [spans] = model.spans(pa.array([text])).to_pylist()
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in spans
        if not span["by_pattern"]
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@@..-_+ (é",
                "1",
                "255",
                "0256",
                "b.c",
                "1.2.3",
                "4111111111111111",
                "+49 30",
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[1], [4]], 1e-9), ([[0, 1], [2, 4]], 0.03)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    skips, tolerance
):
    rng = np.random.default_rng(3)
    graph = crf.Graph(
        np.arange(5)[:, None], (np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips))
    )
    weights = crf.Weights(
        rng.normal(size=(5, 3)), rng.normal(scale=0.5, size=(2, 3, 3))
    )
    exact_marginals = np.zeros((5, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        pairwise_score = sum(
            weights.pairwise[edge_type][tuple(labels[edges])].sum()
            for edge_type, edges in enumerate(graph.edges)
        )
        exact_marginals[range(5), labels] += np.exp(
            weights.unary[range(5), labels].sum() + pairwise_score
        )
    assert crf.compute_marginals(graph, weights) == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_precision_and_recall_on_held_out_examples(field):
    held_out = examples(2, 300)
    predicted_spans = field.spans(
        pa.array([example.text for example in held_out])
    ).to_pylist()
    predicted = {
        (i, offset)
        for i, spans in enumerate(predicted_spans)
        for span in spans
        for offset in range(span["start"], span["end"])
    }
    expected = {
        (i, offset)
        for i, example in enumerate(held_out)
        for span in example.spans
        for offset in range(span.start, span.end)
    }
    assert len(predicted & expected) >= 0.97 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


@pytest.mark.parametrize(
    ("mention", "echo", "kind"),
    [
        ("Dr. Quillfeather", "Quillfeather", "name"),
        ("+1 (202) 555-0143", "555-0143", "phone"),
    ],
)
def test_distant_repeat_mention_is_tagged_only_via_skip_edge(
    field, mention, echo, kind
):
    filler = " and so on" * 300
    text = f"we asked {mention} about it{filler} until {echo} was tried"
    assert (
        get_non_pattern_spans(field, text)[-1] == (kind, echo)
        and get_non_pattern_spans(field, f"until {echo} was tried") == []
    )
    linear_chain_model = replace(
        field,
        weights=replace(
            field.weights, pairwise=field.weights.pairwise * [[[1]], [[0]]]
        ),
    )
    assert (
        len(get_non_pattern_spans(linear_chain_model, text))
        == len(get_non_pattern_spans(field, text)) - 1
    )


@pytest.mark.parametrize(
    ("mention", "kind"),
    [
        ("Dr. Quillfeather", "name"),
        ("Mrs. Orla Quillfeather", "name"),
        ("quillfeather@example.org", "email"),
    ],
)
def test_lowercase_repeat_is_tagged_only_in_same_document_as_mention(
    field, mention, kind
):
    filler = " and so on" * 300
    texts = [
        f"we asked {mention} about it{filler} until quillfeather, too, left",
        "until quillfeather left",
    ]
    spans_with_mention, spans_without_mention = field.spans(pa.array(texts)).to_pylist()
    repeat_span = spans_with_mention[-1]
    assert (
        repeat_span["kind"],
        texts[0][repeat_span["start"] : repeat_span["end"]],
    ) == (kind, "quillfeather") and spans_without_mention == []


def test_masks_spans_and_passes_through_edge_case_rows(spark, field):
    texts = [
        *EDGE_CASE_TEXTS,
        "1" * 100_000 + "@",
        "😀 to a@example.org, or +1 192.0.2.100 now",
    ]
    rows = make_documents(texts) + [{"doc_id": None, "text": texts[-1]}] * 2
    result_df = tagger.find_personal_data(table(spark, rows), field)
    masked_text = "😀 to [EMAIL], or [PHONE] now"
    expected = [(None, masked_text)] * 2 + list(
        enumerate([*(text or "" for text in texts[:-1]), masked_text])
    )
    assert collect_sorted_values(result_df, "doc_id", "masked_text") == expected


def test_job_reports_every_pattern_match_with_few_false_positives(spark, fleet_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data(spark, fleet_dir))
    }
    false_positives = 0
    for doc in collect_rows(load_table(fleet_dir, "documents")):
        row, spans = results_by_id.pop(doc["doc_id"]), reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(s[0] == kind for s in spans) for kind in PII_RULES
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        false_positives += bool(row["spans"]) and not spans
    assert not results_by_id and false_positives <= 2
