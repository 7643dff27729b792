"""Generate labelled examples for an unlabelled corpus by injecting synthetic PII into its passages.

Each entity has one unambiguous mention, plus variants that are ambiguous in isolation, such as a bare surname
or a phone number without its country code. Variants are also injected without the unambiguous mention, as
negative examples, so the CRF learns to label a variant as PII only through its skip edges.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from signalyard.llm.pii.patterns import Span, passes_luhn, find_pattern_spans

# Cue words that precede a name or a phone number, in English, German, French and Spanish.
NAME_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Mr",
    "Mrs",
    "Dr",
    "Herr",
    "Frau",
    "Mme",
    "Monsieur",
    "Sr.",
    "Sra.",
)
PHONE_CUES = (
    "phone",
    "phone:",
    "tel.",
    "tel:",
    "fax",
    "fax:",
    "mobile:",
    "Telefon",
    "téléphone",
    "teléfono",
)


class LabeledExample(NamedTuple):
    text: str
    spans: Sequence[Span]


class _SyntheticEntity(NamedTuple):
    kind: str
    cue: str
    mention: str
    echoes: Sequence[str]


def generate_synthetic_examples(
    passages: Iterable[Sequence[str]], seed: int = 0
) -> list[LabeledExample]:
    """Generate one example per passage of words, labelling both the injected PII and any pattern matches."""
    rng = random.Random(seed)
    return [_inject_pii(passage, rng) for passage in passages]


def _inject_pii(passage: Sequence[str], dice: random.Random) -> LabeledExample:
    phrases: list[tuple[str, str, str | None]] = [("", word, None) for word in passage]
    for generate_entity in dice.choices(
        [_random_name, _random_phone, _random_card, _address, _random_email],
        weights=[3, 2, 1, 1, 1],
        k=2,
    ):
        entity = generate_entity(dice)
        kind = entity.kind if dice.random() < 0.6 else None
        mentions = [
            ("", variant, kind)
            for variant in dice.choices(entity.echoes, k=dice.choice([0, 1, 1, 2, 4]))
        ]
        for mention in mentions + [(entity.cue, entity.mention, kind)] * bool(kind):
            phrases.insert(dice.randint(0, len(phrases)), mention)
    text, spans = "", []
    for cue, phrase, kind in phrases:
        text += f"{cue} " if cue else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(phrase)))
        text += phrase + (dice.choice([" ", " ", ", ", ". "]) if kind else " ")
    return LabeledExample(text, spans + find_pattern_spans(text))


def _random_digits(dice: random.Random, count: int) -> str:
    return "".join(dice.choices(string.digits, k=count))


def _random_word(dice: random.Random) -> str:
    return "".join(dice.choices(string.ascii_lowercase, k=dice.randint(4, 8)))


def _random_name(dice: random.Random) -> _SyntheticEntity:
    first_name = _random_word(dice).title()
    last_name = _random_word(dice).title()
    if dice.random() < 0.5:
        return _SyntheticEntity(
            "name",
            dice.choice(NAME_CUES),
            last_name,
            [last_name, last_name, last_name.lower()],
        )
    full_name = f"{first_name} {last_name}"
    return _SyntheticEntity(
        "name",
        dice.choice(NAME_CUES),
        full_name,
        [
            first_name,
            last_name,
            last_name,
            full_name,
            last_name.lower(),
            full_name.lower(),
        ],
    )


def _random_phone(dice: random.Random) -> _SyntheticEntity:
    area_code = _random_digits(dice, 3)
    exchange = _random_digits(dice, 3)
    line_number = _random_digits(dice, 4)
    local_formats = [
        f"({area_code}) {exchange}-{line_number}",
        *(sep.join([area_code, exchange, line_number]) for sep in ("-", ".", " ", "")),
    ]
    variants = [*local_formats, f"{exchange}-{line_number}"]
    if dice.random() < 0.5:
        return _SyntheticEntity(
            "phone", dice.choice(PHONE_CUES), dice.choice(local_formats), variants
        )
    return _SyntheticEntity(
        "phone", "", f"+{dice.randint(1, 99)} {dice.choice(local_formats)}", variants
    )


def _random_card(dice: random.Random) -> _SyntheticEntity:
    payload = _random_digits(dice, 15)
    card_number = next(
        payload + check_digit
        for check_digit in string.digits
        if passes_luhn(payload + check_digit)
    )
    groups = [card_number[i : i + 4] for i in range(0, 16, 4)]
    variants = [".".join(groups), f"****{groups[-1]}", f"****-****-****-{groups[-1]}"]
    return _SyntheticEntity(
        "card", "", dice.choice(["", "", " ", "-"]).join(groups), variants
    )


def _address(dice: random.Random) -> _SyntheticEntity:
    octets = [str(dice.randint(1, 255)) for _ in range(4)]
    return _SyntheticEntity(
        "ip", "", ".".join(octets), ["[.]".join(octets), "-".join(octets)]
    )


def _random_email(dice: random.Random) -> _SyntheticEntity:
    suffixes = [
        "",
        f".{_random_word(dice)}",
        f"_{_random_word(dice)}",
        _random_digits(dice, 2),
        f".{_random_digits(dice, 2)}",
    ]
    username = _random_word(dice) + dice.choice(suffixes)
    domain = dice.choice(["example.org", "mail.example.com"])
    return _SyntheticEntity(
        "email",
        "",
        username + dice.choice(["@", "@", "[at]", "(at)"]) + domain,
        [username, f"@{username}"],
    )
