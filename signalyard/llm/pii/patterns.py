"""Detect PII that regex patterns and checksums can identify without context. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    return [
        *_find_emails(text),
        *_find_valid_matches("ip", _IP_PATTERN, _is_ip_address, text),
        *_find_valid_matches("card", _CARD_PATTERN, _is_card, text),
        *_find_valid_matches("phone", _PHONE_PATTERN, _is_phone, text),
    ]


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain first and scan backwards, since a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_valid_matches(
    kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _is_ip_address(match: str) -> bool:
    octets = [part.lstrip("0") or "0" for part in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
