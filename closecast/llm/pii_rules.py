"""High-confidence PII detection using regexes and checksums. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# A local part without a domain also matches and is filtered out later, to avoid rescanning long words from each letter.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_PATTERN = re.compile("[0-9]")
_AT_SIGN_PATTERN = re.compile(r"\w ?(?:@|[(\[]at[)\]]) ?[\w-]+\.\w")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and start.

    Spans of different kinds may overlap.
    """
    return [
        span
        for span in _find_pattern_matches(text)
        if _is_valid_match(span.kind, text[span.start : span.end])
    ]


def generate_weak_labels(text: str) -> list[Span]:
    """Return training spans for unlabelled text: the rule-based spans plus all card-length numbers.

    The model cannot learn a checksum, so it learns the format and :func:`is_plausible` validates its predictions.
    """
    matches = (
        (span, text[span.start : span.end]) for span in _find_pattern_matches(text)
    )
    return [
        span
        for span, value in matches
        if (has_digits_of if span.kind == "card" else _is_valid_match)(span.kind, value)
    ]


def has_digits_of(kind: str, value: str) -> bool:
    """Return whether ``value`` has a valid digit count for ``kind`` (``card`` or ``phone``)."""
    return len(_DIGIT_PATTERN.findall(value)) in (
        range(13, 20) if kind == "card" else range(9, 16)
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the format-independent validation for ``kind``."""
    if kind == "email":
        return _AT_SIGN_PATTERN.search(value) is not None
    if kind == "ip":
        return _PATTERNS[kind].fullmatch(value) is not None and _is_valid_match(
            kind, value
        )
    return has_digits_of(kind, value) and (kind == "phone" or _passes_luhn(value))


def _find_pattern_matches(text: str) -> Iterator[Span]:
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            matches = (
                match
                for match in pattern.finditer(text)
                if kind != "email" or "@" in match[0]
            )
            yield from (Span(kind, *match.span()) for match in matches)


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(
            len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
            for octet in match.split(".")
        )
    return kind == "email" or is_plausible(kind, match)


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
