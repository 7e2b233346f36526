"""Split messages into original and quoted text, and fingerprint the passages of both."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

# Email and forum quoting conventions: line prefixes, attribution lines, and separators that quote everything below.
_QUOTE_PREFIX_PATTERN = re.compile(r"(?: {0,3}>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,80}:\s*$"
)
_SEPARATOR_PATTERN = re.compile(
    r"\s*-{3,} ?(?:original|forwarded) message ?-{3,}\s*", re.IGNORECASE
)

_LINE_PATTERN = re.compile(r"[^\n]*+\n|[^\n]+")
_CODE_FENCE = "```"
_SENTENCE_TERMINATORS = ".!?。"
_SENTENCE_PATTERN = re.compile(f"[^{_SENTENCE_TERMINATORS}]+")


class Line(NamedTuple):
    """A message line and its quote level: 0 for original text, 1 for a quotation, 2 for a nested quotation.

    ``text`` is the ``raw`` line without its quote prefix. It is empty for attribution and separator lines.
    """

    level: int
    text: str
    raw: str


class Passage(NamedTuple):
    fingerprint: int
    level: int
    length: int
    block: int


def parse_blocks(text: str) -> list[list[Line]]:
    """Split a message into alternating blocks of original and quoted lines, ignoring quote markers in fenced code."""
    lines, n_separators, in_code = [], 0, False
    for raw in _LINE_PATTERN.findall(text):
        prefix = "" if in_code else _QUOTE_PREFIX_PATTERN.match(raw)[0]
        is_separator = not in_code and bool(_SEPARATOR_PATTERN.fullmatch(raw))
        n_separators += is_separator
        line = Line(
            n_separators + prefix.count(">"),
            "" if is_separator else raw[len(prefix) :],
            raw,
        )
        in_code ^= (
            line.level == 0
            and raw.lstrip().startswith(_CODE_FENCE)
            and raw.count(_CODE_FENCE) == 1
        )
        if lines and line.level > lines[-1].level:
            start = len(lines)
            while start and lines[start - 1].text.isspace():
                start -= 1
            if (
                start
                and lines[start - 1].level < line.level
                and _ATTRIBUTION_PATTERN.search(lines[start - 1].text)
            ):
                lines[start - 1 :] = [
                    Line(line.level, "", header_line.raw)
                    for header_line in lines[start - 1 :]
                ]
        lines.append(line)
    return [list(block) for _, block in groupby(lines, key=lambda line: line.level > 0)]


def passages(blocks: list[list[Line]]) -> set[Passage]:
    """Fingerprint the sentences of each block and quote level, plus any lines that end mid-sentence.

    Text is NFKC-normalised, case-folded and stripped of whitespace before hashing, so sentence fingerprints are
    unaffected by line wrapping. Fingerprints are never 0.
    """
    return {
        Passage(
            xxhash.xxh3_64_intdigest(part.encode()) >> 1 | 1,
            level,
            len(part),
            block_index,
        )
        for block_index, lines in enumerate(blocks)
        for level, part in _normalised_parts(lines)
    }


def _normalised_parts(lines: list[Line]) -> Iterator[tuple[int, str]]:
    normalised = (
        (
            line.level,
            "".join(unicodedata.normalize("NFKC", line.text).casefold().split()),
        )
        for line in lines
    )
    for (level, has_text), paragraph in groupby(
        normalised, key=lambda line: (line[0], bool(line[1]))
    ):
        if has_text:
            texts = [text for _, text in paragraph]
            unterminated = [
                text for text in texts if text[-1] not in _SENTENCE_TERMINATORS
            ]
            yield from (
                (level, part)
                for part in [*_SENTENCE_PATTERN.findall("".join(texts)), *unterminated]
            )
