"""Detect and mask PII by combining rule-based spans with additional spans predicted by a BiLSTM-CRF.

The model processes every character of every text in overlapping windows. Each window is decoded independently, and the
resulting candidate spans are then reconciled across the whole text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from closecast.llm.batches import as_list, batch_udf, limit_arrow_batch_size
from closecast.llm.pii_rules import (
    PII_KINDS,
    Span,
    has_digits_of,
    sort_spans,
    is_plausible,
    rule_spans,
)
from closecast.llm.sequence_tagger import PADDING, SequenceTagger, encode_characters

WINDOW, OVERLAP = 512, 64
_WINDOWS_PER_CALL = 768

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)


class CandidateSpan(NamedTuple):
    """A span predicted in one window. ``is_cut`` is true if it touches a window boundary where the text continues."""

    start: int
    end: int
    kind: str
    score: float
    is_cut: bool


def find_pii(docs: DataFrame, tagger: SequenceTagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_rule``), sorted by kind and start.

    Rule-based spans are always kept, and model spans never overlap them or each other. There is one output row per
    input row, including duplicates and rows with a null id, so empty input gives empty output. Texts are scanned in
    full; null and empty texts have no spans.
    """

    def find_spans(texts: list[str]) -> list[list[tuple]]:
        return [
            [
                (*span, span in rule_matches)
                for span in sort_spans([*rule_matches, *model_spans])
            ]
            for rule_matches, model_spans in _detect_spans(tagger, texts)
        ]

    return limit_arrow_batch_size(docs).select(
        "doc_id", _apply_text_udf(find_spans, _SPANS_TYPE).alias("spans")
    )


def mask_personal_data(docs: DataFrame, tagger: SequenceTagger) -> DataFrame:
    """Replace each span from :func:`find_pii` with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans share the first span's placeholder. If there is an ``n_chars`` column, it is recomputed for masked
    texts. Rows without spans, including null texts, are unchanged.
    """

    def mask_texts(texts: list[str]) -> list[str | None]:
        detections = zip(texts, _detect_spans(tagger, texts))
        return [
            (
                _mask_spans(text, [*rule_matches, *model_spans])
                if rule_matches or model_spans
                else None
            )
            for text, (rule_matches, model_spans) in detections
        ]

    masked = _apply_text_udf(mask_texts, pa.string())
    updates = {"text": coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(masked).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return limit_arrow_batch_size(docs).withColumns(updates)


def predict_candidate_spans(
    tagger: SequenceTagger, texts: Sequence[str]
) -> dict[int, list[CandidateSpan]]:
    """Decode every window of every text and return the spans on each best path, keyed by text index."""
    stride = WINDOW - OVERLAP
    candidates = defaultdict(list)
    window_starts = (
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, max(len(text) - OVERLAP, 1), stride)
    )
    for batch in batched(window_starts, _WINDOWS_PER_CALL):
        chunks = [texts[row][offset : offset + WINDOW] for row, offset in batch]
        windows = np.full((len(batch), WINDOW), PADDING, np.uint8)
        windows[np.arange(WINDOW) < np.fromiter(map(len, chunks), int)[:, None]] = (
            encode_characters("".join(chunks))
        )
        for window_index, tags, margins in tagger.decode(windows.T):
            (row, offset), tags = batch[window_index], tags[: len(chunks[window_index])]
            is_inside_tag = (tags > 0) & (tags % 2 == 0)
            is_boundary = np.append(
                True, ~is_inside_tag[1:] & ((tags[1:] > 0) | (tags[:-1] > 0))
            )
            for start, end in pairwise(
                [*np.flatnonzero(is_boundary).tolist(), len(tags)]
            ):
                if start < end and tags[start]:
                    is_truncated = (start == 0 < offset) or (
                        end == WINDOW and offset + end < len(texts[row])
                    )
                    kind = PII_KINDS[(tags[start] - 1) // 2]
                    score = float(np.maximum(margins[start:end], 0.1).sum())
                    candidates[row].append(
                        CandidateSpan(
                            offset + start, offset + end, kind, score, is_truncated
                        )
                    )
    return candidates


def resolve_overlaps(
    text: str,
    candidates: Sequence[CandidateSpan],
    rule_matches: Sequence[Span],
    unchecked_kinds: Collection[str] = (),
) -> list[Span]:
    """Select the non-overlapping candidates with the highest total score, using weighted interval scheduling.

    Spans truncated at a window boundary are first merged with overlapping spans of the same kind from the next window.
    Candidates are dropped if they overlap ``rule_matches``, split a word or fail validation for their kind, such as a
    card's checksum. That validation is skipped for ``unchecked_kinds``. See also :func:`_normalise_candidate`.
    """
    if not candidates:
        return []
    merged: list[CandidateSpan] = []
    for curr in sorted(candidates, key=lambda span: (span.kind, span.start)):
        prev = merged[-1] if merged else None
        if (
            prev
            and prev.kind == curr.kind
            and curr.start < prev.end
            and (prev.is_cut or curr.is_cut)
        ):
            merged[-1] = CandidateSpan(
                prev.start,
                max(prev.end, curr.end),
                prev.kind,
                max(prev.score, curr.score),
                curr.is_cut,
            )
        else:
            merged.append(curr)

    rule_mask = bytearray(len(text))
    for _, start, end in rule_matches:
        rule_mask[start:end] = b"\1" * (end - start)

    def is_eligible(start: int, end: int, kind: str) -> bool:
        splits_word = any(
            0 < pos < len(text) and text[pos - 1 : pos + 1].encode().isalnum()
            for pos in (start, end)
        )
        is_valid = kind in unchecked_kinds or is_plausible(kind, text[start:end])
        return is_valid and not splits_word and 1 not in rule_mask[start:end]

    normalised = (_normalise_candidate(text, span, unchecked_kinds) for span in merged)
    eligible = sorted(
        (span for span in normalised if is_eligible(*span[:3])),
        key=lambda span: span.end,
    )
    ends = [span.end for span in eligible]
    best_scores = [0.0]
    for span in eligible:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start)] + span.score,
            )
        )
    selected, index = [], len(eligible)
    while index:
        if best_scores[index] > best_scores[index - 1]:
            start, end, kind, *_ = eligible[index - 1]
            selected.append(Span(kind, start, end))
            index = bisect_right(ends, start)
        else:
            index -= 1
    return selected[::-1]


def _normalise_candidate(
    text: str, candidate: CandidateSpan, unchecked_kinds: Collection[str]
) -> CandidateSpan:
    """Trim surrounding whitespace and correct the kind by digit count, since the model counts digits poorly."""
    value = text[candidate.start : candidate.end]
    start = candidate.end - len(value.lstrip())
    kind = candidate.kind
    value = value.strip()
    matches_kind = kind in ("email", *unchecked_kinds) or (
        is_plausible if kind == "ip" else has_digits_of
    )(kind, value)
    if not matches_kind and not (kind == "ip" and value.count(".") == 3):
        kind = "phone" if has_digits_of("phone", value) else "card"
    return candidate._replace(start=start, end=start + len(value), kind=kind)


def _detect_spans(
    tagger: SequenceTagger, texts: list[str]
) -> Iterator[tuple[set[Span], list[Span]]]:
    """Yield the rule-based spans and the additional model spans for each text."""
    candidates = predict_candidate_spans(tagger, texts)
    for row, text in enumerate(texts):
        rule_matches = rule_spans(text)
        yield set(rule_matches), resolve_overlaps(
            text, candidates.get(row, ()), rule_matches, tagger.unchecked_kinds
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(sort_spans(spans), key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _apply_text_udf(
    func: Callable[[list[str]], list], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to batches of the ``text`` column, treating nulls as empty strings."""

    @batch_udf(from_arrow_type(return_type).simpleString())
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(func(as_list(texts.fill_null(""))), return_type)

    return process_batch("text")
