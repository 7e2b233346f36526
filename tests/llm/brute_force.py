"""Brute-force reference implementations for testing the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs_brute_force(
    items: Sequence, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Find periodic runs by comparing the sequence with itself at every lag, keeping each run's smallest period."""
    symbol_ids = {item: index for index, item in enumerate(items)}
    symbols = np.array([symbol_ids[item] for item in items])
    period_by_span = {}
    for period in range(1, len(items) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def summarize_runs(words: Sequence[str]) -> tuple:
    runs = find_periodic_runs_brute_force(words, 6, 4)
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    texts = (
        "".join(",".join(map(str, run)) + "\n" for run in runs),
        collapsed(words, runs),
    )
    digests = [sha256(text.encode()).hexdigest() for text in texts]
    return (
        len(runs),
        start,
        length,
        period,
        1000 * length // period if runs else None,
        *digests,
    )


def find_nearest_by_cosine(
    query_ids: Sequence[int], vectors: Mapping[int, Sequence[float]], k: int
) -> list[tuple]:
    """Return (query ID, rank, ID, cosine similarity) for each query's ``k`` nearest neighbors, excluding itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    unit_vectors = dict(
        zip(vectors, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    neighbors = []
    matrix = np.array(list(unit_vectors.values()))
    for query_id in query_ids:
        scores = (matrix * unit_vectors[query_id]).sum(axis=1)
        top_k_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbors += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k_rows, 1)
        ]
    return neighbors
