"""Wu-Manber multi-pattern matching for equal-length patterns in a sequence of word IDs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from closecast.llm.batches import spread

_POSITIONS_PER_CURSOR = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_windows(
    symbols: np.ndarray, ends: np.ndarray, length: int, salt: int = 0
) -> np.ndarray:
    """Hash the ``length`` symbols before each end offset. The high bits of the hash are the best distributed."""
    hashes = np.full(len(ends), salt, np.uint64)
    for offset in range(length, 0, -1):
        hashes = (hashes + symbols[ends - offset]) * _HASH_MULTIPLIER
    return hashes


def get_block_size(length: int) -> int:
    """Return the number of symbols before a cursor that form its shift table key."""
    return min(3, (length + 1) // 2)


def find_candidate_positions(
    n_symbols: int, length: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return candidate match end positions, where the shift is 0. The scan is vectorized, one cursor per segment."""
    cursors = np.arange(length, n_symbols + 1, _POSITIONS_PER_CURSOR)
    limits = np.minimum(cursors + _POSITIONS_PER_CURSOR, n_symbols + 1)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = get_shifts(cursors)
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidates)


class WuManber:
    """Multi-pattern matcher for equal-length patterns, given by their end offsets ``ends`` in ``symbols``.

    The shift table maps the block of symbols before a cursor to how far it can advance without missing a match. When
    the shift is 0, the hash of the preceding suffix selects a bucket of patterns to verify. The suffix spans the full
    pattern length, so buckets stay small even when thousands of patterns share an ending.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, length: int):
        self.symbols, self.length = symbols, length
        self.block = get_block_size(length)
        n_bits = max(12, (8 * len(ends)).bit_length())
        self.unused_bits = np.uint64(64 - n_bits)

        max_shift = length - self.block + 1
        self.shifts = np.full(1 << n_bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[
                hash_windows(symbols, ends - shift, self.block) >> self.unused_bits
            ] = shift

        suffix_hashes = hash_windows(symbols, ends, length)
        sort_order = np.argsort(suffix_hashes)
        self.suffixes = suffix_hashes[sort_order]
        self.ends = ends[sort_order]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's end offset in ``text`` and the matched pattern's end offset in ``symbols``."""
        candidates = self.stops(text)
        suffix_hashes = hash_windows(text, candidates, self.length)
        bucket_starts = np.searchsorted(self.suffixes, suffix_hashes)
        bucket_sizes = (
            np.searchsorted(self.suffixes, suffix_hashes, "right") - bucket_starts
        )
        text_ends = np.repeat(candidates, bucket_sizes)
        pattern_ends = self.ends[spread(bucket_starts, bucket_sizes)]
        for offset in range(1, self.length + 1):
            is_match = text[text_ends - offset] == self.symbols[pattern_ends - offset]
            text_ends = text_ends[is_match]
            pattern_ends = pattern_ends[is_match]
        return text_ends, pattern_ends

    def stops(self, text: np.ndarray) -> np.ndarray:
        def get_shifts(cursors: np.ndarray) -> np.ndarray:
            return self.shifts[
                hash_windows(text, cursors, self.block) >> self.unused_bits
            ]

        return find_candidate_positions(len(text), self.length, get_shifts)
