"""Find the runs (maximal repetitions) in an integer sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its proper suffixes. One rotation of a run's period is a Lyndon
word, called its *root*. Under either the alphabet order or its reverse, the root is the longest Lyndon word starting at
its position (Bannai et al., "The runs theorem"). The first phase of Baier's suffix sorting algorithm finds these words
without sorting any suffixes.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np

_COMPARISONS_PER_BATCH = 1 << 20


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word starting at each position, and its rank among all such words.

    Positions are grouped by Lyndon prefix, initially a single symbol. Each group is a contiguous range of ``slots``,
    identified by its lowest slot. The highest unprocessed group's prefix is final, so it is appended to the prefixes
    ending just before its members. The extended positions move to the top of their groups and split into new groups.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts, inverse_order = np.empty((2, n), np.int64)
    inverse_order[order] = np.arange(n)
    group_starts[order] = np.searchsorted(symbols[order], symbols[order])

    # The last entry of each list is a sentinel for position -1, which precedes all others and has its own group.
    slots = [*order.tolist(), -1]
    slot_of = [*inverse_order.tolist(), n]
    group_of = [*group_starts.tolist(), n]
    group_sizes = [*np.bincount(group_starts, minlength=n).tolist(), 1]
    prev = list(range(-1, n))
    ends = list(range(1, n + 2))

    def remove_from_group(position: int) -> int:
        """Swap a position into the slot just above its group's remaining members and return that slot."""
        group = group_of[position]
        group_sizes[group] -= 1
        old_slot = slot_of[position]
        new_slot = group + group_sizes[group]
        displaced = slots[new_slot]
        slots[old_slot], slot_of[displaced] = displaced, old_slot
        slots[new_slot], slot_of[position] = position, new_slot
        return new_slot

    group_end = n
    while group_end:
        member = slots[group_end - 1]
        group_start = group_of[member]
        if group_start == group_end - 1:
            # Fast path: most groups have a single member and need no counting.
            parent, end = prev[member], ends[member]
            ends[parent], prev[end] = end, parent
            if group_sizes[group_of[parent]] > 1:
                group_of[parent] = group = remove_from_group(parent)
                group_sizes[group] = 1
        else:
            repeat_counts = {}
            for member in sorted(slots[group_start:group_end]):
                parent, end = prev[member], ends[member]
                ends[parent], prev[end] = end, parent
                repeat_counts[parent] = repeat_counts.get(parent, 0) + 1
            # A prefix extended by more repeats of the word ranks higher.
            for _, tied_parents in groupby(
                sorted(repeat_counts, key=repeat_counts.get, reverse=True),
                repeat_counts.get,
            ):
                parents = [slots[remove_from_group(parent)] for parent in tied_parents]
                groups = [
                    group_of[parent] + group_sizes[group_of[parent]]
                    for parent in parents
                ]
                for parent, group in zip(parents, groups):
                    group_of[parent] = group
                    group_sizes[group] += 1
        group_end = group_start
    return np.array(ends[:n], np.int64) - np.arange(n), np.array(group_of[:n], np.int64)


def longest_common_extensions(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of positions, scanning forward (``step`` 1) or backward (-1).

    Pairs that still match are compared in blocks of doubling width. Symbols must be non-negative.
    """
    padded = np.concatenate([[-1], symbols, [-2]])
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        width = min(2 * width, max(_COMPARISONS_PER_BATCH // len(active), 1))
        offsets = 1 + step * (lengths[active, None] + np.arange(width))
        left_block, right_block = (
            padded.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        match_lengths = np.logical_and.accumulate(
            left_block == right_block, axis=1
        ).sum(axis=1)
        lengths[active] += match_lengths
        active = active[match_lengths == width]
    return lengths


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return one (start, length, smallest period) row per run, sorted by start and then period."""
    runs = []
    for signed_symbols in (symbols, -symbols):
        lengths, word_ranks = compute_lyndon_groups(signed_symbols)
        next_starts = np.arange(len(symbols)) + lengths
        is_repeated = word_ranks == np.append(word_ranks, -1)[next_starts]
        # Three periods contain at least two complete roots. Only the first root of each run is extended.
        is_root = is_repeated | (min_repeats < 3)
        is_root[next_starts[is_repeated]] = False
        roots = np.flatnonzero(is_root)
        periods = lengths[is_root]
        starts = roots - longest_common_extensions(
            symbols, roots - 1, roots + periods - 1, -1
        )
        stops = (
            roots
            + periods
            + longest_common_extensions(symbols, roots, roots + periods, 1)
        )
        is_long_enough = stops - starts >= np.maximum(min_length, min_repeats * periods)
        runs.append(np.column_stack([starts, periods, stops - starts])[is_long_enough])
    return np.unique(np.concatenate(runs), axis=0)[:, [0, 2, 1]]
