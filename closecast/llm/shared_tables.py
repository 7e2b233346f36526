"""Fixed-size Wu-Manber tables for benchmarks whose patterns do not fit in a single task's memory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, least, lit, size

from closecast.llm.batches import (
    Batches,
    TokenizedTexts,
    as_list,
    map_batches,
    lengths_to_offsets,
    spread,
)
from closecast.llm.wu_manber import (
    get_block_size,
    find_candidate_positions,
    hash_windows,
)

# Each table holds 2 ** TABLE_BITS longs (16 MB).
TABLE_BITS = 21

CANDIDATES_SCHEMA = (
    "n_words long, stops array<struct<first: int, last: int, window: binary>>"
)

_SHIFTS, _SUFFIXES = 0, 1
_ONE, _LONGEST_SHIFT = np.uint64(1), 15


@dataclass
class WindowFilterTables:
    """Two bit tables shared by all window lengths, so that Spark can merge partial tables with a bitwise OR.

    In the shift table, a block maps to 16 bits, where bit n means that some window ends n words later. The suffix table
    is a Bloom filter in which each window's hash sets two bits. Collisions cause extra candidates but never false
    negatives. With ten million windows, about 2% of positions are false positives.
    """

    lengths: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, excerpts: DataFrame, window_words: int) -> WindowFilterTables:
        """Build the tables from the ``words`` column of the benchmark excerpts."""
        lengths = (
            excerpts.select(least(size("words"), lit(window_words)))
            .distinct()
            .collect()
        )
        entries = map_batches(
            excerpts.select("words"),
            partial(_build_table_entries, window_words),
            "slot long, bits long",
        )
        merged = entries.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(2 << TABLE_BITS, np.uint64)
        bits[merged["slot"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(sorted(length for (length,) in lengths), bits)

    def stops(self, words: TokenizedTexts) -> pa.StructArray:
        """Return each text's word count and the candidate windows that pass the filter."""
        symbols = _hash_words(words.values)
        offsets = words.offsets
        hits = []
        for length in self.lengths:
            ends = find_candidate_positions(
                len(symbols), length, partial(self._shifts, symbols, length)
            )
            slots, masks = _suffix_bit_masks(symbols, ends, length)
            ends = ends[self.bits[slots] & masks == masks]
            rows = np.searchsorted(offsets, ends) - 1
            hits.append(
                np.column_stack([rows, ends - length, ends])[
                    ends - length >= offsets[rows]
                ]
            )
        rows, starts, ends = np.unique(np.concatenate(hits), axis=0).T
        sizes = ends - starts
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), words.values.take(spread(starts, sizes))
        )
        windows = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )
        first, last = (
            pa.array(positions - offsets[rows], pa.int32())
            for positions in (starts, ends - 1)
        )
        candidates = pa.StructArray.from_arrays(
            [first, last, windows], ["first", "last", "window"]
        )
        candidates_per_text = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(offsets))), candidates
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), candidates_per_text], ["n_words", "stops"]
        )

    def _shifts(
        self, symbols: np.ndarray, length: int, cursors: np.ndarray
    ) -> np.ndarray:
        slots, bit_offsets = _block_bit_positions(symbols, cursors, length)
        shift_mask = self.bits[slots] >> bit_offsets | _ONE << np.uint64(
            _max_shift(length)
        )
        return np.bitwise_count(~shift_mask & shift_mask - _ONE)


def _max_shift(length: int) -> int:
    return min(length - get_block_size(length) + 1, _LONGEST_SHIFT)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(encoded.dictionary)), np.uint64
    )[encoded.indices.to_numpy()]


def _split_hashes(
    hashes: np.ndarray, table_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into its slot in the given table and its next 12 bits."""
    slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (
        table_index << TABLE_BITS
    )
    return slots, hashes >> np.uint64(52 - TABLE_BITS) & np.uint64(4095)


def _block_bit_positions(
    symbols: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    slots, extra_bits = _split_hashes(
        hash_windows(symbols, ends, get_block_size(length), salt=length), _SHIFTS
    )
    return slots, extra_bits // 1024 * 16


def _suffix_bit_masks(
    symbols: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    slots, extra_bits = _split_hashes(hash_windows(symbols, ends, length), _SUFFIXES)
    return slots, _ONE << extra_bits // 64 | _ONE << extra_bits % 64


def _build_table_entries(window_words: int, batches: Batches) -> Batches:
    """Build partial tables for one partition of excerpts and yield the nonzero slots with their bits."""
    bits = np.zeros(2 << TABLE_BITS, np.uint64)
    for batch in batches:
        symbols = _hash_words(batch["words"].flatten())
        sizes = batch["words"].value_lengths().to_numpy()
        lengths = np.minimum(sizes, window_words)
        for length in np.unique(lengths).tolist():
            ends = spread(
                lengths_to_offsets(sizes)[:-1][lengths == length] + length,
                sizes[lengths == length] - length + 1,
            )
            np.bitwise_or.at(bits, *_suffix_bit_masks(symbols, ends, length))
            for shift in range(_max_shift(length)):
                slots, bit_offsets = _block_bit_positions(symbols, ends - shift, length)
                np.bitwise_or.at(bits, slots, _ONE << bit_offsets + np.uint64(shift))
    slots = np.flatnonzero(bits)
    yield pa.record_batch({"slot": slots, "bits": bits[slots].view(np.int64)})
