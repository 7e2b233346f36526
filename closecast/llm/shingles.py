"""Task-local operations on word shingle sets: hashing, min-max hash signatures and exact intersection counts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closecast.llm.batches import (
    as_list,
    build_byte_class_table,
    lengths_to_offsets,
    split_words,
    spread,
)

_WORD_BYTE_CLASSES = build_byte_class_table(lambda byte: not byte.isspace())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BANDS = 48
_SHINGLES_PER_CHUNK = 1024


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state + values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def _encode_shingles(
    texts: pa.Array, n_words: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word IDs per shingle position, and each text's offsets into those arrays.

    A non-empty text shorter than ``n_words`` yields a single shingle, padded with the ID ``len(vocabulary)``.
    """
    words, offsets = split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
    encoded = words.dictionary_encode()
    word_ids = np.append(encoded.indices.to_numpy(), np.int32(len(encoded.dictionary)))
    lengths = np.diff(offsets)
    n_shingles = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    starts = spread(offsets[:-1], n_shingles)
    ends = np.repeat(offsets[1:], n_shingles)
    ids_by_position = [
        word_ids[np.where(starts + pos < ends, starts + pos, -1)]
        for pos in range(n_words)
    ]
    return encoded.dictionary, ids_by_position, lengths_to_offsets(n_shingles)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_hashes(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    vocabulary, ids_by_position, offsets = _encode_shingles(texts, n_words)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*as_list(vocabulary), b""]), np.uint64
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for word_ids in ids_by_position:
        hashes = _mix_hash(hashes, word_hashes[word_ids])
    return [
        _deduplicate_sorted(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def count_shared_shingles(texts: pa.Array, n_words: int) -> np.ndarray:
    """Return the matrix of pairwise shingle set intersection sizes, with the set sizes on the diagonal.

    Shingles are dictionary-encoded rather than hashed, so the counts are exact.
    """
    _, ids_by_position, offsets = _encode_shingles(texts, n_words)
    shingles = np.zeros(offsets[-1], np.int64)
    for word_ids in ids_by_position:
        shingles = (
            pa.array(shingles << 32 | word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    shingle_text_pairs = _deduplicate_sorted(
        shingles << 32 | np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    shingles = shingle_text_pairs >> 32
    rows = shingle_text_pairs & 0xFFFFFFFF
    set_sizes = np.bincount(rows, minlength=len(texts))
    is_shared = np.bincount(shingles) > 1
    columns = (is_shared.cumsum() - 1)[shingles[is_shared[shingles]]]
    rows = rows[is_shared[shingles]]

    overlaps = np.zeros((len(texts), len(texts)))
    chunk_offsets = np.searchsorted(
        columns,
        np.arange(0, is_shared.sum() + _SHINGLES_PER_CHUNK, _SHINGLES_PER_CHUNK),
    )
    for start, end in pairwise(chunk_offsets):
        incidence = np.zeros((len(texts), _SHINGLES_PER_CHUNK), np.float32)
        incidence[rows[start:end], columns[start:end] % _SHINGLES_PER_CHUNK] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps.astype(np.int64)


@dataclass(frozen=True)
class MinMaxBanding:
    """Locality-sensitive hashing (LSH) banding over min-max hash signatures.

    Each permutation contributes its minimum and its maximum, so a band of ``2 n`` values needs only ``n`` hashes.
    Each value matches between two sets with probability equal to their Jaccard similarity. The minimum and maximum
    are sampled without replacement, so together they have slightly lower variance than two minima.
    """

    n_bands: int
    permutations_per_band: int
    seed: int = 0

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> MinMaxBanding:
        """Choose the longest bands that keep the false negative rate at the threshold within ``miss_rate``."""
        for permutations in range(8, 0, -1):
            n_bands = math.ceil(
                math.log(miss_rate)
                / math.log(max(1 - similarity ** (2 * permutations), miss_rate))
            )
            if n_bands <= _MAX_BANDS:
                break
        return cls(n_bands, permutations)

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of minima and a row of maxima per hash set. Each odd multiplier defines a permutation."""
        n_permutations = self.n_bands * self.permutations_per_band
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(n_permutations, 1), dtype=np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(hash_sets), 2, n_permutations), np.uint32)
        signatures[:, 0] = np.iinfo(np.uint32).max
        for (minima, maxima), hashes in zip(signatures, hash_sets):
            for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
                permuted = multipliers * hashes[
                    start : start + _SHINGLES_PER_CHUNK
                ].astype(np.uint32)
                np.minimum(minima, permuted.min(axis=1), out=minima)
                np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return signatures

    def buckets(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit bucket key per band for each hash set."""
        bands = self.signatures(hash_sets).reshape(
            len(hash_sets), 2 * self.permutations_per_band, self.n_bands
        )
        keys = np.arange(self.n_bands, dtype=np.uint64) << np.uint64(32)
        for values in bands.transpose(1, 0, 2):
            keys = _mix_hash(keys, values)
        return keys.view(np.int64)
