"""Build word vectors by random indexing and pool them into document features.

Each word has a fixed, sparse *index vector* with a few random +1 and -1 entries. Its *context vector* is the sum of its
neighbours' index vectors over the whole corpus, so words used in similar contexts get similar vectors. Words are hashed
to a fixed number of slots, which bounds the table size for any vocabulary and avoids out-of-vocabulary words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closecast.llm.batches import (
    as_list,
    build_byte_class_table,
    to_byte_buffer,
    matrix_to_lists,
    map_batches,
    lists_to_matrix,
    split_words,
)

DIMENSIONS = 64
CONTEXT_WORDS = 2
INDEX_SIGNS = (1, 1, -1, -1)

# Slots are split by word shape (lower, upper, mixed case, punctuation), so even rare words get informative vectors.
_N_SHAPES, _SLOTS_PER_SHAPE = 4, 8192
N_SLOTS = _N_SHAPES * _SLOTS_PER_SHAPE

# Mean and standard deviation per dimension, neighbour similarity per distance, total variance, and log word count.
N_POOLED_FEATURES = 2 * DIMENSIONS + CONTEXT_WORDS + 2

_N_STRIPES = 256
_STRIPES_SCHEMA = "stripe long, sums array<long>"
_WORDS_PER_CHUNK = 4096


def _classify_byte(byte: bytes) -> int:
    """Return a byte's class. Newlines and punctuation runs count as words because they are strong quality signals."""
    if byte.isalnum() or not byte.isascii():
        return 1
    return 2 if byte == b"\n" else 0 if byte.isspace() else 3


_BYTE_CLASSES = build_byte_class_table(_classify_byte)


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with the hash slot of every word, and each text's offsets into it."""
    words, offsets = split_words(texts, _BYTE_CLASSES)
    encoded = words.dictionary_encode()
    distinct, (data, starts) = encoded.dictionary.view(
        pa.large_string()
    ), to_byte_buffer(encoded.dictionary)
    is_punctuation = np.frombuffer(_BYTE_CLASSES, np.uint8)[data[starts[:-1]]] > 1
    shapes = np.select(
        [pc.ascii_is_lower(distinct), pc.ascii_is_upper(distinct), is_punctuation],
        [0, 1, 3],
        2,
    )
    hashes = np.fromiter(map(zlib.crc32, as_list(encoded.dictionary)), np.intp)
    return (shapes * _SLOTS_PER_SHAPE + hashes % _SLOTS_PER_SHAPE)[
        encoded.indices.to_numpy()
    ], offsets


def generate_index_dimensions(seed: int) -> np.ndarray:
    """Randomly assign each entry of ``INDEX_SIGNS`` a distinct dimension in every slot's index vector."""
    sort_keys = np.random.default_rng(seed).random((DIMENSIONS, N_SLOTS), np.float32)
    return sort_keys.argsort(axis=0)[: len(INDEX_SIGNS)].astype(np.uint8)


def compute_context_vectors(docs: DataFrame, seed: int) -> np.ndarray:
    """Compute each slot's context vector by summing within partitions, then merging the partial sums by stripe.

    The sums are integers, so they do not depend on how the corpus is partitioned.
    """
    dimensions = generate_index_dimensions(seed)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(N_SLOTS * DIMENSIONS, np.int64)
        for batch in batches:
            slots, offsets = hash_words_to_slots(batch["text"])
            rows = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(offsets))
            for distance in range(1, CONTEXT_WORDS + 1):
                in_same_doc = rows[:-distance] == rows[distance:]
                left = slots[:-distance][in_same_doc]
                right = slots[distance:][in_same_doc]
                for starts, neighbours in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for sign, dimension in zip(INDEX_SIGNS, dimensions):
                        np.add.at(sums, starts + dimension[neighbours], sign)
        stripes = sums.reshape(_N_STRIPES, -1)
        nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
        yield pa.record_batch(
            {
                "stripe": nonzero_stripes,
                "sums": matrix_to_lists(stripes[nonzero_stripes]),
            }
        )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            lists_to_matrix(batch["sums"], stripe_width).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "sums": matrix_to_lists(sums)}
        )

    stripe_width = N_SLOTS * DIMENSIONS // _N_STRIPES
    partial_sums = map_batches(
        docs.select("text"), compute_partial_sums, _STRIPES_SCHEMA
    )
    totals = (
        partial_sums.groupBy("stripe")
        .applyInArrow(sum_stripe, _STRIPES_SCHEMA)
        .toArrow()
    )
    table = np.zeros((_N_STRIPES, stripe_width), np.int64)
    table[totals["stripe"].to_numpy()] = lists_to_matrix(totals["sums"], stripe_width)
    return table.reshape(N_SLOTS, DIMENSIONS)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash slot."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, seed: int = 0) -> WordVectors:
        """Fit on all documents. Mean-centring removes the common component due to the most frequent neighbours."""
        unit_vectors = _normalise_rows(
            compute_context_vectors(docs, seed).astype(np.float32)
        )
        return cls(_normalise_rows(unit_vectors - unit_vectors.mean(axis=0)))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into a row of ``N_POOLED_FEATURES`` values. Texts without words get zeros."""
        slots, offsets = hash_words_to_slots(texts)
        sums, squares = np.zeros((2, len(texts), DIMENSIONS))
        similarity = np.zeros((len(texts), CONTEXT_WORDS))
        for row, (doc_start, doc_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(doc_start, doc_end, _WORDS_PER_CHUNK):
                vectors = self.table.take(
                    slots[
                        start : min(start + _WORDS_PER_CHUNK + CONTEXT_WORDS, doc_end)
                    ],
                    axis=0,
                )
                chunk = vectors[:_WORDS_PER_CHUNK]
                sums[row] += np.einsum("wd->d", chunk)
                squares[row] += np.einsum("wd,wd->d", chunk, chunk)
                for distance in range(1, CONTEXT_WORDS + 1):
                    shifted = vectors[distance : distance + _WORDS_PER_CHUNK]
                    similarity[row, distance - 1] += np.einsum(
                        "wd,wd->", chunk[: len(shifted)], shifted
                    )
        n_words = np.diff(offsets)[:, None]
        means, squares, similarity = (
            total / np.maximum(n_words, 1) for total in (sums, squares, similarity)
        )
        variances = np.maximum(squares - means**2, 0)
        features = [
            means,
            np.sqrt(variances),
            similarity,
            variances.sum(axis=1, keepdims=True),
            np.log1p(n_words),
        ]
        return np.hstack(features).astype(np.float32)
