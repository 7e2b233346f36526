"""Helpers for processing whole texts in size-bounded Arrow batches and splitting them into word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already configures a limit.

    The array routines need about 20 bytes of memory per byte of text. A text over the limit gets its own batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_OPTION, None) is None:
        conf.set(_BATCH_BYTES_OPTION, str(BATCH_BYTES))
    return df


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over size-bounded batches and release unused worker memory after each task."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return limit_arrow_batch_size(df).mapInArrow(run, schema)


def batch_udf(
    return_type: str,
) -> Callable[[Callable[[pa.Array], pa.Array]], Callable[[Column | str], Column]]:
    """Return a decorator that wraps an Arrow array function as a UDF that releases unused memory after each task."""

    def decorator(
        func: Callable[[pa.Array], pa.Array],
    ) -> Callable[[Column | str], Column]:
        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(func, arrays)
            release_memory()

        return arrow_udf(run, return_type)

    return decorator


def serialize(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch and its schema so it can pass through Spark as a single binary value."""
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def deserialize(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[offsets[i] : offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build the lookup table for :func:`split_words` by applying ``classify`` to every byte value."""
    return bytes(classify(bytes([code])) for code in range(256))


def split_words(texts: pa.Array, class_table: bytes) -> TokenizedTexts:
    """Split texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters and are dropped."""
    data, offsets = to_byte_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    in_word = byte_classes != 0
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = data[in_word]
    values = from_byte_buffer(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return TokenizedTexts(values, np.searchsorted(np.flatnonzero(is_start), offsets))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
