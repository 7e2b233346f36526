"""Conversions between Arrow batches and NumPy arrays inside a task. Nulls are represented as NaN in NumPy."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowData = pa.RecordBatch | pa.Table


def to_vector(batch: ArrowData, column_name: str) -> np.ndarray:
    return batch.column(column_name).to_numpy(zero_copy_only=False)


def to_matrix(batch: ArrowData, column_name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per record."""
    values = pc.list_flatten(batch.column(column_name)).to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, len(values) // batch.num_rows)


def to_finite_array(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, replacing non-finite values with null."""
    return pa.array(values, mask=~np.isfinite(values))


def find_key_slices(batch: ArrowData, key_columns: Sequence[str]) -> list[slice]:
    """Return a slice for each run of consecutive rows with the same key. Keys must not be null."""
    if batch.num_rows == 0:
        return []
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for column_name in key_columns:
        column = batch.column(column_name)
        key_changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    boundaries = [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key_columns`` so that no key spans two batches.

    Yields each batch with one slice per key. Intended for keys with a bounded number of rows,
    such as one ticker's daily bars.
    """
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        if batch.num_rows == 0:
            continue
        *complete_slices, last_slice = find_key_slices(batch, key_columns)
        carryover = batch[last_slice]
        if complete_slices:
            yield batch[: last_slice.start], complete_slices
    if carryover is not None:
        yield carryover, [slice(0, carryover.num_rows)]


def to_3d_array(batch: ArrowData, column_name: str) -> np.ndarray:
    """Convert an array column to a [ticker, step, value] array. Rows may be in any order, but none may be missing."""
    ticker_indices = to_vector(batch, "ticker_idx")
    step_numbers = to_vector(batch, "step_no")
    values = to_matrix(batch, column_name)[np.lexsort((step_numbers, ticker_indices))]
    return values.reshape(
        np.ptp(ticker_indices) + 1, np.ptp(step_numbers) + 1, values.shape[1]
    )


def serialize_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named arrays into a single binary value that can be passed between stages."""
    buffer = io.BytesIO()
    for array in (np.array(list(arrays), dtype=str), *arrays.values()):
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    buffer = io.BytesIO(payload)
    return {name: np.load(buffer) for name in np.load(buffer).tolist()}
