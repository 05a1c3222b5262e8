"""Executor-side helpers for Arrow batches and ragged arrays.

A ragged array is a flat array of values plus offsets: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size to bound memory use and improve CPU cache locality.
SLICE_BYTES = 1024**2


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys are constant."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices with a total size of about ``budget`` each.

    A slice can exceed the budget, but only by less than the size of its last row.
    """
    split_points = find_run_starts(sizes_to_bounds(sizes)[:-1] // budget).tolist()
    return (slice(start, end) for start, end in pairwise([*split_points, len(sizes)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``budget`` bytes of ``column``, which must have no nulls."""
    for batch in batches:
        for row_slice in split_by_budget(
            pc.binary_length(batch[column]).to_numpy(), budget
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    return column.flatten(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode a ragged array as a binary column that holds the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column created by ``to_binary`` into values and offsets."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        sizes_to_bounds(pc.binary_length(column).to_numpy()) // values.itemsize,
    )
