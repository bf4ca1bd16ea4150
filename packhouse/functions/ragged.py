"""Ragged arrays: variable-length segments in a flat NumPy array, like Arrow strings and lists.

``bounds`` holds the offsets, so segment ``i`` is ``values[bounds[i] : bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sum(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment; empty segments yield 0."""
    return segment_reduce(np.add, values, bounds, dtype)


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Reduce each segment with ``ufunc``; empty segments yield 0."""
    results = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    results[non_empty] = ufunc.reduceat(values, bounds[non_empty], dtype=dtype)
    return results


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offsets."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, bounds: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values, mask=mask)
