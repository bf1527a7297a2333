"""Helpers for ragged arrays: short sequences flattened into one array. Tasks store a block's texts in this layout."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Group sequences into consecutive slices. A slice may exceed ``budget`` by less than its last sequence's size."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def get_string_buffers(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def make_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and sequence sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def make_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a single-row Arrow list array containing all ``values``."""
    return make_list_array(values, np.array([len(values)]))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
