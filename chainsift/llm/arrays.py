"""NumPy and Arrow helpers shared by executor tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use about 30 times this much memory.
SLICE_BYTES = 2 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser. The result is unsigned."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) chunks. A chunk may exceed `limit` by less than the size of its last item."""
    return pairwise(find_run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each with about `SLICE_BYTES` of data in `column`."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def flatten_binary(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array as (bounds, items) without copying its data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return (bounds - bounds[0]) // items.itemsize, items


def to_binary_array(bounds: np.ndarray, items: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from (bounds, items). This is the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer((bounds * items.itemsize).astype(np.int64)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
