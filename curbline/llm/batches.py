"""Helpers for converting between a task's Arrow record batches and NumPy arrays."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Arrow's memory pool and the C heap would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc only shrinks its heap from the top, which is often pinned by a long-lived result.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_slices(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated slices of ``values`` selected by ``indices``, and their offsets."""
    data, offsets = byte_view(to_binary_array(values, offsets).take(indices))
    return np.frombuffer(data, values.dtype), offsets // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches to roughly ``target_bytes`` of ``column`` each, to limit memory use."""
    for batch in batches:
        if batch.num_rows:
            starts = byte_view(batch[column])[1][:-1]
            split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
            for start, stop in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets. Input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_arrays = [combined[key].to_numpy() for key in keys]
        key_changed = np.any([array[1:] != array[:-1] for array in key_arrays], axis=0)
        offsets = np.concatenate(([0], np.flatnonzero(key_changed) + 1))
        if len(offsets) > 1:
            yield combined.slice(0, offsets[-1]), offsets
        pending = combined.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
