"""Helpers for functions that map Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that a task works on at a time; one longer text is taken alone.
SLAB_BYTES = 2 << 20


def slabs(batches: Iterator[pa.RecordBatch], column: str, most: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``most`` bytes in each, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + most, side="right")))
            yield batch.slice(a, b - a)
            a = b
        del batch
        release()


def release() -> None:
    """Give freed memory back to the system, as Python workers outlive their tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def gather(pool: np.ndarray, starts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End to end, the stretches ``pool[starts[i]:starts[i + 1]]`` of all ``items``, and where each begins (one more at the end)."""
    sizes = (starts[1:] - starts[:-1])[items]
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
    at = np.repeat(starts[:-1][items] - ends[:-1], sizes)
    at += np.arange(len(at), dtype=at.dtype)
    return pool[at], ends


def lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """A list column from flat values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
