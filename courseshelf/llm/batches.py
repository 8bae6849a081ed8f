"""Utilities for splitting a task's Arrow batches into chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a null-free string or binary array, and its n + 1 value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def find_group_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. The caller must bound the group size."""
    buffered = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_group_start := find_group_boundaries(buffered[key].to_numpy())[-2]:
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered is not None:
        yield buffered


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values, diffusing each input bit across the output."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
