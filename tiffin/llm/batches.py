"""Helpers for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array. Each may exceed ``max_bytes`` by at most its last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return iter_group_slices(lengths_to_offsets(sizes)[:-1] // max_bytes)


def iter_values(values: pa.Array) -> Iterator:
    """Yield string or binary values as Python objects, converting one chunk at a time to limit memory use."""
    for chunk_slice in iter_chunk_slices(values):
        yield from values[chunk_slice].to_pylist()


def iter_group_slices(labels: np.ndarray) -> Iterator[slice]:
    """Yield one slice per run of consecutive equal labels."""
    boundaries = [
        0,
        *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(),
        len(labels),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key value with an iterator of its batches. Input must be sorted by a non-null numeric ``key``."""

    def split_by_key():
        for batch in batches:
            keys = batch[key].to_numpy()
            for group_slice in iter_group_slices(keys):
                yield int(keys[group_slice.start]), batch[group_slice]

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over the raw bytes of ``values``, with one element per adjacent offset pair."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
