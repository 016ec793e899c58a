"""Conversions between Arrow columns and flat NumPy arrays within a task.

A *ragged* array is a flat array of values with `offsets`: row i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.RecordBatch | pa.Table
Texts = pa.Array | pa.ChunkedArray

SLICE_BYTES = 4 << 20


def iter_text_slices(
    batches: Iterable[Rows], target_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches into slices of about `target_bytes` of `text` to bound memory usage."""
    for batch in batches:
        release_memory()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_bytes)
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators each retain freed memory.
    Without this, a worker's memory usage grows to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row without copying the values."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: Texts, dtype: type) -> np.ndarray:
    """Unpack a column created by `pack_binary` into a flat array, in row order."""
    return utf8_bytes(column)[0].view(dtype)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    values = np.sort(values, axis=None)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection that distributes them evenly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
