"""NumPy and Arrow helpers for code that runs on executors.

Variable-length rows are stored as one flat array of values, with ``offsets`` such that row ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    row_bits = rows.astype(np.int64) << 32
    starts = np.sort(row_bits + starts)
    ends = np.sort(row_bits + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data`` followed by ``padding`` zeros."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric rows into binary values to avoid per-element serialization in Spark."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named numeric columns to NumPy arrays. They must not contain nulls."""
    return [np.asarray(batch[name]) for name in names]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches into slices of about ``target_bytes``. ``column`` holds the data or its byte size."""
    for batch in batches:
        values = batch[column]
        lengths = (
            values
            if pa.types.is_integer(values.type)
            else pc.binary_length(values).fill_null(0)
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Batches:
    """Regroup rows sorted by ``key`` into batches of about ``target_rows`` without splitting a key."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        key_starts = run_offsets(keys)[int(keys[0] == last_key) : -1]
        offset = 0
        while (
            split_index := np.searchsorted(
                key_starts, offset + target_rows - buffered_rows
            )
        ) < len(key_starts):
            yield pa.concat_batches(
                [*buffer, batch.slice(offset, key_starts[split_index] - offset)]
            )
            buffer = []
            buffered_rows = 0
            offset = key_starts[split_index]
        buffer.append(batch.slice(offset))
        buffered_rows = buffered_rows + len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
