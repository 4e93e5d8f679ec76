"""Ragged NumPy arrays inside tasks: flat `values`, and `offsets` that say where each row begins and the last ends."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def unpack_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary or string column without nulls. The bytes are not copied."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over these bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """A binary column of these parts of `data`."""
    return pack_bytes(
        data.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers, without nulls."""
    column = _combine_chunks(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column over these values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Cut rows into even runs of about `size` values at most, which bounds a task's memory. Rows stay whole."""
    targets = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / size) + 1)[1:-1]
    cuts = sorted({0, *np.searchsorted(offsets, targets).tolist(), len(offsets) - 1})
    return (slice(start, stop) for start, stop in pairwise(cuts))


def iter_text_chunks(columns: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """The texts of a task in runs of about `size` bytes."""
    for texts in columns:
        for part in iter_chunk_slices(unpack_bytes(texts)[1], size):
            yield texts[part]
        _release_unused_memory()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The rows of a task in runs with about `size` bytes of `text`."""
    for batch in batches:
        for part in iter_chunk_slices(unpack_bytes(batch["text"])[1], size):
            yield batch[part]
            _release_unused_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches anew, so that adjacent rows with the same `key` are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last_group = np.flatnonzero(mark_run_starts(rows[key].to_numpy()))[-1]
        held = [rows[last_group:]]
        if last_group:
            yield rows[:last_group]
    yield from held


def merge_ranges(
    owners: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Join the ranges of each owner that overlap or touch, and give the owners, begins and ends in order."""
    order = np.lexsort((begins, owners))
    owners = owners[order]
    begins = begins[order]
    ends = ends[order]
    apart = owners * (np.int64(ends.max(initial=0)) + 1)
    reach = np.maximum.accumulate(ends + apart)
    starts = np.ones(len(owners), bool)
    starts[1:] = (begins + apart)[1:] > reach[:-1]
    return owners[starts], begins[starts], (reach - apart)[np.roll(starts, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_byte_mask(members: bytes) -> np.ndarray:
    """A table that says for each byte whether it is one of `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def _release_unused_memory() -> None:
    """A worker outlives its task, and its allocators would hold on to their peak while later stages need the room."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
