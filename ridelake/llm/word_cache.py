"""A per-worker cache that holds results for millions of words in a fraction of the memory of a `dict`."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.arrays import mix64, lengths_to_offsets, concat_ranges, unpack_bytes

_EMPTY_SLOT = -1
_ROWS_PER_STEP = 1 << 16


class WordCache:
    """Memoizes `compute`, which maps words to binary values, passing it only the cache misses.

    Lookups use a hash table with byte-wise key comparison, so their cost depends on the requested words, not on the
    cache size. When words and values exceed `max_bytes`, the newest half of the entries is evicted, since frequent
    words tend to be seen first.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = _AppendableBinaryColumn()
        self._values = _AppendableBinaryColumn()
        self._slots = np.full(1, _EMPTY_SLOT, np.int32)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and caching any misses. The words must be distinct."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._keep_first(len(self._words) // 2)
        hashes = _hashes(words)
        rows = self._find(words, hashes)
        misses = np.flatnonzero(rows == _EMPTY_SLOT)
        start_row = len(self._words)
        rows[misses] = start_row + np.arange(len(misses))
        self._values.extend(self._compute(words.take(misses)))
        self._words.extend(words.take(misses))
        if 3 * len(self._words) > 2 * len(self._slots):
            self._grow()
        else:
            self._enter(start_row, hashes[misses])
        return self._values.take(rows)

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Look up each word's row index by linear probing, returning `_EMPTY_SLOT` for a miss."""
        rows, pending = np.full(len(words), _EMPTY_SLOT), np.arange(len(words))
        while len(pending):
            candidates = self._slots[hashes & (len(self._slots) - 1)]
            pending, hashes, candidates = (
                array[candidates != _EMPTY_SLOT]
                for array in (pending, hashes, candidates)
            )
            is_match = pc.equal(
                self._words.take(candidates), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            rows[pending[is_match]] = candidates[is_match]
            pending, hashes = pending[~is_match], hashes[~is_match] + 1
        return rows

    def _enter(self, start_row: int, hashes: np.ndarray) -> None:
        rows = start_row + np.arange(len(hashes))
        while len(rows):
            slots = hashes & (len(self._slots) - 1)
            is_empty = self._slots[slots] == _EMPTY_SLOT
            self._slots[slots[is_empty]] = rows[is_empty]
            collided = self._slots[slots] != rows
            rows = rows[collided]
            hashes = hashes[collided] + 1

    def _grow(self) -> None:
        count = len(self._words)
        self._slots = np.full(1 << (3 * count // 2).bit_length(), _EMPTY_SLOT, np.int32)
        for start in range(0, count, _ROWS_PER_STEP):
            self._enter(
                start,
                _hashes(
                    self._words.take(
                        np.arange(start, min(start + _ROWS_PER_STEP, count))
                    )
                ),
            )

    def _keep_first(self, count: int) -> None:
        self._slots[self._slots >= count] = _EMPTY_SLOT
        self._words.keep_first(count)
        self._values.keep_first(count)


class _AppendableBinaryColumn:
    """A binary column that supports appends without copying existing rows."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(4)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, column: pa.Array) -> None:
        data, offsets = unpack_bytes(column)
        self._offsets += (len(self._data) + offsets[1:]).astype("<i4").tobytes()
        self._data += data.tobytes()

    def keep_first(self, count: int) -> None:
        del self._offsets[4 * (count + 1) :]
        del self._data[int.from_bytes(self._offsets[-4:], "little") :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of all its 8-byte chunks."""
    data, offsets = unpack_bytes(words)
    chunk_counts = np.diff(offsets) // 8 + 1
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = (np.repeat(offsets[1:], chunk_counts) - starts).view(np.uint64)
    chunks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))[
        starts
    ]
    chunks <<= 64 - 8 * np.minimum(remaining, 8)
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining), lengths_to_offsets(chunk_counts)[:-1]
    ).view(np.int64)
