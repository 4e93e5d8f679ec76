"""Select the suffixes that a sparse suffix array must index to find every long repeated substring.

Each window of `length` bytes has an anchor: the position of its k-gram with the minimum hash (winnowing,
Schleimer et al., 2003). Selection depends only on the window's content, so identical windows have anchors at the same
relative offset, and the suffixes starting there share a prefix. Adjacent windows usually share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridelake.llm.arrays import mark_run_starts, extract_substrings

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 16
_ANCHORS_PER_GROUP = 1 << 14
_POSITION_MASK = np.uint64(2**24 - 1)
_MAX_PREFIX_BYTES = 32


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's row index, suffix prefix and the byte range covered by its windows."""

    rows: np.ndarray
    prefixes: pa.Array
    begins: np.ndarray
    ends: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Anchors]:
    """Yield the anchors of all windows contained in a single text, in batches of bounded size."""
    prefix_bytes = min(_MAX_PREFIX_BYTES, (length + 1) // 2)
    for positions, first_windows, stop_windows in _select_anchor_positions(
        data, length, prefix_bytes
    ):
        rows = np.searchsorted(offsets, positions, "right") - 1
        begins = np.maximum(first_windows, offsets[rows])
        ends = np.minimum(stop_windows - 1 + length, offsets[rows + 1])
        valid_indices = np.flatnonzero(ends - begins >= length)
        prefixes = extract_substrings(
            data, positions[valid_indices], np.full(len(valid_indices), prefix_bytes)
        )
        yield Anchors(
            rows[valid_indices], prefixes, begins[valid_indices], ends[valid_indices]
        )


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash for every window of `length` bytes."""
    powers, inverse_powers = _compute_base_powers(_WINDOWS_PER_STEP + length)
    hashes = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(hashes), _WINDOWS_PER_STEP):
        chunk = data[start : start + _WINDOWS_PER_STEP + length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[1 : len(prefix_sums)], out=prefix_sums[1:])
        count = len(prefix_sums) - length
        np.multiply(
            prefix_sums[length:] - prefix_sums[:count],
            inverse_powers[:count],
            out=hashes[start : start + count],
        )
    return hashes


def _select_anchor_positions(
    data: np.ndarray, length: int, prefix_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of anchor positions with the half-open range of windows that select each anchor."""
    num_windows = len(data) - length + 1
    num_candidates = length - prefix_bytes + 1
    position_chunks, first_window_chunks = [], []
    for start in range(0, num_windows, _WINDOWS_PER_STEP):
        stop = min(start + _WINDOWS_PER_STEP, num_windows)
        min_hashes = (
            hash_windows(data[start : stop + length - 1], prefix_bytes)
            & ~_POSITION_MASK
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while step := min(span, num_candidates - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(mark_run_starts(min_hashes))
        position_chunks.append(
            start + (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64)
        )
        first_window_chunks.append(start + run_starts)
        if (
            stop == num_windows
            or sum(map(len, first_window_chunks)) >= _ANCHORS_PER_GROUP
        ):
            positions = np.concatenate(position_chunks)
            is_new_anchor = mark_run_starts(positions)
            first_windows = np.concatenate(first_window_chunks)[is_new_anchor]
            yield positions[is_new_anchor], first_windows, np.append(
                first_windows[1:], stop
            )
            position_chunks, first_window_chunks = [], []


@lru_cache(maxsize=4)
def _compute_base_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2^64."""
    factors = [
        np.array([1, *[base] * (count - 1)], np.uint64)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]
    return tuple(np.cumprod(row) for row in factors)
