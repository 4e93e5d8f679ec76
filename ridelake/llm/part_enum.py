"""Shingle sets, PartEnum signatures (Arasu, Ganti and Kaushik, 2006), and exact set comparison within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridelake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    mark_run_starts,
    unpack_bytes,
)

_MAX_WEIGHT = 127
_WEIGHT_SHIFT = 56


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, offsets = _hash_words(texts)
    padded = np.append(word_hashes, np.zeros(width, np.uint64))
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        ngram_hashes.append(
            mix64(ngram_hashes[-1]) + padded[length : length + len(word_hashes)]
        )
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        length = max(1, min(width, stop - start))
        shingles = np.sort(ngram_hashes[length - 1][start : stop - length + 1])
        sets.append(shingles[mark_run_starts(shingles)])
    return sets


class Signatures(NamedTuple):
    """A set's signatures in a band. In any similar pair, at least one set shares its `needed` count with the other."""

    band: int
    needed: int
    values: np.ndarray


class PartEnum:
    """Generates signatures that overlap for any two sets with a Jaccard similarity of at least `threshold`.

    Sets up to size 2^b are compared in band b, where the threshold bounds their Hamming distance. The shingle hash
    space is partitioned into groups, and each group into `parts` parts. Each way of excluding `omitted` parts from
    a group yields a signature: a hash of the set's elements in the remaining parts. Changing all of a group's
    signatures takes more than `omitted` differences, and there are enough groups that some signature must match.

    Only a prefix is emitted. Signatures are ordered by descending element count and cut off, with a margin, once the
    allowed differences cannot change them all. This skips nearly empty signatures, which unrelated sets share.
    """

    def __init__(self, threshold: float, parts: int = 3, omitted: int = 1):
        if not (0 < threshold <= 1 and 0 <= omitted < parts):
            raise ValueError(
                f"no signatures for a threshold of {threshold} with {omitted} of {parts} parts omitted"
            )
        self._common, self._all = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._parts, self._omitted = parts, omitted
        self._subsets = np.array(list(combinations(range(parts), parts - omitted)))
        # Differences in d parts leave subsets of the other parts intact. Changing one more requires another difference.
        self._costly = [
            len(self._subsets) - math.comb(parts - d, parts - omitted)
            for d in range(omitted + 1)
        ]

    def max_differences(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum Hamming distance between two similar sets whose sizes sum to `total_size`."""
        return (self._all - self._common) * total_size // (self._all + self._common)

    def signatures(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield signatures for the set's own band and for every band that could contain a larger similar set."""
        size = len(shingles)
        if not size:
            return
        max_size = size * self._all // self._common
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        for band in range((size - 1).bit_length(), (max_size - 1).bit_length() + 1):
            band_bound, set_bound = (
                self.max_differences(total)
                for total in (2 << band, size + min(max_size, 1 << band))
            )
            num_groups = math.ceil(
                (band_bound + _count_extra_signatures(band_bound)) / (self._omitted + 1)
            )
            values = np.sort(self._enumerate(shingles, prefix_sums, num_groups), axis=1)
            cutoff_index = set_bound + _count_extra_signatures(set_bound) - 1
            cutoff = np.partition(values[:, self._costly], cutoff_index, axis=None)[
                cutoff_index
            ]
            yield Signatures(
                band,
                _count_extra_signatures(set_bound),
                values[values <= cutoff] ^ band,
            )

    def _enumerate(
        self, shingles: np.ndarray, prefix_sums: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Return one row of signatures per group. The high bits decrease as the element count increases."""
        total_parts = num_groups * self._parts
        lower_bounds = np.arange(total_parts, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // total_parts
        )
        offsets = np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
        boundary_sums = prefix_sums.take(offsets)
        hashes, weights = (
            sum(
                per_part.reshape(num_groups, -1).take(part_indices, axis=1)
                for part_indices in self._subsets.T
            )
            for per_part in (
                mix64((boundary_sums[1:] - boundary_sums[:-1]) ^ lower_bounds),
                offsets[1:] - offsets[:-1],
            )
        )
        sort_prefix = np.maximum(_MAX_WEIGHT - weights, 0) << _WEIGHT_SHIFT
        return sort_prefix | (hashes >> (64 - _WEIGHT_SHIFT)).view(np.int64)


class InvertedIndex:
    """Maps values to the sets that contain them, for computing intersection sizes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        values = np.concatenate(sets)
        order = np.argsort(values)
        self._values, self._holders = (
            values[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )

    def overlaps(self, values: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `values`, which must be distinct."""
        starts, stops = (
            np.searchsorted(self._values, values, side) for side in ("left", "right")
        )
        return np.bincount(
            self._holders.take(concat_ranges(starts, stops - starts)),
            minlength=len(self.sizes),
        )


def diff_from_consensus(sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """XOR each set with the majority elements. This shrinks near-duplicates while preserving pairwise differences."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    consensus = values[2 * counts > len(sets)]
    return [np.setxor1d(members, consensus, assume_unique=True) for members in sets]


def _count_extra_signatures(differences: int) -> int:
    """Return the signature margin. Sets that share fewer, e.g. from a common passage, do not probe for matches."""
    return differences // 8 + 2


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = data[in_word]
    word_bytes += (word_bytes - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    words = pc.dictionary_encode(
        pack_bytes(word_bytes, lengths_to_offsets(ends - starts + 1))
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes.take(words.indices.to_numpy()), np.searchsorted(starts, offsets)
