"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 1999), with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridelake.llm.arrays import lengths_to_offsets, mark_run_starts

# A rule costs about four symbols of storage and saves one symbol per use.
_MIN_PAIR_COUNT = 5
_RULES_IN_FIRST_PASS = 2048
_MAX_RULES_PER_PASS = 16_000
_SLOT_BITS = 19
_UNRANKED = np.iinfo(np.int16).max - 1


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of `symbols` and the rules that expand it.

    Symbols below `first_rule` are token ids, and symbol `first_rule + i` expands to `rules[i]`.
    `lengths[i]` is the number of token ids in the full expansion of rule i.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), expanding only the symbols that overlap that range."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes.take(self.symbols))
        stop = offsets[-1] if stop is None else max(0, min(stop, offsets[-1]))
        start = min(max(start, 0), stop)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        ids = np.empty(offsets[last] - offsets[first], self.symbols.dtype)
        positions = offsets[first:last] - offsets[first]
        ids[positions] = symbols = self.symbols[first:last]
        while len(nonterminal_indices := np.flatnonzero(symbols >= self.first_rule)):
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - self.first_rule, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            positions = np.concatenate([positions, positions + sizes.take(left)])
            symbols = np.concatenate([left, right])
            ids[positions] = symbols
        return ids[start - offsets[first] : stop - offsets[first]]


def compress(ids: np.ndarray, vocabulary_size: int) -> Grammar:
    """Replace the most frequent pairs of adjacent symbols with new symbols until no replacement saves space.

    Each pass replaces a batch of pairs, and the batch limit doubles after each pass, up to a cap.
    Symbols are stored in 16 bits and widened to 32 when needed.

    Replacements never make a rare pair more frequent, so later passes skip its positions.
    """
    symbols = ids.astype(_get_symbol_dtype(vocabulary_size))
    rules = np.zeros((0, 2), symbols.dtype)
    sizes = np.ones(vocabulary_size, "<u4")
    rule_limit = _RULES_IN_FIRST_PASS
    is_candidate = np.ones(len(symbols), bool)
    while len(symbols) > _MIN_PAIR_COUNT:
        scan_positions = _include_next_positions(is_candidate[:-1])
        pairs = _pack_adjacent_pairs(symbols, scan_positions)
        top_pairs = _most_frequent(pairs, rule_limit)
        positions, ranks = _find_disjoint_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 1
        if not is_used.any():
            break
        if len(top_pairs) < rule_limit:
            is_candidate[scan_positions] = _mark_candidate_pairs(pairs, top_pairs)
        replace_mask = is_used.take(ranks)
        positions = scan_positions.take(positions[replace_mask])
        ranks = ranks[replace_mask]
        new_rules = top_pairs[is_used].view(symbols.dtype).reshape(-1, 2)
        symbols = symbols.astype(
            _get_symbol_dtype(len(sizes) + len(new_rules)), copy=False
        )
        symbols[positions + 1] = (
            (len(sizes) + np.cumsum(is_used) - 1).astype(symbols.dtype).take(ranks)
        )
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions] = False
        symbols = symbols[keep_mask]
        is_candidate = is_candidate[keep_mask]
        rules = np.concatenate([rules, new_rules], dtype=symbols.dtype)
        sizes = np.concatenate([sizes, sizes[new_rules].sum(axis=1, dtype=sizes.dtype)])
        rule_limit = min(2 * rule_limit, _MAX_RULES_PER_PASS)
    return Grammar(vocabulary_size, rules, sizes[vocabulary_size:], symbols)


def _get_symbol_dtype(symbol_count: int) -> np.dtype:
    return np.dtype("<u2" if symbol_count <= 2**16 else "<u4")


def _include_next_positions(mask: np.ndarray) -> np.ndarray:
    """Return the positions set in `mask` plus the one after each run, so separate runs do not appear to overlap."""
    return np.flatnonzero(mask | np.append(False, mask[:-1]))


def _pack_adjacent_pairs(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack the symbol at each position and its successor into one integer by concatenating their bytes."""
    left, right = (
        side.take(positions).astype(f"<u{2 * symbols.itemsize}")
        for side in (symbols, symbols[1:])
    )
    return left | (right << 8 * symbols.itemsize)


def _most_frequent(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    frequent = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    starts = np.flatnonzero(mark_run_starts(frequent))
    counts = np.diff(starts, append=len(frequent))
    # Break ties randomly: if ranked by value, each pair in an ascending sequence would be blocked by its neighbor.
    order = np.random.default_rng(0).permutation(len(starts))
    return frequent[starts[order[np.argsort(-counts[order], kind="stable")[:limit]]]]


def _find_disjoint_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of `top_pairs`, preferring more frequent pairs.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """
    slots, first_indices = np.unique(_slots(top_pairs), return_index=True)
    hash_table = np.zeros(2**_SLOT_BITS, np.int16)
    hash_table[slots] = first_indices
    ranks = hash_table.take(_slots(pairs))
    priority = np.full(len(pairs) + 2, _UNRANKED, np.int16)
    if len(top_pairs):
        priority[1:-1] = np.maximum(
            2 * ranks, (top_pairs.take(ranks) != pairs) * np.int16(_UNRANKED)
        )
    # Break ties by position parity, so every other pair is selected in a run of identical symbols.
    priority[::2] += 1
    current = priority[1:-1]
    is_selected = np.zeros(len(priority), bool)
    for _ in range(2):
        is_selected[1:-1] |= (
            (current < _UNRANKED) & (current < priority[:-2]) & (current < priority[2:])
        )
        np.maximum(
            current,
            (is_selected[:-2] | is_selected[2:]) * np.int16(_UNRANKED),
            out=current,
        )
    positions = np.flatnonzero(is_selected[1:-1])
    return positions, ranks.take(positions).astype(np.intp)


def _mark_candidate_pairs(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs found in `top_pairs`. Hash collisions cause a few false positives."""
    hash_table = np.zeros(2**_SLOT_BITS, bool)
    hash_table[_slots(top_pairs)] = True
    return hash_table.take(_slots(pairs))


def _slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> (
        bits - _SLOT_BITS
    )
