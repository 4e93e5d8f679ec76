"""A SentencePiece BPE model with support for BPE-dropout (Provilkov et al., 2020).

Encoding starts from characters and maintains a priority queue of adjacent pairs that form a piece. The highest-scoring
pair is merged, leftmost first on ties, and the two new adjacent pairs are enqueued. A merge is skipped if a hash
of the document key, the position and the pair falls below the dropout rate.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ridelake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)

_SPACE_MARKER = "▁"
_TOMBSTONE = -1
_NO_PAIR = -1

# Character runs are padded to these widths so that runs of the same width can be merged in one vectorized batch.
_WIDTHS = (2, 3, 4, 6, 8, 10, 12, 16, 24, 32, 64)
_PLACE_BITS = 7
_INACTIVE = 1 << 30
_CELLS_PER_BLOCK = 1 << 17

# Detects models that alter their input: contains double spaces, a ligature, capitals, a newline and a rare character.
_VALIDATION_TEXT = "  Two  ﬁne\tWords\n\U00010348 "


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """Load a model and cache it for the current process."""
    return PieceModel(SentencePieceProcessor(model_file=model_file))


def hash_pair_position(
    position_key: np.ndarray | int, pair: np.ndarray | int
) -> np.ndarray | int:
    """Hash a pair and its position to a uniform 32-bit value using the MurmurHash3 finalizer."""
    value = (position_key + pair * 0x27D4EB2F) & 0xFFFFFFFF
    value = ((value ^ (value >> 16)) * 0x85EBCA6B) & 0xFFFFFFFF
    return ((value ^ (value >> 13)) * 0xC2B2AE35) & 0xFFFFFFFF


@dataclass(frozen=True)
class _MergeState:
    """Per-position merge state: the piece id, its pair with the next piece, and the dropout hash key (`places`)."""

    symbols: np.ndarray
    pairs: np.ndarray
    places: np.ndarray
    skip_below: int


class PieceModel:
    """Lookup tables for a lossless BPE model, which must use byte fallback and no normalization.

    Without dropout, token ids match the `sentencepiece` library. The only exception is U+2581 in the input, which
    that library converts to a space and this model encodes as bytes.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self._unknown = vocab_size = processor.get_piece_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        self._character_ids = np.full(0x110000, self._unknown, np.int32)
        piece_bytes = [b""] * (vocab_size + 1)
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for piece, piece_id in vocab.items():
            piece_bytes[piece_id] = piece.encode()
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        self._spellings = pa.array(piece_bytes, pa.binary())

        merges = self._merges_of(vocab)
        self._pair_numbers = {key: pair_id for pair_id, key in enumerate(merges)}
        self._pair_index = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), self._unknown], np.int32)
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )[1]
        self._urgency = np.append(ranks << _PLACE_BITS, _INACTIVE).astype(np.int32)[
            self._merged
        ]

        encoded = self.encode(
            pa.array([_VALIDATION_TEXT.encode()]), np.zeros(1, np.int64), 0.0
        )
        if encoded.to_pylist() != [processor.encode(_VALIDATION_TEXT)] or self.decode(
            encoded
        ).to_pylist() != [_VALIDATION_TEXT]:
            raise ValueError(
                "merge-dropout needs a BPE model with byte fallback that leaves its input as it is"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode UTF-8 texts as token ids. Dropout is deterministic, seeded only by each text's key."""
        strings = [
            " " + text.decode(errors="replace") if text else ""
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(
            np.array([len(text) for text in strings], np.int64)
        )
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points)
        pairs = np.full(len(symbols), _NO_PAIR)
        pairs[:-1] = self._pairs(symbols[:-1], symbols[1:])
        pairs[offsets[offsets > 0] - 1] = _NO_PAIR
        position_keys = concat_ranges(keys & 0xFFFFFFFF, np.diff(offsets)).astype(
            np.uint32
        ) * np.uint32(0x9E3779B1)
        state = _MergeState(symbols, pairs, position_keys, round(dropout * 2**32))

        run_ends = np.flatnonzero(pairs == _NO_PAIR) + 1
        lengths = np.diff(run_ends, prepend=0)
        starts = run_ends - lengths
        for prev_width, width in pairwise((1, *_WIDTHS)):
            runs, block_size = (
                np.flatnonzero((lengths > prev_width) & (lengths <= width)),
                _CELLS_PER_BLOCK // width,
            )
            for block in (
                runs[i : i + block_size] for i in range(0, len(runs), block_size)
            ):
                self._merge_short_runs(state, starts[block], lengths[block], width)
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_long_run(state, slice(starts[run], run_ends[run]))
        return self._with_byte_fallback(symbols, code_points, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text, ignoring control and out-of-vocabulary ids."""
        values, offsets = unpack_lists(ids)
        piece_ids = np.where(
            (values >= 0) & (values < self._unknown), values, self._unknown
        )
        data, byte_offsets = unpack_bytes(self._spellings.take(piece_ids))
        byte_strings = pack_bytes(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings],
            pa.string(),
        )

    def _merges_of(self, vocab: dict[str, int]) -> dict[int, int]:
        """Map each pair to its merged piece id, or to unknown for characters adjacent only inside a longer piece.

        No piece spans a character pair missing from this table, so the runs between such pairs merge independently.
        """
        merges, width = {}, self._unknown + 1
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[split - 1] in vocab and piece[split] in vocab:
                    merges.setdefault(
                        vocab[piece[split - 1]] * width + vocab[piece[split]],
                        self._unknown,
                    )
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] * width + vocab[piece[split:]]] = (
                        piece_id
                    )
        return merges

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_index.get_indexer(left * np.int64(self._unknown + 1) + right)

    def _merge_short_runs(
        self, state: _MergeState, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge runs as columns of a matrix with a sentinel last row, applying each run's best merge per iteration."""
        n_runs = len(starts)
        rows = np.arange(width + 1, dtype=np.int32)[:, None]
        in_run = (rows < lengths).ravel()
        indices = np.minimum(starts + rows, starts + lengths - 1).ravel()
        symbols = np.maximum(
            state.symbols.take(indices), ~in_run * np.int32(self._unknown)
        )
        pairs = state.pairs.take(indices)
        position_keys = state.places.take(indices)
        cell_rows = np.repeat(rows, n_runs)
        next_pos = np.arange(n_runs, len(indices) + n_runs)
        prev_pos = np.roll(np.arange(len(indices)), n_runs)

        def compute_priorities(
            pair: np.ndarray, position_key: np.ndarray, row: np.ndarray
        ) -> np.ndarray:
            skipped = (
                hash_pair_position(position_key, pair.astype(np.uint32))
                < state.skip_below
            )
            return (
                np.maximum(self._urgency.take(pair), skipped * np.int32(_INACTIVE))
                | row
            )

        priorities = compute_priorities(pairs, position_keys, cell_rows)
        while len(
            active_runs := np.flatnonzero(
                (best := priorities.reshape(-1, n_runs).min(axis=0)) < _INACTIVE
            )
        ):
            pos = (best.take(active_runs) & (2**_PLACE_BITS - 1)) * n_runs + active_runs
            before = prev_pos.take(pos)
            removed = next_pos.take(pos)
            after = next_pos.take(removed)
            merged = self._merged.take(pairs.take(pos))
            symbols[pos], symbols[removed], priorities[removed] = (
                merged,
                _TOMBSTONE,
                _INACTIVE,
            )
            next_pos[pos], prev_pos[after] = after, pos
            for cell, left, right in (
                (before, symbols.take(before), merged),
                (pos, merged, symbols.take(after)),
            ):
                pairs[cell] = pair = self._pairs(left, right)
                priorities[cell] = compute_priorities(
                    pair, position_keys.take(cell), cell_rows.take(cell)
                )
        state.symbols[indices[in_run]] = symbols[in_run]

    def _merge_long_run(self, state: _MergeState, run: slice) -> None:
        """Merge a single long run, using a heap as the priority queue."""
        symbols = [*state.symbols[run].tolist(), self._unknown]
        position_keys = state.places[run].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(position_keys)))
        heap: list[tuple[int, int, int]] = []

        def get_pair(pos: int) -> int:
            return self._pair_numbers.get(
                symbols[pos] * (self._unknown + 1) + symbols[next_pos[pos]], _NO_PAIR
            )

        def enqueue_pair(pos: int) -> None:
            pair = get_pair(pos)
            if self._urgency[pair] < _INACTIVE:
                heapq.heappush(heap, (int(self._urgency[pair]), pos, pair))

        for pos in range(len(position_keys)):
            enqueue_pair(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if (
                symbols[pos] == _TOMBSTONE
                or pair != get_pair(pos)
                or hash_pair_position(position_keys[pos], pair) < state.skip_below
            ):
                continue
            removed = next_pos[pos]
            symbols[pos], symbols[removed] = int(self._merged[pair]), _TOMBSTONE
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            enqueue_pair(pos)
            if pos:
                enqueue_pair(prev_pos[pos])
        state.symbols[run] = symbols[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        token_positions = np.flatnonzero(symbols != _TOMBSTONE)
        ids = symbols.take(token_positions)
        offsets = np.searchsorted(token_positions, offsets)
        if len(unknown := np.flatnonzero(ids == self._unknown)):
            unknown_code_points = code_points[token_positions[unknown]]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
            ids = np.repeat(ids, widths)
            expanded_offsets = lengths_to_offsets(widths)
            utf8_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[concat_ranges(expanded_offsets[unknown], widths[unknown])] = (
                self._byte_ids[utf8_bytes]
            )
            offsets = expanded_offsets[offsets]
        return pack_lists(ids, offsets)
