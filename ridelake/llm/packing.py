"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has capacity in three dimensions: tokens, documents and attention cost. With intra-document attention,
the cost is the sum of the squared piece lengths.

Placement depends only on piece length, so the whole corpus is planned at once from a histogram of lengths.
The size of the plan depends on the capacities, not on the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    iter_chunk_slices,
    concat_ranges,
    iter_row_chunks,
    unpack_bytes,
)
from ridelake.llm.frames import prepare_workers, text_bytes
from ridelake.llm.tokenization import text_encoder
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table

_CHUNK_BYTES = 2 * 1024**2
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingPolicy:
    """Sequence capacity limits and the heuristic for choosing among the sequences that can fit a piece.

    The attention limit defaults to the cost of one full-length piece. Demand and residual capacity are normalized
    by the limits. The "norm" `rule` minimizes the weighted squared residual after placement, and "dot" maximizes
    the weighted dot product of residual capacity and demand.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            min(self.capacities) < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(f"cannot pack by {self}")

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The per-sequence limits on tokens, documents and attention cost."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    @property
    def piece_tokens(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacities[2]))


class PlacementRun(NamedTuple):
    """A run of equal-length `pieces`, placed `per_sequence` at a time at `offset` in sequences from `sequence` on."""

    sequence: int
    offset: int
    pieces: int
    per_sequence: int


class OpenSequences:
    """Tracks sequences with remaining capacity. Consecutive, identically packed sequences share a slot."""

    def __init__(self, policy: PackingPolicy):
        self._policy = policy
        self._capacity = np.array(policy.capacities, float)
        self._scale = np.array(policy.weights) / self._capacity**2
        self._room = np.zeros((3, 1))
        self._numbers: list[range] = []
        self._begun = 0

    def place(self, length: int, count: int = 1) -> list[PlacementRun]:
        """Greedily assign `count` pieces of the given length to their best-fit sequences."""
        demand = np.array([length, 1, length**2], float)
        runs = []
        while count:
            slot = self._best_fit(demand)
            residual = self._capacity if slot is None else self._room[:, slot].copy()
            # The chosen sequence stays the best fit for the next piece, unless "dot" finds one with more capacity.
            per_seq = (
                min(count, int((residual // demand).min()))
                if slot is None or self._policy.rule == "norm"
                else 1
            )
            seq_ids = (
                self._begin(count // per_seq)
                if slot is None
                else self._take(slot, count // per_seq)
            )
            self._keep(seq_ids, residual - per_seq * demand)
            runs.append(
                PlacementRun(
                    seq_ids.start,
                    int(self._capacity[0] - residual[0]),
                    per_seq * len(seq_ids),
                    per_seq,
                )
            )
            count -= runs[-1].pieces
        return runs

    def _best_fit(self, demand: np.ndarray) -> int | None:
        (slots,) = (self._room[0, : len(self._numbers)] >= demand[0]).nonzero()
        if len(slots):
            slots = slots[self._room[2, slots] >= demand[2]]
        if not len(slots):
            return None
        residual = self._room.take(slots, axis=1)
        if self._policy.rule == "dot":
            return slots[((self._scale * demand) @ residual).argmax()]
        return slots[(self._scale @ (residual - demand[:, None]) ** 2).argmin()]

    def _begin(self, count: int) -> range:
        self._begun += count
        return range(self._begun - count, self._begun)

    def _take(self, slot: int, count: int) -> range:
        seq_ids, self._numbers[slot] = (
            self._numbers[slot][:count],
            self._numbers[slot][count:],
        )
        if not self._numbers[slot]:
            self._room[:, slot], self._numbers[slot] = (
                self._room[:, len(self._numbers) - 1],
                self._numbers[-1],
            )
            self._numbers.pop()
        return seq_ids

    def _keep(self, seq_ids: range, residual: np.ndarray) -> None:
        if residual.all():
            if len(self._numbers) == self._room.shape[1]:
                self._room = np.hstack([self._room, np.zeros_like(self._room)])
            self._room[:, len(self._numbers)] = residual
            self._numbers.append(seq_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    policy: PackingPolicy = PackingPolicy(),
    pool_documents: int = 8192,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and assign every piece to a sequence and offset.

    A document is split only if it exceeds a sequence's capacity: the remainder comes first, then full-length pieces.
    Returns one row per piece: `doc_id`, `piece`, its `start` in the document, `length`, `ids` as little-endian
    32-bit integers, `sequence_id` and `offset`. Pieces are placed longest first, considering all sequences in the
    corpus. Pools only partition the work: each holds about `pool_documents` pieces of the same length.

    Null or empty text produces a single-token piece. Rows with null or duplicate ids are packed normally, ties are
    broken by id, other columns are dropped, and empty input produces an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text"))
    split = partial(
        _tokenize_and_split,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        piece_tokens=policy.piece_tokens,
    )
    pieces = scratch_table(
        texts.mapInArrow(split, _PIECE_SCHEMA).withColumn(
            "digest", F.xxhash64("doc_id", "piece", "ids")
        )
    )
    histogram = Lookup.of(pieces.groupBy("length").count())
    sequences = OpenSequences(policy)
    counts = sorted(histogram.rows.collect(), reverse=True)
    plan = {
        length: np.array(sequences.place(length, count), np.int64)
        for length, count in counts
    }

    pool = F.pmod("digest", F.ceil(F.col("count") / pool_documents))
    pooled = (
        histogram.join_to(pieces, ["length"], spread_by=["digest"])
        .withColumn("pool", pool)
        .drop("count", "digest")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("pool")
    ) - F.col("count")
    pools = Lookup.of(
        pooled.groupBy("length", "pool")
        .count()
        .select("length", "pool", rank_offset.alias("before"))
    )
    rank_in_pool = F.row_number().over(
        Window.partitionBy("length", "pool").orderBy("doc_id", "piece", "ids")
    )
    return (
        pools.join_to(pooled, ["length", "pool"])
        .withColumn("rank", F.col("before") + rank_in_pool - 1)
        .mapInArrow(partial(_assign_to_sequences, plan=plan), _PLACED_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus `doc_ids` and `lengths` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer_file: str,
    end_id: int,
    piece_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents. Ids use the narrowest type that fits the vocabulary to reduce shuffle size."""
    for docs in iter_row_chunks(batches, _CHUNK_BYTES):
        ids, offsets = text_encoder(tokenizer_file).encode(docs["text"], end_id)
        full_pieces, remainder = np.divmod(np.diff(offsets) - 1, piece_tokens)
        doc_index = np.repeat(np.arange(len(docs)), full_pieces + 1)
        piece_index = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
        piece_offsets = lengths_to_offsets(
            np.where(piece_index == 0, remainder[doc_index] + 1, piece_tokens)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_offsets[:-1] - offsets[doc_index],
                "length": np.diff(piece_offsets),
                "ids": pack_bytes(ids, ids.itemsize * piece_offsets),
            }
        )


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], plan: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Look up each piece's sequence and offset in `plan`, using its `rank` among pieces of the same length."""
    for batch in batches:
        for chunk in iter_chunk_slices(unpack_bytes(batch["ids"])[1], _CHUNK_BYTES):
            pieces = batch[chunk]
            ranks = pieces["rank"].to_numpy()
            lengths = pieces["length"].to_numpy()
            placements = np.empty((len(pieces), 2), np.int64)
            for length in np.unique(lengths).tolist():
                sequence, offset, count, per_sequence = plan[length].T
                mask = lengths == length
                run_starts = lengths_to_offsets(count)
                run = np.searchsorted(run_starts, ranks[mask], "right") - 1
                seq_delta, preceding_pieces = np.divmod(
                    ranks[mask] - run_starts[run], per_sequence[run]
                )
                placements[mask] = np.column_stack(
                    [sequence[run] + seq_delta, offset[run] + preceding_pieces * length]
                )
            data, _ = unpack_bytes(pieces["ids"])
            ids = data.view(f"<u{len(data) // lengths.sum()}").astype("<u4")
            yield pa.record_batch(
                {name: pieces[name] for name in ("doc_id", "piece", "start", "length")}
                | {
                    "ids": pack_bytes(ids, 4 * lengths_to_offsets(lengths)),
                    "sequence_id": placements[:, 0],
                    "offset": placements[:, 1],
                }
            )
