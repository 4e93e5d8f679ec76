"""Test best-fit vector bin packing against a reference implementation, and packed sequences against the tokenizer."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.packing import (
    OpenSequences,
    PackingPolicy,
    assemble_sequences,
    pack_documents,
)
from ridelake.llm.tokenization import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def score(policy: PackingPolicy, free_capacity: list[int], demand: list[int]) -> float:
    normalized = [
        (w, r / c, d / c)
        for w, r, d, c in zip(policy.weights, free_capacity, demand, policy.capacities)
    ]
    return sum(
        w * (r - d) ** 2 if policy.rule == "norm" else -w * r * d
        for w, r, d in normalized
    )


def places(
    sequences: OpenSequences, length: int, count: int = 1
) -> list[tuple[int, int]]:
    runs = sequences.place(length, count)
    assert sum(run.pieces for run in runs) == count
    return [
        (first_id + n // per_sequence, offset + n % per_sequence * length)
        for first_id, offset, n_pieces, per_sequence in runs
        for n in range(n_pieces)
    ]


@pytest.mark.parametrize("count", [1, 5])
@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_assigns_each_piece_to_best_fit_sequence_within_all_capacities(rule, count):
    policy = PackingPolicy(100, 4, 3000, (1.0, 0.5, 0.7), rule)
    sequences = OpenSequences(policy)
    free_capacities = []
    rng = random.Random(1)
    lengths = [rng.randint(1, policy.piece_tokens) for _ in range(400 // count)]
    for length, sequence_id, offset in (
        (size, *placement)
        for size in lengths
        for placement in places(sequences, size, count)
    ):
        demand = [length, 1, length**2]
        scores = {
            n: score(policy, free, demand)
            for n, free in enumerate(free_capacities)
            if min(np.subtract(free, demand)) >= 0
        }
        if scores:
            assert scores[sequence_id] == pytest.approx(min(scores.values()))
        else:
            assert sequence_id == len(free_capacities)
            free_capacities.append(list(policy.capacities))
        assert offset == 100 - free_capacities[sequence_id][0]
        free_capacities[sequence_id] = np.subtract(
            free_capacities[sequence_id], demand
        ).tolist()


def test_unsorted_pieces_produce_valid_packing():
    sequences = OpenSequences(PackingPolicy(10))
    used_tokens = Counter()
    for length in [7, 6, 8, 7, 3, 3, 3, 2, 1]:
        ((sequence_id, offset),) = places(sequences, length)
        assert offset == used_tokens[sequence_id] and offset + length <= 10
        used_tokens[sequence_id] += length


@pytest.mark.parametrize(
    "policy", [PackingPolicy(64), PackingPolicy(64, 3, 1700, rule="dot")]
)
def test_packs_every_token_exactly_once(spark, policy):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *[generate_text(n, n % 17) for n in range(300)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length"),
        tokenizer_path,
        0,
        policy,
        100,
    ).cache()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    max_tokens = policy.piece_tokens
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % max_tokens or max_tokens, len(ids), max_tokens)]
        for piece_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, piece_index, start, len(chunk), chunk.tobytes()] += 1
    pieces = packed_df.collect()
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )
    for row in sequences.values():
        load = (
            sum(row.lengths),
            len(row.lengths),
            sum(length**2 for length in row.lengths),
        )
        assert len(row.ids) == 4 * load[0] and all(
            np.less_equal(load, policy.capacities)
        )
    if policy.rule == "norm":
        assert (
            len(sequences) <= math.ceil(sum(piece.length for piece in pieces) / 64) + 6
        )


def test_pieces_from_different_pools_share_sequences(spark):
    rows = list(
        enumerate(" a" * (length - 1) for length in [*range(1, 64)] * 2 + [16] * 40)
    )
    packed_df = pack_documents(
        documents(spark, rows),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
        PackingPolicy(64),
        5,
    )
    occupied_slots = sorted(
        (p.sequence_id, p.offset + n)
        for p in packed_df.collect()
        for n in range(p.length)
    )
    assert len({sequence_id for sequence_id, _ in occupied_slots}) == 73
    assert occupied_slots == [
        (sequence_id, offset) for sequence_id in range(73) for offset in range(64)
    ]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="cannot pack"):
        PackingPolicy(max_documents=0)
