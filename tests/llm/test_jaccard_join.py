"""Tests for the PartEnum Jaccard similarity join, checked against brute-force pairwise comparison."""

from __future__ import annotations

import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ridelake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from ridelake.llm.part_enum import PartEnum
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    compute_degrees_and_components,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(
    rows: list[Document], width: int, threshold: str
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = words((text or "").translate(LOWER_CASE))
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(1, len(tokens) - width + 1))
                if tokens
            }
        )
    min_jaccard = Fraction(threshold)
    ids = [doc_id for doc_id, _ in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= min_jaccard * len(a | b)
    ]
    return Counter(
        (doc_id, len(shingles), *stats)
        for doc_id, shingles, stats in zip(
            ids, shingle_sets, compute_degrees_and_components(ids, edges)
        )
    )


def corpus() -> list[Document]:
    tokens = generate_text(1, 400).split()
    shared_prefix = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "ONE",
            "a b",
            "A\tB ",
            "a b c",
            "É",
            "é",
            long_text,
            mutate_text(long_text, 0, 200),
        ],
        *[" ".join(tokens[start : start + 100]) for start in range(0, 120, 4)],
        *[" ".join(tokens[300 : 300 + length]) for length in range(8, 40)],
        *[mutate_text(generate_text(4, 130), seed, seed % 9) for seed in range(60)],
        *[
            f"{shared_prefix} {generate_text(seed, seed - 100)}"
            for seed in range(100, 140)
        ],
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "a b"),
        (None, "alone"),
        (1, ""),
        (-1, None),
    ]


@pytest.mark.parametrize(
    ("threshold", "parts", "omitted"),
    [(0.9, 3, 1), (0.8, 3, 1), (0.5, 4, 2), (0.3, 1, 0), (1, 3, 1)],
)
def test_sets_at_the_threshold_share_enough_signatures(threshold, parts, omitted):
    scheme = PartEnum(threshold, parts, omitted)
    rng = np.random.default_rng(0)
    for size in [*range(1, 300), 1024, 5000]:
        union = rng.integers(0, 2**64, size, np.uint64)
        hamming_distance = int(size * (1 - Fraction(str(threshold))))
        split = rng.choice([0, hamming_distance // 2, hamming_distance])
        left, right = (
            {
                signatures.band: signatures
                for signatures in scheme.signatures(np.sort(members))
            }
            for members in (union[split:], union[: size - hamming_distance + split])
        )
        assert any(
            len(np.intersect1d(left[band].values, right[band].values))
            >= min(left[band].needed, right[band].needed)
            for band in left.keys() & right.keys()
        )


@pytest.mark.parametrize(
    ("width", "threshold", "block_texts"), [(3, "0.9", 1024), (5, "0.8", 7)]
)
def test_degrees_and_clusters_match_brute_force(spark, width, threshold, block_texts):
    docs = with_conflicting_columns(documents(spark, corpus()), "n_links")
    clusters = cluster_near_duplicates(docs, width, float(threshold), block_texts)
    assert Counter(map(tuple, clusters.collect())) == brute_force_jaccard_join(
        corpus(), width, threshold
    )


def test_deduplication_keeps_one_row_per_cluster(spark, as_if_large):
    text = generate_text(1, 200)
    rows = [(5, text), (2, mutate_text(text, 1, 2)), (None, text)]
    rows += [(7, "same row"), (7, "same row"), (7, "other"), (8, None), (9, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "keeper")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [rows[1], *rows[4:]]
    )
    assert {(row.node, row.keeper) for row in deduplicated} == {("extra", "extra")}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
