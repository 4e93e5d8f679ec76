"""Tests for cover tree search and embedding deduplication, checked against brute-force cosine similarity."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from ridelake.llm import cover_tree
from ridelake.llm.cover_tree import CoverTree, find_similar_pairs
from ridelake.llm.embedding_dedup import (
    cluster_similar_embeddings,
    find_similar_embedding_pairs,
)
from tests.llm.corpora import compute_degrees_and_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered(seed: int, count: int, dimensions: int) -> np.ndarray:
    centers = np.random.default_rng(0).normal(size=(6, dimensions))
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0.01, 0.1, 0.3, 3], (count, 1)
    )
    points = centers[rng.integers(0, 6, count)] + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_similar_pairs_brute_force(rows: list[tuple]) -> list[tuple[int, int]]:
    valid = [
        (index, np.array(vector) / math.hypot(*vector), label)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    return [
        (i, j)
        for (i, a, x), (j, b, y) in combinations(valid, 2)
        if x == y and len(a) == len(b) and a @ b >= 0.93
    ]


def test_tree_levels_satisfy_nesting_covering_and_radius_invariants():
    tree = CoverTree(clustered(1, 300, 4))
    for depth, (parent, child) in enumerate(pairwise(tree.levels)):
        assert (
            set(parent.bounds) <= set(child.bounds)
            and child.radii.max() <= 0.5**depth + 1e-7
        )
        for (start, stop), radius in zip(pairwise(child.bounds), child.radii):
            assert (
                np.linalg.norm(
                    tree.points[start:stop] - tree.points[start], axis=1
                ).max()
                <= radius + 1e-7
            )
    assert len(tree.levels[-1].radii) == 300


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 0.9999])
def test_dual_tree_traversal_matches_brute_force(dimensions, threshold):
    left = clustered(1, 250, dimensions)
    right = clustered(2, 180, dimensions)
    assert np.array_equal(
        find_similar_pairs(CoverTree(left), CoverTree(right), threshold),
        left @ right.T >= threshold,
    )


def make_separated_points(count: int) -> np.ndarray:
    """Generate unit vectors that are well separated, except for the first two."""
    points = np.random.default_rng(4).normal(size=(count, 64))
    points[1] = points[0] + points[1]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_separated_points_require_few_distance_computations(monkeypatch):
    points = make_separated_points(600)
    call_sizes = []
    distances = cover_tree._distances
    tree = CoverTree(points)
    monkeypatch.setattr(
        cover_tree,
        "_distances",
        lambda cosines: call_sizes.append(cosines.size) or distances(cosines),
    )
    assert np.array_equal(
        find_similar_pairs(tree, tree, 0.93), points @ points.T >= 0.93
    )
    assert (
        len(call_sizes) < len(points) / 10 and sum(call_sizes) < len(points) ** 2 / 10
    )


def test_peak_memory_for_separated_points_is_below_two_cosine_matrices():
    tree = CoverTree(make_separated_points(600))
    tracemalloc.start()
    try:
        find_similar_pairs(tree, tree, 0.93)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 8 * 600**2


@pytest.mark.parametrize("ball_size", [2, 2048])
def test_tiles_without_similar_pairs_preserve_null_and_duplicate_rows(spark, ball_size):
    rows = [(index, vector, 1) for index, vector in enumerate(np.eye(3).tolist())]
    vectors = spark.createDataFrame(
        [*rows, rows[2], (None, [-1.0, 0.0, 0.0], 1), (7, None, 1)], SCHEMA
    )
    singletons = [
        (0, 0, 0, True),
        (1, 0, 1, True),
        (None, 0, None, True),
        (7, 0, 7, True),
    ]
    clusters = cluster_similar_embeddings(vectors, ball_size=ball_size)
    assert Counter(map(tuple, clusters.collect())) == Counter(
        [*singletons, (2, 1, 2, True), (2, 1, 2, True)]
    )
    assert find_similar_embedding_pairs(vectors, ball_size=ball_size).collect() == []


@pytest.mark.parametrize("ball_size", [25, 2048])
def test_degrees_and_clusters_match_brute_force(spark, ball_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    edge_cases = [*invalid_vectors, [1.0, 0.0], [1e300, 1e299], [2e-300, 0.0]]
    rows = [
        (index, vector, index % 2)
        for index, vector in enumerate(clustered(1, 300, 3).tolist())
    ]
    rows += [(400 + index, vector, 0) for index, vector in enumerate(edge_cases * 2)]
    rows += [
        rows[0],
        (None, rows[1][1], 1),
        (None, [1.0], 1),
        (500, [1.0, 0.0], None),
        (501, [1.0, 0.0], None),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "unit", "ball", "id"
    )
    ids = [row[0] for row in rows]
    components = compute_degrees_and_components(
        ids, find_similar_pairs_brute_force(rows)
    )
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, components)
    ]
    assert Counter(
        map(tuple, cluster_similar_embeddings(vectors, ball_size=ball_size).collect())
    ) == Counter(expected)


def test_each_similar_pair_is_returned_once(spark, as_if_large):
    rows = [
        (index, vector, 1) for index, vector in enumerate(clustered(3, 120, 8).tolist())
    ]
    pairs = find_similar_embedding_pairs(
        spark.createDataFrame(rows, SCHEMA), ball_size=70
    )
    assert sorted(map(tuple, pairs.collect())) == find_similar_pairs_brute_force(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
