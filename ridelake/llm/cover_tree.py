"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree traversal within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from ridelake.llm.arrays import concat_ranges, mark_run_starts

# Distances derived from dot products are accurate to about 1e-8, so distance bounds include this safety margin.
DISTANCE_TOLERANCE = 1e-6
_RADII = (1.0, 0.5, 0.25, 0.125, 0.0625)


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


@dataclass(frozen=True)
class _Level:
    """One tree level. Node i holds points `bounds[i]:bounds[i + 1]`, all within `radii[i]` of its first point."""

    bounds: np.ndarray
    radii: np.ndarray

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the given nodes."""
        return concat_ranges(
            self.bounds[nodes], self.bounds[nodes + 1] - self.bounds[nodes]
        )

    def children_in(self, child_level: _Level, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the given nodes' children in `child_level`."""
        starts, stops = (
            np.searchsorted(child_level.bounds, self.bounds[indices])
            for indices in (nodes, nodes + 1)
        )
        return concat_ranges(starts, stops - starts)

    def is_single(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that contain exactly one point."""
        return self.bounds[nodes + 1] - self.bounds[nodes] == 1


class CoverTree:
    """A hierarchy of nested balls whose radius halves at each level, down to single points.

    A center remains a center on all lower levels (nesting), covers its node's points (covering), and is farther than
    the level's radius from its siblings (separation). `points` is in tree order; `order` holds the original indices.
    """

    def __init__(self, points: np.ndarray):
        cosines = points @ points.T
        np.fill_diagonal(cosines, -1)
        max_cosines = cosines.max(axis=1)
        np.fill_diagonal(cosines, 1)
        centers_by_level = [np.zeros(len(points), np.int64)]
        for radius in _RADII:
            centers_by_level.append(
                _refine_cover(cosines, max_cosines, centers_by_level[-1], radius)
            )
        centers_by_level.append(np.arange(len(points)))
        self.order = np.lexsort(centers_by_level[::-1])
        self.points = points[self.order]
        self.levels = []
        for centers in centers_by_level:
            starts = np.flatnonzero(mark_run_starts(centers[self.order]))
            radii = np.maximum.reduceat(
                _distances(cosines[self.order, centers[self.order]]), starts
            )
            self.levels.append(_Level(np.append(starts, len(points)), radii))


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking pairs of `left` and `right` rows with cosine similarity of at least `threshold`.

    Uses dual-tree traversal. A node pair is pruned when its distance bounds rule out every point pair, and accepted
    in full when they guarantee that every pair matches. Pairs of singleton nodes are compared directly by cosine.

    In high dimensions most nodes are singletons, so those in `left` descend into the balls of `right` as one batch,
    and bounds are computed only for pairs that include a ball (a node with multiple points).
    """
    max_distance = cosine_to_distance(threshold)
    root = np.zeros(1, np.int64)
    is_similar = np.zeros((len(left.points), len(right.points)), bool)
    stack = [(0, root, root)]
    while stack:
        depth, left_parents, right_parents = stack.pop()
        left_level = left.levels[depth + 1]
        right_level = right.levels[depth + 1]
        left_nodes = left.levels[depth].children_in(left_level, left_parents)
        right_nodes = right.levels[depth].children_in(right_level, right_parents)
        left_is_single = left_level.is_single(left_nodes)
        right_is_single = right_level.is_single(right_nodes)
        left_singletons = left_nodes[left_is_single]
        left_balls = left_nodes[~left_is_single]
        right_centers = right.points[right_level.bounds[right_nodes]]

        if len(left_singletons):
            cosines = left.points[left_level.bounds[left_singletons]] @ right_centers.T
            row, column = np.divmod(
                np.flatnonzero((cosines >= threshold) & right_is_single),
                len(right_nodes),
            )
            is_similar[
                left.order[left_level.bounds[left_singletons[row]]],
                right.order[right_level.bounds[right_nodes[column]]],
            ] = True
            if len(right_balls := right_nodes[~right_is_single]):
                in_range = (
                    _distances(cosines[:, ~right_is_single])
                    - right_level.radii[right_balls]
                    - DISTANCE_TOLERANCE
                    <= max_distance
                )
                if in_range.any():
                    stack.append(
                        (
                            depth + 1,
                            left_singletons[in_range.any(axis=1)],
                            right_balls[in_range.any(axis=0)],
                        )
                    )

        if len(left_balls):
            distances = _distances(
                left.points[left_level.bounds[left_balls]] @ right_centers.T
            )
            radius_sums = (
                left_level.radii[left_balls, None]
                + right_level.radii[right_nodes]
                + DISTANCE_TOLERANCE
            )
            may_match = distances - radius_sums <= max_distance
            for row in np.flatnonzero(may_match.any(axis=1)):
                left_ball = left_balls[row : row + 1]
                all_match = may_match[row] & (
                    distances[row] + radius_sums[row] <= max_distance
                )
                if all_match.any():
                    right_indices = right.order[
                        right_level.points_of(right_nodes[all_match])
                    ]
                    is_similar[
                        np.ix_(
                            left.order[left_level.points_of(left_ball)], right_indices
                        )
                    ] = True
                if len(candidate_nodes := right_nodes[may_match[row] & ~all_match]):
                    stack.append((depth + 1, left_ball, candidate_nodes))
    return is_similar


def _refine_cover(
    cosines: np.ndarray, max_cosines: np.ndarray, parents: np.ndarray, radius: float
) -> np.ndarray:
    """Assign each point a center on the next level, greedily choosing the first uncovered point in each node.

    `max_cosines` is each point's similarity to its nearest neighbor. A point with no neighbor within `radius`
    becomes its own center.
    """
    min_cosine = 1 - radius**2 / 2
    centers = np.arange(len(parents))
    uncovered = max_cosines >= min_cosine
    for point in np.flatnonzero(uncovered):
        if uncovered[point]:
            covered = (
                uncovered & (parents == parents[point]) & (cosines[point] >= min_cosine)
            )
            centers[covered], uncovered[covered] = point, False
    return centers


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
