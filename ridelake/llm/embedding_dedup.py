"""Exact near-duplicate search over embeddings using dual cover tree traversal.

The upper levels of each label's tree are stored in Spark tables: oversized balls are split around sampled centers, and
candidate ball pairs are refined with joins, level by level. Each remaining pair (a tile) is processed by one task,
which builds the lower levels of both trees and finishes the traversal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ridelake.llm.arrays import unpack_lists
from ridelake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_pairs,
)
from ridelake.llm.frames import MAX_ID, let, prepare_workers
from ridelake.llm.link_classes import (
    TILE_SUMMARY_SCHEMA,
    cluster_linked_nodes,
    summarize_tile,
)
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import top_per_group
from ridelake.session import scratch_table

_MAX_CHILDREN = 16


def cluster_similar_embeddings(
    vectors: DataFrame, threshold: float = 0.93, ball_size: int = 2048
) -> DataFrame:
    """Cluster vectors within each `label`, linking pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (links to other rows), `component_id` (the minimum id in its
    connected component) and `kept` (whether the row has that id). Other columns are dropped. Each task holds two balls
    of at most `ball_size` distinct vectors.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the same result.
    Null ids sort last, so `component_id` is null only if every id in the component is null.
    """
    rows, nodes = _deduplicate_unit_vectors(vectors)
    summaries = _build_candidate_tiles(nodes, threshold, ball_size).applyInArrow(
        lambda tile: summarize_tile(*_build_tile_adjacency(tile, threshold)),
        TILE_SUMMARY_SCHEMA,
    )
    clustered = cluster_linked_nodes(nodes, summaries).join_to(
        rows.drop("unit"), ["node"], "left", spread_by=["id"]
    )
    component = F.coalesce("component_id", "id")
    return clustered.select(
        F.nullif("id", F.lit(MAX_ID)).alias("vec_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.nullif(component, F.lit(MAX_ID)).alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def find_similar_embedding_pairs(
    vectors: DataFrame, threshold: float = 0.93, ball_size: int = 2048
) -> DataFrame:
    """Return similar pairs as (`vec_id`, `other_id`), smaller id first. Duplicate vectors use their minimum id."""

    def extract_pairs(tile: pa.Table) -> pa.Table:
        members, adjacency = _build_tile_adjacency(tile, threshold)
        ids = np.sort(
            members["first_id"].to_numpy()[np.argwhere(np.triu(adjacency))], axis=1
        )
        return pa.table({"vec_id": ids[:, 0], "other_id": ids[:, 1]})

    tiles = _build_candidate_tiles(
        _deduplicate_unit_vectors(vectors)[1], threshold, ball_size
    )
    pairs = tiles.applyInArrow(extract_pairs, "vec_id long, other_id long")
    return pairs.select(
        *[F.nullif(name, F.lit(MAX_ID)).alias(name) for name in pairs.columns]
    )


def _deduplicate_unit_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their node ids, and the distinct nodes with their `unit` vector and root `ball`."""
    embedding = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < float("inf"))
        & F.exists(embedding, lambda value: value != 0)
    )
    normalized = vectors.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64("label", F.size(embedding)).alias("ball"),
        F.when(is_valid, _l2_normalize(embedding)).alias("unit"),
    )
    rows = scratch_table(
        normalized.withColumn(
            "node", F.when(F.isnotnull("unit"), F.xxhash64("ball", "unit"))
        )
    )
    nodes = (
        rows.where("node IS NOT NULL")
        .groupBy("node", "ball")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.first("unit").alias("unit"),
        )
    )
    return rows, scratch_table(nodes)


def _l2_normalize(values: Column) -> Column:
    """Scale to unit length, dividing by the largest magnitude first so the squares do not overflow or underflow."""

    def divide(vector: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: F.transform(vector, lambda value: value / denominator),
        )

    scaled = divide(values, F.greatest(F.array_max(values), -F.array_min(values)))
    return let(scaled, lambda vector: divide(vector, _l2_norm(vector)))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)
    )


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return _l2_norm(F.zip_with(left, right, lambda a, b: a - b))


def _build_candidate_tiles(
    nodes: DataFrame, threshold: float, ball_size: int
) -> GroupedData:
    """Group vectors by each (`left`, `right`) pair of size-bounded balls that the covering radii cannot prune."""
    if not -1 <= threshold <= 1 or ball_size < 1:
        raise ValueError(
            f"cannot search for a cosine of {threshold} in balls of {ball_size}"
        )
    prepare_workers(nodes.sparkSession)
    points = nodes.withColumn("distance", F.lit(2.0))
    pairs = points.selectExpr("ball AS left", "ball AS right").distinct()
    while not (
        oversized := Lookup.of(
            points.groupBy("ball").count().where(F.col("count") > ball_size)
        )
    ).is_empty:
        points = scratch_table(_split_oversized_balls(points, oversized, ball_size))
        pairs = scratch_table(
            _find_candidate_child_pairs(pairs, points, cosine_to_distance(threshold))
        )
    tile_balls = pairs.withColumn(
        "ball", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return points.join(tile_balls, "ball").groupBy("left", "right")


def _split_oversized_balls(
    points: DataFrame, oversized: Lookup, ball_size: int
) -> DataFrame:
    """Sample centers from each oversized ball and reassign its vectors to the nearest center."""
    candidates = oversized.join_to(points, ["ball"], spread_by=["node"]).withColumn(
        "child", F.xxhash64("ball", "node")
    )
    sampled = top_per_group(candidates, ["ball"], ["child"], _MAX_CHILDREN, "rank")
    centers = (
        sampled.where(F.col("rank") <= F.ceil(2 * F.col("count") / ball_size))
        .groupBy("ball")
        .agg(F.collect_list(F.struct("child", "unit")).alias("centers"))
    )

    def score_center(center: Column) -> Column:
        tiebreaker = F.xxhash64("node", center["child"])
        return F.struct(
            _euclidean_distance("unit", center["unit"]).alias("distance"),
            tiebreaker,
            center["child"].alias("ball"),
        )

    with_centers = Lookup.of(centers).join_to(
        points, ["ball"], "left", spread_by=["node"]
    )
    updated_columns = {
        name: F.coalesce(f"nearest.{name}", name) for name in ("ball", "distance")
    }
    return (
        with_centers.withColumn(
            "nearest", F.array_min(F.transform("centers", score_center))
        )
        .withColumns({"parent": F.col("ball"), **updated_columns})
        .drop("centers", "nearest")
    )


def _find_candidate_child_pairs(
    pairs: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    balls = points.groupBy("parent", "ball").agg(
        F.max("distance").alias("radius"), F.min_by("unit", "distance").alias("center")
    )
    children = Lookup.of(
        balls.select("parent", F.struct("ball", "radius", "center").alias("child"))
    )
    for side, other_side, child in (("left", "right", "a"), ("right", "left", "b")):
        pairs = children.renamed({"parent": side, "child": child}).join_to(
            pairs, [side], spread_by=[other_side]
        )
    is_canonical = (F.col("left") != F.col("right")) | (
        F.col("a.ball") <= F.col("b.ball")
    )
    gap = (
        _euclidean_distance("a.center", "b.center")
        - F.col("a.radius")
        - F.col("b.radius")
    )
    return pairs.where(
        is_canonical & (gap <= max_distance + DISTANCE_TOLERANCE)
    ).selectExpr("a.ball AS left", "b.ball AS right")


def _build_tile_adjacency(
    tile: pa.Table, threshold: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the tile's linked rows and their symmetric adjacency matrix.

    A single-ball tile covers links within that ball; a two-ball tile covers only links between the two.
    """
    points = unpack_lists(tile["unit"])[0].reshape(len(tile), -1)
    left, right = (
        np.flatnonzero(tile["ball"].to_numpy() == tile[side].to_numpy())
        for side in ("left", "right")
    )
    tree = CoverTree(points[left])
    if len(left) == len(tile):
        is_similar = np.triu(find_similar_pairs(tree, tree, threshold), 1)
        members = np.flatnonzero(is_similar.any(axis=0) | is_similar.any(axis=1))
        adjacency = is_similar[members][:, members]
    else:
        is_similar = find_similar_pairs(tree, CoverTree(points[right]), threshold)
        left_matches = np.flatnonzero(is_similar.any(axis=1))
        right_matches = np.flatnonzero(is_similar.any(axis=0))
        members = np.concatenate([left[left_matches], right[right_matches]])
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[: len(left_matches), len(left_matches) :] = is_similar[left_matches][
            :, right_matches
        ]
    return tile.drop_columns("unit").take(members), adjacency | adjacency.T
