"""Exact k-nearest neighbors on the sphere, without a cross join.

Points are indexed in a hierarchical 3D grid, which has no discontinuity at the poles or the antimeridian. For each
point, the smallest enclosing cube with enough other points gives an upper bound on the search radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import EARTH_RADIUS_M, distance_m
from ridelake.operators.rows import top_per_group
from ridelake.session import checkpointed

# A cube at level n is 2**n metres wide. The largest contains the whole earth.
_FINEST_LEVEL = -8
_WHOLE_EARTH_LEVEL = 24

_AXES = "xyz"
_CUBE_KEY = ["level", *(f"cube_{axis}" for axis in _AXES)]

# Distances that round to the same millimetre are ties, so pad the search radius to include them.
_TIE_MARGIN_M = 0.002


def nearest_neighbors(
    points: DataFrame, key_col: str, point_col: str, k: int
) -> DataFrame:
    """Return each point's `k` nearest neighbors as `key_col`, `neighbor_rank`, `neighbor_id` and `distance_m`.

    `key_col` must be unique. Distances have no limit and are compared to the millimetre; ties go to the smaller id.
    """
    cartesian_points = checkpointed(
        _with_cartesian_coordinates(
            points.selectExpr(f"{key_col} AS id", f"{point_col} AS spot")
        )
    )
    # Among points with identical coordinates, only those with the k + 1 smallest ids can be nearest neighbors.
    eligible = top_per_group(cartesian_points, ["spot"], ["id"], k + 1, "_rank")
    candidates = _explode_grid_levels(eligible).selectExpr(
        *_CUBE_KEY, "id AS neighbor_id", "spot AS neighbor_spot", *_AXES
    )
    pairs = (
        _find_candidate_cubes(cartesian_points, candidates, k)
        .join(candidates.hint("merge"), _CUBE_KEY)
        .where("id != neighbor_id")
        .select(
            F.col("id").alias(key_col),
            "neighbor_id",
            distance_m("spot", "neighbor_spot").alias("distance_m"),
        )
    )
    ranked = top_per_group(
        pairs,
        [key_col],
        [F.expr("floor(distance_m * 1000 + 0.5)"), "neighbor_id"],
        k,
        "neighbor_rank",
    )
    return ranked.select(key_col, "neighbor_rank", "neighbor_id", "distance_m")


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add Cartesian coordinates in metres, offset to be non-negative."""
    lon = "radians(spot.lon)"
    lat = "radians(spot.lat)"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    return points.selectExpr(
        "*",
        *[
            f"{EARTH_RADIUS_M}d * (1 + {component}) AS {axis}"
            for axis, component in unit_vector.items()
        ],
    )


def _explode_grid_levels(points: DataFrame) -> DataFrame:
    levels = points.selectExpr(
        "*", f"explode(sequence({_FINEST_LEVEL}, {_WHOLE_EARTH_LEVEL})) AS level"
    )
    return levels.selectExpr(
        "*", *[f"floor({axis} / pow(2, level)) AS cube_{axis}" for axis in _AXES]
    )


def _find_candidate_cubes(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """For each point, return the cubes covering a search radius guaranteed to include its `k` nearest neighbors."""
    bounds = [
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    bounding_boxes = candidates.groupBy(*_CUBE_KEY).agg(
        F.count("*").alias("held"), *bounds
    )
    max_squared_distance = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    search_regions = (
        _explode_grid_levels(points)
        .join(
            bounding_boxes.where(f"held > {k} OR level = {_WHOLE_EARTH_LEVEL}").hint(
                "merge"
            ),
            _CUBE_KEY,
        )
        .groupBy("id", "spot", *_AXES)
        .agg(
            F.min("level").alias("level"),
            F.expr(f"sqrt(min({max_squared_distance})) + {_TIE_MARGIN_M} AS radius"),
        )
    )
    for axis in _AXES:
        low, high = (f"floor(({axis} {sign} radius) / pow(2, level))" for sign in "-+")
        search_regions = search_regions.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    return search_regions.select("id", "spot", *_CUBE_KEY)
