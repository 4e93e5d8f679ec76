"""Approximate aggregations over flattened trips, using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import period_start_date, elapsed_whole_seconds
from ridelake.model.trips import ROUTE_COLUMNS

RIDER_SKETCHES = "rider_sketches"

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_SKETCH_PRECISION = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def rider_sketches(flat: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of rider ids per start station and month."""
    return (
        flat.dropna(subset=["starttime", "start_station_id", "riderid"])
        .groupBy(
            "start_station_id", period_start_date("month", "starttime").alias("month")
        )
        .agg(
            F.count("*").alias("num_trips"),
            F.hll_sketch_agg("riderid", _SKETCH_PRECISION).alias("riders"),
        )
    )


def estimate_distinct_riders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct riders from the sketches, cubed by station and month. A null key marks a total.

    A sketch's estimate can depend on insertion order. Unioning the sketch with itself removes that dependency.
    """
    totals = sketches.cube("start_station_id", "month").agg(
        F.sum("num_trips").alias("num_trips"), F.hll_union_agg("riders").alias("riders")
    )
    return totals.withColumn(
        "approx_riders", F.hll_sketch_estimate(F.hll_union("riders", "riders"))
    ).drop("riders")


def estimate_duration_quantiles(
    flat: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate ride duration quantiles in whole seconds, per start station and overall (null station id)."""
    duration_seconds = elapsed_whole_seconds("starttime", "endtime")
    quantiles = F.percentile_approx(
        duration_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        flat.where("start_station_id IS NOT NULL AND endtime >= starttime")
        .rollup("start_station_id")
        .agg(F.count("*").alias("num_trips"), quantiles.alias("seconds"))
        .selectExpr(
            "start_station_id",
            "num_trips",
            *[f"seconds[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)],
        )
    )


def find_frequent_routes(
    flat: DataFrame, min_share: float = 0.002, max_error: float = 0.00025
) -> DataFrame:
    """Find every route with more than `min_share` of all trips. Counts are off by at most `max_error` of the total.

    Routes up to `2 * max_error` below the threshold may appear as false positives. Each task sketches and counts its
    partition in a single scan, and the sketches are merged in a two-level aggregation.
    """
    # A frequent-items sketch tracking n items has an error below 4 / n of its row count, regardless of merge order.
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(4 / max_error)
    routes = flat.dropna(subset=list(ROUTE_COLUMNS)).select(
        F.concat_ws(" ", *ROUTE_COLUMNS).alias("route")
    )
    return (
        routes.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {max_tracked}) AS sketch"),
            F.count("*").alias("trips"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("trips").alias("total_trips"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_trips")
        .where(F.col("count") > F.col("total_trips") * (min_share - max_error))
        .selectExpr(
            *[
                f"bigint(split_part(item, ' ', {i})) AS {name}"
                for i, name in enumerate(ROUTE_COLUMNS, 1)
            ],
            "count AS approx_trips",
            "total_trips",
        )
    )
