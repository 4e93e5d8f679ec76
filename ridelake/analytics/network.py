"""Graph analytics over flattened trips, with stations as nodes and routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import elapsed_whole_seconds
from ridelake.operators.graph.communities import find_communities
from ridelake.operators.graph.pagerank import page_rank
from ridelake.operators.graph.paths import shortest_paths
from ridelake.operators.lookup import Lookup
from ridelake.operators.medians import compute_median_bounds
from ridelake.session import scratch_table
from ridelake.sources.tables import empty_table

_MEDIAN_BLOCK_SECONDS = 86_400
_CHAIN_SCHEMA = (
    "station_id bigint, source_id bigint, total_seconds bigint, num_legs int"
)


def ranked_stations(flat: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each station's trip-weighted PageRank score, with its departure and arrival counts."""
    routes = scratch_table(_aggregate_edge_weights(_extract_ride_edges(flat)))
    traffic = (
        routes.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (station_id, departures, arrivals)"
        )
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return (
        page_rank(routes, damping)
        .toDF("station_id", "score")
        .join(traffic, "station_id")
    )


def quickest_chains(
    flat: DataFrame, source: int | None = None, min_trips: int = 3
) -> DataFrame:
    """Compute shortest-path ride times from `source` (default: the busiest station) to every reachable station.

    Only routes with at least `min_trips` trips are used, each weighted by its median duration.
    """
    rides = _extract_ride_edges(flat).withColumn(
        "seconds", elapsed_whole_seconds("starttime", "endtime")
    )
    valid_rides = rides.where("src != dst AND seconds >= 1")
    routes = scratch_table(
        compute_median_bounds(
            valid_rides, ["src", "dst"], "seconds", _MEDIAN_BLOCK_SECONDS
        )
    )
    if source is None:
        busiest = (
            routes.groupBy("src")
            .agg(F.sum("num_values").alias("trips"))
            .orderBy(F.desc("trips"), "src")
            .first()
        )
        if busiest is None:
            return empty_table(flat.sparkSession, _CHAIN_SCHEMA)
        source = busiest.src
    edges = routes.where(F.col("num_values") >= min_trips).selectExpr(
        "src", "dst", "lower AS cost"
    )
    return shortest_paths(edges, source).selectExpr(
        "node AS station_id",
        f"{source:d}L AS source_id",
        "cost AS total_seconds",
        "legs AS num_legs",
    )


def service_zones(flat: DataFrame, seed: int = 0) -> DataFrame:
    """Cluster stations into service zones using community detection. A zone's id is its minimum station id."""
    members = find_communities(
        _aggregate_edge_weights(_extract_ride_edges(flat).where("src != dst")), seed
    )
    zone_ids = Lookup.of(
        members.groupBy("community").agg(F.min("node").alias("zone_id"))
    )
    station_zones = zone_ids.join_to(members, ["community"], spread_by=["node"])
    return station_zones.selectExpr(
        "node AS station_id", "zone_id", "degree AS trip_ends"
    )


def _extract_ride_edges(flat: DataFrame) -> DataFrame:
    edges = flat.withColumnsRenamed(
        {"start_station_id": "src", "end_station_id": "dst"}
    )
    return edges.where("src IS NOT NULL AND dst IS NOT NULL")


def _aggregate_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
