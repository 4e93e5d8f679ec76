"""Geospatial analytics. Trips are pre-aggregated by route, so spatial operations do not scale with trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import point
from ridelake.model.stations import (
    build_neighborhood_index,
    get_station_positions,
    build_station_table,
)
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.operators.nearest import nearest_neighbors
from ridelake.reports.routes import route_totals
from ridelake.reports.volumes import count_trips


def count_midpoints_by_neighborhood(trips: DataFrame, elements: DataFrame) -> DataFrame:
    """Count trips by the neighborhood containing their midpoint, and how many neither start nor end there."""
    neighborhood_index = build_neighborhood_index(elements)
    stations = Lookup.of(
        build_station_table(elements, with_shapes=False, areas=neighborhood_index)
    )
    midpoint = point("(start_lon + end_lon) / 2", "(start_lat + end_lat) / 2")
    routes = route_totals(trips, stations).withColumn("midpoint", midpoint)
    routes_with_neighborhood = neighborhood_index.join_to(
        routes.where("midpoint IS NOT NULL"), "midpoint"
    )
    return routes_with_neighborhood.groupBy("borough_name", "nhood_name").agg(
        F.sum("num_trips").alias("num_trips"),
        F.expr(
            "sum(if(nhood_name <=> start_nhood OR nhood_name <=> end_nhood, 0, num_trips)) AS through_trips"
        ),
    )


def count_trips_to_neighbors(
    trips: DataFrame, stations: DataFrame, k: int
) -> DataFrame:
    """Count the trips from each station to each of its `k` nearest neighbors."""
    neighbors = nearest_neighbors(
        get_station_positions(stations), "station_id", "station_geo", k
    )
    route_counts = count_trips(trips, *ROUTE_COLUMNS).toDF(
        "station_id", "neighbor_id", "num_trips"
    )
    joined = neighbors.join(route_counts, ["station_id", "neighbor_id"], "left")
    return joined.select(
        *neighbors.columns, F.zeroifnull("num_trips").alias("num_trips")
    )
