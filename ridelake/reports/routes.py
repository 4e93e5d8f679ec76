"""Trip count, duration and distance reports by route.

Trips are pre-aggregated by station ID pair, so station names are joined and distances computed once per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName
from ridelake.functions.geo import distance_m
from ridelake.functions.numbers import truncate, truncate_mean, nearest_integer
from ridelake.functions.times import Years, in_years, truncate_time
from ridelake.model.enrichment import (
    ORPHAN_CONDITION,
    OUTSIDE_CITY_LABEL,
    with_stations,
)
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import top_per_group
from ridelake.reports.volumes import sort_by_trip_count, trip_totals

_ROUTE_NAME_COLUMNS = ("start_station", "end_station")


def route_totals(
    trips: DataFrame, stations: Lookup, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute `trip_totals` per route and join both stations. Duplicate station rows fan out the matching routes."""
    return with_stations(
        trip_totals(trips, *ROUTE_COLUMNS, *group_cols), stations.drop("nhood_geo")
    )


def routes_by_station_id(trips: DataFrame, years: Years) -> DataFrame:
    """Return trip count and mean duration per station ID pair, busiest first. Does not require the station table."""
    routes = (
        trips.where(in_years("starttime", years))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("num_trips"),
            truncate_mean("duration", 2).alias("avg_duration_mins"),
        )
    )
    return sort_by_trip_count(routes, *ROUTE_COLUMNS)


def routes_by_station_name(
    trips: DataFrame, stations: Lookup, years: Years, limit: int | None = None
) -> DataFrame:
    """Aggregate ride measures per station name pair, busiest first. Unknown stations are grouped under a null name."""
    totals = route_totals(trips.where(in_years("starttime", years)), stations)
    routes = sort_by_trip_count(
        _aggregate_ride_measures(totals, *_ROUTE_NAME_COLUMNS), *_ROUTE_NAME_COLUMNS
    )
    return routes if limit is None else routes.limit(limit)


def yearly_top_routes(trips: DataFrame, stations: Lookup, limit: int) -> DataFrame:
    """Return the top `limit` routes per year by trip count, grouping and breaking ties by station name."""
    totals = route_totals(
        trips.where("starttime IS NOT NULL"),
        stations,
        F.year("starttime").alias("start_year"),
    )
    routes = _aggregate_ride_measures(totals, "start_year", *_ROUTE_NAME_COLUMNS)
    sort_order = [F.desc("num_trips"), *map(F.asc_nulls_last, _ROUTE_NAME_COLUMNS)]
    ranked = top_per_group(routes, ["start_year"], sort_order, limit, "route_rank")
    return ranked.select("start_year", "route_rank", *routes.columns[1:])


def hourly_station_departures(
    trips: DataFrame, stations: Lookup, station_name: str
) -> DataFrame:
    """Aggregate ride measures per calendar hour for departures from `station_name`, busiest first."""
    station_lookup = stations.where(F.col("station_name") == station_name).renamed(
        {"station_id": "start_station_id"}
    )
    departures = station_lookup.join_to(
        trips, ["start_station_id"], "left_semi", spread_by=["starttime"]
    )
    totals = route_totals(
        departures, stations, truncate_time("hour", "starttime").alias("hour")
    )
    return sort_by_trip_count(
        _aggregate_ride_measures(
            totals.where(F.col("start_station") == station_name), "hour"
        ),
        "hour",
    )


def flows_between_neighborhoods(
    trips: DataFrame, stations: Lookup, outside_label: str = OUTSIDE_CITY_LABEL
) -> DataFrame:
    """Build the origin-destination matrix, with each flow's share of its origin and trips net of the reverse flow."""
    origin, destination = (
        F.coalesce(name, F.lit(outside_label)) for name in ("start_nhood", "end_nhood")
    )
    trip_count = F.col("num_trips")
    flows = (
        route_totals(trips, stations)
        .where(f"NOT ({ORPHAN_CONDITION})")
        .groupBy(origin.alias("origin"), destination.alias("destination"))
        .agg(F.sum(trip_count).alias("num_trips"))
    )
    pair_window = Window.partitionBy(
        F.least("origin", "destination"), F.greatest("origin", "destination")
    )
    reverse_count = F.sum(trip_count).over(pair_window) - trip_count
    return flows.withColumns(
        {
            "origin_share": trip_count
            / F.sum(trip_count).over(Window.partitionBy("origin")),
            "net_trips": F.when(F.expr("origin = destination"), 0).otherwise(
                trip_count - reverse_count
            ),
        }
    )


def _aggregate_ride_measures(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute trip count, mean minutes (rounded) and mean straight-line km (truncated to one decimal) per group."""
    routes = totals.withColumn("kilometres", distance_m("start_geo", "end_geo") / 1000)
    measures = routes.groupBy(*group_cols).agg(
        F.expr("sum(num_trips) AS num_trips"),
        F.expr("try_divide(sum(minutes), sum(timed_trips)) AS avg_duration_mins"),
        F.expr(
            "sum(kilometres * num_trips) / sum(num_trips) FILTER (WHERE kilometres >= 0) AS avg_distance_kms"
        ),
    )
    return measures.withColumns(
        {
            "avg_duration_mins": nearest_integer("avg_duration_mins"),
            "avg_distance_kms": truncate("avg_distance_kms", 1),
        }
    )
