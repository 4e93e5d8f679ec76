"""Dashboard tiles that break trips down by borough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import Years, in_years
from ridelake.model.enrichment import OUTSIDE_CITY_LABEL, with_stations
from ridelake.operators.lookup import Lookup
from ridelake.reports.routes import route_totals
from ridelake.reports.volumes import (
    sort_by_trip_count,
    trips_per_hour,
    trips_per_weekday,
)


def get_borough(endpoint: str, outside: str = OUTSIDE_CITY_LABEL) -> Column:
    """Return the borough at a trip's `endpoint` ('start' or 'end'), replacing nulls with `outside`."""
    return F.coalesce(f"{endpoint}_borough", F.lit(outside)).alias("borough")


def stations_by_borough(
    trips: DataFrame,
    stations: Lookup,
    endpoint: str,
    years: Years,
    outside: str = OUTSIDE_CITY_LABEL,
) -> DataFrame:
    """Count trips by station name and borough at `endpoint` ('start' or 'end'), busiest first."""
    routes = route_totals(trips.where(in_years("starttime", years)), stations)
    station_col = f"{endpoint}_station"
    counts = routes.groupBy(station_col, get_borough(endpoint, outside)).agg(
        F.sum("num_trips").alias("num_trips")
    )
    return sort_by_trip_count(counts, station_col, "borough")


def weekdays_by_borough(
    trips: DataFrame, stations: Lookup, years: Years, outside: str = OUTSIDE_CITY_LABEL
) -> DataFrame:
    """Count trips by day of the week and start borough."""
    return trips_per_weekday(
        _with_boroughs(trips, stations, years), get_borough("start", outside)
    )


def hours_by_borough(
    trips: DataFrame, stations: Lookup, years: Years, outside: str = OUTSIDE_CITY_LABEL
) -> DataFrame:
    """Count trips by hour of the day and start borough."""
    return trips_per_hour(
        _with_boroughs(trips, stations, years), get_borough("start", outside)
    )


def _with_boroughs(trips: DataFrame, stations: Lookup, years: Years) -> DataFrame:
    return with_stations(
        trips.where(in_years("starttime", years)),
        stations.select("station_id", "borough_name"),
    )
