"""Report entry points for a data directory containing either raw tables or a store with the materialized model.

With raw tables, a report builds the station table and parses only the document fields it needs. With a store, it
reads the stored station table, and uses the typed table if it is up to date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.times import Years, in_years
from ridelake.model.inputs import (
    read_model,
    read_stations,
    read_trip_table,
    read_trips,
    read_weather,
)
from ridelake.model.masking import ANALYST
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.reports import activity, boroughs, rollup, routes, volumes, weather
from ridelake.reports.dashboard import build_dashboard_tiles
from ridelake.sources.store import TableStore
from ridelake.sources.tables import read_table

REPORT_YEAR = 2020
DASHBOARD_YEARS = (2020, 2021)

_START_COLUMNS = ("starttime",)
_DURATION_COLUMNS = ("starttime", "duration")
_START_ROUTE_COLUMNS = (*_START_COLUMNS, *ROUTE_COLUMNS)
_DURATION_ROUTE_COLUMNS = (*_DURATION_COLUMNS, *ROUTE_COLUMNS)


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips. Each document is one trip, so no parsing is needed."""
    return volumes.count_trips(read_trip_table(spark, data_dir))


def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day, in chronological order."""
    return volumes.trips_per_day(read_trips(spark, data_dir, _START_COLUMNS))


def start_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per start station ID, busiest first."""
    return volumes.trips_per_station(
        read_trips(spark, data_dir, ["start_station_id"]), "start"
    )


def end_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per end station ID, busiest first."""
    return volumes.trips_per_station(
        read_trips(spark, data_dir, ["end_station_id"]), "end"
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of the week."""
    return volumes.trips_per_weekday(read_trips(spark, data_dir, _START_COLUMNS))


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of the day."""
    return volumes.trips_per_hour(read_trips(spark, data_dir, _START_COLUMNS))


def trip_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip start years for the dashboard's year filter."""
    return volumes.start_years(read_trips(spark, data_dir, _START_COLUMNS))


def routes_by_id(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return one year's routes by station ID with their mean duration, busiest first."""
    return routes.routes_by_station_id(
        read_trips(spark, data_dir, _DURATION_ROUTE_COLUMNS, year), year
    )


def popular_routes(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return one year's routes by station name with their mean duration and distance, busiest first."""
    return routes.routes_by_station_name(
        read_trips(spark, data_dir, _DURATION_ROUTE_COLUMNS, year),
        read_stations(spark, data_dir),
        year,
    )


def top_routes(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Return the top `limit` routes per year, grouped by station name."""
    return routes.yearly_top_routes(
        read_trips(spark, data_dir, _DURATION_ROUTE_COLUMNS),
        read_stations(spark, data_dir),
        limit,
    )


def station_hourly(
    spark: SparkSession, data_dir: str, *, station: str = "Lantern Quay & Tallow Row"
) -> DataFrame:
    """Return the hourly departure count, mean duration and mean distance for one station."""
    model = read_model(spark, data_dir).around_station(station)
    return routes.hourly_station_departures(
        model.typed(ANALYST, _DURATION_ROUTE_COLUMNS), model.stations, station
    )


def neighborhood_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between neighborhoods, with each flow's share of its origin and trips net of the reverse flow."""
    return routes.flows_between_neighborhoods(
        read_trips(spark, data_dir, ROUTE_COLUMNS), read_stations(spark, data_dir)
    )


def total_trips_in_years(
    spark: SparkSession, data_dir: str, *, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Count rows in the enriched view (trips joined to stations and weather) for the selected years."""
    enriched = read_model(spark, data_dir, weather=["temp_avg_f"]).enriched(
        ANALYST, _START_COLUMNS, years
    )
    return volumes.count_trips(enriched.where(in_years("starttime", years)))


def start_station_boroughs(
    spark: SparkSession, data_dir: str, *, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Count trips by start station name and borough for the selected years."""
    trips = read_trips(spark, data_dir, _START_ROUTE_COLUMNS, years)
    return boroughs.stations_by_borough(
        trips, read_stations(spark, data_dir), "start", years
    )


def end_station_boroughs(
    spark: SparkSession, data_dir: str, *, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Count trips by end station name and borough for the selected years."""
    trips = read_trips(spark, data_dir, _START_ROUTE_COLUMNS, years)
    return boroughs.stations_by_borough(
        trips, read_stations(spark, data_dir), "end", years
    )


def weekday_by_borough(
    spark: SparkSession, data_dir: str, *, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Count trips by day of the week and start borough for the selected years."""
    trips = read_trips(spark, data_dir, _START_ROUTE_COLUMNS, years)
    return boroughs.weekdays_by_borough(trips, read_stations(spark, data_dir), years)


def hour_by_borough(
    spark: SparkSession, data_dir: str, *, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Count trips by hour of the day and start borough for the selected years."""
    trips = read_trips(spark, data_dir, _START_ROUTE_COLUMNS, years)
    return boroughs.hours_by_borough(trips, read_stations(spark, data_dir), years)


def borough_dashboard(
    spark: SparkSession, data_dir: str, *, years: Years = None, grain: str = "day"
) -> DataFrame:
    """Return all six borough dashboard tiles in one DataFrame. Defaults to all years."""
    return build_dashboard_tiles(
        read_model(spark, data_dir, weather=["temp_avg_c"]), years, grain
    )


def dashboard_rollup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Precompute and store aggregates for every combination of the dashboard's year, borough, weekday and hour."""
    enriched = read_model(spark, data_dir).enriched(
        ANALYST, [*_DURATION_COLUMNS, "bikeid", "bike_type"]
    )
    return TableStore(spark, store).replace(
        rollup.DASHBOARD_ROLLUP, rollup.build_filter_cube(enriched)
    )


def trips_vs_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = ("day", "week", "month"),
    years: Years = DASHBOARD_YEARS,
) -> DataFrame:
    """Return trip volume and temperature time series, each scaled by its maximum."""
    enriched = read_model(spark, data_dir, weather=["temp_avg_c"]).enriched(
        ANALYST, _START_COLUMNS, years
    )
    return weather.volume_and_temperature(enriched, grains, years)


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ridership per temperature band, split by wet and dry days."""
    daily_weather = read_weather(spark, data_dir, ["temp_avg_c", "tot_precip_mm"])
    return weather.ridership_by_conditions(
        read_trips(spark, data_dir, _DURATION_COLUMNS), daily_weather
    )


def recent_tagged_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = "JANE",
    tag: str = "QueryFromTableau",
    minutes: int = 60,
    cap: int = 500,
    as_of: str | None = None,
) -> DataFrame:
    """Return a user's latest queries with a dashboard tool's tag, up to `as_of` (default: now)."""
    query_log = read_table(spark, data_dir, "query_log")
    return activity.recent_activity(
        query_log, user, tag, minutes=minutes, cap=cap, as_of=as_of
    )


def query_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query latency statistics and the slowest query per user and tool."""
    return activity.latency_by_tool(read_table(spark, data_dir, "query_log"))
