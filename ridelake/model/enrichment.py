"""Enrich trips with station and daily weather data, using left joins so that no trips are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup

TRIP_ENDS = ("start", "end")
TRIP_WEATHER_COLUMNS = (
    "temp_avg_c",
    "temp_avg_f",
    "wind_dir",
    "wind_speed_mph",
    "wind_speed_kph",
)

# Maps each station column to its output name, which is prefixed with `start_` or `end_`.
_END_COLUMNS = {
    "station_id": "station_id",
    "station_name": "station",
    "region_name": "region",
    "borough_name": "borough",
    "nhood_name": "nhood",
    "station_geo": "geo",
    "station_lat": "lat",
    "station_lon": "lon",
    "nhood_geo": "nhood_geo",
}
GEOMETRY_COLUMNS = ("start_geo", "start_nhood_geo", "end_geo", "end_nhood_geo")

ORPHAN_CONDITION = "start_station IS NULL OR end_station IS NULL"
# Report label for locations outside every neighborhood, including unknown stations.
OUTSIDE_CITY_LABEL = "Not in NY"


def with_stations(trips: DataFrame, stations: Lookup) -> DataFrame:
    """Add the station name, region, borough, neighborhood and position after each station ID column.

    Works on any DataFrame with `start_station_id` and `end_station_id`, so trips can be pre-aggregated by route.
    Unknown stations produce nulls, and duplicate station rows fan out the matching trips.
    """
    joined, columns_by_key = trips, {}
    for prefix in TRIP_ENDS:
        aliases = {
            name: f"{prefix}_{suffix}"
            for name, suffix in _END_COLUMNS.items()
            if name in stations.rows.columns
        }
        join_key = aliases["station_id"]
        joined = stations.renamed(aliases).join_to(
            joined, [join_key], "left", spread_by=_get_salt_columns(trips)
        )
        columns_by_key[join_key] = list(aliases.values())
    return joined.select(
        *[
            name
            for column in trips.columns
            for name in columns_by_key.get(column, [column])
        ]
    )


def with_weather(trips: DataFrame, weather: Lookup) -> DataFrame:
    """Add temperature and wind for each trip's start date. Missing weather stays null and is not imputed."""
    aliases = {
        "observation_date": "_day",
        **{name: name for name in TRIP_WEATHER_COLUMNS if name in weather.rows.columns},
    }
    keyed = trips.withColumn("_day", F.to_date("starttime"))
    return (
        weather.renamed(aliases)
        .join_to(keyed, ["_day"], "left", spread_by=_get_salt_columns(trips))
        .drop("_day")
    )


def _get_salt_columns(trips: DataFrame) -> list[str]:
    """Return at most one high-cardinality column for salting joins on station or date."""
    return [name for name in ("tripid", "starttime") if name in trips.columns][:1]
