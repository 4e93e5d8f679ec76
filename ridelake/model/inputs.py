"""Read the model's input tables from a data directory.

If the directory contains raw tables, the inputs are built on the fly. If it is a table store, its materialized typed
trips, stations and daily weather are read directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.times import Years
from ridelake.model.masking import ANALYST
from ridelake.model.stations import STATIONS, feed_elements, build_station_table
from ridelake.model.trips import FLAT_TRIPS, TRIPS, TYPED_COLUMNS, prefilter_by_years
from ridelake.model.views import TripModel, resolve_trip_table
from ridelake.model.weather import (
    DAILY_WEATHER,
    MEASURES,
    WEATHER_HISTORY,
    aggregate_city_weather,
)
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.session import run_concurrently
from ridelake.sources.store import TableStore
from ridelake.sources.tables import read_table


def read_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per trip, with either the raw document `v` or the typed columns."""
    snapshot = TableStore(spark, data_dir).snapshot()
    return (
        snapshot.read(resolve_trip_table(snapshot))
        if snapshot.version
        else read_table(spark, data_dir, TRIPS)
    )


def read_documents(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Read trip documents, partitioned for parallel parsing. `years` only prefilters; other years may remain."""
    return prefilter_by_years(
        repartition_small_scan(read_table(spark, data_dir, TRIPS), "tripid"), years
    )


def read_trips(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = TYPED_COLUMNS,
    years: Years = None,
) -> DataFrame:
    """Read `tripid` and the given typed columns. `years` only prefilters; other years may remain."""
    return TripModel(read_trip_table(spark, data_dir)).typed(ANALYST, columns, years)


def read_flat_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips with rider details in top-level columns, before nesting."""
    return read_table(spark, data_dir, FLAT_TRIPS)


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched station feed pages, partitioned for parallel parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "station_polls"), "poll_id"
    )


def read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regions, stations and neighborhoods listed in the feeds."""
    return feed_elements(read_table(spark, data_dir, "feeds"))


def read_stations(
    spark: SparkSession, data_dir: str, *, with_shapes: bool = False
) -> Lookup:
    """Read the station dimension as a lookup table."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if snapshot.version:
        return Lookup.of_stored(
            snapshot.read(STATIONS)
            if with_shapes
            else snapshot.read(STATIONS).drop("nhood_geo")
        )
    return Lookup.of(
        build_station_table(read_elements(spark, data_dir), with_shapes=with_shapes)
    )


def read_weather(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Read the city's daily weather."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if DAILY_WEATHER in snapshot.tables:
        return snapshot.read(DAILY_WEATHER).select(
            "state", "observation_date", "day_of_year", *measures
        )
    history = (
        snapshot.read(WEATHER_HISTORY)
        if snapshot.version
        else read_table(spark, data_dir, WEATHER_HISTORY)
    )
    return aggregate_city_weather(history, measures)


def read_model(
    spark: SparkSession,
    data_dir: str,
    *,
    weather: Sequence[str] = (),
    with_shapes: bool = False,
) -> TripModel:
    """Read trips, stations and any daily measures listed in `weather`. The dimensions are built concurrently."""
    dimension_loaders = [
        lambda: read_stations(spark, data_dir, with_shapes=with_shapes)
    ]
    if weather:
        dimension_loaders.append(
            lambda: Lookup.of(read_weather(spark, data_dir, weather))
        )
    return TripModel(
        read_trip_table(spark, data_dir), *run_concurrently(spark, dimension_loaders)
    )
