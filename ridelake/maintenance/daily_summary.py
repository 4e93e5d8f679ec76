"""Incrementally maintain a summary of trip counts and temperature by day and start borough.

Trip counts are stored separately from the weather, so new trip files are parsed without reprocessing existing ones,
and weather corrections require no trip parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numbers import snap_to_zero
from ridelake.model.enrichment import with_stations, with_weather
from ridelake.model.stations import STATIONS
from ridelake.model.trips import ROUTE_COLUMNS, TRIPS, parse_trips
from ridelake.model.weather import DAILY_WEATHER
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.reports.boroughs import get_borough
from ridelake.sources.store import Transaction

DAILY_SUMMARY = "daily_summary"

_COUNTS = "daily_borough_trips"
_AS_OF_NOTE = "daily_summary_as_of_version"


def refresh_daily_summary(tables: Transaction) -> None:
    """Refresh the summary from the trips, stations and daily weather. Must be called last in a transaction.

    Only trip files added or replaced since the last refresh are read, unless the stations changed.
    """
    previous = tables.earlier(tables.notes.get(_AS_OF_NOTE, 0))
    changed_tables = {
        name
        for name in (TRIPS, STATIONS, DAILY_WEATHER)
        if not tables.unchanged_since(name, previous)
    }
    if not changed_tables:
        return
    stations = Lookup.of_stored(
        tables.read(STATIONS).select("station_id", "borough_name")
    )
    if STATIONS in changed_tables:
        tables.replace(
            _COUNTS, _aggregate_deltas(_compute_deltas(tables.read(TRIPS), stations, 1))
        )
    elif TRIPS in changed_tables:
        added = tables.read_unshared(TRIPS, previous)
        removed = previous.read_unshared(TRIPS, tables)
        deltas = _compute_deltas(added, stations, 1).union(
            _compute_deltas(removed, stations, -1)
        )
        tables.replace(_COUNTS, _aggregate_deltas(tables.read(_COUNTS).union(deltas)))

    weather = Lookup.of_stored(
        tables.read(DAILY_WEATHER).select("observation_date", "temp_avg_c")
    )
    counts_with_weather = with_weather(
        tables.read(_COUNTS).withColumn("starttime", F.col("start_day")), weather
    )
    measures = F.sum("num_trips").alias("num_trips"), snap_to_zero(
        F.avg("temp_avg_c")
    ).alias("temp_avg_c")
    tables.replace(
        DAILY_SUMMARY,
        counts_with_weather.groupBy("start_day", "borough").agg(*measures),
    )
    tables.notes[_AS_OF_NOTE] = tables.version + 1


def _compute_deltas(documents: DataFrame, stations: Lookup, sign: int) -> DataFrame:
    trips = parse_trips(
        repartition_small_scan(documents.select("tripid", "v"), "tripid"),
        ["starttime", *ROUTE_COLUMNS],
    )
    delta = F.lit(sign).cast("long").alias("num_trips")
    return with_stations(trips, stations).select(
        F.to_date("starttime").alias("start_day"), get_borough("start"), delta
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("start_day", "borough")
        .agg(F.sum("num_trips").alias("num_trips"))
        .where("num_trips > 0")
    )
