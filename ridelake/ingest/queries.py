"""Queries that unload trips and process station polls from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import in_years
from ridelake.ingest import polls
from ridelake.ingest.unload import summarize_month_partitions, unload_trips
from ridelake.model.inputs import read_elements, read_flat_trips, read_polls, read_trips
from ridelake.sources.store import TableStore
from ridelake.sources.tables import read_table


def unload_trip_files(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Unload trips up to the start of the week of `as_of` (default: today) and summarize each month partition."""
    stage = unload_trips(
        read_flat_trips(spark, data_dir), TableStore(spark, store), as_of
    )
    return summarize_month_partitions(stage).drop("ebike_trips")


def upsert_polled_stations(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Backfill stations from the polls one year at a time and return all known stations, including retired ones."""
    table_store = TableStore(spark, store)
    station_polls = read_polls(spark, data_dir)
    years = (
        read_table(spark, data_dir, "station_polls")
        .agg(F.collect_set(F.year("fetched_at")))
        .first()[0]
    )
    for year in sorted(years) or [None]:
        polls.upsert_polls(
            station_polls.where(in_years("fetched_at", year)), table_store
        )
    return polls.with_retired_flag(
        table_store.read(polls.POLLED_STATIONS), read_elements(spark, data_dir)
    )


def station_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rebuild the stored history of station versions and their validity periods."""
    return TableStore(spark, store).replace(
        polls.STATION_HISTORY, polls.build_station_versions(read_polls(spark, data_dir))
    )


def trips_with_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its start station's name and capacity as of the trip's start time."""
    versions = polls.build_station_versions(read_polls(spark, data_dir)).drop(
        "station_lat", "station_lon"
    )
    return polls.with_station_version(
        read_trips(spark, data_dir, ["starttime", "start_station_id"]), versions
    )
