"""Registry of streaming jobs, each of which ingests Parquet files from one input folder into one store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridelake.model.stations import STATIONS
from ridelake.model.trips import FLAT_TRIPS, TRIPS
from ridelake.model.weather import DAILY_WEATHER, WEATHER_HISTORY
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import TableStore
from ridelake.streaming import aggregates, sessions, trips, weather
from ridelake.streaming.runner import StreamJob, watch_table


def _build_enrichment_job(documents: DataFrame, store: TableStore) -> StreamJob:
    snapshot = store.snapshot()
    stations, daily_weather = (
        Lookup.of_stored(snapshot.read(name)) for name in (STATIONS, DAILY_WEATHER)
    )
    return trips.enrich(documents, stations, daily_weather, store)


def _build_replication_job(changes: DataFrame, store: TableStore) -> StreamJob:
    return trips.replicate(store.read(TRIPS).select("tripid", "v"), changes, store)


def _build_weather_job(updates: DataFrame, store: TableStore) -> StreamJob:
    return weather.follow_weather(store.read(WEATHER_HISTORY), updates, store)


# Job name -> (raw table that defines the input schema, job factory).
JOBS: dict[str, tuple[str, Callable[[DataFrame, TableStore], StreamJob]]] = {
    "departures": (FLAT_TRIPS, aggregates.count_departures),
    "bikes": (FLAT_TRIPS, aggregates.track_bikes),
    "sessions": (FLAT_TRIPS, sessions.track_sessions),
    "distinct": (FLAT_TRIPS, trips.drop_repeats),
    "enrich": (TRIPS, _build_enrichment_job),
    "replica": ("trip_changes", _build_replication_job),
    "weather": ("weather_updates", _build_weather_job),
}


def create_stream_job(
    name: str, input_dir: str, store: TableStore, max_bytes_per_batch: int | None = None
) -> StreamJob:
    """Create a streaming job by name.

    `enrich` requires the store's dimension tables, `replica` its `trips` table, and `weather` its `history_day` table.
    """
    table, build_job = JOBS[name]
    return build_job(
        watch_table(store.spark, input_dir, table, max_bytes_per_batch), store
    )
