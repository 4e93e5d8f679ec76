"""Recurring job that incrementally updates a stored model and its daily summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import timestamp_ntz_literal
from ridelake.ingest.trip_files import append_new_files
from ridelake.maintenance.daily_summary import DAILY_SUMMARY, refresh_daily_summary
from ridelake.maintenance.typed_table import refresh_typed_table
from ridelake.maintenance.weather import upsert_readings
from ridelake.model.views import TYPED_TRIPS
from ridelake.model.weather import (
    DAILY_WEATHER,
    WEATHER_HISTORY,
    aggregate_city_weather,
)
from ridelake.session import run_concurrently
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore


def update_model(
    store: TableStore,
    stage: Stage,
    weather_updates: DataFrame,
    cutoff: datetime | str | None = None,
    *,
    prefix: str = "",
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Ingest the trip files and weather corrections that arrived before `cutoff`, and return the daily summary.

    The store must contain `stations` and `history_day`. A file's arrival time is its modification time, unless
    `arrivals` provides `file_path` and `arrived_at`. All changes are committed atomically, so an interrupted run leaves
    no partial state, and reruns are idempotent. If the store has a typed table, it is refreshed after the commit.
    """

    def filter_by_arrival(files: DataFrame) -> DataFrame:
        if arrivals is None:
            return files.where(F.col("modified_at") < timestamp_ntz_literal(cutoff))
        arrived_paths = (
            arrivals.where(F.col("arrived_at") < timestamp_ntz_literal(cutoff))
            .select("file_path")
            .distinct()
        )
        return files.join(arrived_paths, "file_path", "left_semi")

    def ingest_trips() -> None:
        previous_notes = dict(txn.notes)
        if not append_new_files(
            txn, stage, prefix, due=filter_by_arrival if cutoff else None
        ).files:
            txn.notes.update(previous_notes)

    def ingest_weather() -> None:
        published = (
            weather_updates.where(F.col("published_at") < timestamp_ntz_literal(cutoff))
            if cutoff
            else weather_updates
        )
        upsert_readings(txn, published)
        if DAILY_WEATHER not in base_snapshot.tables or not txn.unchanged_since(
            WEATHER_HISTORY, base_snapshot
        ):
            txn.replace(
                DAILY_WEATHER, aggregate_city_weather(txn.read(WEATHER_HISTORY))
            )

    with store.transaction() as txn:
        base_snapshot = store.snapshot(txn.version)
        run_concurrently(store.spark, [ingest_trips, ingest_weather])
        refresh_daily_summary(txn)
    if TYPED_TRIPS in txn.tables:
        refresh_typed_table(store)
    return txn.read(DAILY_SUMMARY)
