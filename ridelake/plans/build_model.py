"""Build the queryable model from staged trip files, feeds and weather data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridelake.ingest.feeds import read_feed_files
from ridelake.ingest.trip_files import append_new_files
from ridelake.ingest.unload import open_trip_stage
from ridelake.maintenance.environments import build_dimensions
from ridelake.model.masking import ANALYST
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.model.views import TripModel
from ridelake.model.weather import WEATHER_HISTORY
from ridelake.reports.routes import routes_by_station_name
from ridelake.session import run_concurrently
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore
from ridelake.sources.tables import register_external_table


def build_model(
    spark: SparkSession,
    trip_folder: str,
    feed_folder: str,
    weather_table: str,
    store_path: str,
    *,
    feed_tags: Mapping[str, str] | None = None,
    role: str | None = ANALYST,
    year: int = 2020,
) -> DataFrame:
    """Load new trip files, rebuild stations and daily weather, and return the popular routes for `year`.

    Trips and dimensions are built concurrently and committed in one transaction. The provider's weather data is read
    as an external table. See `read_feed_files` for `feed_tags`. The model's views are then registered in the session,
    masked for `role`.
    """
    store = TableStore(spark, store_path)
    stage = open_trip_stage(spark, trip_folder)
    feeds = read_feed_files(Stage(spark, feed_folder), feed_tags)
    weather = register_external_table(spark, WEATHER_HISTORY, weather_table)
    with store.transaction() as txn:
        run_concurrently(
            spark,
            [
                lambda: append_new_files(txn, stage),
                lambda: build_dimensions(txn, feeds, weather),
            ],
        )
    model = TripModel.stored_in(store.snapshot())
    model.expose(role)
    return routes_by_station_name(
        model.typed(role, ["starttime", "duration", *ROUTE_COLUMNS], year),
        model.stations,
        year,
    )
