"""Create a development environment with masked PII and publish its dimensions to production."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ridelake.ingest.feeds import store_feed_elements
from ridelake.model.masking import DEVELOPER, mask_for_role
from ridelake.model.stations import STATIONS, build_station_table
from ridelake.model.trips import parse_trips
from ridelake.model.views import DIMENSIONS, TYPED_TRIPS
from ridelake.model.weather import DAILY_WEATHER, aggregate_city_weather
from ridelake.session import run_concurrently
from ridelake.sources.store import TableStore, Transaction


def copy_for_development(
    documents: DataFrame, non_pii_tables: Mapping[str, DataFrame], dev_store: TableStore
) -> None:
    """Overwrite the development tables with masked typed trips and copies of the non-PII tables.

    Raw documents are not copied. Nothing is committed unless every copy's row count matches its source.
    """
    with dev_store.transaction() as tables:
        tables.replace_all(
            {
                **non_pii_tables,
                TYPED_TRIPS: mask_for_role(parse_trips(documents), DEVELOPER),
            }
        )
        sources = {**non_pii_tables, TYPED_TRIPS: documents}
        checks = [
            partial(_validate_row_count, name, source, tables.read(name))
            for name, source in sources.items()
        ]
        run_concurrently(dev_store.spark, checks)


def build_dimensions(
    tables: Transaction, feeds: DataFrame, weather_history: DataFrame
) -> None:
    """Rebuild the feed element, station and daily weather tables."""
    stations = build_station_table(store_feed_elements(tables, feeds))
    tables.replace_all(
        {STATIONS: stations, DAILY_WEATHER: aggregate_city_weather(weather_history)}
    )


def publish_dimensions(dev_store: TableStore, prod_store: TableStore) -> None:
    """Copy the dimensions to production in one commit. Trips are masked in development and are never published."""
    dev_snapshot = dev_store.snapshot()
    with prod_store.transaction() as tables:
        tables.replace_all({name: dev_snapshot.read(name) for name in DIMENSIONS})


def _validate_row_count(name: str, source: DataFrame, copy: DataFrame) -> None:
    expected_count = source.count()
    actual_count = copy.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the development copy of {name} has {actual_count} rows instead of {expected_count}"
        )
