"""Queries that build the model's tables and views from a data directory.

Queries that write accept a table store directory and default to a temporary store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.model.enrichment import GEOMETRY_COLUMNS, TRIP_WEATHER_COLUMNS
from ridelake.model.inputs import (
    read_documents,
    read_elements,
    read_flat_trips,
    read_model,
    read_trip_table,
    read_trips,
)
from ridelake.model.masking import (
    ADMINISTRATOR,
    ANALYST,
    DEVELOPER,
    mask_for_role,
    count_unmasked_values,
    switch_role,
)
from ridelake.model.materialize import compute_daily_stats, materialize_by_start_time
from ridelake.model.nesting import trip_documents, with_serialization_details
from ridelake.model.paths import (
    TRIP_DOCUMENTS,
    count_path_values,
    prepare_for_shredding,
)
from ridelake.model.stations import STATIONS, build_station_table
from ridelake.model.trips import TRIPS, parse_trips
from ridelake.model.views import (
    TRIPS_WITH_STATIONS,
    TRIPS_WITH_WEATHER,
    TYPED_TRIPS,
    TripModel,
)
from ridelake.model.weather import (
    CITY_POSTAL_CODES,
    CITY_STATE,
    DAILY_WEATHER,
    WEATHER_HISTORY,
    aggregate_city_weather,
    coverage_by_country,
)
from ridelake.operators.rows import sample_rows, repartition_small_scan
from ridelake.sources.store import TableStore
from ridelake.sources.tables import (
    register_external_table,
    expose,
    read_table,
    table_path,
)

WATCHED_PATHS = {
    "START_STATION_ID": "integer",
    "BIKE.BIKE_TYPE": "text",
    "RIDER.MEMBER_TYPE": "text",
    "RIDER.PAYMENT.PHONE_TYPE": "text",
    "APP.VERSION": "text",
}


def typed_trips(
    spark: SparkSession, data_dir: str, *, role: str | None = ANALYST
) -> DataFrame:
    """Parse trip documents into sixteen typed columns and register the result as a temp view."""
    TripModel(read_trip_table(spark, data_dir)).expose(role)
    return spark.table(TYPED_TRIPS)


def masked_trips_by_role(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str] = (ADMINISTRATOR, DEVELOPER),
) -> DataFrame:
    """Return each typed trip once per role, masked for that role, to review the masking policies."""
    viewer_role = F.explode(F.lit(list(roles))).alias("viewer_role")
    return mask_for_role(
        read_trips(spark, data_dir).select(viewer_role, "*"), F.col("viewer_role")
    )


def switch_viewer_role(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str | None] = (DEVELOPER, ADMINISTRATOR, None, ANALYST),
) -> DataFrame:
    """Audit masking by counting the PII values visible to each role in the model's views and a derived view."""
    read_model(spark, data_dir, weather=TRIP_WEATHER_COLUMNS, with_shapes=True).expose(
        ANALYST
    )
    app_trips_sql = (
        f"SELECT * FROM {TRIPS_WITH_WEATHER} WHERE payment_type = 'pebbleos'"
    )
    spark.sql(f"CREATE OR REPLACE TEMP VIEW app_trips AS {app_trips_sql}")
    reports = []
    for step, role in enumerate(roles, 1):
        switch_role(spark, role)
        for view in (TYPED_TRIPS, TRIPS_WITH_STATIONS, TRIPS_WITH_WEATHER, "app_trips"):
            labels = {
                "switch_no": F.lit(step),
                "view_name": F.lit(view),
                "viewer_role": F.lit(role).cast("string"),
            }
            reports.append(
                count_unmasked_values(spark.table(view)).select(
                    *[v.alias(k) for k, v in labels.items()], "*"
                )
            )
    return reduce(DataFrame.union, reports)


def sample_trips(
    spark: SparkSession, data_dir: str, *, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of typed trips. Only the sampled documents are parsed."""
    return parse_trips(
        sample_rows(read_table(spark, data_dir, TRIPS), size, "tripid", seed)
    )


def sample_enriched_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 1000,
    seed: int = 0,
    role: str | None = ANALYST,
) -> DataFrame:
    """Return a uniform random sample of trips enriched with stations and weather, to preview the full model."""
    model = read_model(spark, data_dir, weather=TRIP_WEATHER_COLUMNS)
    return model.sampled(size, seed).enriched(role).drop(*GEOMETRY_COLUMNS)


def materialize_typed_trips(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Materialize typed trips clustered by start time and return daily statistics for the stored table."""
    return compute_daily_stats(
        materialize_by_start_time(read_trips(spark, data_dir), TableStore(spark, store))
    )


def query_document_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Mapping[str, str] = WATCHED_PATHS,
    store: str | None = None,
) -> DataFrame:
    """Count the values at the given JSON paths, using a shredded table to avoid reading full documents.

    The table is written first, unless it already exists in `store`.
    """
    table_store = TableStore(spark, store)
    if TRIP_DOCUMENTS not in table_store.snapshot().tables:
        table_store.replace(
            TRIP_DOCUMENTS, prepare_for_shredding(read_documents(spark, data_dir))
        )
    return count_path_values(table_store.read(TRIP_DOCUMENTS), paths)


def nest_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize flat trips as JSON documents, with extracted values and key lists for checking the output."""
    return with_serialization_details(
        trip_documents(
            repartition_small_scan(read_flat_trips(spark, data_dir), "starttime")
        )
    )


def weather_coverage(
    spark: SparkSession, data_dir: str, *, name: str = "provider_weather"
) -> DataFrame:
    """Register the provider's weather data as external table `name` and return its date coverage per country."""
    return coverage_by_country(
        register_external_table(spark, name, table_path(data_dir, WEATHER_HISTORY))
    )


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    postal_codes: Sequence[str] = CITY_POSTAL_CODES,
    state: str = CITY_STATE,
) -> DataFrame:
    """Return the city's daily weather in imperial and metric units and register it as a temp view."""
    history = read_table(spark, data_dir, WEATHER_HISTORY)
    return expose(
        aggregate_city_weather(history, postal_codes=postal_codes, state=state),
        DAILY_WEATHER,
    )


def build_stations(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rebuild the stored station table and return it without geometry columns."""
    stations = TableStore(spark, store).replace(
        STATIONS, build_station_table(read_elements(spark, data_dir))
    )
    return stations.drop("station_geo", "nhood_geo")


def trips_with_stations(
    spark: SparkSession, data_dir: str, *, role: str | None = ANALYST
) -> DataFrame:
    """Return trips joined to their start and end stations. The registered view also includes geometry columns."""
    read_model(spark, data_dir, with_shapes=True).expose(role)
    return spark.table(TRIPS_WITH_STATIONS).drop(*GEOMETRY_COLUMNS)


def trips_with_weather(
    spark: SparkSession, data_dir: str, *, role: str | None = ANALYST
) -> DataFrame:
    """Join trips to both stations and the weather on their start date, and register the result as a temp view."""
    read_model(spark, data_dir, weather=TRIP_WEATHER_COLUMNS, with_shapes=True).expose(
        role
    )
    return spark.table(TRIPS_WITH_WEATHER).drop(*GEOMETRY_COLUMNS)
