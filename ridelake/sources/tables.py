"""Schemas and readers for raw tables, each a Parquet file or folder named `<table>.parquet` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RIDER_SCHEMA = (
    "riderid bigint, first_name string, last_name string, email string, gender string, phone_type string, "
    "phone_num string, cc_type string, cc_num string, member_type string, dob date"
)
_WEATHER_SCHEMA = (
    "postal_code string, country string, date_valid_std date, doy_std bigint, min_temperature_air_2m_f double, "
    "max_temperature_air_2m_f double, avg_temperature_air_2m_f double, tot_precipitation_in double, "
    "tot_snowfall_in double, tot_snowdepth_in double, avg_wind_direction_100m_deg double, "
    "avg_wind_speed_100m_mph double"
)

SCHEMAS = {
    "trips": "tripid bigint, v string",
    "flat_trips": (
        "starttime timestamp_ntz, endtime timestamp_ntz, start_station_id bigint, end_station_id bigint, "
        f"bikeid string, bike_type string, payment_type string, {RIDER_SCHEMA}"
    ),
    "trip_changes": (
        "change_id bigint, batch_no bigint, change_kind string, is_update boolean, tripid bigint, v string"
    ),
    "feeds": "feed_url string, feed_type string, payload string",
    "station_polls": "poll_id bigint, feed_url string, fetched_at timestamp_ntz, payload string",
    "history_day": _WEATHER_SCHEMA,
    "weather_updates": f"update_id bigint, published_at timestamp_ntz, {_WEATHER_SCHEMA}",
    "query_log": (
        "query_id bigint, user_name string, query_tag string, start_time timestamp_ntz, elapsed_ms bigint, "
        "query_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def expose(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view for `spark.sql` and `spark.table`."""
    df.createOrReplaceTempView(name)
    return df


def register_external_table(
    spark: SparkSession, name: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Register an external table as a temporary view without copying its data."""
    return expose(spark.read.format(file_format).load(location), name)
