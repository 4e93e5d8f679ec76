"""Run the models on the raw tables in a data directory, training on earlier trips and scoring later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import timestamp_ntz_literal
from ridelake.learning import (
    casual_riders,
    demand_factors,
    durations,
    forecast,
    station_clusters,
)
from ridelake.model.inputs import (
    read_elements,
    read_flat_trips,
    read_trips,
    read_weather,
)
from ridelake.model.stations import join_stations_to_regions
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.rows import repartition_small_scan
from ridelake.sources.store import TableStore


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in daily trips per degree Celsius, inch of rain and mph of wind, and on weekends."""
    weather = read_weather(spark, data_dir, demand_factors.WEATHER_TERMS)
    return demand_factors.fit_demand_regression(
        read_trips(spark, data_dir, ["starttime"]), weather
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: str = "2021-07-01",
    store: str | None = None,
) -> DataFrame:
    """Train and save the ride duration model, then score rides starting on or after `train_before`."""
    model_store = TableStore(spark, store)
    rides = durations.filter_valid_rides(
        repartition_small_scan(read_flat_trips(spark, data_dir), "starttime")
    )
    is_training = F.col("starttime") < timestamp_ntz_literal(train_before)
    durations.train(
        rides.where(is_training),
        join_stations_to_regions(read_elements(spark, data_dir)),
        model_store,
    )
    predictions = durations.predict(rides.where(~is_training), model_store.snapshot())
    return predictions.select(
        "starttime", "bikeid", *ROUTE_COLUMNS, "actual_mins", "predicted_mins"
    )


def casual_rider_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: str = "2021-07-01",
    store: str | None = None,
) -> DataFrame:
    """Train and save the casual rider classifier, then score unlabeled rides and those from `train_before` onward."""
    model_store = TableStore(spark, store)
    dated_rides = repartition_small_scan(
        read_flat_trips(spark, data_dir), "starttime"
    ).where("starttime IS NOT NULL")
    rides = dated_rides.withColumn("is_casual", casual_riders.is_casual())
    is_training = F.col("is_casual").isNotNull() & (
        F.col("starttime") < timestamp_ntz_literal(train_before)
    )
    casual_riders.train(rides.where(is_training), model_store)
    predictions = casual_riders.predict(
        rides.where(~is_training), model_store.snapshot()
    )
    return predictions.select(
        "starttime", "bikeid", "start_station_id", "is_casual", "p_casual"
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2021-10-01",
    last_day: str = "2021-12-31",
    store: str | None = None,
) -> DataFrame:
    """Forecast and store each station's daily departures from `first_day` through `last_day`."""
    weather = read_weather(spark, data_dir, forecast.WEATHER_COLUMNS)
    date_range = date.fromisoformat(first_day), date.fromisoformat(last_day)
    forecast_df = forecast.forecast_departures(
        read_flat_trips(spark, data_dir), weather, *date_range
    )
    return TableStore(spark, store).replace("station_demand_forecast", forecast_df)


def station_usage_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster stations by their hourly departure profiles."""
    profiles = station_clusters.build_hourly_profiles(read_flat_trips(spark, data_dir))
    return station_clusters.cluster_profiles(profiles, k, seed)
