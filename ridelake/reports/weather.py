"""Reports on ridership by weather conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import snap_to_zero
from ridelake.functions.times import Years, in_years, truncate_time
from ridelake.reports.volumes import trip_totals


def volume_and_temperature(
    enriched: DataFrame, grains: Sequence[str], years: Years
) -> DataFrame:
    """Return trip count and mean temperature per period, each scaled by its maximum so they can share an axis.

    Trips are pre-aggregated once, by hour or day, and every grain is rolled up from those totals.
    """
    base_grain = "hour" if "hour" in grains else "day"
    totals = (
        enriched.where(in_years("starttime", years))
        .groupBy(truncate_time(base_grain, "starttime").alias("period"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("temp_avg_c").alias("degrees"),
            F.count("temp_avg_c").alias("known"),
        )
    )
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"), truncate_time(grain, "period").alias("bucket")
        )
        for grain in grains
    ]
    mean_temperature = snap_to_zero(F.try_divide(F.sum("degrees"), F.sum("known")))
    periods = (
        totals.select("*", F.inline(F.array(*buckets)))
        .groupBy("grain", "bucket")
        .agg(F.sum("trips").alias("num_trips"), mean_temperature.alias("avg_temp"))
    )
    return scale_by_maximum(periods, ["num_trips", "avg_temp"], within="grain")


def scale_by_maximum(
    periods: DataFrame, columns: Sequence[str], within: str
) -> DataFrame:
    """Divide each column by its maximum per `within` group (null if the maximum is 0). Groups have one row per period."""
    window = Window.partitionBy(within)
    return periods.withColumns(
        {
            name: snap_to_zero(F.try_divide(name, F.max(name).over(window)))
            for name in columns
        }
    )


def join_daily_trip_totals(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each day's `trip_totals` onto the daily weather."""
    daily_totals = trip_totals(trips, F.to_date("starttime").alias("observation_date"))
    return weather.join(daily_totals, "observation_date", "left").fillna(
        0, ["num_trips"]
    )


def ridership_by_conditions(
    trips: DataFrame, weather: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Return trips per day and mean duration per temperature band, split by wet and dry days."""
    daily_ridership = join_daily_trip_totals(
        trips, weather.dropna(subset=["temp_avg_c", "tot_precip_mm"])
    )
    band = F.floor(F.round("temp_avg_c", 6) / band_degrees) * band_degrees
    return daily_ridership.groupBy(
        band.cast("int").alias("temp_band_c"), F.expr("tot_precip_mm > 0").alias("wet")
    ).agg(
        F.count("*").alias("num_days"),
        F.sum("num_trips").alias("num_trips"),
        F.avg("num_trips").alias("trips_per_day"),
        F.try_divide(F.sum("minutes"), F.sum("timed_trips")).alias("avg_duration_mins"),
    )
