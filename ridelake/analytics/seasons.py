"""Seasonal trends per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import period_start_date

SMOOTHING_WEEKS = 4
WEEKS_PER_YEAR = 52


def departures(flat: DataFrame) -> DataFrame:
    """Select each trip's departure `station_id` and `starttime`, dropping rows where either is null."""
    return flat.selectExpr("start_station_id AS station_id", "starttime").where(
        "station_id IS NOT NULL AND starttime IS NOT NULL"
    )


def compute_weekly_trend(flat: DataFrame) -> DataFrame:
    """Compute gap-filled weekly departures per station, with a moving average and year-over-year ratio.

    Window functions run on weekly aggregates, so high-volume stations do not cause skew.
    """
    station_window = Window.partitionBy("station_id").orderBy("week_start")
    weekly_counts = (
        departures(flat)
        .groupBy(
            "station_id", period_start_date("week", "starttime").alias("week_start")
        )
        .count()
        .withColumn(
            "until",
            F.coalesce(F.lead("week_start").over(station_window) - 1, "week_start"),
        )
        .selectExpr(
            "station_id",
            "count",
            "posexplode(sequence(week_start, until, INTERVAL 7 DAYS)) AS (gap, week)",
        )
        .selectExpr(
            "station_id", "week AS week_start", "if(gap = 0, count, 0) AS num_trips"
        )
    )
    return weekly_counts.withColumns(
        {
            "moving_avg": F.avg("num_trips").over(
                station_window.rowsBetween(1 - SMOOTHING_WEEKS, 0)
            ),
            "year_ago_trips": F.lag("num_trips", WEEKS_PER_YEAR).over(station_window),
        }
    ).withColumn("growth", F.try_divide("num_trips", "year_ago_trips"))
