"""Trip counts over the typed view: overall, by station and by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName
from ridelake.functions.times import truncate_time, week_day


def count_trips(trips: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Return `num_trips` per group, or a single total row if no grouping columns are given."""
    return trips.groupBy(*group_cols).agg(F.count("*").alias("num_trips"))


def trip_totals(trips: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Count trips per group. If `duration` is present, add its sum (`minutes`) and non-null count (`timed_trips`)."""
    agg_exprs = [F.count("*").alias("num_trips")]
    if "duration" in trips.columns:
        agg_exprs += [
            F.sum("duration").alias("minutes"),
            F.count("duration").alias("timed_trips"),
        ]
    return trips.groupBy(*group_cols).agg(*agg_exprs)


def sort_by_trip_count(counts: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by `num_trips` descending, then by `tie_breakers` with nulls last for a deterministic order."""
    return counts.orderBy(F.desc("num_trips"), *map(F.asc_nulls_last, tie_breakers))


def trips_per_station(trips: DataFrame, endpoint: str) -> DataFrame:
    """Count trips per station ID at the given `endpoint` ('start' or 'end'), busiest first."""
    station_id_col = f"{endpoint}_station_id"
    return sort_by_trip_count(count_trips(trips, station_id_col), station_id_col)


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Count trips per start day, in chronological order."""
    daily_counts = count_trips(
        trips, truncate_time("day", "starttime").alias("start_day")
    )
    return daily_counts.orderBy(F.asc_nulls_last("start_day"))


def trips_per_weekday(trips: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Count trips per day of the week (Sunday = 0)."""
    return count_trips(trips, week_day("starttime").alias("week_day"), *group_cols)


def trips_per_hour(trips: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Count trips per hour of the day."""
    return count_trips(trips, F.hour("starttime").alias("hour_of_day"), *group_cols)


def start_years(trips: DataFrame) -> DataFrame:
    """Return the distinct trip start years in ascending order."""
    return (
        trips.select(F.year("starttime").alias("start_year"))
        .distinct()
        .orderBy(F.asc_nulls_last("start_year"))
    )
