"""Fleet analytics over flattened trips: station balances, relocations, bike utilization and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import (
    elapsed_seconds,
    period_number,
    elapsed_whole_seconds,
)
from ridelake.ingest.polls import with_station_version
from ridelake.model.trips import JOURNEY_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import select_from_distinct_rows
from ridelake.operators.sequences import compute_running_extremes, with_adjacent_row


def compute_daily_balance(flat: DataFrame, events_per_task: int = 100_000) -> DataFrame:
    """Compute each station's daily net flow and min/max running balance, starting from zero at midnight.

    Duplicate rows count once. Skewed station-days with more than `events_per_task` events are processed separately
    in hourly buckets, to avoid a large sort in a single task.
    """
    keys = ["station_id", "balance_day"]
    hot_keys = Lookup.of(
        _build_station_events(flat)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > events_per_task)
    )
    events = _build_station_events(select_from_distinct_rows(flat, JOURNEY_COLUMNS))
    balances = compute_running_extremes(
        hot_keys.join_to(events, keys, "left_anti"), keys
    )
    if not hot_keys.is_empty:
        balances = balances.unionByName(
            compute_running_extremes(
                hot_keys.join_to(events, keys, "left_semi"), keys, F.hour("moment")
            )
        )
    return balances.selectExpr(
        "station_id",
        "balance_day",
        "down AS departures",
        "up AS arrivals",
        "up - down AS net_flow",
        "least(lowest, 0) AS min_balance",
        "greatest(highest, 0) AS max_balance",
    )


def _build_station_events(rides: DataFrame) -> DataFrame:
    departure = "start_station_id, starttime, 0, 1"
    arrival = "end_station_id, endtime, 1, 0"
    return (
        rides.selectExpr(
            f"stack(2, {departure}, {arrival}) AS (station_id, moment, up, down)"
        )
        .dropna()
        .withColumn("balance_day", F.to_date("moment"))
    )


def compare_swing_to_capacity(
    flat: DataFrame, station_versions: DataFrame
) -> DataFrame:
    """Compare each station's daily swing (max minus min balance) with its dock capacity as of the start of that day.

    If the swing exceeds capacity, the station needs rebalancing that day regardless of its starting inventory.
    """
    daily_swings = compute_daily_balance(flat).selectExpr(
        "station_id",
        "cast(balance_day AS timestamp_ntz) AS midnight",
        "max_balance - min_balance AS swing",
    )
    capacity_history = station_versions.select(
        "station_id", "station_capacity", "valid_from", "valid_to"
    )
    return (
        with_station_version(daily_swings, capacity_history, "station_id", "midnight")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS active_days"),
            F.expr("max(swing) AS largest_swing"),
            F.expr("count_if(swing > station_capacity) AS days_over_capacity"),
            F.expr("max(try_divide(swing, station_capacity)) AS peak_share_of_docks"),
        )
    )


def compute_daily_peak_concurrency(flat: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent rides and when it first occurred. Duplicate rows count once.

    Rides are split at midnight, so days are independent and can be processed in parallel.
    """
    ride_day_expr = "explode(sequence(date(starttime), date(endtime - INTERVAL 1 MICROSECOND))) AS ride_day"
    ride_days = select_from_distinct_rows(
        flat.where("endtime > starttime"), ["starttime", "endtime"]
    ).selectExpr("*", ride_day_expr)
    events = ride_days.selectExpr(
        "ride_day",
        "stack(2, greatest(starttime, cast(ride_day AS timestamp_ntz)), 1, 0, endtime, 0, 1) AS (moment, up, down)",
    ).where("date(moment) = ride_day")
    return compute_running_extremes(events, ["ride_day"], F.hour("moment")).selectExpr(
        "ride_day", "highest AS peak_rides", "highest_at AS peak_at", "up AS num_rides"
    )


def with_previous_ride(flat: DataFrame, rides_per_task: int = 100_000) -> DataFrame:
    """Return each distinct, complete ride with the same bike's preceding ride in a `previous` column.

    Skewed bike ids with more than `rides_per_task` rows, such as placeholder ids, are processed separately in hourly
    buckets, to avoid a large sort in a single task.
    """
    rides = (
        flat.select("bikeid", *JOURNEY_COLUMNS).dropna().where("endtime >= starttime")
    )
    ride_struct = F.struct(*JOURNEY_COLUMNS)
    hot_keys = Lookup.of(
        flat.groupBy("bikeid").count().dropna().where(F.col("count") > rides_per_task)
    )
    non_skewed_rides = (
        hot_keys.join_to(rides, ["bikeid"], "left_anti")
        .withColumn(
            "previous",
            F.lag(ride_struct).over(
                Window.partitionBy("bikeid").orderBy(*JOURNEY_COLUMNS)
            ),
        )
        .where(~F.col("previous").eqNullSafe(ride_struct))
    )
    if hot_keys.is_empty:
        return non_skewed_rides
    skewed_rides = hot_keys.join_to(rides, ["bikeid"], "left_semi").distinct()
    hour_bucket = period_number("hour", "starttime")
    return non_skewed_rides.unionByName(
        with_adjacent_row(
            skewed_rides, ["bikeid"], JOURNEY_COLUMNS, hour_bucket, "previous"
        )
    )


def find_relocations(flat: DataFrame) -> DataFrame:
    """Aggregate relocations per station pair: cases where a bike ends a ride at one station and next leaves another."""
    is_relocated = (
        "starttime >= previous.endtime AND start_station_id != previous.end_station_id"
    )
    relocations = with_previous_ride(flat).where(is_relocated)
    return relocations.groupBy(
        F.col("previous.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
    ).agg(
        F.count("*").alias("num_moves"),
        F.count_distinct("bikeid").alias("num_bikes"),
        (F.avg(elapsed_seconds("previous.endtime", "starttime")) / 3600).alias(
            "avg_idle_hours"
        ),
    )


def compute_bike_utilization(flat: DataFrame) -> DataFrame:
    """Compute each bike's distinct ride count, active days, ride hours and longest idle time between rides."""
    is_first_ride_of_day = "NOT date(starttime) <=> date(previous.starttime)"
    idle_seconds = F.when(
        F.expr("starttime >= previous.endtime"),
        elapsed_whole_seconds("previous.endtime", "starttime"),
    )
    return (
        with_previous_ride(flat)
        .groupBy("bikeid")
        .agg(
            F.count("*").alias("num_rides"),
            F.count_if(F.expr(is_first_ride_of_day)).alias("active_days"),
            (F.sum(elapsed_whole_seconds("starttime", "endtime")) / 3600).alias(
                "ride_hours"
            ),
            (F.max(idle_seconds) / 3600).alias("longest_idle_hours"),
        )
    )
