"""Aggregates for every combination of dashboard filters, with an exact distinct count of bikes.

A cube with a distinct count would shuffle nearly every trip sixteen times. Instead, each bike gets one bitmap per
weekday, with a bit set for each hour in which it was ridden. Bitmaps are merged with a bitwise OR, and the distinct
count for an hour is the number of bikes with that bit set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import week_day
from ridelake.model.enrichment import OUTSIDE_CITY_LABEL
from ridelake.reports.boroughs import get_borough
from ridelake.session import checkpointed

DASHBOARD_ROLLUP = "dashboard_rollup"
FILTER_COLUMNS = ("start_year", "borough", "week_day", "hour_of_day")

_BIKE_GROUP_KEY = ("start_year", "borough", "bikeid")
_ACTIVE_HOURS_COLUMNS = {day: f"hours_on_{day}" for day in range(7)}
_HOURS_PER_DAY = 24
_ADDITIVE_MEASURES = {
    "num_trips": "count(*)",
    "ebike_trips": "count_if(bike_type = 'ebike')",
    "minutes": "sum(duration)",
    "timed_trips": "count(duration)",
}


def build_filter_cube(
    enriched: DataFrame, outside_label: str = OUTSIDE_CITY_LABEL
) -> DataFrame:
    """Compute trip count, distinct bikes and mean duration for all 16 grouping sets. A null filter means all values."""
    base_agg = checkpointed(_aggregate_cells_and_bike_hours(enriched, outside_label))
    trip_cube = (
        base_agg.where("week_day IS NOT NULL")
        .cube(*FILTER_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES])
    )
    bike_counts = _count_bikes(base_agg.where("bikeid IS NOT NULL"))
    return (
        trip_cube.unionByName(bike_counts, allowMissingColumns=True)
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.expr("sum(num_trips) AS num_trips"),
            F.expr("sum(ebike_trips) AS ebike_trips"),
            F.expr("zeroifnull(sum(num_bikes)) AS num_bikes"),
            F.expr("try_divide(sum(minutes), sum(timed_trips)) AS avg_duration_mins"),
        )
    )


def _aggregate_cells_and_bike_hours(
    enriched: DataFrame, outside_label: str
) -> DataFrame:
    """Compute finest-grain measures and each bike's active-hour bitmaps per year and borough in a single pass."""
    trips = (
        enriched.where("starttime IS NOT NULL")
        .withColumns(
            {
                "start_year": F.year("starttime"),
                "borough": get_borough("start", outside_label),
            }
        )
        .withColumns({"day": week_day("starttime"), "hour": F.hour("starttime")})
        .selectExpr("*", "day AS week_day", "hour AS hour_of_day")
    )
    bitmap_exprs = {
        name: f"bit_or(if(day = {day}, shiftleft(1, hour), 0))"
        for day, name in _ACTIVE_HOURS_COLUMNS.items()
    }
    agg_exprs = [
        F.expr(expr).alias(name)
        for name, expr in (_ADDITIVE_MEASURES | bitmap_exprs).items()
    ]
    return trips.groupingSets(
        [FILTER_COLUMNS, _BIKE_GROUP_KEY], *FILTER_COLUMNS, "bikeid"
    ).agg(*agg_exprs)


def _count_bikes(bike_bitmaps: DataFrame) -> DataFrame:
    """Count distinct bikes as `num_bikes` per filter combination, omitting combinations with no bikes."""
    grouping_sets = [
        ["bikeid"],
        ["start_year", "bikeid"],
        ["borough", "bikeid"],
        _BIKE_GROUP_KEY,
    ]
    stack_rows = [
        *(f"{day}, {name}" for day, name in _ACTIVE_HOURS_COLUMNS.items()),
        "NULL, " + " | ".join(_ACTIVE_HOURS_COLUMNS.values()),
    ]
    count_exprs = [
        *(f"sum(getbit(hours, {hour}))" for hour in range(_HOURS_PER_DAY)),
        "count(*)",
    ]
    return (
        bike_bitmaps.groupingSets(grouping_sets, *_BIKE_GROUP_KEY)
        .agg(*[F.bit_or(name).alias(name) for name in _ACTIVE_HOURS_COLUMNS.values()])
        .selectExpr(
            "start_year",
            "borough",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (week_day, hours)",
        )
        .where("hours != 0")
        .groupBy("start_year", "borough", "week_day")
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (hour, num_bikes)")
        .where("num_bikes > 0")
        .selectExpr(
            "start_year",
            "borough",
            "week_day",
            f"nullif(hour, {_HOURS_PER_DAY}) AS hour_of_day",
            "num_bikes",
        )
    )
