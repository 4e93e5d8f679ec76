"""Spark SQL equivalents of the column functions. Spark inlines these SQL UDFs into the calling query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridelake.functions import geo
from ridelake.functions.numbers import ROUNDING_EPSILON, MAX_TRUNCATABLE_VALUE
from ridelake.functions.temperature import FREEZING_KELVIN
from ridelake.functions.times import CALENDAR_START

# Function signature -> SQL body. Order matters: a function can only call those defined before it.
NUMBER_FUNCTIONS = {
    "finite(x DOUBLE)": "if(abs(x) < double('inf'), x, NULL)",
    "cut(x DOUBLE, decimals INT)": f"""
        if(abs(x) < {MAX_TRUNCATABLE_VALUE}d,
           bigint((x + signum(x) * {ROUNDING_EPSILON}d) * pow(10, decimals)) / pow(10, decimals),
           x)""",
    "fahrenheit_to_celsius(x DOUBLE)": "cut((finite(x) - 32) * 5 / 9, 2)",
    "kelvin_to_celsius(x DOUBLE)": f"finite(x) - {FREEZING_KELVIN}d",
    "kelvin_to_fahrenheit(x DOUBLE)": "cut(kelvin_to_celsius(x) * 9 / 5 + 32, 2)",
    "nearest_integer(x DOUBLE)": "try_cast(round(x) AS bigint)",
}
TIME_FUNCTIONS = {
    "week_day(t TIMESTAMP_NTZ)": "dayofweek(t) - 1",
    "minutes_crossed(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ)": f"""
        (b - {CALENDAR_START}) div INTERVAL '1' MINUTE - (a - {CALENDAR_START}) div INTERVAL '1' MINUTE""",
    "truncate_time(grain STRING, t TIMESTAMP_NTZ)": """
        cast(if(grain IN ('hour', 'day'), date(t), trunc(date(t), grain)) AS timestamp_ntz)
            + make_dt_interval(0, if(grain = 'hour', hour(t), 0))""",
}
GEO_FUNCTIONS = {
    "point(lon DOUBLE, lat DOUBLE)": geo.point_sql("lon", "lat"),
    f"distance_m(a {geo.POINT_TYPE}, b {geo.POINT_TYPE})": geo.distance_sql("a", "b"),
    "to_shape(geometry VARIANT)": geo.shape_sql("geometry"),
    f"shape_contains(shape {geo.SHAPE_TYPE}, spot {geo.POINT_TYPE})": geo.shape_contains_sql(
        "shape", "spot"
    ),
}


def register_sql_functions(spark: SparkSession, *groups: dict[str, str]) -> None:
    """Register the given function groups (all by default) as session-scoped temporary functions."""
    for group in groups or (NUMBER_FUNCTIONS, TIME_FUNCTIONS, GEO_FUNCTIONS):
        for signature, body in group.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
