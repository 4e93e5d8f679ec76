"""Daily city weather, aggregated from a provider's readings per postal code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numbers import truncate, snap_to_zero, finite_or_null
from ridelake.functions.temperature import fahrenheit_to_celsius

DAILY_WEATHER = "daily_weather"
WEATHER_HISTORY = "history_day"

# The city's representative postal codes and state label.
CITY_POSTAL_CODES = ("10257", "10060", "10128", "07307", "10456")
CITY_STATE = "New York"

# Unit conversion factors.
KPH_PER_MPH = 1.61
MM_PER_INCH = 25.4

# Source column averaged for each daily measure, grouped by conversion: none, Celsius or metric scaling.
_UNCONVERTED_MEASURES = {
    "temp_min_f": "min_temperature_air_2m_f",
    "temp_max_f": "max_temperature_air_2m_f",
    "temp_avg_f": "avg_temperature_air_2m_f",
    "tot_precip_in": "tot_precipitation_in",
    "tot_snowfall_in": "tot_snowfall_in",
    "tot_snowdepth_in": "tot_snowdepth_in",
    "wind_dir": "avg_wind_direction_100m_deg",
    "wind_speed_mph": "avg_wind_speed_100m_mph",
}
_CELSIUS_MEASURES = {
    "temp_min_c": "min_temperature_air_2m_f",
    "temp_max_c": "max_temperature_air_2m_f",
    "temp_avg_c": "avg_temperature_air_2m_f",
}
_METRIC_MEASURES = {
    "wind_speed_kph": ("avg_wind_speed_100m_mph", KPH_PER_MPH),
    "tot_precip_mm": ("tot_precipitation_in", MM_PER_INCH),
    "tot_snowfall_mm": ("tot_snowfall_in", MM_PER_INCH),
    "tot_snowdepth_mm": ("tot_snowdepth_in", MM_PER_INCH),
}
MEASURES = (
    "temp_min_f",
    "temp_max_f",
    "temp_avg_f",
    *_CELSIUS_MEASURES,
    "tot_precip_in",
    "tot_snowfall_in",
    "tot_snowdepth_in",
    "wind_dir",
    "wind_speed_mph",
    *_METRIC_MEASURES,
)


def city_readings(
    history: DataFrame, postal_codes: Sequence[str] = CITY_POSTAL_CODES
) -> DataFrame:
    """Filter the provider's readings to the given postal codes, regardless of country."""
    return history.where(F.col("postal_code").isin(*postal_codes))


def aggregate_city_weather(
    history: DataFrame,
    measures: Sequence[str] = MEASURES,
    *,
    postal_codes: Sequence[str] = CITY_POSTAL_CODES,
    state: str = CITY_STATE,
) -> DataFrame:
    """Return daily rows with `state`, `observation_date`, `day_of_year` and the requested measures or `num_readings`.

    Averages ignore null and non-finite readings. Celsius is truncated to two decimals per reading, and other metric
    units to one decimal after averaging. `wind_dir` is not a circular mean, so 350 and 10 degrees average to 180.
    """
    agg_exprs, output_exprs = [], []
    for name in measures:
        if name == "num_readings":
            agg_expr, output_expr = F.count("*"), F.col(name)
        elif name in _METRIC_MEASURES:
            source_column, factor = _METRIC_MEASURES[name]
            agg_expr = F.avg(finite_or_null(source_column) * factor)
            output_expr = truncate(name, 1)
        elif name in _CELSIUS_MEASURES:
            agg_expr = F.avg(fahrenheit_to_celsius(_CELSIUS_MEASURES[name]))
            output_expr = snap_to_zero(name)
        else:
            agg_expr = F.avg(finite_or_null(_UNCONVERTED_MEASURES[name]))
            output_expr = snap_to_zero(name)
        agg_exprs.append(agg_expr.alias(name))
        output_exprs.append(output_expr.alias(name))
    group_keys = [
        F.col("date_valid_std").alias("observation_date"),
        F.col("doy_std").alias("day_of_year"),
    ]
    daily_df = city_readings(history, postal_codes).groupBy(*group_keys).agg(*agg_exprs)
    return daily_df.select(
        F.lit(state).alias("state"), "observation_date", "day_of_year", *output_exprs
    )


def coverage_by_country(history: DataFrame) -> DataFrame:
    """Return the provider's date range and row count for each country."""
    return history.groupBy("country").agg(
        F.min("date_valid_std").alias("from_date"),
        F.max("date_valid_std").alias("to_date"),
        F.count("*").alias("num_rows"),
    )
