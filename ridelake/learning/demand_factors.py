"""Estimate the effects of temperature, rain, wind and weekends on daily trip counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import is_weekend
from ridelake.learning.linear import INTERCEPT
from ridelake.reports.weather import join_daily_trip_totals

WEATHER_TERMS = ("temp_avg_c", "tot_precip_in", "wind_speed_mph")

# Relative tolerance below which standard deviations and eigenvalues are treated as rounding error.
_TOLERANCE = 1e-11


def fit_demand_regression(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Regress daily trip counts on weather and a weekend flag, using only days with complete weather data."""
    daily_df = join_daily_trip_totals(trips, weather.dropna(subset=list(WEATHER_TERMS)))
    daily_df = daily_df.withColumn(
        "weekend", is_weekend("observation_date").cast("double")
    )
    return fit_least_squares(
        daily_df, [*WEATHER_TERMS, "weekend"], "num_trips"
    ).withColumnRenamed("num_rows", "num_days")


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> DataFrame:
    """Fit ordinary least squares from means and covariances computed in a single pass.

    Returns `term`, `coefficient`, `num_rows` and `r_squared`. Coefficients are null if the solution is not unique.
    """
    columns = [*terms, target]
    covariance_exprs = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    mean_exprs = [f"avg({name})" for name in columns]
    moments = df.selectExpr(
        "count(*)",
        f"array({', '.join(mean_exprs)})",
        f"array({', '.join(covariance_exprs)})",
    ).first()
    solution = (
        _solve_normal_equations(np.array(moments[1]), np.array(moments[2]))
        if moments[0] > len(terms)
        else None
    )
    coefficients, r_squared = solution or ([None] * len(columns), None)

    coefficient_structs = [
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip([INTERCEPT, *terms], coefficients, strict=True)
    ]
    return df.sparkSession.range(1).select(
        F.inline(F.array(*coefficient_structs)),
        F.lit(moments[0]).cast("bigint").alias("num_rows"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: np.ndarray
) -> tuple[list[float], float | None] | None:
    """Solve the normal equations using the correlation matrix. The target is the last variable."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    std_devs = np.sqrt(covariance.diagonal())
    is_constant = std_devs <= _TOLERANCE * np.abs(means)
    if is_constant[:-1].any():
        return None
    scale = std_devs[:-1]
    target_covariance = covariance[:-1, -1]
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] <= _TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, target_covariance / scale) / scale
    r_squared = (
        None
        if is_constant[-1]
        else float(slopes @ target_covariance / covariance[-1, -1])
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r_squared
