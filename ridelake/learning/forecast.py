"""Forecast daily departures per station.

Station-level counts are too sparse to estimate seasonal or weather effects, so a Poisson regression forecasts the
system-wide total. The total is then allocated to stations by their recent shares of weekday and weekend trips.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.analytics.seasons import departures
from ridelake.functions.times import is_weekend
from ridelake.learning import linear
from ridelake.session import checkpointed, scratch_table

logger = logging.getLogger(__name__)

WEATHER_COLUMNS = ("temp_avg_c", "tot_precip_in", "wind_speed_mph")

_HALF_LIFE_DAYS = 270
# Estimating seasonality takes years of data, so the system-wide model uses a longer half-life.
_DAY_WEIGHT = "pow(0.5, greatest(age, 0) / 730)"
# Days without trips are zero-filled for up to this many days after a trip. After that, the system is assumed closed.
_MAX_INACTIVE_DAYS = 28
# The regression has diverged if a prediction exceeds this multiple of the historical daily maximum.
_DIVERGENCE_FACTOR = 10
# Pseudocount that shrinks a station's weekday and weekend shares toward its overall share.
_PRIOR_TRIPS = 10

_SEASONAL_PHASE = "2 * pi() * dayofyear(day) / 365.25"
_PREDICTORS = {
    # The trend levels off in the distant past and is not extrapolated into the future.
    "trend": _DAY_WEIGHT,
    "weekend": "weekend",
    "season_sin": f"sin({_SEASONAL_PHASE})",
    "season_cos": f"cos({_SEASONAL_PHASE})",
    "no_weather": "temp_avg_c IS NULL",
    "no_weather_sin": f"if(temp_avg_c IS NULL, sin({_SEASONAL_PHASE}), 0)",
    "no_weather_cos": f"if(temp_avg_c IS NULL, cos({_SEASONAL_PHASE}), 0)",
    "temperature": "temp_avg_c / 10",
    "temperature_squared": "pow(temp_avg_c / 10, 2)",
    "rain": "sqrt(abs(tot_precip_in))",
    "wind": "wind_speed_mph / 10",
}


def forecast_departures(
    trips: DataFrame, weather: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return predicted and actual daily departures per station from `first_day` through `last_day`.

    Trains only on trips before `first_day` and covers every station with a departure before that date.
    """
    daily_counts = scratch_table(
        departures(trips)
        .groupBy("station_id", F.to_date("starttime").alias("day"))
        .agg(F.count("*").alias("trips"))
    )
    history = _with_calendar_features(daily_counts, first_day).where("age > 0")
    forecast_df = (
        _compute_station_shares(history)
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .join(_forecast_system_trips(history, weather, first_day, last_day), "day")
    )
    return forecast_df.join(daily_counts, ["station_id", "day"], "left").selectExpr(
        "station_id",
        "day AS forecast_day",
        "zeroifnull(trips) AS actual_trips",
        "round(system_trips * if(weekend, weekend_share, weekday_share), 6) AS predicted_trips",
    )


def _with_calendar_features(df: DataFrame, first_day: date) -> DataFrame:
    return df.withColumns(
        {"age": F.datediff(F.lit(first_day), "day"), "weekend": is_weekend("day")}
    )


def _forecast_system_trips(
    history: DataFrame, weather: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast `system_trips` for each `day`, falling back to the weighted mean if the regression diverges."""
    daily_totals = history.groupBy("day").agg(F.sum("trips").alias("trips"))
    active_days = daily_totals.select(
        F.explode(F.sequence("day", F.date_add("day", _MAX_INACTIVE_DAYS))).alias("day")
    )
    forecast_days = history.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    calendar = _with_calendar_features(
        active_days.union(forecast_days).where(F.col("day") <= last_day).distinct(),
        first_day,
    )
    mean_exprs = [F.avg(name).alias(name) for name in WEATHER_COLUMNS]
    daily_weather = weather.groupBy(F.col("observation_date").alias("day")).agg(
        *mean_exprs
    )
    daily_df = checkpointed(
        calendar.join(daily_totals, "day", "left")
        .join(daily_weather, "day", "left")
        .fillna(0, "trips")
    )
    training_df = daily_df.where(f"age > 0 AND {_DAY_WEIGHT} > 0")
    scoring_df = daily_df.where("age <= 0")

    estimator = GeneralizedLinearRegression(
        family="poisson", regParam=1e-3, weightCol="weight"
    )
    prediction = F.exp(
        linear.score(
            linear.fit(estimator, training_df, _PREDICTORS, "trips", _DAY_WEIGHT),
            _PREDICTORS,
        )
    )
    max_trips, weighted_mean = training_df.selectExpr(
        "max(trips)", f"sum(trips * {_DAY_WEIGHT}) / sum({_DAY_WEIGHT})"
    ).first()
    if not scoring_df.where(
        prediction > _DIVERGENCE_FACTOR * (max_trips or 0)
    ).isEmpty():
        logger.warning(
            "the regression of daily trips diverged; forecasting the recent mean of %s instead",
            weighted_mean,
        )
        prediction = F.lit(weighted_mean or 0.0)
    return scoring_df.select("day", "weekend", prediction.alias("system_trips"))


def _compute_station_shares(history: DataFrame) -> DataFrame:
    """Compute each station's `weekday_share` and `weekend_share` of departures, with exponential time decay."""
    weighted_trips = f"trips * pow(0.5, age / {_HALF_LIFE_DAYS})"
    station_totals = history.groupBy("station_id").agg(
        F.expr(f"sum({weighted_trips}) AS overall"),
        F.expr(f"sum(if(weekend, 0, {weighted_trips})) AS weekday"),
        F.expr(f"sum(if(weekend, {weighted_trips}, 0)) AS weekend"),
    )
    system_totals = station_totals.agg(
        *[F.sum(name).alias(name) for name in ("overall", "weekday", "weekend")]
    ).first()
    overall_share = F.try_divide("overall", F.lit(system_totals.overall or 0))
    weight = F.col("overall") / (F.col("overall") + _PRIOR_TRIPS)

    def smoothed_share(day_type: str) -> Column:
        raw_share = F.try_divide(day_type, F.lit(system_totals[day_type] or 0))
        return F.coalesce(
            weight * raw_share + (1 - weight) * overall_share, overall_share, F.lit(0.0)
        ).alias(f"{day_type}_share")

    return station_totals.select(
        "station_id", smoothed_share("weekday"), smoothed_share("weekend")
    )
