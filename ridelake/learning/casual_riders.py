"""Classify rides as casual or member rides from time, station and trip features, without personal data.

The model is a logistic regression on statistics of earlier rides: target encodings of the stations and the hour,
and the ride's duration relative to its route average.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.analytics.riders import membership
from ridelake.functions.times import elapsed_seconds
from ridelake.learning import linear
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import Snapshot, TableStore

CASUAL_MEMBERSHIPS = ("day ticket", "one ride")

_VALID_MINUTES_RANGE = (0.5, 240)

_COEFFICIENTS_TABLE = "casual_model"
_GROUP_STATS_TABLE = "casual_model_evidence"

# Groupings used to compute ride statistics, each keyed by a pair of integer SQL expressions.
_GROUPINGS = {
    "start": ("start_station_id", "0"),
    "end": ("end_station_id", "0"),
    "hour": ("hour(starttime)", "int(weekday(starttime) >= 5)"),
    "route": (
        "least(start_station_id, end_station_id)",
        "greatest(start_station_id, end_station_id)",
    ),
}
_TOTAL_COLUMNS = ("rides", "casual", "timed", "length")


def _smoothed_log_odds_sql(grouping: str) -> str:
    """Return SQL for a group's log odds of a casual ride, smoothed toward a prior probability of 25%."""
    casual_count, ride_count = (
        f"coalesce({grouping}_{stat} - own_{stat}, 0)" for stat in ("casual", "rides")
    )
    return f"ln(({casual_count} + 1) / ({ride_count} - {casual_count} + 3))"


_LEAVE_ONE_OUT_TIMED_COUNT = "(route_timed - own_timed)"
_PREDICTORS = {
    **{
        f"{grouping}_odds": _smoothed_log_odds_sql(grouping)
        for grouping in ("start", "end", "hour")
    },
    "length": "length",
    "slowness": f"(length * {_LEAVE_ONE_OUT_TIMED_COUNT} - (route_length - own_length)) / ({_LEAVE_ONE_OUT_TIMED_COUNT} + 1)",
    "round_trip": "start_station_id = end_station_id",
    "weekend": "weekday(starttime) >= 5",
    "ebike": "lower(trim(bike_type)) = 'ebike'",
    "paid_in_app": "lower(trim(payment_type)) LIKE 'a%'",
}


def is_casual() -> Column:
    """Return whether the membership type is casual, or null if it is missing."""
    return membership().isin(*CASUAL_MEMBERSHIPS)


def train(rides: DataFrame, store: TableStore) -> None:
    """Fit the model on rides labeled with `is_casual` and save it.

    Each ride is excluded from its own group statistics (leave-one-out) to prevent target leakage.
    """
    own_stats = {
        "rides": "1",
        "casual": "int(is_casual)",
        "timed": "int(length IS NOT NULL)",
        "length": "zeroifnull(length)",
    }
    training_df = _with_log_duration(rides).withColumns(
        {f"own_{stat}": F.expr(own_stats[stat]) for stat in _TOTAL_COLUMNS}
    )
    stack_args = ", ".join(
        f"'{name}', bigint({a}), bigint({b})" for name, (a, b) in _GROUPINGS.items()
    )
    group_stats = (
        training_df.selectExpr(
            "*", f"stack({len(_GROUPINGS)}, {stack_args}) AS (grouping, a, b)"
        )
        .groupBy("grouping", "a", "b")
        .agg(*[F.sum(f"own_{stat}").alias(stat) for stat in _TOTAL_COLUMNS])
    )
    with store.transaction() as txn:
        txn.replace(_GROUP_STATS_TABLE, group_stats)
        estimator = LogisticRegression(regParam=1e-3)
        txn.notes[_COEFFICIENTS_TABLE] = linear.fit(
            estimator, _with_group_stats(training_df, txn), _PREDICTORS, "is_casual"
        )


def predict(rides: DataFrame, model: Snapshot) -> DataFrame:
    """Add the predicted probability `p_casual` using a saved model."""
    scoring_df = _with_log_duration(rides).withColumns(
        {f"own_{stat}": F.lit(0) for stat in _TOTAL_COLUMNS}
    )
    probability = 1 / (
        1 + F.exp(-linear.score(model.notes[_COEFFICIENTS_TABLE], _PREDICTORS))
    )
    return _with_group_stats(scoring_df, model).select(
        *rides.columns, probability.alias("p_casual")
    )


def _with_log_duration(rides: DataFrame) -> DataFrame:
    """Add `length`, ln(minutes / 10) for valid durations, rounded to a multiple of 1/1024 so sums are exact."""
    with_minutes = rides.withColumn(
        "minutes", elapsed_seconds("starttime", "endtime") / 60
    )
    is_valid_duration = F.col("minutes").between(*_VALID_MINUTES_RANGE)
    return with_minutes.withColumn(
        "length",
        F.when(is_valid_duration, F.expr("rint(ln(minutes / 10) * 1024) / 1024")),
    )


def _with_group_stats(rides: DataFrame, model: Snapshot) -> DataFrame:
    stats_lookup = Lookup.of_stored(model.read(_GROUP_STATS_TABLE))
    for name, (a, b) in _GROUPINGS.items():
        column_mapping = {
            "a": "a",
            "b": "b",
            **{stat: f"{name}_{stat}" for stat in _TOTAL_COLUMNS},
        }
        group_stats = stats_lookup.where(f"grouping = '{name}'").renamed(column_mapping)
        keyed_rides = rides.selectExpr("*", f"bigint({a}) AS a", f"bigint({b}) AS b")
        rides = group_stats.join_to(
            keyed_rides, ["a", "b"], "left", spread_by=["starttime"]
        ).drop("a", "b")
    return rides
