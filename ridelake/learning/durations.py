"""Predict ride duration.

Log duration in minutes is modeled as a linear function of distance, bike and rider features. Each route's mean
residual is added as a route effect, which captures factors such as detours or missing station coordinates.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import distance_m
from ridelake.functions.times import elapsed_seconds
from ridelake.learning import linear
from ridelake.learning.casual_riders import is_casual
from ridelake.model.enrichment import with_stations
from ridelake.model.stations import get_station_positions
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import Snapshot, TableStore

# Durations outside this range indicate docking errors or lost bikes.
MIN_MINUTES = 1
MAX_MINUTES = 180

_COEFFICIENTS_TABLE = "duration_model"
_POSITIONS_TABLE = "duration_model_positions"
_ROUTE_EFFECTS_TABLE = "duration_model_routes"

# Pseudocount of zero-residual rides that shrinks each route effect toward zero.
_PRIOR_RIDES = 3

_PREDICTORS = {
    "log_distance": "if(start_station_id != end_station_id, ln(kilometres + 0.1), 0)",
    "round_trip": "start_station_id = end_station_id",
    "off_the_map": "start_station_id != end_station_id AND kilometres IS NULL",
    "ebike": "lower(trim(bike_type)) = 'ebike'",
    "casual": "casual",
    "weekend": "weekday(starttime) >= 5",
    "rush_hour": "weekday(starttime) < 5 AND hour(starttime) IN (7, 8, 9, 16, 17, 18)",
}


def filter_valid_rides(trips: DataFrame) -> DataFrame:
    """Return rides with both station IDs and a valid duration, which is added as `actual_mins`."""
    with_duration = trips.dropna(subset=list(ROUTE_COLUMNS)).withColumn(
        "actual_mins", elapsed_seconds("starttime", "endtime") / 60
    )
    return with_duration.where(F.col("actual_mins").between(MIN_MINUTES, MAX_MINUTES))


def train(rides: DataFrame, stations: DataFrame, store: TableStore) -> None:
    """Fit the model on rides labeled with `actual_mins` and save it."""
    with store.transaction() as txn:
        txn.replace(_POSITIONS_TABLE, get_station_positions(stations))
        training_df = _with_features(rides, txn)
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        coefficients = txn.notes[_COEFFICIENTS_TABLE] = linear.fit(
            estimator, training_df, _PREDICTORS, "ln(actual_mins)"
        )
        residual_sum = F.sum(
            F.ln("actual_mins") - linear.score(coefficients, _PREDICTORS)
        )
        route_effect = F.round(residual_sum / (F.count("*") + _PRIOR_RIDES), 4)
        txn.replace(
            _ROUTE_EFFECTS_TABLE,
            training_df.groupBy(*ROUTE_COLUMNS).agg(route_effect.alias("route_effect")),
        )


def predict(rides: DataFrame, model: Snapshot) -> DataFrame:
    """Add `predicted_mins` using a saved model. The `endtime` column is not required."""
    route_effects = Lookup.of_stored(model.read(_ROUTE_EFFECTS_TABLE))
    scoring_df = route_effects.join_to(
        _with_features(rides, model), ROUTE_COLUMNS, "left", spread_by=["starttime"]
    )
    minutes = F.exp(
        linear.score(model.notes[_COEFFICIENTS_TABLE], _PREDICTORS)
        + F.zeroifnull("route_effect")
    )
    clamped_minutes = F.least(
        F.greatest(minutes, F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES)
    )
    return scoring_df.select(*rides.columns, clamped_minutes.alias("predicted_mins"))


def _with_features(rides: DataFrame, model: Snapshot) -> DataFrame:
    with_positions = with_stations(
        rides, Lookup.of_stored(model.read(_POSITIONS_TABLE))
    )
    return with_positions.withColumns(
        {"kilometres": distance_m("start_geo", "end_geo") / 1000, "casual": is_casual()}
    )
