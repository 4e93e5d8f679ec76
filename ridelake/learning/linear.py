"""Fit linear models with MLlib and score them with native column expressions.

A fitted model is a dictionary of coefficients keyed by predictor name. It is saved in a store's `notes`, in the same
commit as the tables it depends on. Scoring runs entirely in Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Round coefficients so that predictions do not depend on task completion order.
_DECIMALS = 6
_CERTAINTY = 1e9


def fit(
    estimator: Predictor,
    df: DataFrame,
    predictors: Mapping[str, str],
    label: str,
    weight: str = "1",
) -> dict[str, float]:
    """Fit `label` on the named SQL predictors, treating nulls as zero. Empty input yields all-zero coefficients.

    The `weight` expression is available to the estimator as the `weight` column.
    """
    training_df = df.select(
        array_to_vector(
            F.expr(f"array({', '.join(map(_double_or_zero_sql, predictors.values()))})")
        ).alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    ).persist()
    try:
        if training_df.isEmpty():
            return dict.fromkeys([INTERCEPT, *predictors], 0.0)
        model = estimator.fit(training_df)
    finally:
        training_df.unpersist()
    # Clamp the intercept, which is infinite for a classifier trained on a single class.
    values = [
        max(-_CERTAINTY, min(model.intercept, _CERTAINTY)),
        *model.coefficients.toArray().tolist(),
    ]
    return {
        name: round(value, _DECIMALS)
        for name, value in zip([INTERCEPT, *predictors], values, strict=True)
    }


def score(coefficients: Mapping[str, float], predictors: Mapping[str, str]) -> Column:
    """Return the intercept plus the weighted sum of the predictors. The result is never null."""
    terms = [
        f"{coefficients[name]}d * {_double_or_zero_sql(expression)}"
        for name, expression in predictors.items()
    ]
    return F.expr(" + ".join([f"{coefficients[INTERCEPT]}d", *terms]))


def _double_or_zero_sql(expression: str) -> str:
    return f"coalesce(double({expression}), 0)"
