"""Rounding and truncation functions whose semantics differ from a plain cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName, as_column

ZERO_TOLERANCE = 1e-9
ROUNDING_EPSILON = 0.5e-10
# Larger doubles have very little fractional precision, so they are not truncated.
MAX_TRUNCATABLE_VALUE = 1e12


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with zero to remove floating-point summation error."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(as_column(value))


def truncate(value: ColumnOrName, decimals: int) -> Column:
    """Truncate toward zero to `decimals` places (at most six), e.g. -1.239 becomes -1.23 at two places.

    The value is first rounded to ten places. Otherwise 0.29, stored as 0.28999..., would truncate to 0.28.
    """
    value, scale = as_column(value), 10**decimals
    scaled_value = (value * scale + F.signum(value) * (ROUNDING_EPSILON * scale)).cast(
        "bigint"
    )
    return F.when(F.abs(value) < MAX_TRUNCATABLE_VALUE, scaled_value / scale).otherwise(
        value
    )


def nearest_integer(value: ColumnOrName) -> Column:
    """Round half away from zero to a bigint. A plain cast would truncate instead."""
    return F.round(value).try_cast("bigint")


def truncate_mean(integers: ColumnOrName, decimals: int) -> Column:
    """Aggregate an integer column to its mean, truncated toward zero using exact arithmetic."""
    scale = 10**decimals
    return (
        F.call_function("div", F.sum(integers) * scale, F.nullifzero(F.count(integers)))
        / scale
    )
