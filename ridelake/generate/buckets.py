"""Weighted sampling: map random values to weight table buckets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.generate.weights import (
    FIELDS,
    CONDITIONING_FIELDS,
    TRIP_FIELDS,
    TRIP_TABLES,
    with_distribution,
)
from ridelake.operators.range_join import RangeIndex
from ridelake.operators.sequences import with_running_total


def build_probability_ranges(weights: DataFrame) -> RangeIndex:
    """Split the interval [0, 1) among each distribution's buckets in proportion to their `weight`.

    The stored `cum_weight` may be stale and is ignored. Weights are summed as decimals, so the ranges are exactly
    contiguous and every random value matches exactly one bucket.
    """
    trip_weights = with_distribution(
        weights.where(F.col("weight_table").isin(*TRIP_TABLES))
    ).selectExpr(
        "weight_table",
        "distribution",
        *TRIP_FIELDS,
        "cast(weight AS decimal(27,12)) AS weight",
    )
    cumulative_weights = with_running_total(
        trip_weights.where("weight > 0"),
        "weight",
        ["distribution"],
        [*TRIP_FIELDS, "weight"],
        F.col("start_station_id"),
    )
    low, high = (
        F.expr(f"double({bound}) / double(group_total)")
        for bound in ("running_total - weight", "running_total")
    )
    return RangeIndex.of(cumulative_weights, low, high)


def build_stored_ranges(weights: DataFrame) -> RangeIndex:
    """Build closed ranges from the stored `cum_weight`. Gaps drop sampled rows, and overlaps duplicate them."""
    return RangeIndex.of(
        weights,
        F.expr("round(cum_weight - weight, 9)"),
        F.expr("round(cum_weight, 9)"),
        closed=True,
    )


def sample_buckets(
    df: DataFrame, ranges: RangeIndex, random_values: Mapping[str, Column], key: str
) -> DataFrame:
    """Range-join each row to the bucket containing its random value, for each table in `random_values` in order.

    'hod' is conditioned on the weekday, so it must come after 'dow'. `key` must be a unique column of `df`.
    """
    for table, random_value in random_values.items():
        buckets = ranges.subset(F.col("weight_table") == table, FIELDS[table])
        df = buckets.join_to(
            df, random_value, CONDITIONING_FIELDS.get(table, ()), spread_by=[key]
        )
    return df
