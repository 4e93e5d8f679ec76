"""Exact medians that, unlike Spark's `median`, never buffer a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.sequences import with_running_total


def compute_median_bounds(
    df: DataFrame, group_cols: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Return each group's non-null count (`num_values`) and `lower` and `upper` medians, equal if the count is odd.

    Counts each distinct value first, then computes cumulative counts in value blocks of width `block_width`.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_count"))
    )
    cumulative_counts = with_running_total(
        counts,
        "_count",
        group_cols,
        [value_col],
        F.floor(F.col(value_col) / block_width),
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("group_total").alias("num_values"),
        F.expr(
            f"min(if(2 * running_total >= group_total, {value_col}, NULL)) AS lower"
        ),
        F.expr(f"min(if(2 * running_total > group_total, {value_col}, NULL)) AS upper"),
    )


def with_median(
    totals: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    block_width: float,
    output_col: str,
) -> DataFrame:
    """Add the median of `value_col` in `df` to `totals`, which has one row per group. Null keys form groups too."""
    group_key = F.struct(*group_cols)
    bounds = compute_median_bounds(df, group_cols, value_col, block_width)
    medians = bounds.select(
        group_key.alias("_group"), F.expr("lower / 2 + upper / 2").alias(output_col)
    )
    return totals.join(medians, group_key == F.col("_group"), "left").drop("_group")
