"""Window calculations over groups that may be too large for one task.

A window partitioned by a key sorts all rows of that key in one task. These operators split each group into blocks,
such as days, compute within each block, and then combine the results with a window over one or two rows per block.
The `block` expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_adjacent_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    output_col: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add the group's previous row (or next, if `following`) as the struct `output_col`; null if there is none."""
    row = F.struct(*[column for column in df.columns if column not in group_cols])
    shift, reverse_shift = (F.lead, F.lag) if following else (F.lag, F.lead)
    block_window = Window.partitionBy(*group_cols, block).orderBy(*order_cols)
    within_blocks = df.withColumns(
        {
            output_col: shift(row).over(block_window),
            "_far_end": reverse_shift(F.lit(1)).over(block_window).isNull(),
        }
    )
    is_unresolved = F.col(output_col).isNull()
    across_blocks = (
        within_blocks.where(is_unresolved | F.col("_far_end"))
        .withColumn(
            "_neighbor",
            shift(row).over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
        .where(is_unresolved)
        .select(*df.columns, F.col("_neighbor").alias(output_col))
    )
    return (
        within_blocks.where(~is_unresolved).drop("_far_end").unionByName(across_blocks)
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col`, and `group_total`. Null keys form groups too."""
    data_type = df.schema[value_col].dataType
    blocked = df.withColumn("_block", F.struct(*group_cols, block.alias("_number")))
    group_window = Window.partitionBy(
        *[f"_block.{column}" for column in group_cols] or [F.col("_block").isNull()]
    )
    preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_block",
            F.zeroifnull(F.sum("_sum").over(preceding_blocks_window))
            .cast(data_type)
            .alias("_offset"),
            F.sum("_sum").over(group_window).cast(data_type).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(value_col).over(running_window).cast(
        data_type
    )
    return (
        blocked.join(offsets, "_block")
        .withColumn("running_total", running_total)
        .drop("_block", "_offset")
    )


def compute_running_extremes(
    events: DataFrame, group_cols: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Compute the minimum and maximum running total of `up - down`, starting from zero and ordered by `moment`.

    Events with the same `moment` are applied together. For each group, returns the sums of `up` and `down`, the
    `lowest` and `highest` running total after any moment, and `highest_at`, when the maximum was first reached.

    Omit `block` if every group is known to fit in one task, which takes one shuffle instead of three.
    """
    totals = [F.sum("up").alias("up"), F.sum("down").alias("down")]
    net_change = F.expr("up - down")

    def aggregate_extremes(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        time_window = Window.partitionBy(*key_cols).orderBy("moment")
        running_window = time_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("_level", F.sum(net_change).over(running_window))
            .withColumn(
                "_record", F.max("_level").over(_cumulative_window(time_window, -1))
            )
            .groupBy(*key_cols)
            .agg(*totals, *_build_extreme_aggregates("_level", "_level", "moment"))
        )

    if block is None:
        return aggregate_extremes(events, group_cols)
    totals_by_moment = (
        events.groupBy(*group_cols, "moment").agg(*totals).withColumn("_block", block)
    )
    block_extremes = aggregate_extremes(totals_by_moment, [*group_cols, "_block"])

    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    block_offset = (
        F.sum(net_change).over(_cumulative_window(group_window, 0)) - net_change
    )
    adjusted_extremes = block_extremes.withColumns(
        {
            "_low": block_offset + F.col("lowest"),
            "_high": block_offset + F.col("highest"),
        }
    )
    return (
        adjusted_extremes.withColumn(
            "_record", F.max("_high").over(_cumulative_window(group_window, -1))
        )
        .groupBy(*group_cols)
        .agg(*totals, *_build_extreme_aggregates("_low", "_high", "highest_at"))
    )


def _cumulative_window(window: Window, offset: int) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _build_extreme_aggregates(
    low_col: str, high_col: str, time_col: str
) -> list[Column]:
    """Build min, max and time-of-max aggregates. The max first occurs at the last row above `_record`, the prior max."""
    return [
        F.min(low_col).alias("lowest"),
        F.max(high_col).alias("highest"),
        F.expr(
            f"max(if(_record IS NULL OR {high_col} > _record, {time_col}, NULL)) AS highest_at"
        ),
    ]
