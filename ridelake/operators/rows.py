"""General-purpose DataFrame helpers for projection, deduplication, ranking and sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName
from ridelake.functions.draws import random_fraction
from ridelake.functions.fingerprints import fingerprint


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column], *, lazily: bool = False
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a projected expression into every downstream filter and join key that references it, which can parse
    one document five times. It does not inline through a generator, so one is used to produce the columns.

    A generator evaluates every column, even unused ones. `lazily` makes the expressions nondeterministic instead, which
    also prevents inlining but allows column pruning. The tradeoff is that no predicate can be pushed below them. This
    suits views, where the downstream queries are not known in advance.
    """
    if lazily:
        return df.withColumns(
            {
                name: F.when(F.spark_partition_id() >= 0, value)
                for name, value in columns.items()
            }
        )
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def repartition_small_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle in expensive per-row work. Larger scans are not shuffled.

    Row groups are not splittable, so when all partitions come from a few files, only non-empty partitions are counted.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if (
        num_cores / 2 <= num_partitions <= 2 * num_cores
        and 0 < len(df.inputFiles()) < num_cores / 2
    ):
        num_partitions = len(df.select(F.spark_partition_id()).distinct().collect())
    return df.repartition(num_cores, key_col) if num_partitions < num_cores / 2 else df


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching nulls and the min/max range of `column` in `df`, for data skipping in another table."""
    low, high = (df.select(agg_func(column)).scalar() for agg_func in (F.min, F.max))
    return F.col(column).isNull() | F.col(column).between(low, high)


def select_from_distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows and select `columns`, shuffling only a fingerprint of the other columns."""
    other_cols_hash = fingerprint(*df.drop(*columns).columns)
    return (
        df.select(*columns, other_cols_hash["high"], other_cols_hash["low"])
        .distinct()
        .select(*columns)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the greatest `order_cols` per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_winner")
    )
    return latest.select(*key_cols, "_winner.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the top `k` rows per group, ranked from 1. Spark also applies the limit per partition before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def sample_rows(df: DataFrame, size: int, key_col: str, seed: int = 0) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hashes of the unique `key_col`, so the sample is independent of partitioning. A
    cutoff on the hash, evaluated on the key column alone, avoids parsing or sorting the remaining rows.
    """
    hash_fraction = random_fraction(seed, "sample", key_col)
    cutoff = (size + 6 * math.sqrt(size) + 10) / max(1, df.count())
    while cutoff < 1 and df.where(hash_fraction < cutoff).count() < size:
        cutoff *= 2
    return df.where(hash_fraction < cutoff).orderBy(hash_fraction, key_col).limit(size)
