"""Hot key detection and salting for skewed shuffle joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import checkpointed, save_with_metrics

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the join keys with more rows than an average shuffle partition, grouped by salt bucket count.

    Salt one side of a join with `spread`, replicate the other with `copied`, then join on `on` and `SALT`. All other
    keys get salt 0 and are never replicated. There are fewer hot keys than partitions. Falsy if there are none.
    """

    on: tuple[str, ...]
    spread_by: tuple[str, ...]
    key: Column
    by_parts: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str], spread_by: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per join key, including null keys."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = F.xxhash64(
            *[F.col(f"`{name}`").try_cast(df.schema[name].dataType) for name in on]
        )
        key_counts, metrics = save_with_metrics(
            lambda counts: checkpointed(counts.where("count > 1")),
            df.groupBy(key_hash.alias("key")).count(),
            rows=F.zeroifnull(F.sum("count")),
        )
        rows_per_partition = metrics["rows"] / num_partitions
        hashes_by_bucket_count = defaultdict(list)
        for hash_value, count in key_counts.where(
            F.col("count") > rows_per_partition
        ).collect():
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(count / rows_per_partition))
            ].append(hash_value)
        return cls(tuple(on), tuple(spread_by), key_hash, hashes_by_bucket_count)

    def __bool__(self) -> bool:
        return bool(self.by_parts)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the `spread_by` columns."""
        return df.withColumn(SALT, F.pmod(F.hash(*self.spread_by), self._parts()))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._parts() - 1)))

    def _parts(self) -> Column:
        return F.coalesce(
            *[
                F.when(self.key.isin(hashes), num_buckets)
                for num_buckets, hashes in self.by_parts.items()
            ],
            F.lit(1),
        )
