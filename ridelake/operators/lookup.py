"""Lookup joins that choose between broadcast and sort-merge based on the lookup table's size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from ridelake.operators.hot_keys import SALT, HotKeys
from ridelake.session import checkpointed, save_with_metrics

BROADCAST_LIMIT_SETTING = "spark.ridelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with upper estimates of its row count and each column's in-memory size.

    Within the broadcast limit, the large side is never shuffled. Above it, both sides are shuffled and hot keys are
    salted. `hubs` holds the lookup table's own hot keys and is set by `with_hubs_split`.
    """

    rows: DataFrame
    num_rows: int
    column_bytes: Mapping[str, int]
    hubs: HotKeys | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint `df` and collect its size metrics in the same pass."""
        return cls._measured(
            *save_with_metrics(checkpointed, df, **_build_size_aggregates(df))
        )

    @classmethod
    def of_stored(cls, df: DataFrame) -> Lookup:
        """Collect size metrics without checkpointing, for data that is cheap to read again."""
        aggregates = [
            aggregate.alias(name)
            for name, aggregate in _build_size_aggregates(df).items()
        ]
        return cls._measured(df, df.agg(*aggregates).first().asDict())

    @classmethod
    def of_numbers(cls, df: DataFrame, max_rows: int) -> Lookup:
        """Bound the size of an all-numeric DataFrame from `max_rows`, without running a Spark job."""
        if not all(isinstance(field.dataType, NumericType) for field in df.schema):
            raise TypeError(
                f"the size of {df.schema.simpleString()} does not follow from its rows"
            )
        return cls(df, max_rows, dict.fromkeys(df.columns, 8 * max_rows))

    @classmethod
    def _measured(cls, df: DataFrame, metrics: Mapping[str, int | None]) -> Lookup:
        return cls(
            df,
            metrics["_rows"],
            {name: metrics[f"_bytes_{name}"] or 0 for name in df.columns},
        )

    @property
    def size_bytes(self) -> int:
        """Estimated in-memory size of the table, in bytes."""
        return _ROW_OVERHEAD_BYTES * self.num_rows + sum(self.column_bytes.values())

    @property
    def is_empty(self) -> bool:
        """Whether the measured table had no rows."""
        return self.num_rows == 0

    @property
    def fits_in_memory(self) -> bool:
        """Whether the estimated size is within the broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def renamed(self, column_mapping: Mapping[str, str]) -> Lookup:
        """Select and rename the columns in `column_mapping`, dropping all others."""
        renamed_df = self.rows.selectExpr(
            *[f"`{old}` AS `{new}`" for old, new in column_mapping.items()]
        )
        return Lookup(
            renamed_df,
            self.num_rows,
            {new: self.column_bytes[old] for old, new in column_mapping.items()},
        )

    def select(self, *columns: str) -> Lookup:
        """Keep only the given columns."""
        return self.renamed({name: name for name in columns})

    def drop(self, *columns: str) -> Lookup:
        """Drop the given columns, ignoring any that do not exist."""
        return self.select(*[name for name in self.rows.columns if name not in columns])

    def where(self, condition: Column | str) -> Lookup:
        """Filter rows by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_hubs_split(self, on: Sequence[str], spread_by: Sequence[str]) -> Lookup:
        """Detect this table's hot keys, such as high-degree nodes, so that shuffled inner joins can salt them."""
        return (
            self
            if self.fits_in_memory
            else replace(self, hubs=HotKeys.of(self.rows, on, spread_by))
        )

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        where: Column | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `facts` (left) to this table (right) on equal, non-null `on` columns and the `where` condition.

        `how` is inner, left, left_semi or left_anti. A shuffle join first detects hot keys in `facts` and salts them
        using the `spread_by` columns. Without `spread_by`, skew in `facts` is left to adaptive query execution.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be the preserved side of a {how!r} join")
        lookup_df, join_keys = self.rows, list(on)
        if self.fits_in_memory:
            lookup_df = F.broadcast(lookup_df)
        else:
            _disable_union_output_partitioning(facts.sparkSession)
            if self.hubs and self.hubs.on == tuple(on) and how == "inner":
                facts, lookup_df, join_keys = (
                    self.hubs.copied(facts),
                    self.hubs.spread(lookup_df),
                    [*on, SALT],
                )
            elif spread_by and (hot_keys := HotKeys.of(facts, on, spread_by)):
                facts, lookup_df, join_keys = (
                    hot_keys.spread(facts),
                    hot_keys.copied(lookup_df),
                    [*on, SALT],
                )
            lookup_df = lookup_df.hint("merge")
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        keys_match = F.expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
        )
        joined = facts.join(
            lookup_df.withColumnsRenamed(key_aliases),
            keys_match if where is None else keys_match & where,
            how,
        )
        return joined.drop(SALT, *key_aliases.values())


def _disable_union_output_partitioning(spark: SparkSession) -> None:
    """Configure the session to shuffle after a union, as Spark did before 4.1.

    Shuffle joins can leave all branches of a union co-partitioned, which Spark 4.1 then relies on. If one of their
    exchanges is reused, the union loses that partitioning at runtime and the downstream operator gets the wrong rows.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def _build_size_aggregates(df: DataFrame) -> dict[str, Column]:
    sizes = {
        f"_bytes_{field.name}": _value_size_sql(f"`{field.name}`", field.dataType)
        for field in df.schema
    }
    return {
        "_rows": F.expr("count(*)"),
        **{name: F.expr(f"sum({size})") for name, size in sizes.items()},
    }


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = [
            _value_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("item", data_type.elementType)
        return f"24 + zeroifnull(aggregate({value_sql}, 0L, (total, item) -> total + {element_size}))"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, MapType | VariantType):
        return f"24 + coalesce(octet_length(to_json({value_sql})), 0)"
    return "8"
