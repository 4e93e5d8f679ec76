"""Range join, implemented as an equi-join on bins to avoid a nested loop join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import with_columns_evaluated_once
from ridelake.session import checkpointed, save_with_metrics

_BINS_PER_RANGE = 4
_MAX_BINS = 2**40
_HELPER_COLUMNS = ("_low", "_high", "_bin")


@dataclass(frozen=True)
class _Bins:
    """Equal-width bins. Values outside [`first`, `last`] are clamped to the first or last bin."""

    first: float
    last: float
    width: float

    @classmethod
    def fitted(
        cls,
        first: float,
        last: float,
        width_without_open_ends: float,
        open_share: float,
    ) -> _Bins:
        """Derive the bin width from the mean range width, treating open-ended ranges as ending at `last`."""
        mean_width = width_without_open_ends + open_share * last
        return cls(
            first,
            last,
            max(mean_width / _BINS_PER_RANGE, (last - first) / _MAX_BINS) or 1.0,
        )

    def number(self, value_sql: str) -> str:
        """Return a SQL expression for the bin index of `value_sql`."""
        return f"floor((least(greatest({value_sql}, {self.first}d), {self.last}d) - {self.first}d) / {self.width}d)"


@dataclass(frozen=True)
class RangeIndex:
    """An index of numeric ranges, with one row for each bin that a range overlaps.

    The bin width is a fraction of the mean range width, so the index size stays a small multiple of the range count.
    """

    lookup: Lookup
    bins: _Bins
    closed: bool

    @classmethod
    def of(
        cls, ranges: DataFrame, low: Column, high: Column, *, closed: bool = False
    ) -> RangeIndex:
        """Index ranges from `low` (inclusive) to `high` (inclusive only if `closed`). A null `high` is unbounded."""
        valid_ranges, metrics = save_with_metrics(
            checkpointed,
            ranges.withColumns({"_low": low, "_high": high}).where(
                "_low <= coalesce(_high, _low)"
            ),
            first=F.expr("double(min(_low))"),
            last=F.expr("double(max(coalesce(_high, _low)))"),
            width_without_open_ends=F.expr("avg(coalesce(double(_high), 0) - _low)"),
            open_share=F.expr("avg(int(_high IS NULL))"),
        )
        bins = _Bins.fitted(**{name: value or 0.0 for name, value in metrics.items()})
        first_bin = bins.number("_low")
        last_bin = bins.number(f"coalesce(_high, {bins.last}d)")
        binned_ranges = valid_ranges.selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS _bin"
        )
        return cls(Lookup.of(binned_ranges), bins, closed)

    def subset(self, condition: Column, columns: Sequence[str]) -> RangeIndex:
        """Filter the ranges by `condition` and select the given columns."""
        return replace(
            self, lookup=self.lookup.where(condition).select(*columns, *_HELPER_COLUMNS)
        )

    def join_to(
        self,
        facts: DataFrame,
        value: Column,
        on: Sequence[str] = (),
        how: str = "inner",
        *,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join each fact row to every range that matches its `on` columns and contains its `value`."""
        binned_facts = with_columns_evaluated_once(facts, {"_value": value}).selectExpr(
            "*", f"{self.bins.number('_value')} AS _bin"
        )
        in_range = F.expr(
            f"_value >= _low AND (_high IS NULL OR _value {'<=' if self.closed else '<'} _high)"
        )
        joined = self.lookup.join_to(
            binned_facts, [*on, "_bin"], how, where=in_range, spread_by=spread_by
        )
        return joined.drop("_value", *_HELPER_COLUMNS)
