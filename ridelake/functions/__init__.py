"""Column expressions composed of Spark built-in functions, avoiding per-row Python UDF overhead."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
