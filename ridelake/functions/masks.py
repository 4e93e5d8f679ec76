"""Masking policies. Each maps a sensitive column to a masked column of the same type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MaskingPolicy = Callable[[Column], Column]

# Placeholders for masked strings and integers.
MASKED_TEXT = "**masked**"
MASKED_INTEGER = -999999


def mask_text(_value: Column) -> Column:
    """Replace every value, including nulls, with `MASKED_TEXT`."""
    return F.lit(MASKED_TEXT)


def mask_integer(_value: Column) -> Column:
    """Replace every value, including nulls, with `MASKED_INTEGER`."""
    return F.lit(MASKED_INTEGER)


def mask_date(value: Column) -> Column:
    """Truncate a date to the first day of its month, preserving nulls."""
    return F.trunc(value, "month")
