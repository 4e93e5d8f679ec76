"""Temperature conversions. Non-finite inputs return null."""

from __future__ import annotations

from pyspark.sql import Column

from ridelake.functions import ColumnOrName
from ridelake.functions.numbers import truncate, finite_or_null

FREEZING_KELVIN = 273.15


def fahrenheit_to_celsius(fahrenheit: ColumnOrName) -> Column:
    """Convert Fahrenheit to Celsius, truncated to two decimal places."""
    return truncate((finite_or_null(fahrenheit) - 32) * 5 / 9, 2)


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    """Convert Kelvin to Celsius at full precision."""
    return finite_or_null(kelvin) - FREEZING_KELVIN


def kelvin_to_fahrenheit(kelvin: ColumnOrName) -> Column:
    """Convert Kelvin to Fahrenheit, truncated to two decimal places."""
    return truncate(kelvin_to_celsius(kelvin) * 9 / 5 + 32, 2)
