"""Strict string parsers that return null for malformed or out-of-range values.

Spark's casts accept padding, partial dates and time zones, so each parser validates the format before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.numbers import finite_or_null

_INTEGER_PATTERN = r"-?\d+"
_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d{1,4})?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIMESTAMP_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint."""
    return full_match_or_null(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return finite_or_null(full_match_or_null(text, _NUMBER_PATTERN).try_cast("double"))


def parse_rounded_integer(text: Column) -> Column:
    """Parse a decimal number and round it half away from zero to a bigint."""
    return (
        full_match_or_null(text, _NUMBER_PATTERN)
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
    )


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`, also accepting a `T` separator and fractional seconds."""
    return full_match_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: Column, separator: str = "-") -> Column:
    """Parse a `yyyy-MM-dd` date whose fields are delimited by `separator`."""
    validated_text = full_match_or_null(
        text, re.escape(separator).join([_YEAR_PATTERN, r"\d\d", r"\d\d"])
    )
    return F.replace(validated_text, F.lit(separator), F.lit("-")).try_cast("date")
