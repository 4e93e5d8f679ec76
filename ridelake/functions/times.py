"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName, any_of, as_column

GRAINS = ("hour", "day", "week", "month", "quarter", "year")
CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01'"

Years = int | Collection[int] | None


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def elapsed_whole_units(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds, seconds, minutes, hours or days from `start` to `end`."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def period_number(unit: str, time: ColumnOrName) -> Column:
    """Return the number of whole units (e.g. seconds, minutes, hours or days) since `CALENDAR_START`."""
    return elapsed_whole_units(unit, F.expr(CALENDAR_START), time)


def minutes_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries between two timestamps, e.g. 02:00:59 to 02:01:00 crosses one."""
    return period_number("minute", end) - period_number("minute", start)


def elapsed_whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return elapsed_whole_units("second", start, end)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in seconds, including the fractional part."""
    return elapsed_whole_units("microsecond", start, end) / 1e6


def week_day(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(time) - 1


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(time) >= 5


def period_start_date(grain: str, time: ColumnOrName) -> Column:
    """Return the start date of the week, month, quarter or year. Weeks start on Monday."""
    return F.trunc(F.to_date(time), grain)


def truncate_time(grain: str, time: ColumnOrName) -> Column:
    """Truncate a timestamp to the given grain, returning a `timestamp_ntz`."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    day = (
        F.to_date(time) if grain in ("hour", "day") else period_start_date(grain, time)
    )
    midnight = day.cast("timestamp_ntz")
    return (
        F.timestamp_add("hour", F.hour(time), midnight) if grain == "hour" else midnight
    )


def normalize_years(years: int | Collection[int]) -> list[int]:
    """Convert a year or a collection of years to a sorted, deduplicated list."""
    return [years] if isinstance(years, int) else sorted(set(years))


def in_years(time: ColumnOrName, years: Years) -> Column:
    """Match the given years (any if `None`), using ranges to allow Parquet predicate pushdown. Nulls never match."""
    time = as_column(time)
    if years is None:
        return time.isNotNull()
    bounds = [
        (timestamp_ntz_literal(f"{year:04}"), timestamp_ntz_literal(f"{year + 1:04}"))
        for year in normalize_years(years)
    ]
    return any_of((time >= start) & (time < end) for start, end in bounds)
