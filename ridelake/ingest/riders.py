"""Ingestion of tab-separated rider files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import as_column
from ridelake.functions.parsing import full_match_or_null, parse_date, parse_integer
from ridelake.sources.delimited import (
    REJECT_COLUMNS,
    Parser,
    parse_by_position,
    drop_headers,
)
from ridelake.sources.stage import Stage
from ridelake.sources.store import Transaction

RIDERS = "riders"
REJECTED_RIDER_LINES = "rejected_rider_lines"

_DATE_AND_OPTIONAL_TIME = (
    r"\S+(?: \d\d:\d\d(?::\d\d(?:\.\d+)?)?(?: ?(?:[-+]\d\d(?::?\d\d)?|Z))?)?"
)


def _parse_birth_date(text: Column) -> Column:
    """Parse a date, ignoring any trailing time and UTC offset so that the day never shifts."""
    return parse_date(
        F.substring_index(full_match_or_null(text, _DATE_AND_OPTIONAL_TIME), " ", 1)
    )


_FIELD_PARSERS: dict[str, Parser] = {
    "riderid": parse_integer,
    "first_name": as_column,
    "last_name": as_column,
    "email": as_column,
    "gender": as_column,
    "phone_type": as_column,
    "phone_num": as_column,
    "cc_type": as_column,
    "cc_num": as_column,
    "member_type": as_column,
    "dob": _parse_birth_date,
}


def load_rider_files(
    transaction: Transaction, stage: Stage, prefix: str = ""
) -> DataFrame:
    """Overwrite the riders table from staged files, quarantining invalid lines with their rejection reason."""
    lines = parse_by_position(
        drop_headers(stage.lines(prefix)),
        F.lit(list(_FIELD_PARSERS)),
        _FIELD_PARSERS,
        allow_empty=True,
    )
    target_table = F.when(F.col("problem").isNull(), RIDERS).otherwise(
        REJECTED_RIDER_LINES
    )
    transaction.drop(RIDERS, REJECTED_RIDER_LINES)
    riders, _ = transaction.append_routed(
        lines,
        target_table,
        {RIDERS: list(_FIELD_PARSERS), REJECTED_RIDER_LINES: REJECT_COLUMNS},
    )
    return riders
