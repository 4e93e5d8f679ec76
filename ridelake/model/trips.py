"""Parse trip documents into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ridelake.functions import as_column
from ridelake.functions.documents import (
    digits_at,
    may_contain_any,
    parse_json_fields,
    scalar_at,
)
from ridelake.functions.parsing import parse_date, parse_integer, parse_time
from ridelake.functions.times import Years, minutes_crossed, normalize_years
from ridelake.operators.rows import with_columns_evaluated_once

TRIPS = "trips"
FLAT_TRIPS = "flat_trips"

TYPED_COLUMNS = (
    "starttime",
    "endtime",
    "duration",
    "start_station_id",
    "end_station_id",
    "bikeid",
    "bike_type",
    "riderid",
    "rider_name",
    "dob",
    "gender",
    "member_type",
    "payment",
    "payment_type",
    "payment_num",
)
ROUTE_COLUMNS = ("start_station_id", "end_station_id")
JOURNEY_COLUMNS = ("starttime", "endtime", *ROUTE_COLUMNS)

# Parser and source JSON paths for each typed column. `duration` is derived from `starttime` and `endtime`.
_COLUMN_SOURCES: dict[str, tuple[Callable[..., Column], list[str]]] = {
    "starttime": (parse_time, ["STARTTIME"]),
    "endtime": (parse_time, ["ENDTIME"]),
    "start_station_id": (parse_integer, ["START_STATION_ID"]),
    "end_station_id": (parse_integer, ["END_STATION_ID"]),
    "bikeid": (as_column, ["BIKE.BIKEID"]),
    "bike_type": (as_column, ["BIKE.BIKE_TYPE"]),
    "riderid": (parse_integer, ["RIDER.RIDERID"]),
    "rider_name": (
        lambda first, last: F.concat(first, F.lit(" "), last),
        ["RIDER.FIRST_NAME", "RIDER.LAST_NAME"],
    ),
    "dob": (lambda text: parse_date(text, "/"), ["RIDER.DOB"]),
    "gender": (as_column, ["RIDER.GENDER"]),
    "member_type": (as_column, ["RIDER.MEMBER_TYPE"]),
    "payment": (as_column, ["RIDER.PAYMENT.TYPE"]),
    "payment_type": (F.coalesce, ["RIDER.PAYMENT.CC_TYPE", "RIDER.PAYMENT.PHONE_TYPE"]),
    "payment_num": (F.coalesce, ["RIDER.PAYMENT.PHONE_NUM", "RIDER.PAYMENT.CC_NUM"]),
}
_STRICT_FORMAT_PATHS = {"STARTTIME", "ENDTIME", "RIDER.DOB"}


def parse_trips(
    documents: DataFrame,
    columns: Sequence[str] = TYPED_COLUMNS,
    *,
    keep_document: bool = False,
    lazily: bool = False,
) -> DataFrame:
    """Replace the document column `v` (JSON string or variant) with typed columns. Other columns pass through.

    Missing and invalid values become null; no rows are dropped. Objects and arrays are invalid as text, and signed
    strings are invalid as IDs. Parsing dominates the cost of most reports, so request only the `columns` you need;
    other paths are skipped. See `with_columns_evaluated_once` for `lazily`. Variants do not preserve number
    formatting, so an ID of 7.0 in a variant is read as 7.
    """
    required_columns = {
        *columns,
        *(("starttime", "endtime") if "duration" in columns else ()),
    }
    if unknown_columns := required_columns - set(TYPED_COLUMNS):
        raise ValueError(f"trips have no column {', '.join(sorted(unknown_columns))}")
    sources = {
        name: source
        for name, source in _COLUMN_SOURCES.items()
        if name in required_columns
    }
    passthrough_columns = [
        name for name in documents.columns if keep_document or name != "v"
    ]
    if not sources:
        return documents.select(*passthrough_columns)

    is_id_by_path = {
        path: parser is parse_integer
        for parser, paths in sources.values()
        for path in paths
    }
    if _has_variant_documents(documents):
        raw_values = {
            path: (digits_at if is_id else scalar_at)("v", f"$.{path}")
            for path, is_id in is_id_by_path.items()
        }
    else:
        documents, raw_values = _extract_text_fields(documents, is_id_by_path)
    parsed_values = {
        name: parser(*[raw_values[path] for path in paths])
        for name, (parser, paths) in sources.items()
    }
    typed_df = with_columns_evaluated_once(documents, parsed_values, lazily=lazily)
    if "duration" in columns:
        typed_df = typed_df.withColumn(
            "duration", minutes_crossed("starttime", "endtime")
        )
    return typed_df.select(*passthrough_columns, *columns)


def prefilter_by_years(documents: DataFrame, years: Years) -> DataFrame:
    """Drop trips that cannot start in `years` before parsing. Apply `in_years` afterwards to remove false positives."""
    return (
        documents
        if years is None
        else _prefilter_by_text(
            documents, [f"{year:04}-" for year in normalize_years(years)]
        )
    )


def prefilter_by_stations(
    documents: DataFrame, station_ids: Iterable[int]
) -> DataFrame:
    """Drop trips that cannot start or end at any of the given stations before parsing."""
    return _prefilter_by_text(
        documents, [str(abs(station_id)) for station_id in station_ids]
    )


def _has_variant_documents(documents: DataFrame) -> bool:
    return isinstance(documents.schema["v"].dataType, VariantType)


def _prefilter_by_text(documents: DataFrame, substrings: Sequence[str]) -> DataFrame:
    return (
        documents
        if _has_variant_documents(documents)
        else documents.where(may_contain_any("v", substrings))
    )


def _extract_text_fields(
    documents: DataFrame, is_id: Mapping[str, bool]
) -> tuple[DataFrame, dict[str, Column]]:
    """Extract paths as strings. This loses the JSON type, so the few ambiguous documents are reparsed to check it."""
    keys = [path.split(".") for path in is_id]
    raw_values = {path: F.col(f"_trip.{path}") for path in is_id}
    documents = documents.withColumn(
        "_trip", parse_json_fields("v", _fields(keys, "string"))
    )
    ambiguity_checks = []
    for path in is_id.keys() - _STRICT_FORMAT_PATHS:
        ambiguous_prefixes, comparison = (
            ("'-'", "=") if is_id[path] else ("'{', '['", "!=")
        )
        ambiguity_checks.append(f"left(_trip.{path}, 1) IN ({ambiguous_prefixes})")
        is_invalid = f"{ambiguity_checks[-1]} AND schema_of_variant(_typed.{path}) {comparison} 'STRING'"
        raw_values[path] = F.expr(f"if({is_invalid}, NULL, _trip.{path})")
    if ambiguity_checks:
        variants = F.when(
            F.expr(" OR ".join(sorted(ambiguity_checks))),
            parse_json_fields("v", _fields(keys, "variant")),
        )
        documents = documents.withColumn("_typed", variants)
    return documents, raw_values


def _fields(paths: Iterable[list[str]], dtype: str) -> str:
    """Build a nested DDL schema with a leaf field of type `dtype` at each path."""
    subpaths: dict[str, list[list[str]]] = {}
    for key, *rest in paths:
        subpaths.setdefault(key, []).append(rest)
    fields = [
        f"{key} struct<{_fields(rest, dtype)}>" if rest[0] else f"{key} {dtype}"
        for key, rest in subpaths.items()
    ]
    return ", ".join(fields)
