"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import gzip
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.sources.stage import Stage
from ridelake.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.fromisoformat(text)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any] | dict[str, Any]]
) -> DataFrame:
    """Create a small DataFrame. `schema` is a DDL string or a raw table name; dict rows may omit columns."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_raw_tables(
    folder: Path, **tables: Iterable[Sequence[Any] | dict[str, Any]]
) -> str:
    """Write every raw table as Parquet, leaving unspecified tables empty. Requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _to_arrow_table(
    struct: StructType, rows: Iterable[Sequence[Any] | dict[str, Any]]
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def evaluate_expression(
    spark: SparkSession, schema: str, inputs: Iterable[Any], expr: Column
) -> list[Any]:
    """Evaluate a column expression on each input row. Inputs may be scalars if the schema has one column."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [row[0] for row in table(spark, schema, rows).select(expr).collect()]


def document(
    start: Any = None,
    end: Any = None,
    origin: Any = None,
    goal: Any = None,
    **extra: Any,
) -> str:
    """Build a trip JSON document, omitting top-level fields that are None."""
    fields = {
        "STARTTIME": start,
        "ENDTIME": end,
        "START_STATION_ID": origin,
        "END_STATION_ID": goal,
        **extra,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if value is not None}
    )


def make_flat_trip(
    start: str | None,
    end: str | None = None,
    origin: Any = None,
    goal: Any = None,
    **extra: Any,
) -> dict:
    """Build a flat trip row with only the given columns populated."""
    timestamps = {"starttime": start and at(start), "endtime": end and at(end)}
    return {**timestamps, "start_station_id": origin, "end_station_id": goal, **extra}


def make_square_ring(west: float, south: float, size: float) -> list[list[float]]:
    """Build a square as a closed GeoJSON linear ring."""
    return [
        [west, south],
        [west + size, south],
        [west + size, south + size],
        [west, south + size],
        [west, south],
    ]


def make_feed_rows(
    stations: Sequence[Any], neighborhoods: Mapping[str, list] | None = None
) -> list[tuple[str, str, str]]:
    """Build feed rows for the stations, region 1, and one polygon per neighborhood from its rings."""
    features = [
        {
            "properties": {"neighborhood": name, "borough": f"{name} borough"},
            "geometry": {"type": "Polygon", "coordinates": rings},
        }
        for name, rings in (neighborhoods or {}).items()
    ]
    payloads = {
        "region": {"data": {"regions": [{"region_id": "1", "name": "Centre"}]}},
        "station": {"data": {"stations": stations}},
        "neighborhood": {"features": features},
    }
    return [
        (f"{feed_type}.json", feed_type, json.dumps(payload, indent=1))
        for feed_type, payload in payloads.items()
    ]


def station(
    station_id: Any,
    name: str | None,
    lon: float | None = 0,
    lat: float | None = 0,
    **extra: Any,
) -> dict:
    """Build a station record in the feed format."""
    return {
        "station_id": station_id,
        "region_id": "1",
        "name": name,
        "lon": lon,
        "lat": lat,
        **extra,
    }


def make_weight_files() -> dict[str, list[str]]:
    """Return the lines of small weight files. One week has zero weight, and Monday's stored hour ranges have a gap."""
    tables = {
        "wk": ["2019-06-03,250,250", "2019-06-10,0,250", "2020-03-02,750,1000"],
        "dow": ["0,600,600", "6,400,1000"],
        "hod": ["0,8,400,400", "0,17,400,1000", "6,2,1000,1000"],
        "route": ["1,2,45.4,800,800", "2,2,2.5,200,1000"],
        "payment": ['app - "x",700,700', "ccard - y,300,1000"],
    }
    return {
        f"weight_{name}.csv.gz": [
            "header",
            *(line.replace(",", "\t") for line in lines),
        ]
        for name, lines in tables.items()
    }


def stage_files(
    spark: SparkSession, folder: Path, files: Mapping[str, Sequence[str]]
) -> Stage:
    """Write files with the given lines to a stage, compressing those whose names end in `.gz`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return Stage(spark, str(folder))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def values_of(df: DataFrame, column: str) -> list[Any]:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so that rounding error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), []), (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_duckdb_query(folder: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the folder's tables and return its rows."""
    return connect_duckdb(folder).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            zip(*[column.to_pylist() for column in result.columns])
            for result in (actual, expected)
        )
    )
