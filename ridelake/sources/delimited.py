"""Parse tab-separated files by field position. Quotes and whitespace are treated as literal characters.

Spark's CSV reader silently skips blank lines, even in the header position. Splitting lines here ensures that every
line is treated as the header, parsed as a row, or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.rows import with_columns_evaluated_once

Parser = Callable[[Column], Column]

REJECT_COLUMNS = ("file_path", "line_text", "problem")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file from `Stage.lines` within the read task, avoiding a shuffle."""

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_marker = ""
        for batch in batches:
            file_markers = batch["opened"]
            prev_markers = pa.concat_arrays(
                [pa.array([last_marker], file_markers.type), file_markers[:-1]]
            )
            last_marker = file_markers[-1].as_py()
            yield batch.filter(
                pc.or_(pc.equal(file_markers, ""), pc.equal(file_markers, prev_markers))
            ).drop_columns("opened")

    marked_lines = lines.selectExpr(
        "file_path", "line_text", "if(split_start = 0, file_path, '') AS opened"
    )
    return marked_lines.mapInArrow(
        drop_first_lines, "file_path string, line_text string"
    )


def parse_by_position(
    lines: DataFrame,
    layout: Column,
    parsers: Mapping[str, Parser],
    *,
    allow_empty: bool,
) -> DataFrame:
    """Add one typed column per parser, plus a `problem` column with the rejection reason (null for valid lines).

    `layout` is the array of expected field names and may vary by row. Parsers return null for values they cannot
    parse. Empty fields become null and make the line invalid unless `allow_empty` is set.
    """
    split_lines = lines.withColumns(
        {"_layout": layout, "_fields": F.split(F.rtrim("line_text", F.lit("\r")), "\t")}
    )
    field_exprs = {
        name: f"get(_fields, int(array_position(_layout, '{name}')) - 1)"
        for name in parsers
    }
    parsed_cols = {
        name: parse(F.expr(f"nullif({field_exprs[name]}, '')"))
        for name, parse in parsers.items()
    }
    presence_check = "!= ''" if allow_empty else "IS NOT NULL"
    checks = [
        f"WHEN {expr} {presence_check} AND {name} IS NULL THEN 'unreadable {name}'"
        for name, expr in field_exprs.items()
    ]
    reject_reason = F.expr(
        f"CASE WHEN size(_fields) != size(_layout) THEN 'wrong number of fields' {' '.join(checks)} END"
    )
    return (
        with_columns_evaluated_once(split_lines, parsed_cols)
        .withColumn("problem", reject_reason)
        .drop("_layout", "_fields")
    )


def write_delimited(rows: DataFrame, path: str) -> None:
    """Write gzipped tab-separated files with headers to a new folder, without quoting or trimming values."""
    rows.write.csv(
        path,
        sep="\t",
        header=True,
        quote="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression="gzip",
    )
