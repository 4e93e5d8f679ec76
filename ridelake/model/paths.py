"""Store full documents as shredded variants for efficient JSON path queries.

Spark shreds variant columns when writing Parquet: each common path gets its own column, and rare paths share a
residual column. A path query then reads only the column that contains that path.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.documents import (
    digits_at,
    parse_document,
    parse_json_fields,
    scalar_at,
)
from ridelake.functions.parsing import parse_integer

TRIP_DOCUMENTS = "trip_documents"

# Matches numeric fields with a fraction or exponent. A variant cannot distinguish 7.0 from 7.
_NON_INTEGER_NUMBER_PATTERN = r'"\s*:\s*-?\d+[.eE]'


def prepare_for_shredding(documents: DataFrame) -> DataFrame:
    """Return `tripid`, the variant `document`, and the raw `text` only where parsing fails or may be lossy."""
    parsed_df = documents.withColumn(
        "document", parse_document(documents.sparkSession, "v")
    )
    needs_raw_text = F.isnull("document") | F.col("v").rlike(
        _NON_INTEGER_NUMBER_PATTERN
    )
    return parsed_df.select(
        "tripid", "document", F.when(needs_raw_text, F.col("v")).alias("text")
    )


def extract_path_value(path: str, dtype: str) -> Column:
    """Extract a dotted path from `prepare_for_shredding` output as 'integer' or 'text'. Other values yield null."""
    if dtype not in ("integer", "text"):
        raise ValueError(f"a path is read as 'integer' or 'text', not as {dtype!r}")
    keys = path.split(".")
    variant_value = (digits_at if dtype == "integer" else scalar_at)(
        "document", "$" + "".join(f'["{key}"]' for key in keys)
    )
    ddl = (
        " struct<".join(f"`{key.replace('`', '``')}`" for key in keys)
        + " string"
        + ">" * (len(keys) - 1)
    )
    raw_value = reduce(Column.getField, keys, parse_json_fields("text", ddl))
    text = F.when(F.isnull("text"), variant_value).when(
        variant_value.isNotNull(), raw_value
    )
    return parse_integer(text) if dtype == "integer" else text


def count_path_values(documents: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return the trip count and lowest `tripid` per path and value, including null. `paths` maps paths to types."""
    values = [
        F.struct(
            F.lit(path).alias("json_path"),
            extract_path_value(path, dtype).cast("string").alias("path_value"),
        )
        for path, dtype in paths.items()
    ]
    return (
        documents.select("tripid", F.array(*values).alias("values"))
        .select("tripid", F.inline_outer("values"))
        .groupBy("json_path", "path_value")
        .agg(F.count("*").alias("num_trips"), F.min("tripid").alias("first_tripid"))
    )
