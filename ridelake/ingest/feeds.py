"""Ingestion of downloaded feed files, each containing a single JSON or GeoJSON document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.model.stations import (
    ARRAY_PATHS,
    FEED_ELEMENTS,
    element_label,
    feed_elements,
)
from ridelake.sources.stage import Stage
from ridelake.sources.store import Transaction


def read_feed_files(
    stage: Stage, feed_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one row per file. `feed_type` is looked up by path in `feed_types`, defaulting to the top-level directory.

    `feed_url` is the rest of the path, percent-decoded.
    """
    encoded_url = "substring(file_path, instr(file_path, '/') + 1)"
    type_overrides = [
        F.when(F.col("file_path") == path, feed_type)
        for path, feed_type in (feed_types or {}).items()
    ]
    return stage.whole_files().select(
        F.expr(
            f"coalesce(try_url_decode(replace({encoded_url}, '+', '%2B')), {encoded_url})"
        ).alias("feed_url"),
        F.coalesce(*type_overrides, F.substring_index("file_path", "/", 1)).alias(
            "feed_type"
        ),
        F.col("content").alias("payload"),
    )


def store_feed_elements(
    transaction: Transaction,
    feeds: DataFrame,
    array_paths: Mapping[str, str] = ARRAY_PATHS,
) -> DataFrame:
    """Overwrite the feed elements table with the labelled elements of all feeds and return the stored table."""
    elements = feed_elements(feeds, array_paths)
    transaction.replace(
        FEED_ELEMENTS,
        elements.select(*elements.columns[:-1], element_label().alias("label"), "v"),
    )
    return transaction.read(FEED_ELEMENTS)
