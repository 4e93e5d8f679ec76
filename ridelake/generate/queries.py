"""Queries that fit weights from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.generate.weights import list_buckets, fit_weights, write_weight_files
from ridelake.session import checkpointed, create_scratch_folder
from ridelake.sources.tables import read_table


def fit_weight_tables(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Fit weights to the observed trips, write them to `folder` as weight files, and return the buckets."""
    weights = checkpointed(fit_weights(read_table(spark, data_dir, "flat_trips")))
    write_weight_files(weights, folder or create_scratch_folder(spark, "weights"))
    return list_buckets(weights)
