"""Rebuild the trip stage from weight and rider files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.generate.trips import sample_trips, load_generator_inputs
from ridelake.ingest.unload import summarize_month_partitions, unload_trips
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore

DEFAULT_SIZE = 50_000_000


def rebuild_stage(
    spark: SparkSession,
    weight_folder: str,
    rider_folder: str,
    store_path: str,
    *,
    size: int = DEFAULT_SIZE,
    seed: int = 0,
    as_of: date | str | None = None,
) -> DataFrame:
    """Sample trips from weight and rider files, and overwrite the store's trip stage with those before `as_of`'s week.

    Sampled trips are written directly to JSON files, with no intermediate table. The loaded weights and riders are
    persisted in the store along with their rejected lines. Returns a summary of each month partition.
    """
    store = TableStore(spark, store_path)
    weights, riders = load_generator_inputs(
        Stage(spark, weight_folder), Stage(spark, rider_folder), store
    )
    return summarize_month_partitions(
        unload_trips(sample_trips(weights, riders, size, seed), store, as_of)
    )
