"""Materialize typed trips for data volumes where parsing the documents for every report is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.model.views import TYPED_TRIPS
from ridelake.session import scratch_table
from ridelake.sources.store import TableStore


def cluster_by_start_time(trips: DataFrame) -> DataFrame:
    """Range-partition and sort typed trips so that each output file covers a contiguous range of start times.

    Filters on `starttime` can then skip files and row groups using min/max statistics. A high-volume day can span
    multiple files. Range partitioning needs an extra sampling pass, so the trips are first staged unsorted in a
    scratch table to avoid parsing every document twice.
    """
    sort_columns = ["starttime", "tripid"]
    return (
        scratch_table(trips)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def materialize_by_start_time(trips: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite `typed_trips` with trips clustered by start time and return the stored table."""
    return store.replace(TYPED_TRIPS, cluster_by_start_time(trips))


def compute_daily_stats(trips: DataFrame) -> DataFrame:
    """Compute row count, total minutes and ID range per start date as a cheap check of a stored trip table."""
    return trips.groupBy(F.to_date("starttime").alias("start_day")).agg(
        F.count("*").alias("num_trips"),
        F.sum("duration").alias("total_duration_mins"),
        F.min("tripid").alias("min_tripid"),
        F.max("tripid").alias("max_tripid"),
    )
