"""Streaming aggregations over flat trips: departures per station, and usage and last known location per bike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import elapsed_whole_seconds
from ridelake.sources.store import TableStore, Transaction
from ridelake.sources.upserts import merge_partials
from ridelake.streaming.runner import StreamJob

STATION_WINDOWS = "station_windows"
BIKE_POSITIONS = "bike_positions"


def count_departures(
    flat: DataFrame,
    store: TableStore,
    length: str = "60 minutes",
    every: str = "30 minutes",
) -> StreamJob:
    """Count departures per station and sliding wall-clock window. Late trips count in their event-time windows."""
    trips = flat.dropna(subset=["starttime", "start_station_id"]).select(
        F.window("starttime", length, every)["start"].alias("window_start"),
        "start_station_id",
        F.expr("1L AS num_trips"),
        F.expr("bigint(bike_type <=> 'ebike') AS ebike_trips"),
    )
    key_columns = ["window_start", "start_station_id"]
    return _build_running_totals_job(
        STATION_WINDOWS, trips, store, key_columns, _sums("num_trips", "ebike_trips")
    )


def track_bikes(flat: DataFrame, store: TableStore) -> StreamJob:
    """Track each bike's last station and total usage. Late trips add to totals but never overwrite a newer position."""
    trips = flat.where(
        "bikeid IS NOT NULL AND end_station_id IS NOT NULL AND endtime >= starttime"
    ).select(
        "bikeid",
        F.col("endtime").alias("last_seen"),
        F.col("end_station_id").alias("last_station_id"),
        F.expr("1L AS num_trips"),
        elapsed_whole_seconds("starttime", "endtime").alias("ride_seconds"),
    )
    position_columns = ("last_seen", "last_station_id")
    latest = [
        F.max(F.struct(*position_columns))[name].alias(name)
        for name in position_columns
    ]
    return _build_running_totals_job(
        BIKE_POSITIONS,
        trips,
        store,
        ["bikeid"],
        [*latest, *_sums("num_trips", "ride_seconds")],
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _build_running_totals_job(
    table: str,
    stream_df: DataFrame,
    store: TableStore,
    key_columns: Sequence[str],
    agg_exprs: Sequence[Column],
) -> StreamJob:
    """Build a job that merges `stream_df` into a table with the same columns, aggregating by key with `agg_exprs`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_partials(
            txn,
            table,
            batch_df,
            key_columns,
            lambda df: df.groupBy(*key_columns).agg(*agg_exprs),
        )

    return StreamJob(table, stream_df, store, process_batch)
