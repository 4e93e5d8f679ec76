"""Streaming sessionization of trips by rider."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import period_number
from ridelake.sources.store import TableStore, Transaction
from ridelake.sources.upserts import merge_partials
from ridelake.streaming.runner import StreamJob

RIDER_SESSIONS = "rider_sessions"


def single_trip_sessions(flat: DataFrame) -> DataFrame:
    """Convert each trip with a non-null rider and start time into a single-trip session."""
    return flat.dropna(subset=["riderid", "starttime"]).selectExpr(
        "riderid",
        "starttime AS session_start",
        "starttime AS last_start",
        "endtime AS last_end",
        "1L AS num_trips",
    )


def join_sessions(sessions: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Merge a rider's sessions when one starts at most `gap_minutes` after a trip start in another.

    Sessions starting in the same `gap_minutes` time bucket always merge, so they are pre-aggregated before the
    shuffle. The window then processes at most one row per bucket, which limits skew from shared accounts.
    """
    agg_exprs = [
        F.expr(f"{func}({name}) AS {name}")
        for name, func in {
            "session_start": "min",
            "last_start": "max",
            "last_end": "max",
            "num_trips": "sum",
        }.items()
    ]
    time_bucket = F.floor(period_number("minute", "session_start") / gap_minutes)
    rider_window = Window.partitionBy("riderid").orderBy("session_start")
    prev_trip_start = F.max("last_start").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > F.timestamp_add(
        "minute", F.lit(gap_minutes), prev_trip_start
    )
    return (
        sessions.groupBy("riderid", time_bucket.alias("slot"))
        .agg(*agg_exprs)
        .withColumn("opens", is_new_session)
        .withColumn("session", F.count_if("opens").over(rider_window))
        .groupBy("riderid", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def track_sessions(
    flat: DataFrame, store: TableStore, gap_minutes: int = 60
) -> StreamJob:
    """Maintain the sessions table, including open sessions. A late trip may extend a session or merge two."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        cutoff = batch_df.select(
            F.timestamp_add("minute", F.lit(-gap_minutes), F.min("session_start"))
        ).scalar()
        merge_sessions = partial(join_sessions, gap_minutes=gap_minutes)
        order = ["last_start", "riderid"]
        range_filter = F.col("last_start") >= cutoff
        merge_partials(
            txn,
            RIDER_SESSIONS,
            batch_df,
            ["riderid"],
            merge_sessions,
            order=order,
            within=range_filter,
        )

    return StreamJob(RIDER_SESSIONS, single_trip_sessions(flat), store, process_batch)
