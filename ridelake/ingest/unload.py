"""Unload flat trips to a stage of JSON files partitioned by year and month."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import timestamp_ntz_literal
from ridelake.model.nesting import DOCUMENT_FORMAT, nest_trips
from ridelake.model.trips import parse_trips
from ridelake.sources.json_files import write_json_files
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore

logger = logging.getLogger(__name__)

MAX_FILE_BYTES = 5_000_000

_STAGE_METADATA_KEY = "trip_stage"


def drop_future_trips(
    flat_trips: DataFrame, as_of: date | str | None = None
) -> DataFrame:
    """Keep trips that start at or before Monday 00:00 of the week of `as_of` (default: today)."""
    as_of_date = date.fromisoformat(str(as_of or date.today())[:10])
    return flat_trips.where(
        F.col("starttime")
        <= timestamp_ntz_literal(as_of_date - timedelta(days=as_of_date.weekday()))
    )


def unload_trips(
    flat_trips: DataFrame,
    store: TableStore,
    as_of: date | str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> Stage:
    """Replace the store's trip stage with the past trips, under `json/year=2021/month=06/` and so on.

    The files go to a new folder, which becomes the stage only when it is complete. So the stage never mixes two
    runs or shows half of one.
    """
    documents = nest_trips(drop_future_trips(flat_trips, as_of)).selectExpr(
        "*",
        "lpad(string(year(STARTTIME)), 4, '0') AS year",
        "lpad(string(month(STARTTIME)), 2, '0') AS month",
    )
    with store.transaction() as transaction:
        folder = transaction.notes[_STAGE_METADATA_KEY] = transaction.new_folder()
        output_dir = store.root / folder / "json"
        write_json_files(
            documents,
            output_dir.path,
            ["year", "month"],
            max_file_bytes,
            DOCUMENT_FORMAT,
        )
    stage = trip_stage(store)
    logger.info("the trip stage is now %s", stage.root.path)
    return stage


def trip_stage(store: TableStore) -> Stage:
    """Return the stage written by the latest completed unload."""
    return Stage(
        store.spark, (store.root / store.snapshot().notes[_STAGE_METADATA_KEY]).path
    )


def open_trip_stage(spark: SparkSession, folder: str) -> Stage:
    """Open `folder` as a stage or, if it is a store with unloaded trips, open that store's current trip stage.

    This lets a scheduled load use a fixed path and always read only the latest unload.
    """
    store = TableStore(spark, folder)
    return (
        trip_stage(store)
        if _STAGE_METADATA_KEY in store.snapshot().notes
        else Stage(spark, folder)
    )


def summarize_month_partitions(stage: Stage) -> DataFrame:
    """Read an unloaded stage and return trip and file statistics for each month partition."""
    lines = stage.lines().selectExpr("file_path", "size_bytes", "line_text AS v")
    file_stats = (
        parse_trips(lines, ["starttime", "payment", "bike_type"])
        .groupBy("file_path", "size_bytes")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(payment = 'phone') AS phone"),
            F.expr("count_if(bike_type = 'ebike') AS ebike"),
            F.expr("min(starttime) AS first"),
            F.expr("max(starttime) AS last"),
        )
    )
    month = F.regexp_replace(
        "file_path", r".*year=(\d+)/month=(\d+)/.*", "$1-$2-01"
    ).cast("date")
    return file_stats.groupBy(month.alias("month")).agg(
        F.sum("trips").alias("num_trips"),
        F.sum("phone").alias("phone_trips"),
        F.sum("ebike").alias("ebike_trips"),
        F.min("first").alias("first_start"),
        F.max("last").alias("last_start"),
        F.count("*").alias("num_files"),
        F.max("size_bytes").alias("max_file_bytes"),
    )
