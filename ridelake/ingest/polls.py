"""Ingestion of station feed polls, tracking known stations and their attribute history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import as_column
from ridelake.functions.documents import parse_json_records
from ridelake.functions.parsing import parse_integer, parse_number
from ridelake.functions.times import period_start_date, period_number
from ridelake.model.stations import get_listed_station_ids
from ridelake.operators.range_join import RangeIndex
from ridelake.operators.rows import with_columns_evaluated_once, latest_per_key
from ridelake.operators.sequences import with_adjacent_row, with_running_total
from ridelake.session import checkpointed, run_concurrently
from ridelake.sources.store import TableStore

POLLED_STATIONS = "polled_stations"
UNUSABLE_POLLS = "unusable_polls"
STATION_HISTORY = "station_history"

TRACKED_ATTRIBUTES = ("station_name", "station_lat", "station_lon", "station_capacity")

_STATIONS_PATH = "response.data.stations"
# Output column -> (source JSON field, parser).
_STATION_FIELDS = {
    "station_id": ("station_id", parse_integer),
    "station_name": ("name", as_column),
    "station_lat": ("lat", parse_number),
    "station_lon": ("lon", parse_number),
    "station_capacity": ("capacity", parse_integer),
}


def extract_station_observations(polls: DataFrame) -> DataFrame:
    """Return one row per station entry with a valid id in each poll, including its array `position`."""
    return _explode_page_entries(polls).where("station_id IS NOT NULL").drop("unusable")


def upsert_polls(polls: DataFrame, store: TableStore) -> None:
    """Upsert polls into the table of all known stations, quarantining polls that have no stations array.

    Each stored row records its source observation, so upserts are idempotent and order-independent.
    """
    entries = _explode_page_entries(polls).selectExpr(
        "*", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )
    updates = checkpointed(
        _get_latest_with_first_seen(entries, "station_id", "unusable")
    )
    stations = updates.where("station_id IS NOT NULL").drop("unusable")
    unusable_polls = updates.where("unusable IS NOT NULL").select("unusable.*")
    with store.transaction() as transaction:
        if POLLED_STATIONS in transaction.tables:
            stations = _get_latest_with_first_seen(
                stations.unionByName(transaction.read(POLLED_STATIONS)), "station_id"
            )
            unusable_polls = unusable_polls.join(
                transaction.read(UNUSABLE_POLLS), "poll_id", "left_anti"
            )
        write_tasks = [
            partial(transaction.replace, POLLED_STATIONS, stations),
            partial(transaction.append, UNUSABLE_POLLS, unusable_polls),
        ]
        run_concurrently(store.spark, write_tasks)


def with_retired_flag(polled_stations: DataFrame, elements: DataFrame) -> DataFrame:
    """Flag stations that are missing from the current feeds as `retired`."""
    listed_ids = get_listed_station_ids(elements).toDF("listed_id")
    return polled_stations.join(
        listed_ids, F.expr("station_id = listed_id"), "left"
    ).selectExpr(
        "station_id",
        "first_seen",
        "last_seen",
        *TRACKED_ATTRIBUTES,
        "listed_id IS NULL AS retired",
    )


def build_station_versions(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension, starting a new version whenever a tracked attribute changes.

    Versions are numbered from 1, and each is valid until the next begins.
    """
    keys = ["station_id"]
    order_by = ["fetched_at"]
    month = period_start_date("month", "fetched_at")
    observations = latest_per_key(
        extract_station_observations(polls), [*keys, *order_by], ["poll_id", "position"]
    ).drop("poll_id", "position")
    is_unchanged = " AND ".join(
        [
            "before IS NOT NULL",
            *(f"{name} <=> before.{name}" for name in TRACKED_ATTRIBUTES),
        ]
    )
    changes = (
        with_adjacent_row(observations, keys, order_by, month, "before")
        .where(f"NOT ({is_unchanged})")
        .drop("before")
    )
    periods = with_adjacent_row(
        checkpointed(changes), keys, order_by, month, "after", following=True
    )
    versions = with_running_total(
        periods.withColumn("one", F.lit(1)), "one", keys, order_by, month
    )
    return versions.selectExpr(
        "station_id",
        "running_total AS version_no",
        *TRACKED_ATTRIBUTES,
        "fetched_at AS valid_from",
        "after.fetched_at AS valid_to",
    )


def with_station_version(
    df: DataFrame,
    versions: DataFrame,
    station_col: str = "start_station_id",
    time_col: str = "starttime",
) -> DataFrame:
    """As-of join each row to the version of `station_col` that was valid at `time_col`. Unmatched rows get nulls."""
    valid_from, valid_to, event_time = (
        period_number("microsecond", name)
        for name in ("valid_from", "valid_to", time_col)
    )
    index = RangeIndex.of(
        versions.withColumnRenamed("station_id", station_col), valid_from, valid_to
    )
    return index.join_to(
        df, event_time, [station_col], "left", spread_by=df.columns
    ).drop("valid_from", "valid_to")


def _explode_page_entries(polls: DataFrame) -> DataFrame:
    """Explode each poll's stations array. A poll with no array yields one row with the raw poll in `unusable`."""
    schema = ", ".join(f"{field} string" for field, _ in _STATION_FIELDS.values())
    entries = polls.withColumn(
        "listed", parse_json_records("payload", _STATIONS_PATH, schema)
    ).select(
        "fetched_at",
        "poll_id",
        F.when(F.col("listed").isNull(), F.struct(*polls.columns)).alias("unusable"),
        "listed",
    )
    entries = entries.selectExpr(
        "* EXCEPT (listed)", "posexplode_outer(listed) AS (position, entry)"
    )
    parsed_columns = {
        name: parse(F.col(f"entry.{field}"))
        for name, (field, parse) in _STATION_FIELDS.items()
    }
    return with_columns_evaluated_once(entries, parsed_columns).drop("entry")


def _get_latest_with_first_seen(df: DataFrame, *keys: str) -> DataFrame:
    latest = F.max(F.struct("last_seen", "poll_id", "position", *TRACKED_ATTRIBUTES))
    aggregated = df.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), latest.alias("latest")
    )
    return aggregated.select(*keys, "first_seen", "latest.*")
