"""Upsert the weather provider's corrected and new readings, and detect gaps in the weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.model.weather import WEATHER_HISTORY
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import build_range_filter, latest_per_key
from ridelake.sources.store import Transaction

READING_KEY = ("postal_code", "country", "date_valid_std")
_VERSION_COLUMNS = ("published_at", "update_id")


def upsert_readings(
    tables: Transaction, updates: DataFrame, table: str = WEATHER_HISTORY
) -> None:
    """Upsert the latest update for each postal code, country and date, replacing all stored rows for that key.

    Upserted rows retain `published_at` and `update_id` so that stale or replayed updates can be skipped. If every
    update is skipped, nothing is written.
    """
    latest = latest_per_key(updates, READING_KEY, _VERSION_COLUMNS)
    stored = tables.read(table)
    if "update_id" in stored.columns:
        applied = stored.where("update_id IS NOT NULL").where(
            build_range_filter(updates, "date_valid_std")
        )
        applied = applied.select(
            F.struct(*READING_KEY).alias("applied_key"),
            F.struct(*_VERSION_COLUMNS).alias("applied"),
        )
        is_stale = (F.struct(*READING_KEY) == F.col("applied_key")) & (
            F.struct(*_VERSION_COLUMNS) <= F.col("applied")
        )
        latest = latest.join(applied, is_stale, "left_anti")
    pending = Lookup.of(latest.withColumn("key", F.struct(*READING_KEY)))

    def merge_updates(df: DataFrame) -> DataFrame:
        unchanged = pending.select("key").join_to(
            df.withColumn("key", F.struct(*READING_KEY)), ["key"], "left_anti"
        )
        return unchanged.unionByName(pending.rows, allowMissingColumns=True).drop("key")

    if not pending.is_empty:
        tables.rewrite(table, pending.rows.select(*READING_KEY), merge_updates)


def missing_days(history: DataFrame) -> DataFrame:
    """Return the missing date ranges between each postal code's first and last reading.

    The window runs over distinct dates, so each partition holds at most one row per calendar day.
    """
    *location_columns, date_column = READING_KEY
    next_date = F.lead(date_column).over(
        Window.partitionBy(*location_columns).orderBy(date_column)
    )
    return (
        history.select(*READING_KEY)
        .distinct()
        .select(
            *location_columns,
            F.date_add(date_column, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
        )
        .where("gap_end >= gap_start")
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
    )
