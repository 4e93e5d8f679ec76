"""Merge CDC records into a stored trip table and restore accidentally deleted trips.

A ledger table records the latest applied change for each trip, including deleted trips. This prevents a
late-arriving or replayed change from overwriting a newer one or reinserting a deleted trip.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance.changes import (
    CHANGE_ORDER,
    get_latest_changes,
    documents_by_id_as_of,
)
from ridelake.model.trips import TRIPS
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import build_range_filter
from ridelake.session import run_concurrently
from ridelake.sources.store import Snapshot, TableStore, Transaction
from ridelake.sources.upserts import replace_matching

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RestoreReport:
    """Row counts of the trip table before and after a restore."""

    rows_before: int
    rows_after: int


def get_ledger_table_name(table: str) -> str:
    """Return the name of the table that records the latest applied change for each trip."""
    return f"{table}_applied_changes"


def apply_changes(
    tables: Transaction,
    changes: DataFrame,
    table: str = TRIPS,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Apply upserts and deletes to `table`. If given, `transform` maps inserted documents to the table's schema."""
    ledger = get_ledger_table_name(table)
    latest = get_latest_changes(changes)
    if ledger in tables.tables:
        sequence = F.struct(*CHANGE_ORDER)
        applied = tables.read(ledger).where(build_range_filter(changes, "tripid"))
        applied = applied.select(
            F.col("tripid").alias("applied_id"), sequence.alias("applied")
        )
        latest = latest.join(
            applied,
            F.expr("tripid = applied_id") & (sequence <= F.col("applied")),
            "left_anti",
        )
    pending = Lookup.of(latest)
    inserts = pending.rows.where("is_insert").select("tripid", "v")
    targets = {
        table: transform(inserts) if transform else inserts,
        ledger: pending.rows.drop("v"),
    }
    upserts = [
        partial(replace_matching, tables, name, pending.select("tripid"), df)
        for name, df in targets.items()
    ]
    run_concurrently(changes.sparkSession, upserts)


def with_last_change(
    df: DataFrame, snapshot: Snapshot, table: str = TRIPS
) -> DataFrame:
    """Add `last_batch` (null if the trip never changed) and `restored` (true if its deletion was undone)."""
    ledger = Lookup.of_stored(
        snapshot.read(get_ledger_table_name(table)).selectExpr(
            "tripid", "batch_no AS last_batch", "is_insert"
        )
    )
    non_key_columns = [column for column in df.columns if column != "tripid"]
    return ledger.join_to(df, ["tripid"], "left").selectExpr(
        "tripid", "last_batch", "is_insert <=> false AS restored", *non_key_columns
    )


def undo_deletes(
    store: TableStore, base_trips: DataFrame, changes: DataFrame, batch: int
) -> RestoreReport:
    """Restore the trips deleted by `batch` to their state just before it, preserving all other changes.

    `base_trips` is the table before any of `changes` were applied. Trips that are already present are skipped.
    """
    with store.transaction() as tables:
        current_trips = tables.read(TRIPS)
        deletes = tables.read(get_ledger_table_name(TRIPS)).where(
            (F.col("batch_no") == batch) & ~F.col("is_insert")
        )
        deleted_ids = Lookup.of(deletes.select("tripid"))
        existing_ids = deleted_ids.join_to(
            current_trips.select("tripid"), ["tripid"], "left_semi"
        )
        missing_ids = Lookup.of(
            deleted_ids.rows.join(existing_ids, "tripid", "left_anti")
        )
        tables.append(
            TRIPS, documents_by_id_as_of(base_trips, changes, batch - 1, missing_ids)
        )
        report = RestoreReport(current_trips.count(), tables.read(TRIPS).count())
    logger.info("took back the deletes of batch %d: %s", batch, report)
    return report
