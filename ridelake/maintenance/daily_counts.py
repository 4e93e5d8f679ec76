"""Incrementally maintain a daily trip summary from change data capture (CDC) records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance.changes import get_latest_changes, documents_by_id_as_of
from ridelake.model.trips import parse_trips
from ridelake.operators.lookup import Lookup
from ridelake.session import checkpointed, save_with_metrics
from ridelake.sources.store import TableStore

DAILY_COUNTS = "daily_counts"
LAST_BATCH_NOTE = "daily_counts_last_batch"
_APPLIED_NOTE = "daily_counts_applied_changes"


def build_summary(trips: DataFrame, store: TableStore) -> None:
    """Build the initial summary from the base trip table, before any changes are applied."""
    with store.transaction() as tables:
        tables.replace(
            DAILY_COUNTS,
            _aggregate_deltas(_compute_deltas(trips.selectExpr("v", "1L AS sign"))),
        )
        tables.notes[LAST_BATCH_NOTE] = None


def refresh_summary(
    trips: DataFrame,
    changes: DataFrame,
    store: TableStore,
    up_to_batch: int | None = None,
) -> None:
    """Refresh the summary through `up_to_batch` (default: latest). Batches must be complete when applied.

    For each trip changed since the last refresh, subtract its old version and add its new one. Unchanged trips are
    not parsed. A late-arriving change for an already applied batch raises `RuntimeError` and requires a rebuild.
    """
    with store.transaction() as tables:
        last_batch = tables.notes[LAST_BATCH_NOTE]
        if last_batch is not None and _count_changes(
            changes, last_batch
        ) > tables.notes.get(_APPLIED_NOTE, math.inf):
            raise RuntimeError(
                f"changes up to batch {last_batch} arrived after the daily counts had moved past it"
            )
        pending_changes = (
            changes
            if last_batch is None
            else changes.where(F.col("batch_no") > last_batch)
        )
        latest, metrics = save_with_metrics(
            checkpointed,
            get_latest_changes(pending_changes, up_to_batch),
            trips=F.count("*"),
            first_id=F.min("tripid"),
            last_id=F.max("tripid"),
            last_batch=F.max("batch_no"),
        )
        if not metrics["trips"]:
            return
        changed_ids = Lookup.of_numbers(latest.select("tripid"), metrics["trips"])
        trips_in_range = trips.where(
            F.col("tripid").between(metrics["first_id"], metrics["last_id"])
        )
        if last_batch is None:
            before = changed_ids.join_to(trips_in_range, ["tripid"], "left_semi")
        else:
            before = documents_by_id_as_of(
                trips_in_range, changes, last_batch, changed_ids
            )
        signed = before.selectExpr("v", "-1L AS sign").union(
            latest.where("is_insert").selectExpr("v", "1L AS sign")
        )
        tables.replace(
            DAILY_COUNTS,
            _aggregate_deltas(
                tables.read(DAILY_COUNTS).unionByName(_compute_deltas(signed))
            ),
        )
        tables.notes[LAST_BATCH_NOTE] = metrics["last_batch"]
        tables.notes[_APPLIED_NOTE] = _count_changes(changes, metrics["last_batch"])


def _count_changes(changes: DataFrame, up_to_batch: int) -> int:
    applied_changes = changes.where(F.col("batch_no") <= up_to_batch)
    return (
        applied_changes.select("batch_no", "tripid", "change_kind").distinct().count()
    )


def _compute_deltas(signed_documents: DataFrame) -> DataFrame:
    return parse_trips(signed_documents, ["starttime", "duration"]).selectExpr(
        "date(starttime) AS start_day",
        "sign AS num_trips",
        "sign * coalesce(duration, 0) AS total_duration_mins",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("num_trips", "total_duration_mins")]
    return deltas.groupBy("start_day").agg(*totals).where("num_trips > 0")
