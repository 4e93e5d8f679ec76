"""Change data capture (CDC) for trips: insert and delete records, and the table snapshots they produce.

An update is a delete and an insert in the same batch. For each trip, the change with the highest batch number takes
precedence. Within a batch, an insert overrides a delete, and remaining ties go to the highest `change_id`. This is
a total order, so duplicate and out-of-order changes do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.documents import json_equals
from ridelake.functions.fingerprints import fingerprint
from ridelake.model.trips import TYPED_COLUMNS, parse_trips
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import latest_per_key

CHANGE_ORDER = ("batch_no", "is_insert", "change_id")


def get_valid_changes(changes: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """Return inserts and deletes through `up_to_batch`, with `tripid`, `v` and the `CHANGE_ORDER` columns."""
    if up_to_batch is not None:
        changes = changes.where(F.col("batch_no") <= up_to_batch)
    return changes.where("change_kind IN ('INSERT', 'DELETE')").selectExpr(
        "tripid",
        "if(change_kind = 'INSERT', v, NULL) AS v",
        "batch_no",
        "change_kind = 'INSERT' AS is_insert",
        "change_id",
    )


def get_latest_changes(changes: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """Return the latest change for each trip as of `up_to_batch`, inclusive."""
    return latest_per_key(
        get_valid_changes(changes, up_to_batch), ["tripid"], CHANGE_ORDER
    )


def documents_as_of(
    trips: DataFrame, changes: DataFrame, batch: int | None = None
) -> DataFrame:
    """Return a snapshot of the document table after `batch`, or after all changes if `batch` is None."""
    latest_changes = Lookup.of(get_latest_changes(changes, batch))
    unchanged = latest_changes.select("tripid").join_to(
        trips.select("tripid", "v"), ["tripid"], "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.rows.where("is_insert").select("tripid", "v")
    )


def documents_by_id_as_of(
    trips: DataFrame, changes: DataFrame, batch: int, tripids: Lookup
) -> DataFrame:
    """Return the documents for `tripids` as of `batch`, inclusive. Only those trips are shuffled."""
    originals = trips.selectExpr("tripid", "v", "true AS is_insert")
    history = get_valid_changes(changes, batch).unionByName(
        originals, allowMissingColumns=True
    )
    latest = latest_per_key(
        tripids.join_to(history, ["tripid"], "left_semi"), ["tripid"], CHANGE_ORDER
    )
    return latest.where("is_insert").select("tripid", "v")


def build_typed_snapshots(
    trips: DataFrame,
    changes: DataFrame,
    batches: Sequence[int],
    columns: Sequence[str] = TYPED_COLUMNS,
) -> DataFrame:
    """Build a snapshot of the typed trips after each of `batches`, identified by the `as_of_batch` column.

    The table is scanned once, and each document is parsed once regardless of how many snapshots include it.
    """
    batches = sorted(set(batches))
    first_snapshot = F.coalesce(
        *[F.when(F.col("batch_no") <= batch, batch) for batch in batches]
    )
    snapshot_changes = get_valid_changes(changes, batches[-1]).withColumn(
        "since", first_snapshot
    )
    inserted = (
        latest_per_key(snapshot_changes, ["tripid", "since"], CHANGE_ORDER)
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy("tripid").orderBy("since"))
        )
        .where("is_insert")
        .select("tripid", "v", "since", "until")
    )
    first_change = Lookup.of(
        snapshot_changes.groupBy("tripid").agg(F.min("since").alias("until"))
    )
    originals = first_change.join_to(
        parse_trips(trips.select("tripid", "v"), columns), ["tripid"], "left"
    )
    return (
        originals.unionByName(parse_trips(inserted, columns), allowMissingColumns=True)
        .withColumn("as_of_batch", F.explode(F.lit(batches).cast("array<bigint>")))
        .where(
            "(since IS NULL OR as_of_batch >= since) AND (until IS NULL OR as_of_batch < until)"
        )
        .select("as_of_batch", "tripid", *columns)
    )


def compute_net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the deletes and inserts that turn `old` into `new`, comparing documents as JSON values.

    Fingerprints of the raw text are compared first, so only documents that may differ are shuffled.
    """
    candidate_ids = Lookup.of(
        _join_old_and_new(old, new, fingerprint("v"))
        .where("NOT old <=> new")
        .select("tripid")
    )
    pairs = _join_old_and_new(
        *[candidate_ids.join_to(df, ["tripid"], "left_semi") for df in (old, new)],
        F.col("v"),
    )
    unpivot_expr = "stack(2, 'DELETE', was, old, 'INSERT', stays, new) AS (change_kind, present, v)"
    return (
        pairs.selectExpr("*", "(was AND stays) <=> true AS is_update")
        .where(~(F.col("is_update") & json_equals(old.sparkSession, "old", "new")))
        .selectExpr("tripid", "is_update", unpivot_expr)
        .where("present")
        .select("tripid", "change_kind", "is_update", "v")
    )


def _join_old_and_new(old: DataFrame, new: DataFrame, value: Column) -> DataFrame:
    before = old.select("tripid", value.alias("old"), F.lit(True).alias("was"))
    after = new.select("tripid", value.alias("new"), F.lit(True).alias("stays"))
    return before.join(after, "tripid", "full")
