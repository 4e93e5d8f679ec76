"""Keep the typed trip table in sync with the stored documents, regardless of which job modified them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance.changes import compute_net_changes
from ridelake.model.materialize import cluster_by_start_time
from ridelake.model.trips import TRIPS, parse_trips
from ridelake.model.views import TYPED_AS_OF_NOTE, TYPED_TRIPS
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.session import scratch_table
from ridelake.sources.store import Snapshot, TableStore
from ridelake.sources.upserts import replace_matching


def changes_between(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Return the net changes to the trip table between two snapshots. Files present in both are not read."""
    return compute_net_changes(
        earlier.read_unshared(TRIPS, later), later.read_unshared(TRIPS, earlier)
    )


def rebuild_typed_table(store: TableStore) -> None:
    """Rebuild the typed table from all documents. This also reclusters rows appended by incremental refreshes."""
    with store.transaction() as tables:
        tables.replace(TYPED_TRIPS, _build_clustered_typed_trips(tables.read(TRIPS)))
        tables.notes[TYPED_AS_OF_NOTE] = tables.version


def refresh_typed_table(store: TableStore) -> None:
    """Parse and upsert only the documents added or changed since the last refresh, and remove deleted trips."""
    if TYPED_AS_OF_NOTE not in store.snapshot().notes:
        rebuild_typed_table(store)
    with store.transaction() as tables:
        previous = store.snapshot(tables.notes[TYPED_AS_OF_NOTE])
        if tables.unchanged_since(TRIPS, previous):
            return
        changes = scratch_table(changes_between(previous, tables))
        replace_matching(
            tables,
            TYPED_TRIPS,
            Lookup.of(changes.where("change_kind = 'DELETE'").select("tripid")),
        )
        tables.append(
            TYPED_TRIPS,
            _build_clustered_typed_trips(changes.where("change_kind = 'INSERT'")),
        )
        tables.notes[TYPED_AS_OF_NOTE] = tables.version


def _build_clustered_typed_trips(documents: DataFrame) -> DataFrame:
    """Spark cannot skip data by `year(starttime)`, so SQL users get the year as a stored column to filter on."""
    typed_trips = parse_trips(
        repartition_small_scan(documents.select("tripid", "v"), "tripid")
    )
    return cluster_by_start_time(typed_trips).withColumn(
        "start_year", F.year("starttime")
    )
