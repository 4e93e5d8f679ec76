"""Find and delete orphan and duplicate trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.model.enrichment import TRIP_ENDS, ORPHAN_CONDITION, with_stations
from ridelake.model.trips import ROUTE_COLUMNS, TRIPS, parse_trips
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.session import scratch_table
from ridelake.sources.store import TableStore
from ridelake.sources.upserts import delete_marked, delete_matching

logger = logging.getLogger(__name__)

RIDE_KEY = ("bikeid", "starttime", "start_station_id")


def find_orphans(documents: DataFrame, stations: Lookup) -> DataFrame:
    """Join trips to stations and return the rows missing a start or end station name."""
    return with_stations(
        parse_trips(repartition_small_scan(documents, "tripid"), ROUTE_COLUMNS),
        stations,
    ).where(ORPHAN_CONDITION)


def delete_orphans(store: TableStore, stations: Lookup) -> int:
    """Delete orphan trips and return the number deleted.

    A trip is an orphan if its start or end station is missing from `stations` or has a null name in any row.
    """
    name_flags = stations.rows.groupBy("station_id").agg(
        F.expr("every(station_name IS NOT NULL) AS named")
    )
    named_stations = Lookup.of(name_flags.where("named"))

    def mark_orphans(documents: DataFrame) -> DataFrame:
        trips = parse_trips(
            repartition_small_scan(documents, "tripid"),
            ROUTE_COLUMNS,
            keep_document=True,
        )
        for end in TRIP_ENDS:
            station_lookup = named_stations.renamed(
                {"station_id": f"{end}_station_id", "named": f"{end}_station"}
            )
            trips = station_lookup.join_to(
                trips, [f"{end}_station_id"], "left", spread_by=["tripid"]
            )
        return trips.withColumn("doomed", F.expr(ORPHAN_CONDITION))

    with store.transaction() as txn:
        deleted_count = delete_marked(txn, TRIPS, "tripid", mark_orphans)
    logger.info("deleted %d orphan trips", deleted_count)
    return deleted_count


def delete_duplicates(store: TableStore) -> DataFrame:
    """Deduplicate the stored trips, keeping the lowest `tripid` per ride, and return those trips with `num_copies`.

    Trips are duplicates if their bike, start time and start station are all non-null and equal. Duplicates are
    detected on those columns alone, without shuffling the documents.
    """
    with store.transaction() as txn:
        documents = repartition_small_scan(
            txn.read(TRIPS).select("tripid", "v"), "tripid"
        )
        rides = scratch_table(parse_trips(documents, RIDE_KEY))
        duplicate_groups = (
            rides.dropna(subset=list(RIDE_KEY))
            .groupBy(*RIDE_KEY)
            .agg(F.min("tripid").alias("kept_id"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        marked_rides = Lookup.of(duplicate_groups).join_to(
            rides, RIDE_KEY, "left", spread_by=["tripid"]
        )
        deleted_count = delete_matching(
            txn, TRIPS, marked_rides.where("tripid != kept_id").select("tripid")
        )
    logger.info("deleted %d duplicate trips", deleted_count)
    deduplicated = marked_rides.where("kept_id IS NULL OR tripid = kept_id")
    return deduplicated.selectExpr(
        "tripid", *RIDE_KEY, "coalesce(copies, 1) AS num_copies"
    )
