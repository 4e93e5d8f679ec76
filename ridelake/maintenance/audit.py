"""Validate trip documents against data quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.documents import is_json_object
from ridelake.model.enrichment import TRIP_ENDS
from ridelake.model.trips import JOURNEY_COLUMNS, parse_trips
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import TableStore

CLEAN_TRIPS = "clean_trips"
QUARANTINED_TRIPS = "quarantined_trips"
ANY_RULE = "any"


def _build_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each rule.

    A document with a start time must be a JSON object, so only documents without one are parsed again.
    """
    return {
        "not_object": F.col("starttime").isNull() & ~is_json_object("v"),
        "bad_start": F.expr("starttime IS NULL"),
        "bad_end": F.expr("endtime IS NULL"),
        "ends_before_start": F.expr("endtime < starttime"),
        "no_station_id": F.expr("start_station_id IS NULL OR end_station_id IS NULL"),
        "unknown_station": F.expr(
            "NOT (start_station_id <=> known_start AND end_station_id <=> known_end)"
        ),
        "no_bike": F.expr("bikeid IS NULL"),
        "no_rider": F.expr("riderid IS NULL"),
    }


def with_failed_rules(documents: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a `failed_rules` column listing every rule that the trip violates."""
    known_stations = Lookup.of(
        stations.selectExpr("station_id", "station_id AS known").distinct()
    )
    trips = parse_trips(
        documents, [*JOURNEY_COLUMNS, "bikeid", "riderid"], keep_document=True
    )
    for end in TRIP_ENDS:
        join_key = f"{end}_station_id"
        station_lookup = known_stations.renamed(
            {"station_id": join_key, "known": f"known_{end}"}
        )
        trips = station_lookup.join_to(trips, [join_key], "left", spread_by=["tripid"])
    failed_rules = F.array(
        *[
            F.when(condition, rule).otherwise("")
            for rule, condition in _build_failure_conditions().items()
        ]
    )
    return trips.select(
        *documents.columns, F.array_remove(failed_rules, "").alias("failed_rules")
    )


def audit_trips(
    documents: DataFrame, stations: DataFrame, store: TableStore
) -> DataFrame:
    """Route trips to the clean and quarantine tables in one pass, and return the failure count for each rule."""
    audited_trips = with_failed_rules(documents, stations)
    target_table = F.when(F.size("failed_rules") == 0, CLEAN_TRIPS).otherwise(
        QUARANTINED_TRIPS
    )
    columns_by_table = {
        CLEAN_TRIPS: documents.columns,
        QUARANTINED_TRIPS: audited_trips.columns,
    }
    with store.transaction() as txn:
        txn.drop(*columns_by_table)
        clean, quarantined = txn.append_routed(
            audited_trips, target_table, columns_by_table
        )
    return _count_failures_per_rule(
        quarantined.unionByName(clean, allowMissingColumns=True)
    )


def _count_failures_per_rule(audited_trips: DataFrame) -> DataFrame:
    """Return one row per rule, including rules with no failures, using a single global aggregation."""
    conditions = {
        rule: f"array_contains(failed_rules, '{rule}')"
        for rule in _build_failure_conditions()
    }
    conditions[ANY_RULE] = "size(failed_rules) > 0"
    summary_exprs = [
        f"struct('{rule}' AS rule_name, count_if({condition}) AS failed_trips,"
        f" min(if({condition}, tripid, NULL)) AS first_tripid, count(*) AS checked_trips)"
        for rule, condition in conditions.items()
    ]
    return audited_trips.selectExpr(f"inline(array({', '.join(summary_exprs)}))")
