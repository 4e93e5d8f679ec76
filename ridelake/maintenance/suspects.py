"""Data quality reports on suspicious trips and files, for review before loading or deleting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.fingerprints import fingerprint
from ridelake.functions.geo import distance_m
from ridelake.functions.times import elapsed_seconds
from ridelake.ingest.polls import extract_station_observations
from ridelake.model.enrichment import with_stations
from ridelake.model.stations import (
    get_listed_station_ids,
    get_station_positions,
    join_stations_to_regions,
)
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.session import checkpointed

_KPH_PER_METRE_PER_SECOND = 3.6


def find_unknown_stations(
    trips: DataFrame, elements: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the station IDs that cause orphan trips, with their traffic and a `reason`.

    The reason is 'no_name' or 'no_region' for a listed station, 'retired' for one that appears only in earlier
    polls, and 'never_listed' otherwise.
    """
    unpivot_expr = "stack(2, start_station_id, true, end_station_id, false) AS (station_id, departs)"
    traffic = (
        trips.selectExpr("starttime", unpivot_expr)
        .where("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.expr("count_if(departs) AS departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
            F.expr("min(starttime) AS first_trip"),
            F.expr("max(starttime) AS last_trip"),
        )
    )
    grouped_stations = join_stations_to_regions(elements).groupBy("station_id")
    reason_expr = """
        CASE
            WHEN NOT named THEN 'no_name'
            WHEN listed THEN 'no_region'
            WHEN polled THEN 'retired'
            ELSE 'never_listed'
        END"""
    return (
        traffic.join(
            grouped_stations.agg(F.expr("every(station_name IS NOT NULL) AS named")),
            "station_id",
            "left",
        )
        .where("named IS NOT TRUE")
        .join(
            get_listed_station_ids(elements).selectExpr("station_id", "true AS listed"),
            "station_id",
            "left",
        )
        .join(
            extract_station_observations(polls)
            .selectExpr("station_id", "true AS polled")
            .distinct(),
            "station_id",
            "left",
        )
        .selectExpr(
            "station_id",
            f"{reason_expr} AS reason",
            "departures",
            "arrivals",
            "first_trip",
            "last_trip",
        )
    )


def find_speed_outliers(
    trips: DataFrame, stations: DataFrame, max_kph: float
) -> DataFrame:
    """Return trips whose straight-line speed exceeds `max_kph`, which suggests an incorrect timestamp or station.

    `speed_kph` is null for zero-duration trips. Negative-duration trips are excluded and handled by the audit.
    """
    trips_with_positions = with_stations(
        trips, Lookup.of(get_station_positions(stations))
    )
    trip_metrics = trips_with_positions.select(
        "tripid",
        "starttime",
        *ROUTE_COLUMNS,
        distance_m("start_geo", "end_geo").alias("distance_m"),
        elapsed_seconds("starttime", "endtime").alias("seconds"),
    )
    scaled_distance = F.col("distance_m") * _KPH_PER_METRE_PER_SECOND
    seconds = F.col("seconds")
    outliers = trip_metrics.where(
        (seconds >= 0) & (scaled_distance > seconds * max_kph)
    )
    return outliers.withColumn("speed_kph", F.try_divide(scaled_distance, seconds))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return staged files with the same lines, in any order, as a file whose path sorts earlier.

    Loading these files would duplicate trips. Line fingerprints are summed per file, so a large file can be
    aggregated in parallel across tasks.
    """
    line_hash = fingerprint("line_text")
    hash_sums = [
        F.sum(line_hash[field].cast("decimal(28,0)")).alias(field)
        for field in ("high", "low")
    ]
    files = checkpointed(
        lines.groupBy("file_path").agg(F.count("*").alias("num_lines"), *hash_sums)
    )
    content_key = ["num_lines", "high", "low"]
    content_groups = files.groupBy(*content_key).agg(
        F.min("file_path").alias("same_as"), F.count("*").alias("copies")
    )
    duplicates = Lookup.of(content_groups.where("copies > 1")).join_to(
        files, content_key, spread_by=["file_path"]
    )
    return duplicates.where("file_path != same_as").select(
        "file_path", "same_as", "num_lines"
    )
