"""Table maintenance jobs that run on the raw tables in a data directory.

Raw tables are immutable. A job that modifies one works on a copy in the given store, or in a temporary store,
and creates the copy if it does not exist yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import Years
from ridelake.maintenance import (
    changes,
    cleaning,
    daily_counts,
    environments,
    erasure,
    merge,
    suspects,
)
from ridelake.maintenance.audit import audit_trips
from ridelake.maintenance.drift import profile_json_paths
from ridelake.maintenance.typed_table import refresh_typed_table
from ridelake.maintenance.weather import missing_days, upsert_readings
from ridelake.model.inputs import (
    read_documents,
    read_elements,
    read_polls,
    read_stations,
    read_trips,
)
from ridelake.model.masking import ANALYST, TRIP_POLICIES
from ridelake.model.materialize import compute_daily_stats
from ridelake.model.stations import (
    STATIONS,
    build_station_table,
    join_stations_to_regions,
)
from ridelake.model.trips import (
    JOURNEY_COLUMNS,
    ROUTE_COLUMNS,
    TRIPS,
    TYPED_COLUMNS,
    parse_trips,
)
from ridelake.model.views import TYPED_TRIPS, TripModel
from ridelake.model.weather import WEATHER_HISTORY
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.reports.queries import borough_dashboard
from ridelake.reports.volumes import count_trips
from ridelake.sources.store import TableStore
from ridelake.sources.tables import read_table, table_path


def merge_trip_changes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge all CDC records into the stored trip table and return each trip with the batch that last changed it."""
    merged_store = _create_merged_store(spark, data_dir, store)
    return merge.with_last_change(
        _read_journeys(merged_store), merged_store.snapshot()
    ).drop("restored")


def restore_deleted_trips(
    spark: SparkSession, data_dir: str, *, batch: int = 60, store: str | None = None
) -> DataFrame:
    """Undo the deletes of an erroneous batch, preserving all other changes, and return the restored table."""
    merged_store = _create_merged_store(spark, data_dir, store)
    merge.undo_deletes(
        merged_store,
        read_table(spark, data_dir, TRIPS),
        _read_changes(spark, data_dir),
        batch,
    )
    return merge.with_last_change(
        _read_journeys(merged_store), merged_store.snapshot()
    ).drop("last_batch")


def trips_as_of_batch(
    spark: SparkSession, data_dir: str, *, batches: Sequence[int] = (0, 30, 59, 60)
) -> DataFrame:
    """Return the trip count and total minutes per start station as of each given batch."""
    columns = ["start_station_id", "duration"]
    snapshots = changes.build_typed_snapshots(
        read_documents(spark, data_dir),
        _read_changes(spark, data_dir),
        batches,
        columns,
    )
    return snapshots.groupBy("as_of_batch", "start_station_id").agg(
        F.count("*").alias("num_trips"), F.sum("duration").alias("total_duration_mins")
    )


def trip_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, deletes and updates between the base trip table and its state after all changes."""
    base = read_table(spark, data_dir, TRIPS)
    return parse_trips(
        changes.compute_net_changes(
            base, changes.documents_as_of(base, _read_changes(spark, data_dir))
        ),
        JOURNEY_COLUMNS,
    )


def refresh_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: Sequence[int | None] = (30, 60, None),
    store: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored daily counts through each batch in order; `None` means the latest batch."""
    target = TableStore(spark, store)
    if daily_counts.DAILY_COUNTS not in target.snapshot().tables:
        daily_counts.build_summary(read_documents(spark, data_dir), target)
    for batch in batches:
        daily_counts.refresh_summary(
            read_table(spark, data_dir, TRIPS),
            _read_changes(spark, data_dir),
            target,
            batch,
        )
    return target.read(daily_counts.DAILY_COUNTS)


def refresh_typed_trips(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge the CDC records, incrementally refresh the stored typed trips, and return daily statistics."""
    target = _create_store_with_table(spark, data_dir, TRIPS, store)
    refresh_typed_table(target)
    refresh_typed_table(_create_merged_store(spark, data_dir, target.root.path))
    return compute_daily_stats(target.read(TYPED_TRIPS))


def merge_weather_updates(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert the provider's corrected and new readings into the stored weather history."""
    with _create_store_with_table(
        spark, data_dir, WEATHER_HISTORY, store
    ).transaction() as tables:
        upsert_readings(tables, read_table(spark, data_dir, "weather_updates"))
        return tables.read(WEATHER_HISTORY).drop("published_at")


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each postal code's weather history, to backfill from the provider."""
    return missing_days(read_table(spark, data_dir, WEATHER_HISTORY))


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station IDs that cause orphan trips, with their usage and the reason, e.g. retired or never listed."""
    trips = read_trips(spark, data_dir, ["starttime", *ROUTE_COLUMNS])
    return suspects.find_unknown_stations(
        trips, read_elements(spark, data_dir), read_polls(spark, data_dir)
    )


def implausible_rides(
    spark: SparkSession, data_dir: str, *, max_kph: float = 25
) -> DataFrame:
    """Return trips whose straight-line speed exceeds `max_kph`, which defaults to the e-bike motor assist limit."""
    stations = join_stations_to_regions(read_elements(spark, data_dir))
    return suspects.find_speed_outliers(
        read_trips(spark, data_dir, JOURNEY_COLUMNS), stations, max_kph
    )


def orphan_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct trips with an unknown station in the station-enriched view."""
    orphans = cleaning.find_orphans(
        read_table(spark, data_dir, TRIPS), read_stations(spark, data_dir)
    )
    return orphans.agg(
        F.count("*").alias("num_trips"),
        F.count_distinct("tripid").alias("distinct_trips"),
    )


def delete_orphan_trips(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Delete trips with an unknown station from the stored table and return the remaining trips."""
    target = _create_store_with_table(spark, data_dir, TRIPS, store)
    cleaning.delete_orphans(
        target, Lookup.of(join_stations_to_regions(read_elements(spark, data_dir)))
    )
    return _read_journeys(target)


def stored_model_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Years = None,
    grain: str = "day",
    store: str | None = None,
) -> DataFrame:
    """Materialize the model, delete orphan trips, and build the full dashboard from the remaining typed trips."""
    target = _create_store_with_table(spark, data_dir, TRIPS, store)
    _create_store_with_table(spark, data_dir, WEATHER_HISTORY, target.root.path)
    if STATIONS not in target.snapshot().tables:
        target.replace(STATIONS, build_station_table(read_elements(spark, data_dir)))
    cleaning.delete_orphans(target, read_stations(spark, target.root.path))
    refresh_typed_table(target)
    return borough_dashboard(spark, target.root.path, years=years, grain=grain)


def erase_inactive_riders(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2021-07-01",
    store: str | None = None,
) -> DataFrame:
    """Erase the PII of riders whose last trip started before `cutoff`, and return the trips and their CDC records."""
    target = TableStore(spark, store)
    for table in erasure.ROW_IDS:
        _create_store_with_table(spark, data_dir, table, target.root.path)
    erasure.erase_riders(target, cutoff)
    output_columns = [
        "starttime",
        "start_station_id",
        *TYPED_COLUMNS[TYPED_COLUMNS.index("riderid") :],
    ]
    results = []
    for table, row_id in erasure.ROW_IDS.items():
        df = repartition_small_scan(target.read(table), row_id)
        source_columns = F.lit(table).alias("source_table"), F.col(row_id).alias(
            "row_id"
        )
        documents = df.select(
            *source_columns, erasure.was_erased(df).alias("erased"), "v"
        )
        results.append(parse_trips(documents, output_columns, keep_document=True))
    return reduce(DataFrame.union, results)


def remove_duplicate_trips(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Deduplicate trips loaded more than once into the stored table and return the retained trips."""
    return cleaning.delete_duplicates(
        _create_store_with_table(spark, data_dir, TRIPS, store)
    )


def trip_quality_audit(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Split trips into valid and invalid records, and count the failures of each data quality rule."""
    stations = join_stations_to_regions(read_elements(spark, data_dir))
    return audit_trips(
        read_documents(spark, data_dir), stations, TableStore(spark, store)
    )


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in the trip documents to detect schema drift."""
    return profile_json_paths(read_table(spark, data_dir, TRIPS))


def masked_dev_copy(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Create a full-size development copy and profile its masked PII columns."""
    return count_trips(
        _create_development_store(spark, data_dir, store).read(TYPED_TRIPS),
        *TRIP_POLICIES,
        "member_type",
    )


def publish_dev_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    development_store: str | None = None,
) -> DataFrame:
    """Build the dimensions in development, publish them, and profile production by borough and gender."""
    prod_store = _create_store_with_table(spark, data_dir, TRIPS, store)
    dev_store = _create_development_store(spark, data_dir, development_store)
    with dev_store.transaction() as tables:
        environments.build_dimensions(
            tables, tables.read("feeds"), tables.read(WEATHER_HISTORY)
        )
    environments.publish_dimensions(dev_store, prod_store)
    trips = TripModel.stored_in(prod_store.snapshot()).enriched(
        ANALYST, ["starttime", "dob", "gender"]
    )
    return trips.groupBy("start_borough", "gender").agg(
        F.count("*").alias("num_trips"),
        F.count("temp_avg_c").alias("trips_with_temp"),
        F.min("dob").alias("earliest_dob"),
    )


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_changes")


def _read_journeys(store: TableStore) -> DataFrame:
    return parse_trips(
        repartition_small_scan(store.read(TRIPS).select("tripid", "v"), "tripid"),
        JOURNEY_COLUMNS,
    )


def _create_store_with_table(
    spark: SparkSession, data_dir: str, table: str, path: str | None
) -> TableStore:
    store = TableStore(spark, path)
    with store.transaction() as tables:
        if table not in tables.tables:
            tables.adopt(table, table_path(data_dir, table))
    return store


def _create_merged_store(
    spark: SparkSession, data_dir: str, path: str | None
) -> TableStore:
    store = _create_store_with_table(spark, data_dir, TRIPS, path)
    with store.transaction() as tables:
        merge.apply_changes(tables, _read_changes(spark, data_dir))
    return store


def _create_development_store(
    spark: SparkSession, data_dir: str, path: str | None
) -> TableStore:
    store = TableStore(spark, path)
    non_pii_tables = {
        name: read_table(spark, data_dir, name) for name in ("feeds", WEATHER_HISTORY)
    }
    environments.copy_for_development(
        read_documents(spark, data_dir), non_pii_tables, store
    )
    return store
