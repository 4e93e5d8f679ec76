"""Flat trip generation. Randomness depends only on the seed and row id, so output is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.draws import random_fraction, random_integer
from ridelake.generate.buckets import sample_buckets, build_probability_ranges
from ridelake.generate.weights import TRIP_TABLES, load_weight_files
from ridelake.ingest.riders import load_rider_files
from ridelake.model.trips import FLAT_TRIPS, ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.operators.range_join import RangeIndex
from ridelake.operators.sequences import with_running_total
from ridelake.session import run_concurrently
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore

# Fleet configuration and the jitter, in minutes, applied to a route's mean duration.
BIKE_IDS = range(1, 1001)
MAX_EBIKE_ID = 200
FIRST_EBIKE_YEAR = 2020
JITTER_MINUTES = range(-10, 10)

_ROWS_PER_TASK = 2_000_000
_RIDER_BLOCKS = 1024
# Duplicate rider rows are indexed in chunks of this size to spread heavily duplicated rows across tasks.
_RUN = 10_000


def load_generator_inputs(
    weight_files: Stage, rider_files: Stage, store: TableStore
) -> list[DataFrame]:
    """Overwrite the stored weights and riders in a single transaction and return both."""
    with store.transaction() as transaction:
        load_tasks = [
            lambda: load_weight_files(transaction, weight_files),
            lambda: load_rider_files(transaction, rider_files),
        ]
        return run_concurrently(store.spark, load_tasks)


def generate_and_store_trips(
    weights: DataFrame, riders: DataFrame, store: TableStore, count: int, seed: int = 0
) -> DataFrame:
    """Overwrite the flat trips table with newly generated trips and return the stored table."""
    return store.replace(FLAT_TRIPS, sample_trips(weights, riders, count, seed))


def sample_trips(
    weights: DataFrame, riders: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `count` trips from the combined `weights`, each with a uniformly sampled row of `riders`."""
    spark = weights.sparkSession
    ranges, rider_lookup = run_concurrently(
        spark, [lambda: _build_validated_ranges(weights), lambda: _index_riders(riders)]
    )

    df = spark.range(
        count,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK
        ),
    )
    choices = {
        "rider_no": range(rider_lookup.num_rows),
        "bike": BIKE_IDS,
        "minute": range(60),
        "jitter": JITTER_MINUTES,
    }
    df = df.withColumns(
        {
            name: random_integer(seed, name, "id", among=values)
            for name, values in choices.items()
        }
    )
    df = sample_buckets(
        df,
        ranges,
        {table: random_fraction(seed, table, "id") for table in TRIP_TABLES},
        "id",
    )
    trips = rider_lookup.join_to(df, ["rider_no"]).selectExpr(
        "*",
        "timestampadd(MINUTE, (dow * 24 + hod) * 60 + minute, cast(wk AS timestamp_ntz)) AS starttime",
    )
    return trips.selectExpr(
        "starttime",
        "timestampadd(MINUTE, duration + if(duration + jitter > 0, jitter, 0), starttime) AS endtime",
        *ROUTE_COLUMNS,
        "concat_ws('-', string(year(starttime)), string(bike)) AS bikeid",
        f"if(year(starttime) >= {FIRST_EBIKE_YEAR} AND bike <= {MAX_EBIKE_ID}, 'ebike', 'classic') AS bike_type",
        "payment_type",
        *riders.columns,
    )


def _index_riders(riders: DataFrame) -> Lookup:
    """Assign a consecutive, zero-based `rider_no` to rows with an id, in an order determined by row content."""
    rider_counts = (
        riders.where("riderid IS NOT NULL")
        .groupBy(*riders.columns)
        .agg(F.count("*").alias("copies"))
    )
    hash_bucket = F.pmod(F.xxhash64(*riders.columns), F.lit(_RIDER_BLOCKS))
    cumulative_counts = with_running_total(
        rider_counts, "copies", [], riders.columns, hash_bucket
    )
    chunks = cumulative_counts.selectExpr(
        "*",
        f"explode(sequence(running_total - copies, running_total - 1, {_RUN})) AS first",
    )
    rider_no_expr = f"explode(sequence(first, least(first + {_RUN}, running_total) - 1)) AS rider_no"
    rider_lookup = Lookup.of(
        chunks.repartition("first").selectExpr(*riders.columns, rider_no_expr)
    )
    if rider_lookup.is_empty:
        raise ValueError("there is no rider with an id to draw from")
    return rider_lookup


def _build_validated_ranges(weights: DataFrame) -> RangeIndex:
    """Build probability ranges, raising if a sampled row could match no bucket and be silently dropped.

    Only the distinct table names and weekdays are collected to the driver.
    """
    ranges = build_probability_ranges(weights)
    table_weekdays = {
        tuple(row)
        for row in ranges.lookup.rows.select("weight_table", "dow").distinct().collect()
    }
    if missing_tables := set(TRIP_TABLES) - {table for table, _ in table_weekdays}:
        raise ValueError(f"no positive weights in: {', '.join(sorted(missing_tables))}")
    if missing_days := sorted(
        day
        for table, day in table_weekdays
        if table == "dow" and ("hod", day) not in table_weekdays
    ):
        raise ValueError(f"no positive hour weights for the weekdays {missing_days}")
    return ranges
