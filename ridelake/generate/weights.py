"""Weight tables that define trip distributions over weeks, weekdays, hours, routes and payment types.

Each row is a bucket with its fields, a `weight`, and a cumulative `cum_weight` that ends at 1000. The tables are
unioned into one DataFrame with a `weight_table` discriminator column. Fields belonging to other tables are null.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import as_column
from ridelake.functions.numbers import nearest_integer
from ridelake.functions.parsing import parse_date, parse_number, parse_rounded_integer
from ridelake.functions.times import period_start_date, elapsed_whole_units
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.operators.lookup import Lookup
from ridelake.operators.sequences import with_running_total
from ridelake.session import checkpointed, run_concurrently
from ridelake.sources.delimited import (
    REJECT_COLUMNS,
    Parser,
    parse_by_position,
    drop_headers,
    write_delimited,
)
from ridelake.sources.stage import Stage
from ridelake.sources.store import Snapshot, Transaction

REJECTED_WEIGHT_LINES = "rejected_weight_lines"
TOTAL_WEIGHT = 1000

# The fields that precede the weight columns in each table, in file order.
FIELDS = {
    "wk": ("wk",),
    "dow": ("dow",),
    "hod": ("dow", "hod"),
    "route": ("start_station_id", "end_station_id", "duration"),
    "payment": ("payment_type",),
    "membership": ("member_type",),
    "gender": ("gender",),
    "birthyear": ("birth_year",),
}
# Tables used for trip generation, in sampling order. Hours have one distribution per weekday.
TRIP_TABLES = ("wk", "dow", "hod", "route", "payment")
CONDITIONING_FIELDS = {"hod": ("dow",)}
TRIP_FIELDS = tuple(
    dict.fromkeys(field for table in TRIP_TABLES for field in FIELDS[table])
)

_WEIGHT_COLUMNS = ("weight", "cum_weight")
_PARSERS: dict[str, Parser] = {
    "wk": parse_date,
    "dow": parse_rounded_integer,
    "hod": parse_rounded_integer,
    "start_station_id": parse_rounded_integer,
    "end_station_id": parse_rounded_integer,
    "duration": parse_rounded_integer,
    "payment_type": as_column,
    "member_type": as_column,
    "gender": parse_rounded_integer,
    "birth_year": parse_rounded_integer,
    "weight": parse_number,
    "cum_weight": parse_number,
}


def load_weight_files(transaction: Transaction, stage: Stage) -> DataFrame:
    """Overwrite the `weight_<name>` tables from staged files, quarantine invalid lines, and return all weights.

    Each table is loaded from `weight_<name>.csv`, which may be a file, a gzipped file, or a directory of such files.
    """
    table_columns = {
        name: (*fields, *_WEIGHT_COLUMNS) for name, fields in FIELDS.items()
    }
    table = F.regexp_extract("file_path", r"\Aweight_(\w+)\.csv(?:\.gz|/.+)?\z", 1)
    lines = (
        drop_headers(stage.lines())
        .withColumn("weight_table", table)
        .where(F.col("weight_table").isin(*FIELDS))
    )
    cases = " ".join(
        f"WHEN '{name}' THEN array{columns}" for name, columns in table_columns.items()
    )
    parsed = parse_by_position(
        lines, F.expr(f"CASE weight_table {cases} END"), _PARSERS, allow_empty=False
    )

    targets = {f"weight_{name}": columns for name, columns in table_columns.items()} | {
        REJECTED_WEIGHT_LINES: REJECT_COLUMNS
    }
    target_table = F.expr(
        f"if(problem IS NULL, 'weight_' || weight_table, '{REJECTED_WEIGHT_LINES}')"
    )
    transaction.drop(*targets)
    transaction.append_routed(parsed, target_table, targets)
    return read_stored_weights(transaction)


def read_stored_weights(snapshot: Snapshot) -> DataFrame:
    """Union the stored weight tables into one DataFrame."""
    dfs = [
        snapshot.read(f"weight_{name}").selectExpr(f"'{name}' AS weight_table", "*")
        for name in FIELDS
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_distribution(weights: DataFrame) -> DataFrame:
    """Add a `distribution` column identifying the probability distribution each bucket belongs to."""
    return weights.selectExpr(
        "*", "if(weight_table = 'hod', 'hod ' || dow, weight_table) AS distribution"
    )


def fit_weights(flat_trips: DataFrame) -> DataFrame:
    """Fit the trip weight tables to observed trips in a single scan. `duration` is the mean for each route."""
    grouping_sets = {
        table: [field for field in FIELDS[table] if field != "duration"]
        for table in TRIP_TABLES
    }
    fields = [field for field in TRIP_FIELDS if field != "duration"]
    valid_trips = (
        flat_trips.dropna(subset=list(ROUTE_COLUMNS))
        .where("payment_type != '' AND endtime >= starttime")
        .withColumns(
            {
                "wk": period_start_date("week", "starttime"),
                "dow": F.weekday("starttime"),
                "hod": F.hour("starttime"),
            }
        )
        .withColumn(
            "micros", elapsed_whole_units("microsecond", "starttime", "endtime")
        )
    )
    table = F.coalesce(
        *[
            F.when(F.col(keys[-1]).isNotNull(), name)
            for name, keys in reversed(grouping_sets.items())
        ]
    )
    counts = (
        valid_trips.groupingSets(list(grouping_sets.values()), *fields)
        .agg(
            F.count("*").alias("trips"),
            nearest_integer(F.avg("micros") / 60e6).alias("duration"),
        )
        .withColumn("weight_table", table)
    )
    cumulative_counts = with_running_total(
        with_distribution(checkpointed(counts)),
        "trips",
        ["distribution"],
        fields,
        block=F.col("start_station_id"),
    )
    return cumulative_counts.selectExpr(
        "weight_table",
        *fields,
        "if(weight_table = 'route', duration, NULL) AS duration",
        f"{TOTAL_WEIGHT} * trips / group_total AS weight",
        f"{TOTAL_WEIGHT} * running_total / group_total AS cum_weight",
    )


def compute_weight_drift(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare stored and observed weights per distribution to detect when the stored weights need refitting.

    `drift` is the total variation distance: 0 for identical distributions and 1 if they share no buckets.
    """

    def select_bucket_weights(weights: DataFrame, name: str) -> DataFrame:
        positive_weights = with_distribution(
            weights.where(F.col("weight_table").isin(*TRIP_TABLES)).where("weight > 0")
        )
        return positive_weights.select(
            "distribution", _bucket_label(weights), F.col("weight").alias(name)
        )

    sums = [F.sum(name).alias(name) for name in ("stored", "observed")]
    combined = select_bucket_weights(stored, "stored").unionByName(
        select_bucket_weights(observed, "observed"), allowMissingColumns=True
    )
    buckets = checkpointed(combined.groupBy("distribution", "bucket").agg(*sums))
    totals = Lookup.of(
        buckets.groupBy("distribution")
        .agg(*sums)
        .toDF("distribution", "all_stored", "all_observed")
    )
    overlap = (
        "least(zeroifnull(stored / all_stored), zeroifnull(observed / all_observed))"
    )
    return (
        totals.join_to(buckets, ["distribution"], spread_by=["bucket"])
        .groupBy("distribution")
        .agg(
            F.expr("count(stored + observed) AS shared_buckets"),
            F.expr("count_if(observed IS NULL) AS unused_buckets"),
            F.expr("count_if(stored IS NULL) AS new_buckets"),
            F.expr(f"1 - sum({overlap}) AS drift"),
        )
    )


def write_weight_files(weights: DataFrame, folder: str) -> None:
    """Write the trip weight tables to `folder` in the format `load_weight_files` reads. Never overwrites files."""
    tables = {
        name: weights.where(f"weight_table = '{name}'").select(
            *FIELDS[name], *_WEIGHT_COLUMNS
        )
        for name in TRIP_TABLES
    }
    write_tasks = [
        partial(write_delimited, df, f"{folder}/weight_{name}.csv")
        for name, df in tables.items()
    ]
    run_concurrently(weights.sparkSession, write_tasks)


def list_buckets(weights: DataFrame) -> DataFrame:
    """Return a compact view of the weights, with each bucket's key fields concatenated with '|'."""
    return weights.select(
        "weight_table", _bucket_label(weights), "duration", *_WEIGHT_COLUMNS
    )


def _bucket_label(weights: DataFrame) -> Column:
    fields = [
        name
        for name in _PARSERS
        if name in weights.columns and name not in ("duration", *_WEIGHT_COLUMNS)
    ]
    return F.concat_ws("|", *[F.col(name).cast("string") for name in fields]).alias(
        "bucket"
    )
