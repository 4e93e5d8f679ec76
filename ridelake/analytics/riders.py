"""Rider analytics over flattened trips: segmentation, cohort retention and account linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import elapsed_seconds, period_start_date
from ridelake.model.nesting import paid_by_phone
from ridelake.operators.graph.components import connected_components
from ridelake.operators.lookup import Lookup
from ridelake.operators.medians import with_median
from ridelake.session import scratch_table

_MEDIAN_BLOCK_SECONDS = 60


def membership() -> Column:
    """Return `member_type` trimmed and lowercased."""
    return F.lower(F.trim("member_type"))


def summarize_rider_segments(flat: DataFrame) -> DataFrame:
    """Summarize riders, payment mix, e-bike usage and median ride duration by membership type and age decade."""
    age_decade = F.expr(
        "int(floor((year(starttime) - year(dob)) / 10) * 10) AS age_decade"
    )
    trips = flat.withColumns(
        {
            "member_type": membership(),
            "age_decade": age_decade,
            "seconds": elapsed_seconds("starttime", "endtime"),
        }
    )
    keys = ["member_type", "age_decade"]
    counts = trips.groupBy(*keys).agg(
        F.count("*").alias("num_trips"),
        F.count_distinct("riderid").alias("num_riders"),
        F.count_if(paid_by_phone()).alias("phone_trips"),
        F.count_if(~paid_by_phone()).alias("card_trips"),
        F.expr("count_if(bike_type = 'ebike') AS ebike_trips"),
    )
    return with_median(
        counts,
        trips.where("seconds >= 0"),
        keys,
        "seconds",
        _MEDIAN_BLOCK_SECONDS,
        "median_seconds",
    )


def retention(flat: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, where a rider's cohort is the month of their first trip.

    Window functions run on monthly aggregates, so high-volume shared accounts do not cause skew.
    """
    rider_months = (
        flat.dropna(subset=["riderid", "starttime"])
        .groupBy("riderid", period_start_date("month", "starttime").alias("month"))
        .agg(F.count("*").alias("trips"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("riderid")))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        rider_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("trips").alias("num_trips"), F.count("*").alias("active_riders"))
        .withColumn(
            "cohort_riders",
            F.max("active_riders").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_riders") / F.col("cohort_riders"))
    )


def linked_accounts(flat: DataFrame) -> DataFrame:
    """Group riders into connected components by shared card or phone numbers. The result omits those numbers."""
    accounts = scratch_table(
        flat.where("riderid IS NOT NULL")
        .groupBy("riderid", "cc_num", "phone_num")
        .agg(F.count("*").alias("trips"))
    )
    components = connected_components(_build_shared_account_edges(accounts)).toDF(
        "riderid", "component"
    )
    riders = (
        accounts.groupBy("riderid")
        .agg(F.sum("trips").alias("trips"))
        .join(components, "riderid", "left")
    )
    members = scratch_table(
        riders.withColumn("component", F.coalesce("component", "riderid"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("riderid").alias("first"),
        F.count("*").alias("size"),
        F.sum("trips").alias("all_trips"),
    )
    return (
        Lookup.of(group_stats.where("size > 1"))
        .join_to(members, ["component"], "left", spread_by=["riderid"])
        .selectExpr(
            "riderid",
            "coalesce(first, riderid) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(all_trips, trips) AS group_trips",
        )
    )


def _build_shared_account_edges(accounts: DataFrame) -> DataFrame:
    """Link riders sharing an identifier to their minimum rider id, avoiding a quadratic number of pairwise edges."""
    identifiers_expr = "posexplode(array(cc_num, phone_num)) AS (kind, number)"
    identifiers = accounts.selectExpr("riderid AS src", identifiers_expr).where(
        "number != ''"
    )
    rider_id_bounds = identifiers.groupBy("kind", "number").agg(
        F.min("src").alias("dst"), F.max("src").alias("last")
    )
    return Lookup.of(rider_id_bounds.where("dst < last")).join_to(
        identifiers, ["kind", "number"], spread_by=["src"]
    )
