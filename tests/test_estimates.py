"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ridelake.analytics import estimates, queries
from tests.support import sort_rows, collect_sorted_rows, run_duckdb_query


@pytest.fixture(scope="module")
def many_trips(spark):
    """Trips with enough distinct riders, durations and routes to make each sketch lossy. Skewed toward station 0."""
    return spark.range(600_000, numPartitions=6).selectExpr(
        "timestampadd(DAY, id % 59, TIMESTAMP_NTZ '2021-01-01') AS starttime",
        "bigint(exp(pmod(hash(id), 12000) / 1000)) AS seconds",
        "timestampadd(SECOND, seconds, starttime) AS endtime",
        "if(id % 3 = 0, 0, id % 7) AS start_station_id",
        "if(id % 5 < 2, bigint(sqrt(pmod(hash(id, 1), 900))), id) AS end_station_id",
        "bigint(pmod(hash(id, 2), 150000)) AS riderid",
    )


def test_distinct_rider_estimates_are_within_five_percent_for_all_grouping_sets(
    many_trips,
):
    monthly_df = many_trips.withColumn(
        "month", F.trunc(F.to_date("starttime"), "month")
    )
    exact = collect_sorted_rows(
        monthly_df.cube("start_station_id", "month").agg(
            F.count("*"), F.count_distinct("riderid")
        )
    )
    estimated = collect_sorted_rows(
        estimates.estimate_distinct_riders(estimates.rider_sketches(many_trips))
    )
    assert estimated == [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact]


def test_distinct_rider_estimates_ignore_duplicates_and_row_order(many_trips):
    def estimate_riders(df):
        return collect_sorted_rows(
            estimates.estimate_distinct_riders(estimates.rider_sketches(df)).drop(
                "num_trips"
            )
        )

    trips_df = many_trips.where("seconds = 7")
    assert estimate_riders(trips_df.coalesce(1)) == estimate_riders(
        trips_df.union(trips_df).repartition(5).sortWithinPartitions("riderid")
    )


def test_distinct_rider_estimates_are_within_tolerance_on_sample_tables(spark, odd_dir):
    exact_sql = """
        SELECT start_station_id, date_trunc('month', starttime)::DATE AS month, count(*), count(DISTINCT riderid)
        FROM flat_trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND riderid IS NOT NULL
        GROUP BY CUBE (start_station_id, month)"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=1))
        for row in sort_rows(run_duckdb_query(odd_dir, exact_sql))
    ]
    assert (
        collect_sorted_rows(queries.approx_distinct_riders(spark, odd_dir)) == expected
    )


def test_duration_quantiles_are_observed_values_within_rank_error(many_trips):
    trips_pdf = many_trips.select("start_station_id", "seconds").toArrow().to_pandas()
    rows = collect_sorted_rows(estimates.estimate_duration_quantiles(many_trips))
    assert [row[0] for row in rows] == [None, *range(7)]
    for station_id, count, *quantiles in rows:
        durations = sorted(
            (
                trips_pdf
                if station_id is None
                else trips_pdf[trips_pdf.start_station_id == station_id]
            ).seconds
        )
        assert count == len(durations)
        for probability, duration in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low_rank = bisect_left(durations, duration)
            high_rank = bisect_right(durations, duration)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.001) * count
                and high_rank >= (probability - 0.001) * count
            )


def test_finds_frequent_routes_in_long_tailed_data(many_trips):
    frequent_df = (
        many_trips.groupBy("start_station_id", "end_station_id")
        .count()
        .where("count > 100")
    )
    exact = {(origin, dest): count for origin, dest, count in frequent_df.collect()}
    estimated = {
        (origin, dest): metrics
        for origin, dest, *metrics in estimates.find_frequent_routes(
            many_trips
        ).collect()
    }
    total = many_trips.count()
    required_routes = {route for route, count in exact.items() if count > 0.002 * total}
    assert required_routes and required_routes <= set(estimated)
    for route, (estimate, reported_total) in estimated.items():
        assert (
            exact[route] >= 0.0015 * total
            and abs(estimate - exact[route]) <= 0.00025 * total
        )
        assert reported_total == total


def test_empty_input_has_no_frequent_routes(many_trips):
    assert estimates.find_frequent_routes(many_trips.where("riderid < 0")).isEmpty()
