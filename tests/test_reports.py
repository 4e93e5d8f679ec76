"""Test report ordering and parameters. Report values are compared with SQL results elsewhere."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup
from ridelake.reports import activity, boroughs, queries, routes, volumes, weather
from tests.support import at, get_physical_plan, collect_sorted_rows, table, values_of


@pytest.fixture(scope="module")
def stations(spark):
    stations_df = table(
        spark,
        "station_id bigint, station_name string, borough_name string, station_geo struct<lon: double, lat: double>",
        [(1, "a", "North", (0, 0)), (2, "B", None, (0, 0.01)), (3, "a", "North", None)],
    )
    return Lookup.of(stations_df)


@pytest.fixture(scope="module")
def trips(spark):
    return table(
        spark,
        "starttime timestamp_ntz, duration bigint, start_station_id bigint, end_station_id bigint, temp_avg_c double",
        [
            (at("2020-01-01 08:10"), 2, 1, 2, -4),
            (at("2020-01-01 08:50"), 3, 3, 2, -4),
            (at("2020-07-01 09:00"), -3, 2, 2, 16),
            (at("2020-07-01 10:00"), None, 9, 1, 16),
            (at("2020-07-02 10:00"), 1, 1, 1, None),
            (at("2021-01-01 00:00"), 9, 1, 2, 0),
            (None, 9, 1, 2, None),
        ],
    )


def test_routes_sort_by_count_desc_then_code_point_with_nulls_last(trips, stations):
    expected = [
        ("a", "B", 2, 3, 1.1),
        ("B", "B", 1, -3, 0),
        ("a", "a", 1, 1, 0),
        (None, "a", 1, None, None),
    ]
    assert routes.routes_by_station_name(trips, stations, 2020).collect() == expected
    assert (
        routes.routes_by_station_name(trips, stations, 2020, limit=2).collect()
        == expected[:2]
    )
    assert collect_sorted_rows(routes.yearly_top_routes(trips, stations, 2)) == [
        (2020, 1, *expected[0]),
        (2020, 2, *expected[1]),
        (2021, 1, "a", "B", 1, 9, 1.1),
    ]


def test_volume_reports_sort_null_start_times_last(trips):
    assert volumes.start_years(trips).collect() == [(2020,), (2021,), (None,)]
    assert volumes.trips_per_day(trips).collect()[-2:] == [
        (at("2021-01-01"), 1),
        (None, 1),
    ]
    assert volumes.trips_per_station(trips, "end").collect() == [(2, 5), (1, 2)]


@pytest.mark.parametrize(("years", "count"), [(2021, 1), ([2020, 2021], 4), (None, 4)])
def test_stations_by_borough_accepts_single_multiple_or_all_years(
    trips, stations, years, count
):
    assert boroughs.stations_by_borough(
        trips, stations, "end", years, outside="Away"
    ).first() == ("B", "Away", count)


def test_volume_and_temperature_are_normalized_per_grain(trips):
    assert collect_sorted_rows(
        weather.volume_and_temperature(trips, ["quarter", "hour"], 2020)
    ) == [
        ("hour", at("2020-01-01 08:00"), 1, -0.25),
        ("hour", at("2020-07-01 09:00"), 0.5, 1),
        ("hour", at("2020-07-01 10:00"), 0.5, 1),
        ("hour", at("2020-07-02 10:00"), 0.5, None),
        ("quarter", at("2020-01-01"), 2 / 3, -0.25),
        ("quarter", at("2020-07-01"), 1, 1),
    ]
    assert collect_sorted_rows(
        weather.volume_and_temperature(trips, ["week"], 2021)
    ) == [("week", at("2020-12-28"), 1, None)]


def test_recent_activity_applies_limit_before_tag_filter(spark):
    now = spark.range(1).select(F.localtimestamp()).first()[0]
    statements = [
        (1, "tool", 90),
        (2, "tool", 30),
        (3, "tool", 20),
        (4, None, 20),
        (5, "tool", -30),
    ]
    rows = [
        (query_id, "ann", tag, now - timedelta(minutes=age_minutes), 1, "")
        for query_id, tag, age_minutes in statements
    ]
    log_df = table(spark, "query_log", rows)
    assert values_of(activity.recent_activity(log_df, "ann", "tool"), "query_id") == [
        2,
        3,
    ]
    assert values_of(
        activity.recent_activity(log_df, "ann", "tool", cap=2), "query_id"
    ) == [3]
    assert values_of(
        activity.recent_activity(log_df, "ann", "tool", minutes=90, as_of=now),
        "query_id",
    ) == [1, 2, 3]


def test_popular_routes_filters_before_parsing_and_broadcasts_stations(spark, odd_dir):
    plan = get_physical_plan(queries.popular_routes(spark, odd_dir, year=2021))
    assert "StringContains(v,2021-)" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "RIDER" not in plan


def test_total_trips_prunes_all_columns(spark, odd_dir):
    assert "ReadSchema: struct<>" in get_physical_plan(
        queries.total_trips(spark, odd_dir)
    )
