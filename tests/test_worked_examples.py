"""Test the catalog queries against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

import json
from datetime import date

import pytest

from ridelake.catalog import get_all_queries
from tests.support import (
    assert_same_rows,
    at,
    write_raw_tables,
    document,
    make_feed_rows,
    make_flat_trip,
    make_square_ring,
    station,
)

QUAY_STATION_NAME = "Lantern Quay & Tallow Row"
MONDAY = date(2020, 3, 2)
# Distance in meters spanned by 0.02 degrees of longitude at the equator.
QUAY_TO_HILL_M = 2223.9016046706583


def make_poll_row(poll_id: int, day: str, *stations: dict) -> tuple:
    return (
        poll_id,
        "url",
        at(day),
        json.dumps({"response": {"data": {"stations": stations}}}),
    )


def make_weather_row(
    day: int,
    temp_f: float,
    precipitation_in: float,
    postal_code: str = "10257",
    country: str = "US",
) -> dict:
    base_fields = {
        "postal_code": postal_code,
        "country": country,
        "date_valid_std": date(2020, 3, day),
    }
    return base_fields | {
        "avg_temperature_air_2m_f": temp_f,
        "tot_precipitation_in": precipitation_in,
    }


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    """Write the test dataset: station Quay is in West, Hill is in East (with Mid between them), and Far has no neighborhood."""
    stations = [
        station(1, QUAY_STATION_NAME, 0.005),
        station(2, "Hill", 0.025),
        station(3, "Far", 1),
        station(4, None),
    ]
    neighborhoods = {
        name: [make_square_ring(0.01 * i, -0.005, 0.01)]
        for i, name in enumerate(["West", "Mid", "East"])
    }
    trips = [
        document(
            "2020-03-02 08:00:00",
            "2020-03-02 08:10:00",
            1,
            2,
            BIKE={"BIKEID": "a", "BIKE_TYPE": "ebike"},
        ),
        document(
            "2020-03-02 08:30:00", "2020-03-02 08:33:00", 1, 2, BIKE={"BIKEID": "a"}
        ),
        document(
            "2020-03-03 09:00:00", "2020-03-03 09:20:00", 2, 1, BIKE={"BIKEID": "b"}
        ),
        document("2020-03-03 10:00:00", None, 1, 1),
        document("2019-01-01 00:00:00", None, 4, 8),
    ]
    rider_1 = {
        "riderid": 1,
        "cc_num": "11",
        "member_type": " Yearly",
        "dob": date(1991, 1, 1),
        "payment_type": "app",
    }
    rider_2 = {
        "riderid": 2,
        "cc_num": "11",
        "member_type": "yearly",
        "dob": date(2000, 12, 31),
        "payment_type": "card",
    }
    flat_trips = [
        make_flat_trip(
            "2020-03-02 08:00",
            "2020-03-02 08:10",
            1,
            2,
            bikeid="a",
            bike_type="ebike",
            **rider_1,
        ),
        make_flat_trip(
            "2020-03-02 09:10", "2020-03-02 09:30", 1, 2, bikeid="a", **rider_1
        ),
        make_flat_trip(
            "2020-03-02 12:30", "2020-03-02 13:00", 1, 2, bikeid="a", **rider_2
        ),
        make_flat_trip(
            "2020-03-30 08:00",
            "2020-03-30 08:01",
            3,
            4,
            bikeid="b",
            riderid=3,
            phone_num="11",
        ),
        make_flat_trip(
            "2020-04-13 08:01",
            "2020-04-13 08:06",
            3,
            4,
            bikeid="b",
            riderid=3,
            payment_type="card",
        ),
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("town"),
        feeds=make_feed_rows(stations, neighborhoods),
        trips=enumerate(trips, 1),
        flat_trips=flat_trips,
        trip_changes=[
            (1, 30, "DELETE", False, 1, trips[0]),
            (2, 60, "INSERT", False, 9, trips[2]),
        ],
        history_day=[
            make_weather_row(2, 50, 0),
            make_weather_row(3, 31, 1),
            make_weather_row(6, 58, 0),
            make_weather_row(9, 0, 0, "X", "CA"),
        ],
        station_polls=[
            make_poll_row(
                1, "2020-01-01", station(1, "Old", capacity=2), station(8, "Gone")
            ),
            make_poll_row(2, "2020-02-01", station(1, "Old", capacity=2)),
            make_poll_row(3, "2020-03-03", station(1, "New", capacity=9)),
        ],
        query_log=[
            (query_id, "ANN", "tool", None, elapsed_ms, None)
            for query_id, elapsed_ms in enumerate([10, 90, 20, 90, None])
        ],
    )


# Query name -> (filter condition selecting the rows to compare, expected rows).
EXPECTED = {
    "station_hourly": (
        "true",
        [(at("2020-03-02 08:00"), 2, 7, 2.2), (at("2020-03-03 10:00"), 1, None, 0.0)],
    ),
    "weather_coverage": (
        "true",
        [
            ("US", MONDAY, date(2020, 3, 6), 3),
            ("CA", date(2020, 3, 9), date(2020, 3, 9), 1),
        ],
    ),
    "weather_gaps": ("true", [("10257", "US", date(2020, 3, 4), date(2020, 3, 5), 2)]),
    "demand_by_weather": (
        "true",
        [(10, False, 2, 2, 1.0, 6.5), (-5, True, 1, 2, 2.0, 20.0)],
    ),
    "dashboard_rollup": (
        "start_year IS NULL AND week_day IS NULL AND hour_of_day IS NULL",
        [
            (None, None, None, None, 5, 1, 2, 11.0),
            (None, "West borough", None, None, 3, 1, 1, 6.5),
            (None, "East borough", None, None, 1, 0, 1, 20.0),
            (None, "Not in NY", None, None, 1, 0, 0, None),
        ],
    ),
    "neighborhood_flows": (
        "true",
        [
            ("West", "East", 2, 2 / 3, 1),
            ("West", "West", 1, 1 / 3, 0),
            ("East", "West", 1, 1.0, -1),
        ],
    ),
    "trip_midpoint_neighborhoods": (
        "true",
        [("Mid borough", "Mid", 3, 3), ("West borough", "West", 1, 0)],
    ),
    "implausible_rides": (
        "true",
        [(2, at("2020-03-02 08:30"), 1, 2, QUAY_TO_HILL_M, 180.0, QUAY_TO_HILL_M / 50)],
    ),
    "unknown_stations": (
        "true",
        [
            (4, "no_name", 1, 0, *[at("2019-01-01")] * 2),
            (8, "retired", 0, 1, *[at("2019-01-01")] * 2),
        ],
    ),
    "trips_as_of_batch": (
        "start_station_id < 3 AND as_of_batch != 59",
        [
            (0, 1, 3, 13),
            (0, 2, 1, 20),
            (30, 1, 2, 3),
            (30, 2, 1, 20),
            (60, 1, 2, 3),
            (60, 2, 2, 40),
        ],
    ),
    "station_history": (
        "station_id = 1",
        [
            (1, 1, "Old", 0.0, 0.0, 2, at("2020-01-01"), at("2020-03-03")),
            (1, 2, "New", 0.0, 0.0, 9, at("2020-03-03"), None),
        ],
    ),
    "trips_with_station_as_of": (
        "tripid IN (2, 3, 4)",
        [
            (2, at("2020-03-02 08:30"), 1, 1, "Old", 2),
            (3, at("2020-03-03 09:00"), 2, None, None, None),
            (4, at("2020-03-03 10:00"), 1, 2, "New", 9),
        ],
    ),
    "seasonal_trend": (
        "station_id = 3",
        [
            (3, date(2020, 3, 30), 1, 1.0, None, None),
            (3, date(2020, 4, 6), 0, 0.5, None, None),
            (3, date(2020, 4, 13), 1, 2 / 3, None, None),
        ],
    ),
    "rider_segments": (
        "true",
        [("yearly", 20, 3, 2, 2, 1, 1, 1200.0), (None, None, 2, 1, 0, 2, 0, 180.0)],
    ),
    "rider_retention": (
        "true",
        [(date(2020, 3, 1), 0, 4, 3, 3, 1.0), (date(2020, 3, 1), 1, 1, 1, 3, 1 / 3)],
    ),
    "linked_rider_accounts": ("true", [(1, 1, 2, 3), (2, 1, 2, 3), (3, 3, 1, 2)]),
    "bike_relocations": ("true", [(2, 1, 2, 1, 2.0), (4, 3, 1, 1, 336.0)]),
    "bike_utilization": ("true", [("a", 3, 1, 1.0, 3.0), ("b", 2, 2, 0.1, 336.0)]),
    "station_dock_pressure": (
        "station_id < 3",
        [(1, 1, 3, 1, 1.5), (2, 1, 3, 0, None)],
    ),
    "fit_weight_tables": (
        "weight_table IN ('wk', 'route', 'hod')",
        [
            ("wk", "2020-03-02", None, 750.0, 750.0),
            ("wk", "2020-04-13", None, 250.0, 1000.0),
            ("route", "1|2", 20, 750.0, 750.0),
            ("route", "3|4", 5, 250.0, 1000.0),
            ("hod", "0|8", None, 500.0, 500.0),
            ("hod", "0|9", None, 250.0, 750.0),
            ("hod", "0|12", None, 250.0, 1000.0),
        ],
    ),
    "query_latency": ("true", [("ANN", "tool", 4, 210, 90, 3, 55.0)]),
    "shortest_ride_times": ("true", [(1, 1, 0, 0), (2, 1, 1200, 1)]),
    "station_communities": ("true", [(1, 1, 3), (2, 1, 3), (3, 3, 2), (4, 3, 2)]),
    "station_rank": (
        "true",
        [
            (1, 1 / 5.7, 3, 0),
            (2, 1.85 / 5.7, 0, 3),
            (3, 1 / 5.7, 2, 0),
            (4, 1.85 / 5.7, 0, 2),
        ],
    ),
    "approx_frequent_routes": ("true", [(1, 2, 3, 5), (3, 4, 2, 5)]),
    "approx_duration_quantiles": (
        "start_station_id IS NULL",
        [(None, 5, 600, 1800, 1800)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, town, name):
    condition, expected = EXPECTED[name]
    assert_same_rows(
        get_all_queries()[name](spark, town).where(condition).collect(), expected
    )


def test_nested_documents_have_expected_keys(spark, town):
    nested_df = (
        get_all_queries()["nest_trip_documents"](spark, town)
        .where("start_text LIKE '2020-03-02 12%'")
        .drop("v")
    )
    expected_keys = "DOB,MEMBER_TYPE,PAYMENT,RIDERID", "CC_NUM,TYPE"
    assert nested_df.collect() == [
        ("2020-03-02 12:30:00.000", "2000/12/31", None, "ccard", *expected_keys)
    ]
