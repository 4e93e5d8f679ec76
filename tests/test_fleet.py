"""Tests for fleet analytics using hand-written rides."""

from __future__ import annotations

import re
from datetime import date

import pytest

from ridelake.analytics import fleet
from ridelake.model.inputs import read_flat_trips
from tests.support import (
    at,
    get_physical_plan,
    make_flat_trip,
    collect_sorted_rows,
    table,
)


def test_skew_handling_does_not_change_previous_ride(spark, odd_dir):
    trips_df = read_flat_trips(spark, odd_dir)
    assert collect_sorted_rows(
        fleet.with_previous_ride(trips_df, rides_per_task=15)
    ) == collect_sorted_rows(fleet.with_previous_ride(trips_df))


def test_peak_concurrency_treats_rides_as_half_open_intervals(spark):
    rides = [
        make_flat_trip("2020-01-01 23:00", "2020-01-04 00:00"),
        make_flat_trip("2020-01-03 08:00", "2020-01-03 09:00"),
        make_flat_trip("2020-01-03 09:00", "2020-01-03 10:00"),
        make_flat_trip("2020-01-03 09:30", "2020-01-03 09:30"),
    ]
    assert collect_sorted_rows(
        fleet.compute_daily_peak_concurrency(table(spark, "flat_trips", rides * 2))
    ) == [
        (date(2020, 1, 1), 1, at("2020-01-01 23:00"), 1),
        (date(2020, 1, 2), 1, at("2020-01-02 00:00"), 1),
        (date(2020, 1, 3), 2, at("2020-01-03 08:00"), 3),
    ]


def test_simultaneous_departure_and_arrival_cancel_out(spark):
    rides = [
        make_flat_trip("2020-01-01 08:00", origin=1),
        make_flat_trip(None, "2020-01-01 08:00", goal=1),
    ]
    later_arrivals = [
        make_flat_trip(None, "2020-01-01 09:00", goal=1, bikeid=bike_id)
        for bike_id in "ab"
    ]
    balance_df = fleet.compute_daily_balance(
        table(spark, "flat_trips", [*rides, *later_arrivals])
    )
    assert collect_sorted_rows(balance_df) == [(1, date(2020, 1, 1), 1, 3, 2, 0, 2)]


def test_unskewed_daily_balance_shuffles_once_after_deduplication(spark, odd_dir):
    balance_df = fleet.compute_daily_balance(read_flat_trips(spark, odd_dir))
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_physical_plan(balance_df), re.MULTILINE
            )
        )
        == 2
    )


@pytest.mark.parametrize("events_per_task", [0, 3, 100])
def test_skew_handling_preserves_daily_balance_with_nulls_and_duplicates(
    spark, events_per_task
):
    simultaneous_rides = [
        make_flat_trip("2020-01-01 08:00", "2020-01-01 09:30", 1, 2, bikeid=bike_id)
        for bike_id in ("a", "b", None)
    ]
    other_rides = [
        make_flat_trip("2020-01-02 00:00", "2020-01-01 08:00", 2, 1),
        make_flat_trip("2020-01-01 07:00", "2020-01-01 10:00", goal=1),
    ]
    trips_df = table(
        spark,
        "flat_trips",
        [
            *simultaneous_rides,
            *simultaneous_rides,
            *other_rides,
            make_flat_trip(None, None, 1, 2),
            {},
        ],
    )
    assert collect_sorted_rows(
        fleet.compute_daily_balance(trips_df, events_per_task)
    ) == [
        (1, date(2020, 1, 1), 3, 2, -1, -2, 0),
        (2, date(2020, 1, 1), 0, 3, 3, 0, 3),
        (2, date(2020, 1, 2), 1, 0, -1, -1, 0),
    ]


def test_empty_input_has_no_daily_balance(spark):
    assert (
        collect_sorted_rows(fleet.compute_daily_balance(table(spark, "flat_trips", [])))
        == []
    )
