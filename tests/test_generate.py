"""Tests for the weight tables and the trip generator."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.generate import queries
from ridelake.generate.buckets import sample_buckets, build_stored_ranges
from ridelake.generate.trips import sample_trips
from ridelake.generate.weights import (
    REJECTED_WEIGHT_LINES,
    list_buckets,
    compute_weight_drift,
    load_weight_files,
)
from ridelake.sources.stage import Stage
from ridelake.sources.store import TableStore
from ridelake.sources.tables import RIDER_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    stage_files,
    table,
    values_of,
    make_weight_files,
)

SIZE = 20_000


@pytest.fixture(scope="module")
def weights(spark, tmp_path_factory):
    stage = stage_files(spark, tmp_path_factory.mktemp("weights"), make_weight_files())
    with TableStore(spark).transaction() as txn:
        return load_weight_files(txn, stage).checkpoint()


@pytest.fixture(scope="module")
def riders(spark):
    return table(
        spark,
        RIDER_SCHEMA,
        [{"riderid": 1}, {"riderid": 1}, {"riderid": 2}, {"first_name": "No id"}],
    )


@pytest.fixture(scope="module")
def drawn(weights, riders):
    return sample_trips(weights, riders, SIZE, seed=1).collect()


def assert_matches_distribution(values, probabilities):
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = probability * counts.total()
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), value


def test_sampling_follows_weights_and_ignores_stored_cumulative_sums(drawn):
    assert len(drawn) == SIZE
    week_starts = (
        trip.starttime.date() - timedelta(trip.starttime.weekday()) for trip in drawn
    )
    assert_matches_distribution(
        week_starts, {date(2019, 6, 3): 0.25, date(2020, 3, 2): 0.75}
    )
    weekday_hours = ((trip.starttime.weekday(), trip.starttime.hour) for trip in drawn)
    assert_matches_distribution(weekday_hours, {(0, 8): 0.3, (0, 17): 0.3, (6, 2): 0.4})
    assert_matches_distribution(
        (trip.starttime.minute for trip in drawn), dict.fromkeys(range(60), 1 / 60)
    )
    assert_matches_distribution((trip.riderid for trip in drawn), {1: 2 / 3, 2: 1 / 3})
    station_payment_pairs = (
        (trip.start_station_id, trip.payment_type[0]) for trip in drawn
    )
    assert_matches_distribution(
        station_payment_pairs,
        {(1, "a"): 0.56, (1, "c"): 0.24, (2, "a"): 0.14, (2, "c"): 0.06},
    )


def test_jitter_keeps_durations_positive(drawn):
    def get_duration_minutes(origin):
        return [
            (trip.endtime - trip.starttime).seconds / 60
            for trip in drawn
            if trip.start_station_id == origin
        ]

    assert_matches_distribution(
        get_duration_minutes(1), dict.fromkeys(range(35, 55), 1 / 20)
    )
    assert_matches_distribution(
        get_duration_minutes(2), dict.fromkeys(range(1, 13), 1 / 20) | {3: 9 / 20}
    )


def test_only_first_200_bikes_per_year_after_2019_are_ebikes(drawn):
    for trip in drawn:
        year, bike_number = map(int, trip.bikeid.split("-"))
        assert year == trip.starttime.year and 1 <= bike_number <= 1000
        assert trip.bike_type == (
            "ebike" if year > 2019 and bike_number <= 200 else "classic"
        )


@pytest.mark.usefixtures("as_if_large")
def test_same_seed_generates_same_trips_regardless_of_partitioning(
    weights, riders, drawn
):
    resampled_df = sample_trips(
        weights.repartition(3), riders.repartition(3), SIZE, seed=1
    )
    assert Counter(resampled_df.collect()) == Counter(drawn)


@pytest.mark.parametrize(
    ("kept_weights", "kept_riders", "complaint"),
    [
        ("weight_table != 'route'", "true", "no positive weights in: route"),
        ("NOT hod <=> 2", "true", r"weekdays \[6\]"),
        ("true", "riderid IS NULL", "no rider"),
    ],
)
def test_rejects_inputs_that_would_drop_samples(
    weights, riders, kept_weights, kept_riders, complaint
):
    with pytest.raises(ValueError, match=complaint):
        sample_trips(weights.where(kept_weights), riders.where(kept_riders), 10)


def test_stored_ranges_duplicate_samples_on_boundaries_and_drop_samples_in_gaps(
    spark, weights
):
    draws_df = table(
        spark,
        "n int, day double, hour double",
        [(1, 1, 100), (2, 1, 450), (3, 600, 1000), (4, 1001, 1)],
    )
    sampled_df = sample_buckets(
        draws_df,
        build_stored_ranges(weights),
        {"dow": F.col("day"), "hod": F.col("hour")},
        "n",
    )
    assert collect_sorted_rows(sampled_df, "n", "dow", "hod") == [
        (1, 0, 8),
        (3, 0, 17),
        (3, 6, 2),
    ]


def test_malformed_weight_lines_are_quarantined(spark, tmp_path, store):
    bad_lines = ["x\t1\t1", "1\t\t1", "1\tNaN\t1", "1\t1"]
    files = {
        "weight_gender.csv": ["h", "-2.5\t1\t9", *bad_lines],
        "weight_other.csv": ["h", "x"],
        "notes.txt": ["h", "x"],
    }
    with store.transaction() as txn:
        loaded_df = load_weight_files(
            txn, stage_files(spark, tmp_path / "weights", files)
        )
    assert collect_sorted_rows(list_buckets(loaded_df)) == [
        ("gender", "-3", None, 1, 9)
    ]
    assert values_of(store.read(REJECTED_WEIGHT_LINES), "line_text") == sorted(
        bad_lines
    )


def test_fitted_weights_round_trip_through_files(spark, odd_dir, tmp_path, store):
    folder = str(tmp_path / "fitted")
    fitted_df = queries.fit_weight_tables(spark, odd_dir, folder=folder)
    with store.transaction() as txn:
        assert_same_rows(
            list_buckets(load_weight_files(txn, Stage(spark, folder))).collect(),
            fitted_df.collect(),
        )


def test_weight_drift_is_total_variation_distance(weights):
    observed_df = weights.where("NOT start_station_id <=> 2 AND weight_table != 'wk'")
    drift = {
        name: metrics
        for name, *metrics in compute_weight_drift(weights, observed_df).collect()
    }
    assert (drift["dow"], drift["wk"]) == ([2, 0, 0, 0], [0, 2, 0, 1])
    assert drift["route"] == pytest.approx([1, 1, 0, 0.2])
