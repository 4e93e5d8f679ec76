"""Tests for model accuracy on held-out trips and for leakage of those trips into training."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.learning import casual_riders, durations, queries, station_clusters
from ridelake.learning.demand_factors import fit_least_squares
from ridelake.learning.forecast import WEATHER_COLUMNS, forecast_departures
from ridelake.model.inputs import read_flat_trips, read_weather
from ridelake.sql_twins import load_statements
from tests.support import (
    make_flat_trip,
    collect_sorted_rows,
    run_duckdb_query,
    table,
    values_of,
)

STATION_SCHEMA = "station_id bigint, station_lat double, station_lon double, station_geo struct<lon: double, lat: double>"


def test_demand_regression_matches_numpy_least_squares(spark, sample_dir):
    statements = load_statements()
    daily_demand_sql = f"""
        SELECT 1, temp_avg_c, tot_precip_in, wind_speed_mph, (isodow(observation_date) > 5)::INT,
            (SELECT count(*) FROM ({statements["typed_trips"]}) WHERE starttime::DATE = observation_date)
        FROM ({statements["daily_weather"]})"""
    data = np.array(
        [
            row
            for row in run_duckdb_query(sample_dir, daily_demand_sql)
            if None not in row
        ]
    )
    coefficients, (residual,), *_ = np.linalg.lstsq(data[:, :-1], data[:, -1])
    terms = ["intercept", "temp_avg_c", "tot_precip_in", "wind_speed_mph", "weekend"]
    r_squared = 1 - residual / (len(data) * data[:, -1].var())

    fitted = {
        term: stats
        for term, *stats in queries.demand_weather_regression(
            spark, sample_dir
        ).collect()
    }
    assert fitted == {
        term: pytest.approx([value, len(data), r_squared])
        for term, value in zip(terms, coefficients)
    }


@pytest.mark.parametrize(
    ("rows", "coefficients"),
    [
        ([(1, 0.1, 5), (2, 0.2, 7), (3, 0.3, 4), (7, 0.7, 1)], [None] * 3),
        ([(1, 0.1, 5), (2, 0.1, 7), (3, 0.1, 4)], [None] * 3),
        ([], [None] * 3),
        ([(1, 0, 5), (2, 3, 5), (3, 1, 5)], [5, 0, 0]),
    ],
    ids=["collinear", "constant term", "no rows", "constant target"],
)
def test_regression_returns_null_for_undefined_estimates(spark, rows, coefficients):
    fitted = fit_least_squares(
        table(spark, "a double, b double, y double", rows), ["a", "b"], "y"
    ).collect()
    assert [tuple(row)[1:] for row in fitted] == [
        (value, len(rows), None) for value in coefficients
    ]


def test_duration_model_beats_median_baseline_without_end_time(
    spark, sample_dir, store
):
    valid_rides_sql = """
        FROM (SELECT *, epoch(endtime - starttime) / 60 AS minutes FROM flat_trips)
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND minutes BETWEEN 1 AND 180"""
    [(median,)] = run_duckdb_query(
        sample_dir,
        f"SELECT median(minutes) {valid_rides_sql} AND starttime < '2021-07-01'",
    )
    [(holdout_count,)] = run_duckdb_query(
        sample_dir, f"SELECT count(*) {valid_rides_sql} AND starttime >= '2021-07-01'"
    )

    predictions_df = queries.trip_duration_model(
        spark, sample_dir, store=store.root.path
    )
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df, "actual_mins", "predicted_mins")
    ).T
    assert len(actual) == holdout_count and (predicted > 0).all()
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - median).mean()

    holdout_df = durations.filter_valid_rides(read_flat_trips(spark, sample_dir)).where(
        "date(starttime) >= '2021-07-01'"
    )
    rescored_df = durations.predict(
        holdout_df.drop("endtime", "actual_mins"), store.snapshot()
    )
    assert values_of(rescored_df, "predicted_mins") == sorted(predicted)


def test_casual_rider_model_meets_auc_threshold_without_pii(spark, sample_dir, store):
    scored_rows = collect_sorted_rows(
        queries.casual_rider_model(spark, sample_dir, store=store.root.path),
        "is_casual",
        "p_casual",
    )
    positive_scores, negative_scores = (
        np.array([score for label, score in scored_rows if label is is_casual])
        for is_casual in (True, False)
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75

    trips_df = read_flat_trips(spark, sample_dir).where("starttime IS NOT NULL")
    non_pii_df = trips_df.where(
        "member_type IS NULL OR date(starttime) >= '2021-07-01'"
    ).select(
        "starttime",
        "endtime",
        "start_station_id",
        "end_station_id",
        "bike_type",
        "payment_type",
    )
    rescored_df = casual_riders.predict(non_pii_df, store.snapshot())
    assert values_of(rescored_df, "p_casual") == sorted(
        score for _, score in scored_rows
    )


@pytest.mark.parametrize("size", [0, 1])
def test_models_trained_on_zero_or_one_row_score_all_null_rides(spark, store, size):
    train_df = table(
        spark,
        "flat_trips",
        [make_flat_trip("2020-01-01 10:00", "2020-01-01 10:20", 1, 2)] * size,
    )
    durations.train(
        durations.filter_valid_rides(train_df), table(spark, STATION_SCHEMA, []), store
    )
    casual_riders.train(train_df.withColumn("is_casual", F.lit(True)), store)

    all_null_df = table(spark, "flat_trips", [{}])
    assert durations.predict(
        all_null_df, store.snapshot()
    ).first().predicted_mins == pytest.approx(20 if size else 1)
    assert casual_riders.predict(all_null_df, store.snapshot()).first().p_casual == (
        1 if size else 0.5
    )


def test_forecast_beats_naive_baselines_without_data_leakage(spark, sample_dir):
    last_week_sql = """
        SELECT start_station_id, isodow(starttime), count(*) FROM flat_trips
        WHERE starttime >= '2021-09-24' AND starttime < '2021-10-01' GROUP BY ALL"""
    last_week_counts = {
        (station, day): trips
        for station, day, trips in run_duckdb_query(sample_dir, last_week_sql)
    }
    rows = collect_sorted_rows(queries.station_demand_forecast(spark, sample_dir))
    actual, predicted = np.array([row[2:] for row in rows]).T
    seasonal_naive = np.array(
        [
            last_week_counts.get((station, day.isoweekday()), 0)
            for station, day, *_ in rows
        ]
    )

    station_count_sql = "SELECT count(DISTINCT start_station_id) FROM flat_trips WHERE starttime < '2021-10-01'"
    assert (
        len(rows) == 92 * run_duckdb_query(sample_dir, station_count_sql)[0][0]
        and (predicted >= 0).all()
    )
    assert ((actual - predicted) ** 2).mean() < min(
        (actual**2).mean(), ((actual - seasonal_naive) ** 2).mean()
    )

    train_df = (
        read_flat_trips(spark, sample_dir)
        .where("date(starttime) < '2021-10-01'")
        .repartition(3)
    )
    weather = read_weather(spark, sample_dir, WEATHER_COLUMNS)
    train_only_forecast = collect_sorted_rows(
        forecast_departures(train_df, weather, date(2021, 10, 1), date(2021, 12, 31))
    )
    assert [row[3] for row in train_only_forecast] == predicted.tolist()


@pytest.mark.parametrize("strays", [[], ["1970-01-01", "0001-01-01"]])
def test_forecast_beats_system_wide_baseline_despite_outlier_dates(
    spark, data_root, strays
):
    data_dir = str(data_root / "sf0.1")
    trips_df = read_flat_trips(spark, data_dir).union(
        table(spark, "flat_trips", [make_flat_trip(day, origin=500) for day in strays])
    )
    weather = read_weather(spark, data_dir, WEATHER_COLUMNS)
    rows = collect_sorted_rows(
        forecast_departures(trips_df, weather, date(2021, 10, 1), date(2021, 12, 31))
    )
    train_sql = "FROM flat_trips WHERE starttime < '2021-10-01' AND start_station_id IS NOT NULL"
    last_week_sql = f"""
        SELECT start_station_id, isodow(starttime), count(*) {train_sql} AND starttime >= '2021-09-24' GROUP BY ALL"""
    last_week_counts = {
        (station, day): trips
        for station, day, trips in run_duckdb_query(data_dir, last_week_sql)
    }
    [(daily_mean,)] = run_duckdb_query(
        data_dir, f"SELECT count(*) / count(DISTINCT starttime::DATE) {train_sql}"
    )

    actual, predicted = np.array([row[2:] for row in rows]).T
    seasonal_naive = np.array(
        [
            last_week_counts.get((station, day.isoweekday()), 0)
            for station, day, *_ in rows
        ]
    )
    assert ((actual - predicted) ** 2).mean() < min(
        (actual**2).mean(), ((actual - seasonal_naive) ** 2).mean()
    )
    actual, predicted = (
        values.reshape(-1, 92).sum(axis=0) for values in (actual, predicted)
    )
    assert (
        actual.sum() >= 5000
        and ((actual - predicted) ** 2).mean() < ((actual - daily_mean) ** 2).mean()
    )


def test_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    hourly_counts = {}
    departures_sql = "SELECT start_station_id, hour(starttime), count(*) FROM flat_trips GROUP BY ALL"
    for station, hour, trips in run_duckdb_query(sample_dir, departures_sql):
        if None not in (station, hour):
            hourly_counts.setdefault(station, np.zeros(24))[hour] = trips
    rows = collect_sorted_rows(queries.station_usage_clusters(spark, sample_dir))
    profiles = {
        station: counts / counts.sum()
        for station, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    members = {
        cluster_id: [row[0] for row in rows if row[3] == cluster_id]
        for _, _, _, cluster_id, _ in rows
    }
    centroids = {
        cluster_id: np.mean([profiles[station] for station in group], axis=0)
        for cluster_id, group in members.items()
    }

    assert [row[0] for row in rows] == sorted(profiles)
    assert len(members) == 3 and all(
        cluster_id == min(group) for cluster_id, group in members.items()
    )
    for station, trips, peak_hour, cluster_id, distance in rows:
        assert (trips, peak_hour) == (
            hourly_counts[station].sum(),
            hourly_counts[station].argmax(),
        )
        assert distance == pytest.approx(
            math.dist(profiles[station], centroids[cluster_id])
        )
        assert distance == pytest.approx(
            min(
                math.dist(profiles[station], centroid)
                for centroid in centroids.values()
            )
        )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([8, 17, 8], [0, 1, 0]), ([8, 8], [0, 0]), ([], [])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    rides = [
        make_flat_trip(f"2020-01-01 {hour:02}:00", origin=station)
        for station, hour in enumerate(hours)
    ] * 10
    clusters_df = station_clusters.cluster_profiles(
        station_clusters.build_hourly_profiles(table(spark, "flat_trips", rides))
    )
    assert collect_sorted_rows(clusters_df, "station_id", "cluster_id") == list(
        enumerate(clusters)
    )
