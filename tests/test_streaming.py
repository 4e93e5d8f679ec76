"""Test the streaming jobs, restarting them for each input batch. Riders and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from ridelake.model.weather import DAILY_WEATHER, WEATHER_HISTORY
from ridelake.streaming import aggregates, sessions
from ridelake.streaming.jobs import JOBS, create_stream_job
from tests.support import at, make_flat_trip, collect_sorted_rows, table, values_of

DAY = "2020-03-08 "


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends rows to the input directory and processes them with a newly started job."""

    def append_and_process(job_name, rows):
        input_dir = str(tmp_path / "inbox")
        table(spark, JOBS[job_name][0], rows).coalesce(2).write.mode("append").parquet(
            input_dir
        )
        create_stream_job(job_name, input_dir, store).catch_up()

    return append_and_process


def test_late_departure_is_counted_in_both_event_time_windows(deliver, store):
    deliver(
        "departures",
        [
            make_flat_trip(DAY + "02:30", origin=1, bike_type="ebike"),
            make_flat_trip("2021-01-01", origin=1),
            {},
        ],
    )
    deliver("departures", [make_flat_trip(DAY + "02:29:59.9", origin=1)])
    assert collect_sorted_rows(store.read(aggregates.STATION_WINDOWS)) == [
        (at(DAY + "01:30"), 1, 1, 0),
        (at(DAY + "02:00"), 1, 2, 1),
        (at(DAY + "02:30"), 1, 1, 1),
        (at("2020-12-31 23:30"), 1, 1, 0),
        (at("2021-01-01"), 1, 1, 0),
    ]


def test_late_trip_updates_bike_totals_but_not_position(deliver, store):
    deliver(
        "bikes",
        [
            make_flat_trip(
                DAY + "01:59", DAY + "03:00", goal=end_station_id, bikeid="b"
            )
            for end_station_id in (5, 6)
        ],
    )
    deliver(
        "bikes",
        [
            make_flat_trip(DAY + "01:00", DAY + "01:00:10.9", goal=9, bikeid="b"),
            make_flat_trip(None, DAY + "09:00", goal=9),
        ],
    )
    assert collect_sorted_rows(store.read(aggregates.BIKE_POSITIONS)) == [
        ("b", at(DAY + "03:00"), 6, 3, 2 * 3660 + 10)
    ]


def test_batch_replayed_after_failure_is_applied_exactly_once(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(
        spark,
        "flat_trips",
        [make_flat_trip(DAY + "10:00", DAY + "10:01", goal=1, bikeid="b")],
    ).write.parquet(input_dir)
    job = create_stream_job("bikes", input_dir, store)

    def commit_and_fail(batch_df, batch_id):
        job.commit_batch(batch_df, batch_id)
        raise InterruptedError

    failing_writer = job.source.writeStream.foreachBatch(commit_and_fail).option(
        "checkpointLocation", job.progress_folder
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_writer.trigger(availableNow=True).start().awaitTermination()
    job.catch_up()
    assert values_of(store.read(aggregates.BIKE_POSITIONS), "num_trips") == [1]

    new_checkpoint_writer = job.source.writeStream.foreachBatch(
        job.commit_batch
    ).option("checkpointLocation", str(tmp_path / "new"))
    with pytest.raises(StreamingQueryException, match="applied twice"):
        new_checkpoint_writer.trigger(availableNow=True).start().awaitTermination()


@pytest.mark.usefixtures("at_any_size")
def test_late_trip_can_merge_two_sessions(deliver, store):
    start_times = ["01:00", "01:00", "03:00", "04:00:00.000001"]
    deliver(
        "sessions",
        [
            *(
                make_flat_trip(DAY + start_time, riderid=1)
                for start_time in start_times
            ),
            make_flat_trip(DAY + "02:00"),
        ],
    )
    assert values_of(store.read(sessions.RIDER_SESSIONS), "num_trips") == [1, 1, 2]
    deliver("sessions", [make_flat_trip("2021-01-01", riderid=2)])
    deliver("sessions", [make_flat_trip(DAY + "02:00", DAY + "09:00", riderid=1)])
    assert collect_sorted_rows(store.read(sessions.RIDER_SESSIONS)) == [
        (1, at(DAY + "01:00"), at(DAY + "03:00"), at(DAY + "09:00"), 4),
        (1, at(DAY + start_times[3]), at(DAY + start_times[3]), None, 1),
        (2, at("2021-01-01"), at("2021-01-01"), None, 1),
    ]


def test_weather_correction_replaces_matching_readings_in_daily_aggregate(
    spark, deliver, store
):
    def make_reading(postal_code, day, temp_f, version=0):
        base_fields = {
            "postal_code": postal_code,
            "country": "US",
            "date_valid_std": date(2020, 1, day),
            "doy_std": day,
        }
        return base_fields | {
            "avg_temperature_air_2m_f": temp_f,
            "update_id": version,
            "published_at": at("2020-02-01"),
        }

    history = [
        make_reading("10257", 1, 10),
        make_reading("10257", 1, 10),
        make_reading("10060", 1, 40),
        make_reading("10060", 2, 5),
    ]
    store.replace(WEATHER_HISTORY, table(spark, "history_day", history))
    deliver(
        "weather",
        [
            make_reading("10257", 1, 20, version=2),
            make_reading("10257", 3, 7, version=3),
        ],
    )
    deliver("weather", [make_reading("99999", 1, 99, version=4)])
    deliver("weather", [make_reading("10257", 1, 99, version=1)])
    daily_rows = collect_sorted_rows(
        store.read(DAILY_WEATHER), "day_of_year", "temp_avg_f", "num_readings"
    )
    assert daily_rows == [(1, 30, 2), (2, 5, 1), (3, 7, 1)]
