"""Tests for file loading, unloading and station poll ingestion. Rider data and malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from ridelake.ingest import polls, queries
from ridelake.ingest.feeds import read_feed_files, store_feed_elements
from ridelake.ingest.riders import REJECTED_RIDER_LINES, RIDERS, load_rider_files
from ridelake.ingest.unload import open_trip_stage, unload_trips
from ridelake.model.nesting import trip_documents
from ridelake.sources.delimited import drop_headers
from tests.support import (
    at,
    configured,
    document,
    get_physical_plan,
    make_flat_trip,
    collect_sorted_rows,
    run_duckdb_query,
    stage_files,
    station,
    table,
    values_of,
)

TRIP = document("2020-01-01 10:00:00", EXTRA={"kept": [1.50]})
TRIP_FILES = {
    "json/2020/01/a.json": [TRIP, "", TRIP, TRIP[:-1], " \t "],
    "json/2020/02/blank.json": [""],
    "json/2021/01/b.json.gz": [TRIP, "[]", f"{TRIP} {TRIP}"],
    "other/c.json": [TRIP],
}


@pytest.fixture
def stage(spark, tmp_path):
    return stage_files(spark, tmp_path / "stage", TRIP_FILES)


def make_rider_line(riderid="1", dob="1974-11-06", first_name="Ada"):
    return "\t".join([riderid, first_name, *[""] * 6, "007", "", dob])


def test_rider_load_skips_headers_and_rejects_invalid_lines(spark, tmp_path, store):
    valid_lines = [
        make_rider_line(dob="1974-11-06 23:30:00 -0500") + "\r",
        make_rider_line("", "", ' "Bo '),
        "\t" * 10,
    ]
    invalid_lines = [
        make_rider_line("1.5"),
        make_rider_line(dob="1974-02-30"),
        make_rider_line() + "\textra",
        "",
    ]
    stage = stage_files(
        spark,
        tmp_path / "riders",
        {
            "a.csv.gz": [make_rider_line("9"), *valid_lines],
            "b.csv.gz": ["", *invalid_lines],
        },
    )
    for _ in range(2):
        with store.transaction() as txn:
            load_rider_files(txn, stage)

    assert collect_sorted_rows(
        store.read(RIDERS), "riderid", "first_name", "last_name", "cc_num", "dob"
    ) == [
        (None, None, None, None, None),
        (None, ' "Bo ', None, "007", None),
        (1, "Ada", None, "007", date(1974, 11, 6)),
    ]
    reasons = [
        "unreadable riderid",
        "unreadable dob",
        "wrong number of fields",
        "wrong number of fields",
    ]
    assert collect_sorted_rows(store.read(REJECTED_RIDER_LINES)) == sorted(
        ("b.csv.gz", *pair) for pair in zip(invalid_lines, reasons)
    )


def test_file_split_across_partitions_drops_only_header(spark, tmp_path, store):
    stage = stage_files(
        spark,
        tmp_path / "riders",
        {"a.csv": [make_rider_line(str(n)) for n in range(100)]},
    )
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ), store.transaction() as txn:
        assert values_of(load_rider_files(txn, stage), "riderid") == list(range(1, 100))
    assert "Exchange" not in get_physical_plan(drop_headers(stage.lines()))


def test_feed_load_preserves_all_array_elements(spark, tmp_path, store):
    elements = [
        {"station_id": 5, "unknown": [0.1, {"deep": None}]},
        {"station_id": None},
        "text",
        None,
    ]
    files = {
        "station/https%3A%2F%2Ffeeds.example%2Fa+b": json.dumps(
            {"data": {"stations": elements}}, indent=1
        ).split("\n"),
        "station/error.json": ["<html>"],
        "alert/a.json": [json.dumps({"data": {"stations": elements}})],
    }
    with store.transaction() as txn:
        stored_df = store_feed_elements(
            txn, read_feed_files(stage_files(spark, tmp_path / "feeds", files))
        )
    rows = collect_sorted_rows(
        stored_df.selectExpr("feed_url", "element_no", "label", "to_json(v)")
    )
    assert [(*row[:3], json.loads(row[3])) for row in rows] == [
        ("https://feeds.example/a+b", index, None if index else "5", element)
        for index, element in enumerate(elements)
    ]


def test_feed_type_can_be_mapped_by_file_name(spark, tmp_path):
    stage = stage_files(
        spark, tmp_path / "feeds", {"areas.geojson": ["{}"], "region/a.json": ["{}"]}
    )
    feeds_df = read_feed_files(stage, {"areas.geojson": "neighborhood"})
    assert collect_sorted_rows(feeds_df, "feed_url", "feed_type") == [
        ("a.json", "region"),
        ("areas.geojson", "neighborhood"),
    ]


def test_unload_applies_cutoff_and_overwrites_previous_output(spark, store):
    past_trips = [
        make_flat_trip("2020-12-31 23:59:59.9999"),
        make_flat_trip("2021-06-14 00:00:00"),
        make_flat_trip("2021-06-14 00:00:00"),
    ]
    trips_df = table(
        spark,
        "flat_trips",
        [
            *past_trips,
            make_flat_trip("2021-06-14 00:00:00.000001"),
            make_flat_trip(None),
            make_flat_trip("2999-01-01"),
        ],
    )
    assert unload_trips(trips_df, store).lines().count() == 4
    unload_trips(trips_df, store, as_of="2021-06-20")

    lines_df = open_trip_stage(spark, store.root.path).lines()
    assert values_of(lines_df, "line_text") == values_of(
        trip_documents(table(spark, "flat_trips", past_trips)), "v"
    )
    partition_dirs = [
        path.rpartition("/")[0]
        for path in values_of(lines_df, "file_path")
        if path.endswith(".json.gz")
    ]
    assert partition_dirs == [
        "json/year=2020/month=12",
        *["json/year=2021/month=06"] * 2,
    ]


def test_monthly_partition_summary_matches_unloaded_trips(spark, odd_dir):
    expected_sql = """
        SELECT date_trunc('month', starttime)::DATE, count(*), count(*) FILTER (WHERE payment_type LIKE 'a%'),
            date_trunc('millisecond', min(starttime)), date_trunc('millisecond', max(starttime)), 1
        FROM flat_trips WHERE starttime <= '2021-06-14' GROUP BY 1 ORDER BY 1"""
    summary_df = queries.unload_trip_files(spark, odd_dir, as_of="2021-06-17")
    assert collect_sorted_rows(summary_df.drop("max_file_bytes")) == run_duckdb_query(
        odd_dir, expected_sql
    )


def test_unload_as_of_defaults_to_today(spark, odd_dir):
    assert date(2021, 12, 1) in values_of(
        queries.unload_trip_files(spark, odd_dir), "month"
    )


def test_poll_upsert_is_idempotent_and_order_independent(spark, store):
    def make_poll(poll_id, year, *stations):
        return (
            poll_id,
            "url",
            at(f"{year}-01-01"),
            json.dumps({"response": {"data": {"stations": stations}}}),
        )

    newer_polls = [
        make_poll(1, 2021, station(1, "Earlier on the page"), station(1, None)),
        (2, "url", at("2021-01-01"), None),
    ]
    older_polls = [
        make_poll(3, 2019, station(1, "Old"), station(2, "Gone")),
        make_poll(4, 2019),
    ]
    for batch in (newer_polls * 2, older_polls, newer_polls):
        polls.upsert_polls(table(spark, "station_polls", batch), store)

    assert collect_sorted_rows(
        store.read(polls.POLLED_STATIONS),
        "station_id",
        "first_seen",
        "last_seen",
        "station_name",
    ) == [
        (1, at("2019-01-01"), at("2021-01-01"), None),
        (2, at("2019-01-01"), at("2019-01-01"), "Gone"),
    ]
    assert collect_sorted_rows(store.read(polls.UNUSABLE_POLLS)) == newer_polls[1:]
