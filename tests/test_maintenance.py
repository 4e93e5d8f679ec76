"""Tests for the tables written by maintenance jobs, including reruns and out-of-order runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from ridelake.maintenance import (
    audit,
    changes,
    cleaning,
    daily_counts,
    merge,
    queries,
    suspects,
    typed_table,
)
from ridelake.maintenance.drift import profile_json_paths
from ridelake.maintenance.weather import upsert_readings
from ridelake.model.trips import TRIPS, parse_trips
from ridelake.model.views import DIMENSIONS, TYPED_TRIPS
from ridelake.model.weather import WEATHER_HISTORY
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import TableStore
from tests.support import at, document, collect_sorted_rows, table, values_of


def make_trip_document(day, origin=1, **extra_fields):
    return document(
        f"2020-01-0{day} 10:00:00",
        f"2020-01-0{day} 10:0{day}:00",
        origin,
        1,
        **extra_fields,
    )


INITIAL_ROWS = [
    (1, make_trip_document(1)),
    (2, make_trip_document(2)),
    (3, make_trip_document(3)),
    (4, make_trip_document(3)),
    (5, None),
]
# Each change is (batch number, action, trip ID, document). Batch 2 simulates an accidental delete.
CHANGES = [
    (1, "INSERT", 1, make_trip_document(5)),
    (1, "DELETE", 1, make_trip_document(1)),
    (1, "DELETE", 4, None),
    *[(2, "DELETE", tripid, None) for tripid in (1, 2, 4)],
    (2, "INSERT", 6, make_trip_document(6)),
    (3, "INSERT", 2, make_trip_document(7)),
    (3, "INSERT", 2, None),
    (3, "TRUNCATE", 3, None),
]
EXPECTED_MERGED_ROWS = [
    (2, None),
    (3, make_trip_document(3)),
    (5, None),
    (6, make_trip_document(6)),
]


@pytest.fixture
def original(spark):
    return table(spark, "trips", INITIAL_ROWS)


@pytest.fixture
def tracked(spark):
    rows = [
        (seq, batch, action, False, tripid, v)
        for seq, (batch, action, tripid, v) in enumerate(CHANGES)
    ]
    return table(spark, "trip_changes", rows * 2)


@pytest.fixture
def stations(spark):
    return table(
        spark,
        "station_id bigint, station_name string",
        [(1, ""), (1, "Twice"), (2, None)],
    )


@pytest.mark.usefixtures("at_any_size")
def test_merge_is_idempotent_and_order_independent(store, original, tracked):
    store.replace(TRIPS, original)
    for predicate in ("batch_no > 1", "batch_no = 1", "true"):
        with store.transaction() as txn:
            merge.apply_changes(txn, tracked.where(predicate))
    assert (
        collect_sorted_rows(store.read(TRIPS))
        == collect_sorted_rows(changes.documents_as_of(original, tracked))
        == EXPECTED_MERGED_ROWS
    )
    assert (
        store.snapshot().version == 2
    ), "superseded and repeated changes commit nothing"


def test_undo_deletes_restores_only_rows_deleted_by_batch(store, original, tracked):
    with store.transaction() as txn:
        txn.replace(TRIPS, original)
        merge.apply_changes(txn, tracked)
    assert merge.undo_deletes(store, original, tracked, batch=2) == merge.RestoreReport(
        4, 5
    )
    assert merge.undo_deletes(store, original, tracked, batch=2) == merge.RestoreReport(
        5, 5
    )
    assert collect_sorted_rows(store.read(TRIPS)) == [
        (1, make_trip_document(5)),
        *EXPECTED_MERGED_ROWS,
    ]


@pytest.mark.usefixtures("at_any_size")
def test_typed_table_refresh_reflects_appends_and_merges(
    spark, store, original, tracked
):
    store.replace(TRIPS, original)
    typed_table.refresh_typed_table(store)
    with store.transaction() as txn:
        merge.apply_changes(txn, tracked)
        txn.append(TRIPS, table(spark, "trips", [(7, make_trip_document(1))]))
    for _ in range(2):
        typed_table.refresh_typed_table(store)
    assert collect_sorted_rows(store.read(TYPED_TRIPS)) == collect_sorted_rows(
        parse_trips(store.read(TRIPS)).selectExpr("*", "year(starttime)")
    )
    assert store.snapshot().version == 4, "a refresh without changes commits nothing"


def test_net_changes_ignore_json_whitespace_and_key_order(spark):
    old_df = table(
        spark,
        "trips",
        [(1, '{"a": 1, "b": 2}'), (2, None), (3, None), (4, "{}"), (5, None)],
    )
    new_df = table(
        spark, "trips", [(1, '{"b":2,"a":1}'), (2, None), (3, ""), (4, "{}"), (6, None)]
    )
    assert collect_sorted_rows(changes.compute_net_changes(old_df, new_df)) == [
        (3, "DELETE", True, None),
        (3, "INSERT", True, ""),
        (5, "DELETE", False, None),
        (6, "INSERT", False, None),
    ]


def test_daily_summary_is_correct_after_each_refresh(store, original, tracked):
    def refresh_and_collect(batch):
        daily_counts.refresh_summary(original, tracked, store, batch)
        return [
            (day and day.day, *totals)
            for day, *totals in collect_sorted_rows(
                store.read(daily_counts.DAILY_COUNTS)
            )
        ]

    daily_counts.build_summary(original, store)
    assert (
        refresh_and_collect(1)
        == refresh_and_collect(1)
        == [(None, 1, 0), (2, 1, 2), (3, 1, 3), (5, 1, 5)]
    )
    assert (
        refresh_and_collect(None)
        == refresh_and_collect(2)
        == [(None, 2, 0), (3, 1, 3), (6, 1, 6)]
    )
    assert store.snapshot().notes[daily_counts.LAST_BATCH_NOTE] == 3


@pytest.mark.usefixtures("at_any_size")
def test_weather_upsert_ignores_stale_updates(spark, store):
    def make_reading(postal_code, precipitation, **extra_fields):
        key_fields = {
            "postal_code": postal_code,
            "country": "US",
            "date_valid_std": date(2020, 1, 1),
        }
        return key_fields | {"tot_precipitation_in": precipitation, **extra_fields}

    store.replace(
        WEATHER_HISTORY,
        table(spark, "history_day", [make_reading("a", 1), make_reading("b", 1)] * 2),
    )
    newer = [make_reading("a", None, update_id=1, published_at=at("2020-02-02"))]
    older = [
        make_reading(code, 5, update_id=n, published_at=at("2020-02-01"))
        for n, code in enumerate("ac", 2)
    ]
    for updates in (newer, older, older):
        with store.transaction() as txn:
            upsert_readings(txn, table(spark, "weather_updates", updates))
    merged_rows = collect_sorted_rows(
        store.read(WEATHER_HISTORY), "postal_code", "tot_precipitation_in", "update_id"
    )
    assert merged_rows == [("a", None, 1), ("b", 1, None), ("b", 1, None), ("c", 5, 3)]
    assert store.snapshot().version == 3, "a repeated merge commits nothing"


@pytest.mark.usefixtures("at_any_size")
def test_delete_orphans_is_idempotent_and_preserves_valid_rows(spark, store, stations):
    expected_rows = [
        (1, make_trip_document(1, EXTRA=[1])),
        (2, make_trip_document(1, EXTRA=[1])),
    ]
    store.replace(
        TRIPS,
        table(
            spark,
            "trips",
            [
                *expected_rows,
                (3, make_trip_document(1, origin=2)),
                (4, make_trip_document(1, origin=9)),
                (5, None),
            ],
        ),
    )
    assert [cleaning.delete_orphans(store, Lookup.of(stations)) for _ in range(2)] == [
        3,
        0,
    ]
    assert collect_sorted_rows(store.read(TRIPS)) == expected_rows


def test_delete_duplicates_is_idempotent_and_keeps_incomplete_rides(spark, store):
    bike = {"BIKEID": "b"}
    expected_rows = [
        (1, make_trip_document(1, BIKE=bike)),
        (2, make_trip_document(1)),
        (3, make_trip_document(1)),
    ]
    store.replace(
        TRIPS,
        table(
            spark,
            "trips",
            [
                *expected_rows,
                *(
                    (n, make_trip_document(1, "1", BIKE=bike, N=n))
                    for n in range(4, 40)
                ),
            ],
        ),
    )
    assert collect_sorted_rows(
        cleaning.delete_duplicates(store), "tripid", "num_copies"
    ) == [(1, 37), (2, 1), (3, 1)]
    assert values_of(cleaning.delete_duplicates(store), "num_copies") == [1, 1, 1]
    assert collect_sorted_rows(store.read(TRIPS)) == expected_rows


def test_duplicate_files_match_on_multiset_of_lines(spark):
    files = {"a": "xxy", "b": "yxx", "c": "xyy", "d": "xxy", "e": "zzy"}
    lines_df = table(
        spark,
        "file_path string, line_text string",
        [(path, line) for path, lines in files.items() for line in lines],
    )
    assert collect_sorted_rows(suspects.find_duplicate_files(lines_df)) == [
        ("b", "a", 3),
        ("d", "a", 3),
    ]


def test_audit_quarantines_invalid_trips_with_all_failed_rules(spark, store, stations):
    required_fields = {"BIKE": {"BIKEID": "b"}, "RIDER": {"RIDERID": 1}}
    valid_doc = make_trip_document(1, **required_fields)
    invalid_doc = document(
        "2020-01-02 00:00:00", "2020-01-01 00:00:00", 9, **required_fields
    )
    audit.audit_trips(
        table(spark, "trips", [(1, valid_doc), (2, invalid_doc), (3, "[]")]),
        stations,
        store,
    )
    assert collect_sorted_rows(store.read(audit.CLEAN_TRIPS)) == [(1, valid_doc)]
    assert collect_sorted_rows(store.read(audit.QUARANTINED_TRIPS)) == [
        (2, invalid_doc, ["ends_before_start", "no_station_id", "unknown_station"]),
        (
            3,
            "[]",
            [
                "not_object",
                "bad_start",
                "bad_end",
                "no_station_id",
                "no_bike",
                "no_rider",
            ],
        ),
    ]


def test_path_profile_handles_deep_nesting_and_uses_last_duplicate_key(spark):
    nested_json = '{"k":' * 11 + "1" + "}" * 11
    profile = collect_sorted_rows(
        profile_json_paths(
            table(
                spark, "trips", [(1, nested_json), (2, '{"k": {"lost": 1}, "k": "7"}')]
            )
        )
    )
    nested_paths = [
        ("$" + ".k" * depth, "object" if depth < 11 else "number", 1, 1)
        for depth in range(1, 12)
    ]
    assert profile == sorted(
        [("$", "object", 2, 1), ("$.k", "string", 1, 2), *nested_paths]
    )


def test_publish_masks_dev_pii_and_keeps_production_independent_of_dev(
    spark, odd_dir, tmp_path
):
    store_paths = {
        "store": str(tmp_path / "production"),
        "development_store": str(tmp_path / "development"),
    }
    queries.publish_dev_model(spark, odd_dir, **store_paths)
    production, development = (
        TableStore(spark, path).snapshot() for path in store_paths.values()
    )

    assert (
        TRIPS not in development.tables
        and "v" not in development.read(TYPED_TRIPS).columns
    )
    assert set(
        collect_sorted_rows(development.read(TYPED_TRIPS), "riderid", "payment_num")
    ) == {(-999999, "**masked**")}
    assert production.tables == sorted([TRIPS, *DIMENSIONS])
    assert production.files(TRIPS) == [f"file:{odd_dir}/trips.parquet"]
    published_files = [file for name in DIMENSIONS for file in production.files(name)]
    assert all(
        Path(file).is_relative_to(store_paths["store"]) for file in published_files
    )
