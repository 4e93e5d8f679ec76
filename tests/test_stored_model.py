"""Test store-backed reports, incremental updates, JSON path queries and PII erasure. All rider data is synthetic."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from ridelake.maintenance import cleaning, erasure
from ridelake.maintenance.daily_summary import DAILY_SUMMARY
from ridelake.maintenance.queries import erase_inactive_riders
from ridelake.maintenance.typed_table import refresh_typed_table
from ridelake.model.inputs import read_elements, read_stations
from ridelake.model.paths import count_path_values, prepare_for_shredding
from ridelake.model.stations import STATIONS, feed_elements, build_station_table
from ridelake.model.trips import TRIPS
from ridelake.model.views import TYPED_TRIPS, register_store_views
from ridelake.model.weather import WEATHER_HISTORY
from ridelake.plans.update_model import update_model
from ridelake.reports import queries as reports
from ridelake.sources.store import TableStore
from ridelake.sources.tables import table_path
from tests.support import (
    at,
    write_raw_tables,
    document,
    make_feed_rows,
    get_physical_plan,
    collect_sorted_rows,
    stage_files,
    station,
    table,
    values_of,
)


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("model")))
    with store.transaction() as txn:
        for name in (TRIPS, WEATHER_HISTORY):
            txn.adopt(name, table_path(odd_dir, name))
        txn.replace(STATIONS, build_station_table(read_elements(spark, odd_dir)))
    refresh_typed_table(store)
    return store


def test_year_filter_is_pushed_down_to_file_scan(spark, stored):
    assert "LessThan(starttime,2021-01-01" in get_physical_plan(
        reports.routes_by_id(spark, stored.root.path)
    )
    register_store_views(stored.snapshot(), "DEV")
    assert "EqualTo(start_year,2020)" in get_physical_plan(
        spark.sql("SELECT * FROM trips_with_stations WHERE start_year = 2020")
    )


def test_reports_ignore_stale_typed_table(spark, store):
    store.replace(TRIPS, table(spark, "trips", [(1, "{}")]))
    refresh_typed_table(store)
    with store.transaction() as txn:
        txn.append(TRIPS, table(spark, "trips", [(2, "{}")]))
    assert reports.total_trips(spark, store.root.path).first() == (2,)


@pytest.mark.usefixtures("at_any_size")
def test_update_model_refreshes_summary_and_is_idempotent(spark, store, tmp_path):
    day = date(2020, 3, 2)
    trip = document("2020-03-02 08:00:00", None, 1, 1)
    reading = {
        "postal_code": "10257",
        "country": "US",
        "date_valid_std": day,
        "avg_temperature_air_2m_f": 50.0,
    }
    correction = reading | {
        "avg_temperature_air_2m_f": 59.0,
        "update_id": 1,
        "published_at": at("2021-01-01"),
    }
    updates_df = table(spark, "weather_updates", [correction])
    store.replace(WEATHER_HISTORY, table(spark, "history_day", [reading]))
    store.replace(
        STATIONS,
        build_station_table(
            feed_elements(table(spark, "feeds", make_feed_rows([station(1, "Quay")])))
        ),
    )
    stage = stage_files(
        spark,
        tmp_path / "stage",
        {"early.json": [trip, "{}", "broken"], "late.json": [trip]},
    )
    os.utime(tmp_path / "stage/early.json", (0, at("2020-03-03").timestamp()))

    null_date_row = (None, "Not in NY", 1, None)
    assert collect_sorted_rows(
        update_model(store, stage, updates_df, "2020-07-01")
    ) == [null_date_row, (day, "Not in NY", 1, 10)]
    assert collect_sorted_rows(update_model(store, stage, updates_df)) == [
        null_date_row,
        (day, "Not in NY", 2, 15),
    ]
    version = store.snapshot().version
    update_model(store, stage, updates_df)
    assert store.snapshot().version == version

    cleaning.delete_orphans(store, read_stations(spark, store.root.path))
    update_model(store, stage, updates_df)
    assert collect_sorted_rows(store.read(DAILY_SUMMARY)) == [(day, "Not in NY", 2, 15)]


def test_path_query_reads_only_requested_field(spark, store):
    values = [
        '"007"',
        "7.0",
        "-7",
        '"-7"',
        "true",
        "[7]",
        '{"x": 7}',
        "null",
        '1, "N": 7',
    ]
    raw_documents = [
        f'{{"A": {{"N": {value}}}, "OTHER": "text"}}' for value in values
    ] + [None, "[]", "{ cut off"]
    documents_df = store.replace(
        "documents",
        prepare_for_shredding(table(spark, "trips", enumerate(raw_documents))),
    )
    assert values_of(documents_df.where("document IS NULL"), "text") == [
        None,
        "{ cut off",
    ]

    def get_value_counts(value_type: str) -> dict:
        return dict(
            collect_sorted_rows(
                count_path_values(documents_df, {"A.N": value_type}),
                "path_value",
                "num_trips",
            )
        )

    assert get_value_counts("integer") == {"7": 2, "-7": 1, None: 9}
    assert get_value_counts("text") == {
        "007": 1,
        "7.0": 1,
        "-7": 2,
        "true": 1,
        "7": 1,
        None: 6,
    }
    assert "document:struct<0:" in get_physical_plan(
        count_path_values(documents_df, {"A.N": "text"})
    )


def test_erasure_removes_only_pii_fields_of_inactive_riders(spark, store, tmp_path):
    def make_rider(rider_id: object) -> dict:
        return {
            "RIDERID": rider_id,
            "EMAIL": "a@post.example",
            "dob": "kept",
            "PAYMENT": {"CC_NUM": "0042"},
        }

    irregular_json = ' { "N" : 7.0e0, "RIDER" : {"DOB":"x"}, "RIDER": { "RIDER\u0049D":1 , "PAYMENT":"}" } } '
    trips = [
        document("2020-01-01 00:00:00", RIDER=make_rider("1")),
        irregular_json,
        document("2020-01-01 00:00:00", RIDER=make_rider(2)),
        document(RIDER=make_rider(3)),
        None,
    ]
    changes = [(1, 1, "DELETE", False, 1, trips[0])] * 2
    changes.append(
        (2, 1, "INSERT", False, 9, document("2021-07-01 00:00:00", RIDER=make_rider(2)))
    )
    data_dir = write_raw_tables(
        tmp_path, trips=enumerate(trips, 1), trip_changes=changes
    )
    with store.transaction() as txn:
        txn.adopt(TRIPS, table_path(data_dir, TRIPS))
    refresh_typed_table(store)

    rows = collect_sorted_rows(
        erase_inactive_riders(spark, data_dir, store=store.root.path),
        "source_table",
        "row_id",
        "erased",
        "v",
    )
    assert [row[2] for row in rows] == [
        True,
        True,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert json.loads(rows[0][3]) == {
        "STARTTIME": "2020-01-01 00:00:00",
        "RIDER": {"dob": "kept", "PAYMENT": {}},
    }
    assert [row[3] for row in rows[4:]] == [
        '{"N" : 7.0e0,"RIDER" : {},"RIDER": {"PAYMENT":"}"}}',
        *trips[2:],
    ]
    assert values_of(
        store.read(TYPED_TRIPS).dropna(subset="payment_num"), "riderid"
    ) == [2, 3]

    version = store.snapshot().version
    assert (erasure.erase_riders(store, "2021-07-01"), store.snapshot().version) == (
        0,
        version,
    )
