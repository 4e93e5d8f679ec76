"""Tests for trip documents, masking, stations, weather and views. All rider and payment data is synthetic."""

from __future__ import annotations

import json
import math
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.model import queries
from ridelake.model.masking import TRIP_POLICIES, mask_for_role, switch_role
from ridelake.model.materialize import materialize_by_start_time
from ridelake.model.nesting import trip_documents, with_serialization_details
from ridelake.model.stations import feed_elements, build_station_table
from ridelake.model.trips import TYPED_COLUMNS, parse_trips
from ridelake.model.views import (
    TRIPS_WITH_WEATHER,
    TYPED_TRIPS,
    TripModel,
    register_store_views,
)
from ridelake.model.weather import aggregate_city_weather
from ridelake.operators.lookup import Lookup
from ridelake.reports.routes import routes_by_station_id
from tests.support import (
    at,
    configured,
    document,
    make_feed_rows,
    get_physical_plan,
    make_flat_trip,
    collect_sorted_rows,
    make_square_ring,
    station,
    table,
)

RIDER = {
    "riderid": 7,
    "first_name": 'Zoë "Z"',
    "last_name": " Quist",
    "email": "zq@post.example",
    "gender": "female",
    "phone_type": "pebbleos",
    "phone_num": "+999-1",
    "cc_type": "acme",
    "cc_num": "0042",
    "member_type": "yearly",
    "dob": date(1990, 4, 17),
}
TRIP = make_flat_trip(
    "2020-03-08 02:00:59.9999",
    "2020-03-08 02:01:00",
    1,
    2,
    bikeid="2020-1",
    bike_type="ebike",
    **RIDER,
)


@pytest.fixture(scope="module")
def documents(spark):
    trips_df = table(
        spark,
        "flat_trips",
        [TRIP | {"payment_type": "app"}, TRIP | {"payment_type": "App"}, {}],
    )
    return table(
        spark, "trips", enumerate(row.v for row in trip_documents(trips_df).collect())
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    stations = [
        station(1, "Quay", 1.5, 1.5),
        station(2, "Hill", 9, 9),
        station(3, "Lost", region_id="9"),
    ]
    feeds_df = table(
        spark,
        "feeds",
        make_feed_rows(
            stations,
            {"West": [make_square_ring(0, 0, 2)], "East": [make_square_ring(1, 1, 2)]},
        ),
    )
    reading = {
        "postal_code": "10257",
        "date_valid_std": date(2020, 3, 8),
        "avg_temperature_air_2m_f": 50.0,
    }
    weather_df = aggregate_city_weather(table(spark, "history_day", [reading]))
    return TripModel(
        documents,
        Lookup.of(build_station_table(feed_elements(feeds_df))),
        Lookup.of(weather_df),
    )


def test_documents_select_keys_by_payment_type_and_omit_nulls(documents):
    phone_doc, card_doc, empty_doc = (
        json.loads(text) for _, text in collect_sorted_rows(documents)
    )
    assert phone_doc == {
        "STARTTIME": "2020-03-08 02:00:59.999",
        "ENDTIME": "2020-03-08 02:01:00.000",
        "START_STATION_ID": 1,
        "END_STATION_ID": 2,
        "BIKE": {"BIKEID": "2020-1", "BIKE_TYPE": "ebike"},
        "RIDER": {
            **{
                name.upper(): RIDER[name]
                for name in ("riderid", "first_name", "last_name", "email", "gender")
            },
            "MEMBER_TYPE": "yearly",
            "DOB": "1990/04/17",
            "PAYMENT": {
                "TYPE": "phone",
                "PHONE_TYPE": "pebbleos",
                "PHONE_NUM": "+999-1",
            },
        },
    }
    assert card_doc["RIDER"]["PAYMENT"] == {
        "TYPE": "ccard",
        "CC_TYPE": "acme",
        "CC_NUM": "0042",
    }
    assert empty_doc == {"BIKE": {}, "RIDER": {"PAYMENT": {"TYPE": "ccard"}}}


def test_serialization_details_match_documents(documents):
    for text, *details in with_serialization_details(documents).collect():
        trip = json.loads(text)
        rider, payment = trip["RIDER"], trip["RIDER"]["PAYMENT"]
        keys = [",".join(sorted(fields)) for fields in (rider, payment)]
        assert details == [
            trip.get("STARTTIME"),
            rider.get("DOB"),
            rider.get("LAST_NAME"),
            payment["TYPE"],
            *keys,
        ]


def test_parse_trips_recovers_serialized_values(documents):
    trip = (
        at("2020-03-08 02:00:59.999"),
        at("2020-03-08 02:01:00"),
        1,
        1,
        2,
        "2020-1",
        "ebike",
    )
    rider = (7, 'Zoë "Z"  Quist', date(1990, 4, 17), "female", "yearly")
    expected = [
        (0, *trip, *rider, "phone", "pebbleos", "+999-1"),
        (1, *trip, *rider, "ccard", "acme", "0042"),
        (2, *[None] * 12, "ccard", None, None),
    ]
    assert collect_sorted_rows(parse_trips(documents)) == expected
    assert (
        collect_sorted_rows(parse_trips(documents.withColumn("v", F.parse_json("v"))))
        == expected
    )


def test_parse_trips_handles_irregular_documents(spark):
    payment = {
        "CC_TYPE": "acme",
        "CC_NUM": "1",
        "PHONE_TYPE": "pebbleos",
        "PHONE_NUM": 999,
    }
    json_docs = [
        document(RIDER={"FIRST_NAME": "Only", "PAYMENT": payment}, start_station_id=1),
        '{"START_STATION_ID": 1, "START_STATION_ID": "02"}',
    ]
    typed_df = parse_trips(table(spark, "trips", enumerate(json_docs)))
    assert collect_sorted_rows(
        typed_df, "start_station_id", "rider_name", "payment_type", "payment_num"
    ) == [
        (None, None, "acme", "999"),
        (2, None, None, None),
    ]


def test_parse_trips_prunes_unused_paths_and_does_not_reparse_on_filter(spark, odd_dir):
    typed_df = parse_trips(spark.read.parquet(f"{odd_dir}/trips.parquet"), ["bikeid"])
    assert "RIDER" not in get_physical_plan(typed_df)
    assert get_physical_plan(typed_df.where("bikeid > 'a'")).count(
        "from_json"
    ) == get_physical_plan(typed_df).count("from_json")
    with pytest.raises(ValueError, match="email"):
        parse_trips(typed_df, ["email"])


@pytest.mark.parametrize("role", ["DEV", "dba", "", None])
def test_masks_pii_including_nulls_for_unprivileged_roles(documents, role):
    typed_df = parse_trips(documents)
    masked_df = mask_for_role(typed_df, role)
    masked_values = (-999999, *["**masked**"] * 4)
    assert masked_df.dtypes == typed_df.dtypes
    assert collect_sorted_rows(masked_df.drop(*TRIP_POLICIES)) == collect_sorted_rows(
        typed_df.drop(*TRIP_POLICIES)
    )
    assert set(
        collect_sorted_rows(
            masked_df,
            "dob",
            "riderid",
            "rider_name",
            "gender",
            "payment_type",
            "payment_num",
        )
    ) == {
        (None, *masked_values),
        (date(1990, 4, 1), *masked_values),
    }


@pytest.mark.parametrize(("role", "found"), [("DBA", 4), ("ANALYST", 4), ("DEV", 0)])
def test_downstream_views_apply_masking_before_filters(spark, model, role, found):
    model.expose(role)
    assert (
        spark.sql("SELECT * FROM trips_with_weather WHERE gender = 'female'").count()
        == found
    )


def test_switch_role_applies_to_all_views_without_recreating_them(spark, model):
    model.expose("ANALYST")
    spark.sql(
        "CREATE OR REPLACE TEMP VIEW own AS SELECT payment_num FROM trips_with_weather"
    )
    views = ("typed_trips", "trips_with_stations", "trips_with_weather", "own")
    for role, expected in (
        ("DEV", {"**masked**"}),
        ("DBA", {"+999-1", "0042", None}),
        (None, {"**masked**"}),
    ):
        switch_role(spark, role)
        assert [
            {row.payment_num for row in spark.table(view).collect()} for view in views
        ] == [expected] * 4


def test_counting_typed_trips_skips_json_parsing(spark, odd_dir):
    count_df = queries.typed_trips(spark, odd_dir).groupBy().count()
    assert "json" not in get_physical_plan(count_df).lower()


@pytest.mark.parametrize("stored_as", ["v", "parse_json(v)"])
def test_non_scalar_values_and_signed_string_ids_parse_as_null(spark, stored_as):
    json_docs = [
        document(origin="-7", goal=-7, BIKE={"BIKEID": {"x": 1}, "BIKE_TYPE": [1]}),
        document(origin="07", goal=[7], BIKE={"BIKEID": '{"x":1}', "BIKE_TYPE": 1}),
    ]
    documents = table(spark, "trips", enumerate(json_docs)).selectExpr(
        "tripid", f"{stored_as} AS v"
    )
    typed_df = parse_trips(
        documents, ["start_station_id", "end_station_id", "bikeid", "bike_type"]
    )
    assert collect_sorted_rows(typed_df) == [
        (0, None, -7, None, None),
        (1, 7, None, '{"x":1}', "1"),
    ]


def test_registering_views_for_masked_role_drops_raw_trips_view(spark, model, store):
    store.replace("trips", model.trips)
    store.replace("stations", model.stations.rows)
    for role, has_documents in (("DBA", True), ("DEV", False)):
        register_store_views(store.snapshot(), role)
        assert (
            spark.catalog.tableExists("stations")
            and spark.catalog.tableExists("trips") == has_documents
        )


def test_enrichment_fans_out_on_overlapping_neighborhoods_and_keeps_unmatched_trips(
    model,
):
    enriched_df = model.views("ANALYST")[TRIPS_WITH_WEATHER].where("tripid > 0")
    assert collect_sorted_rows(
        enriched_df,
        "tripid",
        "start_nhood",
        "start_nhood_geo",
        "end_geo",
        "end_nhood",
        "temp_avg_c",
    ) == [
        (1, "East", [[make_square_ring(1, 1, 2)]], (9, 9), None, 10),
        (1, "West", [[make_square_ring(0, 0, 2)]], (9, 9), None, 10),
        (2, None, None, None, None, None),
    ]
    assert len(enriched_df.columns) == 35 and not {"riderid", "rider_name"} & set(
        enriched_df.columns
    )


def test_excludes_stations_with_unknown_region(model):
    assert set(
        collect_sorted_rows(model.stations.rows, "station_name", "region_name")
    ) == {("Quay", "Centre"), ("Hill", "Centre")}


def test_feed_array_paths_are_configurable(spark):
    feeds_df = table(
        spark,
        "feeds",
        [
            (
                "url",
                "region",
                '{"response": {"regions": [1, 1]}, "data": {"regions": [2]}}',
            )
        ],
    )
    elements_df = feed_elements(feeds_df, {"region": "response.regions"})
    assert collect_sorted_rows(elements_df.selectExpr("element_no", "to_json(v)")) == [
        (0, "1"),
        (1, "1"),
    ]


def test_truncates_celsius_before_averaging_and_other_units_after(spark):
    columns = (
        "postal_code",
        "avg_temperature_air_2m_f",
        "avg_wind_direction_100m_deg",
        "avg_wind_speed_100m_mph",
    )
    readings = [
        ("1", 33.0, 350.0, 1.05),
        ("2", 31.5, 10.0, 1.1),
        ("2", math.nan, None, math.inf),
        ("3", 9.0, 9.0, 9.0),
    ]
    history_df = table(
        spark, "history_day", [dict(zip(columns, reading)) for reading in readings]
    )
    row = aggregate_city_weather(
        history_df, postal_codes=["1", "2"], state="Elsewhere"
    ).first()
    assert (row.state, row.wind_dir, row.wind_speed_kph, row.tot_precip_mm) == (
        "Elsewhere",
        180,
        1.7,
        None,
    )
    assert row.temp_avg_c == pytest.approx((0.55 - 0.27) / 2)


def test_materialized_trips_are_clustered_by_start_time_and_support_predicate_pushdown(
    spark, odd_dir, store
):
    typed_df = queries.typed_trips(spark, odd_dir)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        materialize_by_start_time(typed_df, store)
        assert collect_sorted_rows(
            materialize_by_start_time(typed_df, store)
        ) == collect_sorted_rows(typed_df)

    files = store.snapshot().files(TYPED_TRIPS)
    start_times_per_file = sorted(
        pq.read_table(file)["starttime"].drop_null().to_pylist() for file in files
    )
    assert len(files) > 1 and all(
        earlier[-1] <= later[0] for earlier, later in pairwise(start_times_per_file)
    )

    report_df = routes_by_station_id(
        TripModel.stored_in(store.snapshot(), TYPED_TRIPS).typed("ANALYST"), 2020
    )
    assert "GreaterThanOrEqual(starttime,2020-01-01T00:00)" in get_physical_plan(
        report_df
    ) and "from_json" not in get_physical_plan(report_df)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        routes_by_station_id(typed_df, 2020)
    )


def test_sampled_rows_match_full_view(spark, odd_dir):
    sample_df = queries.sample_trips(spark, odd_dir, size=50, seed=3)
    rows_by_id = {row.tripid: row for row in sample_df.collect()}
    assert sample_df.columns == ["tripid", *TYPED_COLUMNS] and len(rows_by_id) == 50
    assert set(rows_by_id.values()) < set(queries.typed_trips(spark, odd_dir).collect())

    expected_df = queries.trips_with_weather(spark, odd_dir, role="DEV").where(
        F.col("tripid").isin(*rows_by_id)
    )
    assert collect_sorted_rows(
        queries.sample_enriched_trips(spark, odd_dir, size=50, seed=3, role="DEV")
    ) == collect_sorted_rows(expected_df)
