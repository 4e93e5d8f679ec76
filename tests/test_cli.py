"""End-to-end CLI tests, from loading weight files to querying the model with SQL."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from ridelake.catalog import get_all_queries
from ridelake.cli import main
from ridelake.ingest.unload import trip_stage
from ridelake.sources.store import TableStore
from tests.support import (
    make_feed_rows,
    collect_sorted_rows,
    stage_files,
    station,
    table,
    values_of,
    make_weight_files,
)

ROUTES_SQL = """
    SELECT start_station, end_station, count(*) AS trips, nearest_integer(avg(duration)) AS minutes,
        cut(avg(distance_m(start_geo, end_geo)) / 1000, 1) AS kilometres
    FROM trips_with_weather WHERE year(starttime) = :year GROUP BY start_station, end_station"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its Parquet output."""
    run_ids = count()

    def run_command(*args):
        output = tmp_path / f"result-{next(run_ids)}"
        main([*map(str, args), "--output", str(output)], spark)
        return spark.read.parquet(str(output))

    return run_command


def test_end_to_end_from_weights_to_sql(spark, run, tmp_path):
    weights, riders, feeds, weather, source, model = (
        tmp_path / name for name in ("w", "r", "f", "h", "s", "m")
    )
    stage_files(spark, weights, make_weight_files())
    stage_files(
        spark, riders, {"riders.csv.gz": ["header", "1\t\t\t\tfemale" + "\t" * 6]}
    )
    feed_rows = make_feed_rows([station(1, "Quay"), station(2, "Hill", lat=0.01)])
    stage_files(
        spark,
        feeds,
        {f"{feed_type}/{name}": [payload] for name, feed_type, payload in feed_rows},
    )
    weather_row = {"postal_code": "10257", "date_valid_std": date(2020, 3, 2)}
    table(spark, "history_day", [weather_row]).write.parquet(str(weather))

    monthly_df = run(
        "rebuild-stage",
        "--weights",
        weights,
        "--riders",
        riders,
        "--store",
        source,
        "--size",
        500,
    )
    (_, count_2019), (_, count_2020) = collect_sorted_rows(
        monthly_df, "month", "num_trips"
    )
    assert count_2019 + count_2020 == 500

    trips = trip_stage(TableStore(spark, str(source))).root.path
    main(
        [
            "load",
            "--trips",
            trips,
            "--store",
            str(model),
            "--prefix",
            "json/year=2019/",
        ],
        spark,
    )
    assert collect_sorted_rows(
        run("sql", "--store", model, "SELECT count(*) AS n FROM typed_trips")
    ) == [(count_2019,)]

    routes = collect_sorted_rows(
        run(
            "build-model",
            "--trips",
            trips,
            "--feeds",
            feeds,
            "--weather",
            weather,
            "--store",
            model,
        )
    )
    assert [(*route[:2], route[4]) for route in routes] == [
        ("Hill", "Hill", 0),
        ("Quay", "Hill", 1.1),
    ]
    assert sum(route[2] for route in routes) == count_2020

    main(["materialize", "--store", str(model)], spark)
    for options in ([], ["--typed"]):
        assert (
            collect_sorted_rows(
                run("sql", "--store", model, ROUTES_SQL, "--set", "year=2020", *options)
            )
            == routes
        )
    gender_sql = "SELECT gender, count(*) AS n FROM typed_trips GROUP BY gender"
    assert collect_sorted_rows(run("sql", "--store", model, gender_sql)) == [
        ("**masked**", 500)
    ]
    assert collect_sorted_rows(
        run("sql", "--store", model, gender_sql, "--role", "ANALYST")
    ) == [("female", 500)]


def test_run_passes_cli_parameters_to_query(run, odd_dir):
    assert run("run", "sample_trips", odd_dir, "--set", "size=7").count() == 7


def test_run_prints_result_when_no_output_path_is_given(spark, odd_dir, capsys):
    main(["run", "total_trips", odd_dir], spark)
    assert "num_trips" in capsys.readouterr().out


def test_stream_applies_changes_to_replica_of_adopted_table(spark, store, tmp_path):
    table(spark, "trips", [(1, "{}"), (2, "{}")]).write.parquet(str(tmp_path / "trips"))
    table(spark, "trip_changes", [(1, 1, "DELETE", False, 2, None)]).write.parquet(
        str(tmp_path / "inbox")
    )
    main(["adopt", "trips", str(tmp_path / "trips"), "--store", store.root.path], spark)
    main(
        [
            "stream",
            "replica",
            "--inbox",
            str(tmp_path / "inbox"),
            "--store",
            store.root.path,
        ],
        spark,
    )
    assert values_of(store.read("typed_replica"), "tripid") == [1]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [name for name, *description in lines if description] == list(
        get_all_queries()
    )
