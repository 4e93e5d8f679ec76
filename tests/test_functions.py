"""Tests for column functions on inputs where Spark's built-ins behave differently. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ridelake.functions import documents, geo, numbers, parsing, temperature, times
from ridelake.functions.draws import random_fraction, random_integer
from ridelake.functions.fingerprints import fingerprint
from ridelake.functions.for_sql import register_sql_functions
from tests.support import (
    at,
    evaluate_expression,
    collect_sorted_rows,
    make_square_ring,
    table,
)

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"
POLYGON_WITH_HOLE = {
    "type": "Polygon",
    "coordinates": [make_square_ring(0, 0, 4), make_square_ring(1, 1, 2)],
}


def assert_evaluates_to(spark, schema, expr, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, schema, expected, expr),
                strict=True,
            )
        )
        == expected
    )


def test_minutes_crossed_counts_wall_clock_boundaries(spark):
    expected = {
        (at("2020-06-01 02:00:59"), at("2020-06-01 02:01:00")): 1,
        (at("2020-06-01 02:00:00"), at("2020-06-01 02:00:59.999")): 0,
        (at("2020-06-01 02:01:00"), at("2020-06-01 02:00:59")): -1,
        (at("2020-03-08 01:50:00"), at("2020-03-08 02:10:00")): 20,
        (at("2020-11-01 00:30:00"), at("2020-11-01 02:30:00")): 120,
        (at("1969-12-31 23:59:30"), at("1970-01-01 00:00:10")): 1,
        (None, at("2020-06-01")): None,
    }
    assert_evaluates_to(
        spark, TIMESTAMP_PAIR_SCHEMA, times.minutes_crossed("a", "b"), expected
    )


def test_elapsed_seconds_ignores_dst(spark):
    pair = [(at("2020-03-08 01:59:59"), at("2020-03-08 02:00:01.75"))]
    assert evaluate_expression(
        spark, TIMESTAMP_PAIR_SCHEMA, pair, times.elapsed_whole_seconds("a", "b")
    ) == [2]
    assert evaluate_expression(
        spark, TIMESTAMP_PAIR_SCHEMA, pair, times.elapsed_seconds("a", "b")
    ) == [2.75]


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("hour", "2020-03-08 02:00"),
        ("day", "2020-03-08"),
        ("week", "2020-03-02"),
        ("month", "2020-03-01"),
        ("quarter", "2020-01-01"),
        ("year", "2020-01-01"),
    ],
)
def test_truncate_time_ignores_session_time_zone_dst_gap(spark, grain, start):
    assert_evaluates_to(
        spark,
        "t timestamp_ntz",
        times.truncate_time(grain, "t"),
        {at("2020-03-08 02:30:10"): at(start)},
    )


def test_truncate_time_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        times.truncate_time("fortnight", "t")


def test_week_day_is_zero_for_sunday(spark):
    assert_evaluates_to(
        spark,
        "t timestamp_ntz",
        times.week_day("t"),
        {at("2020-03-08"): 0, at("2020-03-07 23:59"): 6},
    )


@pytest.mark.parametrize(
    ("years", "kept"),
    [
        (2020, [0, 1, 1, 0]),
        ([2019, 2021], [1, 0, 0, 1]),
        (None, [1, 1, 1, 1]),
        ([], [0, 0, 0, 0]),
    ],
)
def test_in_years_matches_single_multiple_or_all_years(spark, years, kept):
    boundaries = map(
        at,
        [
            "2019-12-31 23:59:59.999999",
            "2020-01-01",
            "2020-12-31 23:59:59.999999",
            "2021-01-01",
        ],
    )
    assert (
        evaluate_expression(
            spark, "t timestamp_ntz", boundaries, times.in_years("t", years)
        )
        == kept
    )


def test_truncate_rounds_toward_zero(spark):
    expected = {
        0.29: 0.29,
        -1.239: -1.23,
        1.1 * 3: 3.3,
        0.28999999996: 0.29,
        0.2899999999: 0.28,
        1e300: 1e300,
    }
    assert_evaluates_to(
        spark,
        "x double",
        numbers.truncate("x", 2),
        expected | {None: None, -math.inf: -math.inf},
    )


def test_truncate_preserves_values_with_two_decimals(spark):
    values_df = spark.range(-200_000, 200_000).select((F.col("id") / 100).alias("x"))
    assert values_df.where(numbers.truncate("x", 2) != F.col("x")).isEmpty()


def test_truncate_never_returns_negative_zero(spark):
    assert (
        str(evaluate_expression(spark, "x double", [-0.001], numbers.truncate("x", 2)))
        == "[0.0]"
    )


def test_nearest_integer_rounds_half_away_from_zero(spark):
    assert_evaluates_to(
        spark,
        "x double",
        numbers.nearest_integer("x"),
        {2.5: 3, -2.5: -3, 2.49: 2, math.inf: None},
    )


def test_truncate_mean_is_exact_for_integers(spark):
    df = table(
        spark,
        "g int, n bigint",
        [(1, 1), (1, 1), (1, 0), (2, -2), (2, 0), (2, 0), (3, None)],
    )
    assert collect_sorted_rows(df.groupBy("g").agg(numbers.truncate_mean("n", 2))) == [
        (1, 0.66),
        (2, -0.66),
        (3, None),
    ]


def test_temperature_conversions(spark):
    invalid = {None: None, math.inf: None, math.nan: None}
    assert_evaluates_to(
        spark,
        "x double",
        temperature.fahrenheit_to_celsius("x"),
        {0.0: -17.77, 212.0: 100.0} | invalid,
    )
    assert_evaluates_to(
        spark, "x double", temperature.kelvin_to_celsius("x"), {273.15: 0.0} | invalid
    )
    assert_evaluates_to(
        spark,
        "x double",
        temperature.kelvin_to_fahrenheit("x"),
        {273.15: 32.0, 0.0: -459.67} | invalid,
    )


def test_parse_integer_requires_ascii_digits(spark):
    invalid = dict.fromkeys([" 7", "7\n", "+7", "7.0", "1e3", "", "٧", str(2**63)])
    assert_evaluates_to(
        spark,
        "s string",
        parsing.parse_integer(F.col("s")),
        {"007": 7, "-7": -7} | invalid,
    )


def test_number_parsing_requires_finite_decimals(spark):
    invalid = dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x10", " 1"])
    assert_evaluates_to(
        spark,
        "s string",
        parsing.parse_number(F.col("s")),
        {".5": 0.5, "-1E2": -100.0} | invalid,
    )
    assert_evaluates_to(
        spark,
        "s string",
        parsing.parse_rounded_integer(F.col("s")),
        {"45.4": 45, "-2.5": -3} | invalid,
    )


def test_incomplete_or_invalid_timestamps_and_dates_parse_to_null(spark):
    valid = {
        "2020-03-08T02:30:00": at("2020-03-08 02:30"),
        "2020-03-08 02:30:00.5": at("2020-03-08 02:30:00.5"),
    }
    invalid = [
        "2020-03-08",
        "2020-02-30 01:00:00",
        "2020-03-08 24:00:00",
        "2020-03-08 02:30:00Z",
        "2020-3-8 2:3:0",
    ]
    assert_evaluates_to(
        spark,
        "s string",
        parsing.parse_time(F.col("s")),
        valid | dict.fromkeys(invalid),
    )
    dates = {
        "1988/02/29": date(1988, 2, 29),
        "1987/02/29": None,
        "1988-02-28": None,
        "1988/2/28": None,
    }
    assert_evaluates_to(spark, "s string", parsing.parse_date(F.col("s"), "/"), dates)


def test_json_object_validation_requires_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r']
    invalid = [
        "",
        " ",
        None,
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += ['{"a": 5},null] junk', '{"a": 5},{}]', '{},"end of document"]']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '{"a": NaN}', '{"a": 01}', '{"a": 1,}'], False
    )
    assert_evaluates_to(spark, "v string", documents.is_json_object("v"), expected)
    assert_evaluates_to(
        spark,
        "v string",
        documents.parse_json_fields("v", "a string").isNotNull(),
        expected,
    )


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        json.dumps({"a": value, "c": 1}) for value in ("text", 5, [{"b": 1}], "", True)
    ]
    fields = documents.parse_json_fields("v", "a struct<b string>, c string")
    assert set(evaluate_expression(spark, "v string", payloads, fields)) == {
        (None, "1")
    }


def test_parse_json_records_preserves_positions_in_mixed_arrays(spark):
    arrays = [
        [{"n": 1}, {"n": "2"}],
        [7, {"n": 1}, [{"n": 2}], None, "x", {"n": 3}],
        [],
        {"n": 1},
        "",
        None,
    ]
    payloads = [json.dumps({"a": {"b": array}, "n": 9}) for array in arrays]
    records = evaluate_expression(
        spark,
        "v string",
        payloads,
        documents.parse_json_records("v", "a.b", "n string"),
    )
    assert records == [
        [("1",), ("2",)],
        [None, ("1",), None, None, None, ("3",)],
        [],
        None,
        None,
        None,
    ]


def test_json_type_detection(spark):
    expected = {
        "{}": "object",
        "[1]": "array",
        '"7"': "string",
        "7": "number",
        "7.5e300": "number",
        "true": "boolean",
    }
    invalid = dict.fromkeys(["", "1 2", "1, 2", "{} x", None])
    json_type = documents.json_type(documents.parse_document(spark, "v"))
    assert_evaluates_to(
        spark,
        "v string",
        json_type,
        expected | {"null": "null", '{"a": 1, "a": 2}': "object"} | invalid,
    )


def test_extract_integer_accepts_only_json_integers_or_digit_strings(spark):
    expected = {
        '{"n": 7}': 7,
        '{"n": "07"}': 7,
        '{"n": 7.0}': None,
        '{"n": true}': None,
        '{"N": 7}': None,
    }
    assert_evaluates_to(
        spark,
        "v string",
        documents.extract_integer(documents.parse_document(spark, "v"), "$.n"),
        expected,
    )


def test_json_equals_compares_parsed_values(spark):
    expected = {
        ('{"a": 1, "b": "é"}', '{"b":"\\u00e9","a":1}'): True,
        ('{"a": 0, "a": 1}', '{"a": 1}'): True,
        ('{"a": 7}', '{"a": "7"}'): False,
        ('{"a": 7}', '{"A": 7}'): False,
        ('{"a": null}', "{}"): False,
        ("[1, 2]", "[2, 1]"): False,
        ("{broken", "{broken"): True,
        ("{broken", "{ broken"): False,
        (None, None): True,
        (None, "null"): False,
    }
    assert_evaluates_to(
        spark, "a string, b string", documents.json_equals(spark, "a", "b"), expected
    )


def test_substring_prefilter_keeps_documents_with_unicode_escapes(spark):
    expected = {
        '{"a": "2020-01"}': True,
        '{"a": "\\u0032020-01"}': True,
        '{"a": "2021-01"}': False,
    }
    assert_evaluates_to(
        spark, "v string", documents.may_contain_any("v", ["2020-"]), expected
    )


def test_great_circle_distances(spark):
    pairs = [
        (5, 5, 5, 5),
        (0, 0, 0, 1),
        (179.5, 0, -179.5, 0),
        (0, 0, 180, 0),
        (0, 0, None, 1),
    ]
    coordinates_df = table(spark, "x1 double, y1 double, x2 double, y2 double", pairs)
    points_df = coordinates_df.select(
        geo.point("x1", "y1").alias("a"), geo.point("x2", "y2").alias("b")
    )
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    distances = [row[0] for row in points_df.select(geo.distance_m("a", "b")).collect()]
    assert distances == pytest.approx(
        [0, metres_per_degree, metres_per_degree, 180 * metres_per_degree, None]
    )


def test_shape_contains_excludes_holes_and_boundaries(spark):
    expected = {(0.5, 0.5): True, (0.5, 1.0): True, (3.5, 3.0): True}
    outside_points = [
        (2.0, 2.0),
        (1.0, 2.0),
        (0.0, 2.0),
        (4.0, 4.0),
        (2.0, 0.0),
        (-1.0, 0.0),
        (5.0, 2.0),
        (None, 0.5),
    ]
    shape = geo.shape_sql(f"parse_json('{json.dumps(POLYGON_WITH_HOLE)}')")
    is_inside = geo.shape_contains(shape, geo.point_sql("x", "y"))
    assert_evaluates_to(
        spark,
        "x double, y double",
        is_inside,
        expected | dict.fromkeys(outside_points, False),
    )


def test_random_values_are_uniform_independent_and_partition_invariant(spark):
    def draw_samples(num_partitions, seed):
        coin = (random_fraction(seed, "coin", "id") < 0.5).alias("coin")
        die = random_integer(seed, "die", "id", among=range(1, 7)).alias("die")
        return collect_sorted_rows(
            spark.range(12_000, numPartitions=num_partitions).select("id", coin, die)
        )

    counts = Counter(row[1:] for row in draw_samples(1, seed=1))
    assert len(counts) == 12 and all(850 < count < 1150 for count in counts.values())
    assert draw_samples(1, seed=1) == draw_samples(5, seed=1) != draw_samples(5, seed=2)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    hashes = evaluate_expression(
        spark, "x string, y string", rows * 2, fingerprint("x", "y")
    )
    assert hashes[: len(rows)] == hashes[len(rows) :] and len(set(hashes)) == len(rows)


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    timestamps = [at("2020-03-08 02:30:59"), at("2020-11-01 01:15:00")]
    values = [0.29, -1.239, 2.5, 0.5, 2.0, 273.15, math.inf, None]
    df = table(
        spark,
        f"x double, {TIMESTAMP_PAIR_SCHEMA}, g string",
        [(x, *timestamps, json.dumps(POLYGON_WITH_HOLE)) for x in values],
    )
    df = df.withColumns(
        {
            "g": F.parse_json("g"),
            "p": geo.point("finite(x)", "2d"),
            "q": geo.point("1d", "1d"),
        }
    )
    sql_to_column = {
        "cut(x, 2)": numbers.truncate("x", 2),
        "nearest_integer(x)": numbers.nearest_integer("x"),
        "fahrenheit_to_celsius(x)": temperature.fahrenheit_to_celsius("x"),
        "kelvin_to_celsius(x)": temperature.kelvin_to_celsius("x"),
        "kelvin_to_fahrenheit(x)": temperature.kelvin_to_fahrenheit("x"),
        "week_day(a)": times.week_day("a"),
        "minutes_crossed(a, b)": times.minutes_crossed("a", "b"),
        **{
            f"truncate_time('{grain}', a)": times.truncate_time(grain, "a")
            for grain in times.GRAINS
        },
        "distance_m(p, point(1, 1))": geo.distance_m("p", "q"),
        "shape_contains(to_shape(g), p)": geo.shape_contains(geo.shape_sql("g"), "p"),
    }
    assert (
        df.selectExpr(*sql_to_column).collect()
        == df.select(*sql_to_column.values()).collect()
    )
