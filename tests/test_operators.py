"""Test the join and sequence operators against brute-force results on random data with a hot key."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise, product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.functions.geo import EARTH_RADIUS_M, SHAPE_TYPE, point
from ridelake.operators import rows as row_operators
from ridelake.operators.graph.links import materialize_edges, step
from ridelake.operators.hot_keys import SALT, HotKeys
from ridelake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from ridelake.operators.medians import compute_median_bounds
from ridelake.operators.nearest import nearest_neighbors
from ridelake.operators.range_join import RangeIndex
from ridelake.operators.sequences import (
    compute_running_extremes,
    with_adjacent_row,
    with_running_total,
)
from ridelake.operators.spatial_join import ShapeIndex
from tests.support import (
    configured,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_square_ring,
    table,
    values_of,
)

GROUPS = ["hot", "hot", "hot", "a", "b", None]


def group_rows(rows):
    groups = defaultdict(list)
    for group, *values in rows:
        groups[group].append(tuple(values))
    return groups.items()


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    facts_df = table(
        spark, "key string, n int", [(GROUPS[n % len(GROUPS)], n) for n in range(90)]
    )
    names_df = table(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("a", None), (None, "z"), ("c", "w")],
    )
    joined_df = Lookup.of(names_df).join_to(facts_df, ["key"], how, spread_by=["n"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(names_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup = Lookup.of(
        spark.range(10).selectExpr("id", "array(struct(repeat('x', 1000))) AS wide")
    )
    facts_df = spark.range(100).selectExpr("id % 3 AS id", "id AS n")
    with configured(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert "SortMergeJoin" in get_physical_plan(lookup.join_to(facts_df, ["id"]))
        assert "_salt" in get_physical_plan(
            lookup.join_to(facts_df, ["id"], spread_by=["n"])
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup.drop("wide").join_to(facts_df, ["id"])
        )


@pytest.mark.parametrize("hot_key", ["0L", "bigint(NULL)"])
def test_only_hot_keys_are_salted_and_replicated(spark, hot_key):
    facts_df = spark.range(900).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    hot_keys = HotKeys.of(facts_df, ["key"], ["id"])
    rows_per_salt = values_of(
        hot_keys.spread(facts_df).where("id % 3 = 0").groupBy(SALT).count(), "count"
    )
    assert len(rows_per_salt) == 4 and max(rows_per_salt) <= 900 / 8
    assert (
        hot_keys.copied(facts_df.selectExpr("int(key) AS key").distinct()).count()
        == 600 + 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_edges_of_high_degree_node_are_salted(spark):
    edges = materialize_edges(
        spark.range(1, 301).selectExpr("if(id > 200, 0, id) AS src", "id AS dst")
    )
    messages_df = step(
        spark.range(201).selectExpr("id AS src"), edges, F.count("*").alias("messages")
    )
    assert SALT in get_physical_plan(messages_df) and collect_sorted_rows(
        messages_df
    ) == [(node, 1) for node in range(1, 301)]


def test_lookup_rejects_full_join_and_variable_width_columns(spark):
    with pytest.raises(ValueError, match="preserved side"):
        Lookup.of_numbers(spark.range(1), 1).join_to(spark.range(1), ["id"], "full")
    with pytest.raises(TypeError, match="does not follow"):
        Lookup.of_numbers(spark.range(1).selectExpr("'text'"), 1)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("closed", [False, True])
def test_range_join_matches_all_containing_ranges(spark, closed):
    rng = Random(1)
    intervals = [
        (low, low + rng.choice([0, 1, 2, 5])) for low in rng.choices(range(60), k=30)
    ]
    ranges = list(enumerate([*intervals, (-50, 500), (40, None), (9, 3), (None, 5)]))
    values = [*range(-2, 70), -(10**9), 10**9]
    expected = [
        (value, range_id)
        for value, (range_id, (low, high)) in product(values, ranges)
        if low is not None
        and low <= value
        and (high is None or value < high or (closed and value == high))
    ]
    ranges_df = table(
        spark,
        "number int, low bigint, high bigint",
        [(range_id, *bounds) for range_id, bounds in ranges],
    )
    facts_df = table(spark, "value bigint", [(value,) for value in [*values, None]])
    index = RangeIndex.of(ranges_df, F.col("low"), F.col("high"), closed=closed)
    joined_df = index.join_to(facts_df, F.col("value"), spread_by=["value"])
    assert collect_sorted_rows(joined_df, "value", "number") == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(joined_df)


def is_point_in_ring(ring, x, y):
    """Return whether the point is inside the ring using its winding number, or `None` if it is on an edge."""
    angle_sum = 0
    for (ax, ay), (bx, by) in pairwise(ring):
        cross = (ax - x) * (by - y) - (ay - y) * (bx - x)
        dot = (ax - x) * (bx - x) + (ay - y) * (by - y)
        if cross == 0 and dot <= 0:
            return None
        angle_sum += math.atan2(cross, dot)
    return abs(angle_sum) > math.pi


def holds(shape, x, y):
    polygon_results = [
        [is_point_in_ring(ring, x, y) for ring in polygon] for polygon in shape
    ]
    return all(None not in ring_results for ring_results in polygon_results) and any(
        in_exterior and not any(in_holes) for in_exterior, *in_holes in polygon_results
    )


def generate_star_polygon(rng):
    x, y = rng.randrange(16), rng.randrange(16)
    directions = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)][
        :: rng.choice([1, -1])
    ]
    ring = [
        [x + dx * scale, y + dy * scale]
        for (dx, dy), scale in zip(directions, rng.choices([1, 2, 4], k=8))
    ]
    return [[[*ring, ring[0]]]]


@pytest.mark.usefixtures("at_any_size")
def test_spatial_join_matches_all_containing_shapes(spark):
    rng = Random(2)
    nested_multipolygon = [
        [make_square_ring(2, 2, 9), make_square_ring(4, 4, 5)],
        [make_square_ring(5, 5, 2)],
    ]
    shapes = [
        *(generate_star_polygon(rng) for _ in range(10)),
        nested_multipolygon,
        [[make_square_ring(-90, -90, 95)]],
        [[make_square_ring(3, 3, 0)]],
        [],
    ]
    coordinates = [(x / 2, y / 2) for x, y in product(range(-4, 36), repeat=2)]
    expected = [
        (x, y, shape_id)
        for x, y in coordinates
        for shape_id in [i for i, shape in enumerate(shapes) if holds(shape, x, y)]
        or [None]
    ]
    points_df = table(
        spark, "x double, y double", [*coordinates, (None, 3.0)]
    ).withColumn("spot", point("x", "y"))
    shapes_df = table(
        spark, f"number int, shape {SHAPE_TYPE}", enumerate([*shapes, None])
    )
    joined_df = ShapeIndex.of(shapes_df, "shape").join_to(points_df, "spot")
    assert collect_sorted_rows(joined_df, "x", "y", "number") == sort_rows(
        [*expected, (None, 3.0, None)]
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)


def haversine_distance_m(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_test_coordinates():
    rng = Random(3)
    city_points = [(rng.gauss(-74, 0.02), rng.gauss(40.7, 0.02)) for _ in range(80)]
    return [
        *city_points,
        *[city_points[0]] * 30,
        (179.999, 5.0),
        (-179.999, 5.0),
        (0.0, 89.9999),
        (180.0, 89.9999),
        (100.0, -60.0),
    ]


@pytest.mark.parametrize(
    "spots",
    [generate_test_coordinates(), [(0.0, 0.0), (170.0, 10.0)]],
    ids=["many", "fewer than k"],
)
def test_nearest_neighbors_are_exact(spark, spots):
    expected = []
    for point_id, coords in enumerate(spots):
        neighbors = sorted(
            (round(haversine_distance_m(coords, other), 3), i)
            for i, other in enumerate(spots)
            if i != point_id
        )
        expected += [
            (point_id, rank, neighbor_id)
            for rank, (_, neighbor_id) in enumerate(neighbors[:3], 1)
        ]
    points_df = table(
        spark,
        "n bigint, x double, y double",
        [(i, *coords) for i, coords in enumerate(spots)],
    )
    result_df = nearest_neighbors(
        points_df.withColumn("place", point("x", "y")), "n", "place", 3
    )
    assert (
        collect_sorted_rows(result_df, "n", "neighbor_rank", "neighbor_id") == expected
    )


@pytest.fixture
def steps():
    rng = Random(4)
    return [
        (rng.choice(GROUPS), position, rng.randint(-5, 5))
        for position in rng.sample(range(200), 90)
    ]


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_rows_are_found_across_blocks(spark, steps, following):
    expected = []
    for group, rows in group_rows(steps):
        positions = [position for position, _ in sorted(rows, reverse=following)]
        expected += [
            (group, position, adjacent)
            for adjacent, position in pairwise([None, *positions])
        ]
    df = table(spark, "g string, position int, value int", steps)
    result_df = with_adjacent_row(
        df, ["g"], ["position"], F.expr("position div 10"), "other", following=following
    )
    assert collect_sorted_rows(
        result_df, "g", "position", "other.position"
    ) == sort_rows(expected)


def test_running_totals_accumulate_across_blocks(spark, steps):
    expected = []
    for group, rows in group_rows(steps):
        positions, values = zip(*sorted(rows))
        expected += [
            (group, position, total, sum(values))
            for position, total in zip(positions, accumulate(values))
        ]
    df = table(spark, "g string, position int, value int", steps)
    result_df = with_running_total(
        df, "value", ["g"], ["position"], F.expr("position div 10")
    )
    assert collect_sorted_rows(
        result_df, "g", "position", "running_total", "group_total"
    ) == sort_rows(expected)


def test_running_extremes_match_brute_force(spark, steps):
    events = [
        (group, position // 4, max(value, 0), max(-value, 0))
        for group, position, value in steps
    ]
    expected = []
    for group, rows in group_rows(events):
        event_times = sorted({event_time for event_time, _, _ in rows})
        running_totals = [
            sum(
                increment - decrement
                for event_time, increment, decrement in rows
                if event_time <= cutoff
            )
            for cutoff in event_times
        ]
        expected.append(
            (
                group,
                min(running_totals),
                max(running_totals),
                event_times[running_totals.index(max(running_totals))],
            )
        )
    events_df = table(spark, "g string, moment int, up int, down int", events)
    for block in (F.expr("moment div 7"), None):
        result_df = compute_running_extremes(events_df, ["g"], block)
        assert collect_sorted_rows(
            result_df, "g", "lowest", "highest", "highest_at"
        ) == sort_rows(expected)


def test_median_bounds_are_exact(spark, steps):
    pairs = [*((group, value) for group, _, value in steps), ("two", -9), ("two", 9)]
    expected = [
        (
            group,
            len(values),
            *statistics.median_low(values),
            *statistics.median_high(values),
        )
        for group, values in group_rows(pairs)
    ]
    df = table(
        spark, "g string, value int", [*pairs, ("a", None), ("only nulls", None)]
    )
    assert collect_sorted_rows(
        compute_median_bounds(df, ["g"], "value", block_width=3)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("rows_per_group", "shuffled"), [(100_000, True), (100, False)]
)
def test_scan_is_repartitioned_only_when_few_splits_have_rows(
    spark, tmp_path, rows_per_group, shuffled
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("one task already keeps half of the cores busy")
    pq.write_table(
        pa.table({"n": range(100_000)}),
        tmp_path / "one.parquet",
        row_group_size=rows_per_group,
    )
    with configured(spark, {"spark.sql.files.openCostInBytes": "1"}):
        result_df = row_operators.repartition_small_scan(
            spark.read.parquet(str(tmp_path)), "n"
        )
    assert ("Exchange" in get_physical_plan(result_df)) == shuffled


def test_latest_per_key_preserves_nulls(spark):
    df = table(
        spark,
        "key int, version int, value string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "x")],
    )
    assert collect_sorted_rows(
        row_operators.latest_per_key(df, ["key"], ["version"])
    ) == [(1, 2, None), (2, 1, "x")]


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = row_operators.top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2, "rank"
    )
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_select_from_distinct_rows_deduplicates_on_all_columns(spark):
    df = table(
        spark,
        "n int, a string, b string",
        [(1, "x", None), (1, None, "x"), (1, "x", None), (2, "x", None)],
    )
    assert collect_sorted_rows(row_operators.select_from_distinct_rows(df, ["n"])) == [
        (1,),
        (1,),
        (2,),
    ]


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def sample_ids(num_partitions, seed):
        df = spark.range(50_000, numPartitions=num_partitions)
        return values_of(row_operators.sample_rows(df, 1000, "id", seed), "id")

    ids = sample_ids(1, seed=7)
    assert len(set(ids)) == 1000
    assert all(
        60 < sum(row_id // 5000 == decile for row_id in ids) < 140
        for decile in range(10)
    )
    assert ids == sample_ids(7, seed=7) != sample_ids(7, seed=8)
    assert row_operators.sample_rows(spark.range(5), 1000, "id").count() == 5
