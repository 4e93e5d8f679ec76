"""Test that each catalog query with a reference SQL statement matches the DuckDB result."""

from __future__ import annotations

from functools import partial

import pytest

from ridelake.catalog import get_all_queries
from ridelake.sql_twins import load_statements
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()
QUERIES["recent_tagged_queries"] = partial(
    QUERIES["recent_tagged_queries"], as_of="2021-12-31 12:00:00"
)
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    plan = get_physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, STATEMENTS[name])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "trips_with_weather",
        "trip_state_diff",
        "trips_as_of_batch",
        "restore_deleted_trips",
        "refresh_daily_counts",
        "merge_weather_updates",
        "remove_duplicate_trips",
    ],
)
def test_query_matches_reference_sql_without_broadcast(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, STATEMENTS[name])
