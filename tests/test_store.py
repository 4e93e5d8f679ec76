"""Test the table store: atomic commits, time travel, and upserts that rewrite only affected files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup
from ridelake.sources.store import TableStore
from ridelake.sources.upserts import delete_matching, merge_partials, replace_matching
from tests.support import collect_sorted_rows, table, values_of


def test_interrupted_transaction_leaves_store_unchanged(spark, store):
    store.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace_all({"a": spark.range(5), "b": spark.range(5)})
        assert store.read("a").count() == 2
        raise InterruptedError
    snapshot = TableStore(spark, store.root.path).snapshot()
    assert (snapshot.version, snapshot.tables, snapshot.read("a").count()) == (
        1,
        ["a"],
        2,
    )


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.notes["number"] = version
        with store.transaction():
            pass
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with store.transaction() as quick_txn:
            quick_txn.notes["writer"] = "quick"
    assert store.snapshot().notes == {"writer": "quick"}


def test_reads_have_snapshot_isolation(spark, store):
    original_df = store.replace("a", spark.range(3))
    with store.transaction() as txn:
        txn.drop("a")
    with pytest.raises(KeyError, match="no table 'a'"):
        store.read("a")
    assert (
        values_of(original_df, "id")
        == values_of(store.snapshot(1).read("a"), "id")
        == [0, 1, 2]
    )


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.transaction() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1, 2).withColumn("note", F.lit("new")))
        with pytest.raises(ValueError, match="id:bigint, not id:string"):
            txn.append("a", table(spark, "id string", [("x",)]))
    assert collect_sorted_rows(store.read("a")) == [(0, None), (1, "new")]


@pytest.mark.parametrize("folders", [[], ["odd"]], ids=["flat", "partitioned"])
def test_delete_from_adopted_table_leaves_source_unchanged(
    spark, store, tmp_path, folders
):
    source_path = str(tmp_path / "source")
    spark.range(4).selectExpr("id", "int(id % 2) AS odd").write.partitionBy(
        *folders
    ).parquet(source_path)
    with store.transaction() as txn:
        txn.adopt("a", source_path)
        assert delete_matching(txn, "a", spark.range(2, 9)) == 2
    assert collect_sorted_rows(store.read("a")) == [(0, 0), (1, 1)]
    assert spark.read.parquet(source_path).count() == 4


@pytest.mark.usefixtures("as_if_large")
def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    store.replace(
        "a", spark.range(40, numPartitions=4).withColumn("value", F.lit("old"))
    )
    with store.transaction() as txn:
        keys = Lookup.of(table(spark, "id bigint", [(3,), (35,)]))
        replace_matching(
            txn, "a", keys, table(spark, "id bigint, value string", [(3, "new")])
        )

    files_before, files_after = (
        set(store.snapshot(version).files("a")) for version in (1, 2)
    )
    assert len(files_before & files_after) == 2 and all(
        Path(file).exists() for file in files_before
    )
    assert collect_sorted_rows(store.read("a")) == [
        (n, "new" if n == 3 else "old") for n in range(40) if n != 35
    ]


@pytest.mark.usefixtures("at_any_size")
def test_partial_aggregates_merge_into_stored_totals(spark, store):
    schema = "key int, n bigint"
    store.replace("a", table(spark, schema, [(None, 1), (1, 1), (2, 1)]).repartition(3))
    with store.transaction() as txn:
        partials_df = table(spark, schema, [(None, 5), (2, 5), (2, 5), (3, 5)])
        merge_partials(
            txn,
            "a",
            partials_df,
            ["key"],
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )
    assert collect_sorted_rows(store.read("a")) == [(None, 6), (1, 1), (2, 11), (3, 5)]
