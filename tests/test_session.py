"""Test the shared folder and the helpers that run Spark actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ridelake import session


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(session.SHARED_FOLDER_SETTING))
    files_before = set(shared_folder.rglob("part-*"))
    materialized_dfs = [
        session.checkpointed(spark.range(1, numPartitions=1)),
        session.scratch_table(spark.range(1).coalesce(1)),
    ]
    assert len(set(shared_folder.rglob("part-*")) - files_before) == len(
        materialized_dfs
    )
    assert Path(session.create_scratch_folder(spark, "test")).parent == shared_folder


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(mock_spark)


@pytest.mark.parametrize("save", [session.checkpointed, session.scratch_table])
@pytest.mark.parametrize(("size", "greatest"), [(5, 4), (0, None)])
def test_metrics_are_collected_during_save(spark, save, size, greatest):
    saved_df, metrics = session.save_with_metrics(
        save, spark.range(size).distinct(), size=F.count("*"), greatest=F.max("id")
    )
    assert (saved_df.count(), metrics) == (size, {"size": size, "greatest": greatest})


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(3).count, spark.range(1).count]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
