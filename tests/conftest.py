"""Shared fixtures: a local Spark session, sample tables, and config overrides that force large-data code paths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelake.operators.lookup import BROADCAST_LIMIT_SETTING
from ridelake.session import SHARED_FOLDER_SETTING, start_session
from ridelake.sources.store import SMALL_TABLE_SETTING, TableStore
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.buffer.pageSize": "4m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return start_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path of a sample dataset large enough to test estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest sample dataset, add edge-case rows, and return the copy's path."""
    return copy_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Create an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable small-table thresholds so that joins are shuffled and salted, and upserts use file pruning."""
    threshold_keys = (
        BROADCAST_LIMIT_SETTING,
        SMALL_TABLE_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    )
    with configured(spark, dict.fromkeys(threshold_keys, "-1")):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: once with the default thresholds and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
