"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ridelake.sources.filesystem import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let a task that writes only a few partitions keep a writer open for each instead of sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("ridelake").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        _create_temp_folder(spark, tempfile.gettempdir(), "ridelake")
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark), prefix)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet: more startup cost than `checkpointed`, but columnar with accurate size statistics."""
    path = create_scratch_folder(df.sparkSession, "table")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call `save_fn` (e.g. `checkpointed`) on `df` and collect numeric aggregate metrics in the same pass."""
    observation = Observation()
    saved_df = save_fn(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return saved_df, observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = HadoopPath(spark, parent) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path
