"""Write DataFrames as gzipped JSON Lines with a maximum file size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.stage import Stage

# Conservative estimate of a document's compressed size. Files that still exceed the limit are split afterwards.
_EXPECTED_ROW_BYTES = 100
_FILES_PER_SPLIT = 10_000


def write_json_files(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_file_bytes: int,
    options: Mapping[str, str],
) -> None:
    """Write one JSON document per row to a new folder, partitioned by `partition_cols` (`column=value` subfolders).

    Rows are rebalanced so that small partitions share a task and large ones are split across tasks. Spark can only
    limit files by record count, so sizes are checked after writing and oversized files are rewritten as smaller ones.
    """

    def write(batch_df: DataFrame, rows_per_file: int, mode: str) -> None:
        writer = batch_df.write.partitionBy(*partition_cols).options(
            **options, maxRecordsPerFile=rows_per_file
        )
        writer.json(path, mode=mode, compression="gzip")

    write(
        df.hint("rebalance", *partition_cols),
        max(1, max_file_bytes // _EXPECTED_ROW_BYTES),
        "errorifexists",
    )
    stage = Stage(df.sparkSession, path)
    while oversized := dict(
        stage.files().where(F.col("size_bytes") > max_file_bytes).take(_FILES_PER_SPLIT)
    ):
        files = [stage.root / name for name in oversized]
        reader = df.sparkSession.read.schema(df.schema).options(
            **options, basePath=stage.root.path
        )
        rows_per_file = _estimate_max_records_per_file(
            stage, list(oversized), max_file_bytes
        )
        write(reader.json([file.path for file in files]), rows_per_file, "append")
        for file in files:
            file.discard_own_file()


def _estimate_max_records_per_file(
    stage: Stage, oversized_paths: Sequence[str], max_file_bytes: int
) -> int:
    """Estimate how many rows fit in half of `max_file_bytes`, using the largest per-file average row size."""
    file_stats = (
        stage.lines_of(oversized_paths).groupBy("file_path", "size_bytes").count()
    )
    min_row_count, bytes_per_row = file_stats.selectExpr(
        "min(count)", "max(size_bytes / count)"
    ).first()
    if min_row_count == 1:
        raise ValueError(f"a single document takes more than {max_file_bytes} bytes")
    return max(1, int(max_file_bytes / bytes_per_row / 2))
