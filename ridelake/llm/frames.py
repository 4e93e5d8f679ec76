"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import create_scratch_folder
from ridelake.sources.filesystem import HadoopPath

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1

_PACKAGE_FOLDER = Path(__file__).parents[1]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "7m"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def wrap_in_struct(df: DataFrame, *output_columns: str) -> DataFrame:
    """Drop `output_columns` and nest the rest in a `row` struct to avoid name collisions with temporary columns."""
    return df.drop(*output_columns).select(F.struct("*").alias("row"))


def with_document_key(df: DataFrame) -> DataFrame:
    """Add a non-null (`doc`, `digest`) key to struct-wrapped documents, even if their ids are null or duplicated."""
    doc_id = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(MAX_ID))
    return df.withColumns({"doc": doc_id, "digest": F.xxhash64("row.text")})


def text_bytes(text: str | Column) -> Column:
    """Return the UTF-8 bytes of `text`, or empty bytes if it is null."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def has_word(text: str | Column) -> Column:
    """Return whether `text` contains non-whitespace (false for null). A first-byte check usually avoids the regex."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce((text >= "!") | text.rlike(WORD_PATTERN), F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers and cap the Arrow batch size unless it is already configured.

    The package is distributed as a zip archive through the shared scratch folder. This is skipped if the library was
    itself imported from an archive, since `--py-files` has already shipped it to the workers.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_FOLDER.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_FOLDER.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_FOLDER.parent).as_posix(),
                source.read_bytes(),
            )
    archive_path = (
        HadoopPath(spark, create_scratch_folder(spark, "code"))
        / f"ridelake-{uuid.uuid4().hex}.zip"
    )
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
    _prepared_contexts.add(spark.sparkContext)
