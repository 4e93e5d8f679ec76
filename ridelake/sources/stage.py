"""List and read files in a stage: a folder of plain or compressed text files that are queried in place."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.filesystem import HadoopPath, escape_glob
from ridelake.sources.tables import empty_table

# Use LF as the only line separator so that an embedded carriage return does not split a line.
_TEXT_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# With the default maxFileAge, a file stream ignores files moved in more than a week after they were written.
STREAM_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Non-data files left by file systems and writers: markers, checksums and uncommitted output.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|_(common_|spark_)?metadata|_temporary|\.spark-staging-.*"
    r"|\..*\.crc|\.DS_Store|\.(git)?keep"
)


class HiddenPaths(NamedTuple):
    """The `folders` and `files` (with sizes) that Spark skips because their names start with `_` or `.`."""

    folders: list[str]
    files: dict[str, int]


class Stage:
    """A folder of files identified by their relative `file_path` and selected by a case-sensitive path prefix.

    Only empty files, markers and checksums are skipped. Spark does not recurse into hidden folders (names starting
    with `_` or `.`), so each is passed to the reader explicitly. Spark cannot open hidden files at all: they appear
    in listings, but reading them raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, HadoopPath(spark, path).qualified())
        if not self.root.exists():
            raise FileNotFoundError(path)

    def files(self, prefix: str = "") -> DataFrame:
        """List the `file_path` and `size_bytes` of each file without reading its contents."""
        hidden_paths = self.concealed(prefix)
        listing = self.readable_files(prefix, hidden_paths).select(
            "file_path", "size_bytes"
        )
        if not hidden_paths.files:
            return listing
        return listing.union(
            self.spark.createDataFrame(list(hidden_paths.files.items()), listing.schema)
        )

    def readable_files(self, prefix: str, hidden_paths: HiddenPaths) -> DataFrame:
        """List the `file_path`, `size_bytes` and `modified_at` of each file that Spark can open."""
        files = self._scan(
            prefix, hidden_paths.folders, "binaryFile", recursiveFileLookup="true"
        )
        return files.selectExpr(
            "file_path", "size_bytes", "modificationTime AS modified_at"
        )

    def concealed(self, prefix: str = "") -> HiddenPaths:
        """Find hidden data files and folders under `prefix` that Spark's file listing would skip."""
        search_root = self.root / prefix.rpartition("/")[0]
        folders = []
        files = {}
        for full_path, size in search_root.find("[_.]*").items():
            path = full_path[len((self.root / "").path) :]
            *_, name = segments = path.split("/")
            is_partition = name.startswith("_") and "=" in name
            if (
                is_partition
                or not path.startswith(prefix)
                or any(map(_METADATA_FILE_PATTERN.fullmatch, segments))
            ):
                continue
            if size is None:
                folders.append(path)
            elif size:
                files[path] = size
        return HiddenPaths(folders, files)

    def lines(self, prefix: str = "") -> DataFrame:
        """Read each line as `line_text`, with its file's `file_path` and `size_bytes` and its `split_start` offset."""
        return self._read(prefix, **_TEXT_READ_OPTIONS).withColumnRenamed(
            "value", "line_text"
        )

    def lines_of(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files with the same schema as `lines`, without opening any others.

        Loads the parent folders and filters by path, because Spark would otherwise run a listing task per file.
        """
        folders = sorted(
            {escape_glob((self.root / path.rpartition("/")[0]).path) for path in paths}
        )
        path_literals = ", ".join(f"X'{path.encode().hex()}'" for path in paths)
        files = self._describe(
            self.spark.read.options(**_TEXT_READ_OPTIONS).text(folders)
        )
        return files.where(f"binary(file_path) IN ({path_literals})").withColumnRenamed(
            "value", "line_text"
        )

    def watch_lines(self) -> DataFrame:
        """Stream files as they land in the stage, with the same schema as `lines`. Hidden paths are not picked up."""
        files = self.spark.readStream.options(
            **_TEXT_READ_OPTIONS | STREAM_READ_OPTIONS
        ).text(escape_glob(self.root.path))
        return self._describe(files).withColumnRenamed("value", "line_text")

    def whole_files(self, prefix: str = "") -> DataFrame:
        """Read each file as a single row with its `file_path` and full `content`."""
        files = self._read(prefix, recursiveFileLookup="true", wholetext="true")
        return files.selectExpr("file_path", "value AS content")

    def _read(self, prefix: str, **options: str) -> DataFrame:
        hidden_folders, hidden_files = self.concealed(prefix)
        if hidden_files:
            raise ValueError(
                f"rename {min(hidden_files)} in {self.root.path}: Spark opens no name that begins with _ or ."
            )
        return self._scan(prefix, hidden_folders, "text", **options)

    def _scan(
        self,
        prefix: str,
        hidden_folders: Sequence[str],
        file_format: str,
        **options: str,
    ) -> DataFrame:
        """Scan files matching `prefix`, listing only the deepest folder in the prefix."""
        folder, _, name_prefix = prefix.rpartition("/")
        if not (self.root / folder).exists():
            metadata_schema = "file_path string, size_bytes bigint, split_start bigint"
            format_schema = (
                "value string"
                if file_format == "text"
                else "modificationTime timestamp"
            )
            return empty_table(self.spark, f"{metadata_schema}, {format_schema}")
        paths = [
            escape_glob((self.root / path).path) for path in (folder, *hidden_folders)
        ]
        files = self._describe(
            self.spark.read.format(file_format).options(**options).load(paths)
        )
        return (
            files.where(F.col("file_path").startswith(prefix)) if name_prefix else files
        )

    def _describe(self, files: DataFrame) -> DataFrame:
        return files.select(
            self._relative_path().alias("file_path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_block_start").alias("split_start"),
            "*",
        )

    def _relative_path(self) -> Column:
        uri_col = "_metadata.file_path"
        path_expr = f"if(contains({uri_col}, '%'), url_decode(replace({uri_col}, '+', '%2B')), {uri_col})"
        return F.expr(f"substring({path_expr}, {len((self.root / '').path) + 1})")


def summarize_file_sizes(files: DataFrame) -> DataFrame:
    """Return a listing's file count and sizes. Total GiB and average MiB per file are rounded down to one decimal."""
    return files.selectExpr(
        "count(*) AS num_files", "sum(size_bytes) AS total_bytes"
    ).selectExpr(
        "*",
        f"(total_bytes * 10 div {1024**3}) / 10 AS total_storage_gb",
        f"(total_bytes * 10 div nullifzero(num_files * {1024**2})) / 10 AS avg_file_size_mb",
    )
