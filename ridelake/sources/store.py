"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no atomic overwrite: a job that fails midway leaves a partial table. Every write therefore goes to
a new folder under `data/` and becomes visible once a numbered manifest under `versions/` references it. A folder's
files are listed individually only after an upsert has replaced some of them. Files are never overwritten or deleted,
so earlier versions remain readable. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from posixpath import basename, dirname
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.operators.rows import build_range_filter
from ridelake.session import run_concurrently, create_scratch_folder
from ridelake.sources.filesystem import HadoopPath
from ridelake.sources.tables import empty_table

logger = logging.getLogger(__name__)

SMALL_TABLE_SETTING = "spark.ridelake.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 1024**2

_DATA_PREFIX = "data/"


class Snapshot:
    """A store's tables at one version, along with the job metadata (`notes`) committed with them."""

    def __init__(
        self,
        root: HadoopPath,
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.version = version
        self.notes = notes
        self._root = root
        self._tables = tables

    @property
    def tables(self) -> list[str]:
        """The table names, in sorted order."""
        return sorted(self._tables)

    def files(self, table: str) -> list[str]:
        """Return a table's Parquet file paths, for use by external readers."""
        return [
            self._resolve(file)
            for file in self._file_sizes(table, self._entry(table)["files"])
        ]

    def earlier(self, version: int) -> Snapshot:
        """Return a snapshot of the same store at the given committed version."""
        return TableStore(self._root.spark, self._root.path).snapshot(version)

    def unchanged_since(self, table: str, previous: Snapshot) -> bool:
        """Return whether a table has the same schema and files as in `previous`."""
        return self._entry(table) == previous._tables.get(table)

    def read(self, table: str) -> DataFrame:
        """Read a table. The result is unaffected by later writes."""
        return self._read_files(table, list(self._entry(table)["files"]))

    def read_unshared(self, table: str, other: Snapshot) -> DataFrame:
        """Read only the table's files that are in this snapshot but not in `other`."""
        paths = self._entry(table)["files"].keys()
        other_paths = other._entry(table)["files"].keys()
        partly_shared = {
            f"{dirname(path)}/"
            for path in other_paths - paths
            if not path.endswith("/")
        }
        unshared = (paths - other_paths - partly_shared) | self._file_sizes(
            table, paths & partly_shared
        ).keys()
        return self._read_files(
            table,
            sorted(p for p in unshared if not {p, f"{dirname(p)}/"} & other_paths),
        )

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise KeyError(
                f"no table {table!r} in version {self.version} of {self._root.path}"
            )
        return self._tables[table]

    def _resolve(self, file: str) -> str:
        return (self._root / file).path if file.startswith(_DATA_PREFIX) else file

    def _read_files(self, table: str, files: Sequence[str]) -> DataFrame:
        spark = self._root.spark
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not files:
            return empty_table(spark, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(self._resolve, files))
        )

    def _file_sizes(self, table: str, paths: Iterable[str]) -> dict[str, int]:
        """Return the size of each file in `paths`, expanding folders (paths with a trailing slash)."""
        sizes = {}
        for path in paths:
            files = (
                (self._root / path).file_sizes()
                if path.endswith("/")
                else {"": self._entry(table)["files"][path]}
            )
            sizes |= {path + name: size for name, size in files.items()}
        return sizes

    def _files_holding(
        self, table: str, keys: DataFrame, within: Column | None
    ) -> tuple[list[str], dict[str, int]]:
        """Split paths into touched and untouched by scanning for `keys`. Small tables are not worth pruning."""
        sizes = self._entry(table)["files"]
        small_table_bytes = int(
            self._root.spark.conf.get(
                SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
            )
        )
        if not sizes or sum(sizes.values()) <= small_table_bytes:
            return list(sizes), {}
        within = build_range_filter(keys, keys.columns[0]) if within is None else within
        path_suffix = F.substring_index("_metadata.file_path", "/", -2).alias("place")
        stored_keys = (
            self.read(table)
            .where(within)
            .select(F.xxhash64(*keys.columns).alias("key"), path_suffix)
        )
        matches = stored_keys.join(
            keys.select(F.xxhash64(*keys.columns).alias("key")).distinct(),
            "key",
            "left_semi",
        )
        matched_suffixes = {
            unquote(row.place) for row in matches.select("place").distinct().collect()
        }
        matched_folders = set(map(dirname, matched_suffixes))
        candidates = {
            path for path in sizes if basename(dirname(path)) in matched_folders
        }
        files = {
            p: size for p, size in sizes.items() if p not in candidates
        } | self._file_sizes(table, candidates)
        touched = {
            path
            for path in files
            if f"{basename(dirname(path))}/{basename(path)}" in matched_suffixes
        }
        return sorted(touched), {
            path: size for path, size in files.items() if path not in touched
        }


class Transaction(Snapshot):
    """Staged changes, visible only through this object until `TableStore.transaction` commits them."""

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if table not in self._tables:
            self._set(table, StructType.fromDDL(schema), {})

    def replace(self, table: str, rows: DataFrame) -> None:
        """Create or overwrite a table with `rows`."""
        self._set(table, rows.schema, self._write(rows))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or overwrite several tables concurrently."""
        run_concurrently(
            self._root.spark,
            [partial(self.replace, table, rows) for table, rows in tables.items()],
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows and read them back. New columns are merged into the schema and are null in existing rows."""
        return self._add(table, rows.schema, self._write(rows))

    def append_routed(
        self, rows: DataFrame, route: Column, tables: Mapping[str, Sequence[str]]
    ) -> list[DataFrame]:
        """Append each row to the table named by `route` in a single pass, and return each table's new rows.

        `tables` maps each target table to its columns.
        """
        folder = self.new_folder()
        rows.withColumn("route", route).write.partitionBy("route").parquet(
            self._resolve(folder)
        )
        schemas = {
            table: StructType([rows.schema[name] for name in columns])
            for table, columns in tables.items()
        }
        return [
            self._add(table, schema, self._list(f"{folder}/route={table}"))
            for table, schema in schemas.items()
        ]

    def rewrite(
        self,
        table: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        within: Column | None = None,
    ) -> None:
        """Upsert or delete by copy-on-write, applying `transform` to the files that contain any of `keys`.

        `transform` must leave rows with other keys unchanged. `within` is a data-skipping predicate that all
        affected rows must satisfy; it defaults to the range of the first key column.
        """
        touched, untouched = self._files_holding(table, keys, within)
        rows = transform(self._read_files(table, touched))
        new_files = self._write(rows)
        self._entry(table)["files"] = untouched
        self._add(table, rows.schema, new_files)

    def adopt(self, table: str, path: str) -> None:
        """Initialize a table from an existing Parquet file or folder.

        Files directly at `path` are referenced rather than copied. They are never modified and must remain in place.
        """
        source = HadoopPath(self._root.spark, path)
        rows = self._root.spark.read.parquet(path)
        folder = dirname(source.qualified()) if source.is_file() else source.qualified()
        files = {f"{folder}/{name}": size for name, size in source.file_sizes().items()}
        self._set(table, rows.schema, files or self._write(rows))

    def drop(self, *tables: str) -> None:
        """Drop tables if they exist, without deleting their data files."""
        for table in tables:
            self._tables.pop(table, None)

    def new_folder(self) -> str:
        """Return a unique data folder path, relative to the store root."""
        return f"{_DATA_PREFIX}{self.version + 1:06}-{uuid.uuid4().hex[:12]}"

    def _write(self, rows: DataFrame) -> dict[str, int]:
        folder = self.new_folder()
        rows.write.parquet(self._resolve(folder))
        return self._list(folder)

    def _list(self, folder: str) -> dict[str, int]:
        folder_path = self._root / folder
        return {f"{folder}/": folder_path.total_bytes()} if folder_path.exists() else {}

    def _set(self, table: str, schema: StructType, files: dict[str, int]) -> None:
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "files": files,
        }

    def _add(self, table: str, schema: StructType, files: dict[str, int]) -> DataFrame:
        entry = self._tables.get(table, {"schema": schema.jsonValue(), "files": {}})
        fields = {field.name: field for field in StructType.fromJson(entry["schema"])}
        for field in schema:
            existing_field = fields.setdefault(field.name, field)
            if existing_field.simpleString() != field.simpleString():
                raise ValueError(
                    f"table {table!r} holds {existing_field.simpleString()}, not {field.simpleString()}"
                )
        self._set(table, StructType(list(fields.values())), entry["files"] | files)
        return self._read_files(table, list(files))


class TableStore:
    """A set of versioned tables under one root folder, such as a production or development environment."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at `path`. If omitted, create a temporary store that lasts until the application ends."""
        self.spark = spark
        self.root = HadoopPath(spark, path or create_scratch_folder(spark, "store"))
        self._versions = self.root / "versions"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest. Version 0 is the empty store."""
        return Snapshot(self.root, **self._load(version))

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table with `rows` in its own transaction, and read it back."""
        with self.transaction() as txn:
            txn.replace(table, rows)
            return txn.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the `with` block's changes as the next version, or discard them if it raises."""
        manifest = self._load(None)
        original_json = json.dumps(manifest)
        yield Transaction(self.root, **manifest)
        if json.dumps(manifest) != original_json:
            manifest["version"] += 1
            temp_path = self._versions / f"_draft-{uuid.uuid4().hex}"
            self._version_file(manifest["version"]).publish_text(
                json.dumps(manifest), temp_path
            )
            logger.info(
                "committed version %d of %s", manifest["version"], self.root.path
            )

    def _version_file(self, version: int) -> HadoopPath:
        return self._versions / f"{version:010}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a large directory listing."""
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    def _load(self, version: int | None) -> dict[str, Any]:
        version = self._latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._version_file(version).read_text())
