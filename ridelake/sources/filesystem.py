"""Paths on any file system configured in Spark. Used for listings and small metadata files, never for table data."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from posixpath import basename

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+));", re.DOTALL
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._handle)

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes by name, non-recursively. Like Spark, skip hidden files such as markers and checksums."""
        entries = (
            self._described(self._system.listStatus(self._handle))
            if self.exists()
            else {}
        )
        sizes = {
            basename(path): size
            for path, size in sorted(entries.items())
            if size is not None
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def find(self, name_pattern: str) -> dict[str, int | None]:
        """Recursively find paths whose basename matches a glob pattern, mapped to their size (`None` for folders)."""
        matches = {}
        parent_glob = escape_glob(self.path.rstrip("/"))
        while len(self._glob(f"{parent_glob}/*")):
            matches |= self._described(self._glob(f"{parent_glob}/{name_pattern}"))
            parent_glob += "/*"
        return matches

    def _glob(self, pattern: str) -> JavaObject | tuple[()]:
        return self._system.globStatus(HadoopPath(self.spark, pattern)._handle) or ()

    def _described(self, statuses: JavaObject | tuple[()]) -> dict[str, int | None]:
        """Map paths to sizes, fetching the listing as one string because a JVM call per file is much slower."""
        array_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        listing_text = array_utils.toString(statuses) if len(statuses) else ""
        entries = {
            path: int(size) if size else None
            for path, size in _FILE_STATUS_PATTERN.findall(listing_text)
        }
        if len(entries) == len(statuses):
            return entries
        return {
            status.getPath().toString(): status.getLen() if status.isFile() else None
            for status in statuses
        }

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._handle)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str, temp_path: HadoopPath) -> None:
        """Atomically create a small file by writing to `temp_path` and renaming it. Never overwrites."""
        temp_path.create(text.encode())
        if self.exists() or not self._system.rename(temp_path._handle, self._handle):
            raise FileExistsError(self.path)

    def discard_own_file(self) -> None:
        """Delete a file that the current job has written but not yet published."""
        self._system.delete(self._handle, False)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits, failing if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a uniquely named temporary subfolder and delete it recursively when the context exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_temporary_folder()
        try:
            yield folder
        finally:
            folder._system.delete(folder._handle, True)
