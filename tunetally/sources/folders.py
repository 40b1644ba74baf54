"""Directory utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class _FileSystem:
    """A Hadoop FileSystem client, cached because every lookup requires a round trip to the JVM."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.client = self.path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """A path that may not exist yet. ``folder / "name"`` returns a child path."""

    def __init__(
        self, spark: SparkSession, path: str, file_system: _FileSystem | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._file_system = file_system or _FileSystem(spark, self.path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._file_system)

    def exists(self) -> bool:
        return self._call("exists")

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._call("makeQualified").toString()

    def numbers(self, prefix: str) -> list[int]:
        """Return the numbers parsed from entries named ``<prefix>=<number>``, in ascending order."""
        matches = (re.fullmatch(rf"{prefix}=(-?\d+)", name) for name in self._names())
        return sorted(int(match[1]) for match in matches if match)

    def file_count(self) -> int:
        """Count the Parquet files in this directory, non-recursively."""
        return sum(name.endswith(".parquet") for name in self._names())

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._call("getContentSummary")
        return summary.getFileCount(), summary.getLength()

    def is_empty(self) -> bool:
        return not self._names()

    def fingerprint(self) -> tuple:
        """Return a value that changes when files at or under the path are added, removed or replaced."""
        modification_times = (
            status.getModificationTime() for status in self._call("listStatus")
        )
        return self.path, self.size(), max(modification_times, default=0)

    def create(self) -> Folder:
        if not self._call("mkdirs"):
            raise OSError(f"Could not create {self.path}")
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory. Fail if it already exists."""
        (self / name)._call("create", False).close()

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fail if it already exists."""
        stream = self._call("create", False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        if not self._call("rename", self._file_system.path_of(target.path)):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _call(self, method: str, *args):
        return getattr(self._file_system.client, method)(
            self._file_system.path_of(self.path), *args
        )

    def _names(self) -> list[str]:
        return (
            [status.getPath().getName() for status in self._call("listStatus")]
            if self.exists()
            else []
        )


class OwnedFolder(Folder):
    """A new directory created and owned by this object. Only owned directories can be deleted."""

    def __init__(self, place: Folder) -> None:
        super().__init__(place.spark, place.path, place._file_system)
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already; is another job writing here?"
            )
        self.create()

    def remove(self) -> None:
        self._call("delete", True)
