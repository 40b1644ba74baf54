"""Atomic replacement of outputs, so readers never see missing or partially written data.

Each run writes a new numbered folder and then marks it as published. Readers use the latest published
folder, so a failed run has no visible effect. Output from earlier runs is never deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetally.sources.folders import Folder, OwnedFolder

VERSION_COLUMN = "version"
_PUBLISHED_MARKER = "_PUBLISHED"


class VersionStore:
    """Manages the versions under one folder, numbered from 1. Supports one writer at a time.

    A stream that publishes after every batch sets ``keep_own`` to retain only that many of its own versions.
    """

    def __init__(self, root: Folder, keep_own: int | None = None) -> None:
        self.root = root
        self._keep_own = keep_own
        self._own: list[OwnedFolder] = []
        self._last_number: int | None = None

    def folder(self, version: int) -> Folder:
        return self.root / f"{VERSION_COLUMN}={version}"

    def is_published(self, version: int) -> bool:
        return (self.folder(version) / _PUBLISHED_MARKER).exists()

    def latest(self) -> Folder | None:
        """Return the folder of the latest published version, or None if nothing is published."""
        versions = reversed(self.root.numbers(VERSION_COLUMN))
        return next(
            (
                self.folder(version)
                for version in versions
                if self.is_published(version)
            ),
            None,
        )

    @contextmanager
    def draft(self) -> Iterator[int]:
        """Reserve an unused version number, and publish the version if the block succeeds."""
        if self._last_number is None or self.folder(self._last_number + 1).exists():
            self._last_number = max(self.root.numbers(VERSION_COLUMN), default=0)
        self._last_number += 1
        folder = OwnedFolder(self.folder(self._last_number))
        yield self._last_number
        folder.mark(_PUBLISHED_MARKER)
        if self._keep_own is not None:
            self._own.append(folder)
            if len(self._own) > self._keep_own:
                self._own.pop(0).remove()

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Publish ``df`` as the next version."""
        with self.draft() as version:
            df.write.mode("append").format(file_format).partitionBy(*partition_by).save(
                self.folder(version).path
            )

    def read(self, schema: StructType, file_format: str = "parquet") -> DataFrame:
        """Read the latest published version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published to {self.root.path}")
        return (
            self.root.spark.read.schema(schema)
            .format(file_format)
            .load(latest.path)
            .select(*schema.names)
        )


def publish(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as the latest version at ``location``, and return the data read back from storage."""
    store = VersionStore(Folder(df.sparkSession, location))
    store.write(df, file_format, partition_by)
    return store.read(df.schema, file_format)


def read_published(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest version published to ``location``."""
    return VersionStore(Folder(spark, location)).read(schema, file_format)
