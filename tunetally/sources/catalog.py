"""Track catalog storage: plain files, or published snapshots plus incremental changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunetally import schemas
from tunetally.sources.folders import Folder
from tunetally.sources.versions import VersionStore, publish

# Changes are compacted into a new snapshot once they exceed this fraction of the current snapshot's size in bytes.
_MAX_CHANGED_FRACTION = 0.1

# Number of its own versions a writer retains for in-flight batches that are still reading them.
_OWNED_VERSIONS_TO_RETAIN = 8


def write_catalog(catalog_df: DataFrame, location: str) -> DataFrame:
    """Publish and return a new catalog snapshot. If the write fails, the previous snapshot remains current."""
    return publish(catalog_df.select(*schemas.TRACK_CATALOG.names), location)


def read_catalog(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or JSON catalog. Raise on duplicate track IDs, which would fan out shares in joins."""
    return LiveCatalog(spark, location, file_format)()


class LiveCatalog:
    """A callable that returns the current catalog, invoked by a running job before each batch.

    A snapshot is revalidated only when its files have changed.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._file_format = file_format
        self._snapshots = VersionStore(
            Folder(spark, location), _OWNED_VERSIONS_TO_RETAIN
        )
        self._fingerprint: tuple | None = None
        self._snapshot: DataFrame | None = None
        self._changes: VersionStore | None = None

    def __call__(self) -> DataFrame:
        self._refresh()
        changes_df = self._changed_tracks()
        return (
            self._snapshot
            if changes_df is None
            else _upsert_tracks(self._snapshot, changes_df)
        )

    def start_from(self, catalog_df: DataFrame) -> None:
        """Publish the initial snapshot if none exists."""
        if self._snapshots.latest() is None:
            self._snapshots.write(
                catalog_df.select(*schemas.TRACK_CATALOG.names), self._file_format
            )

    def update(self, tracks_df: DataFrame) -> None:
        """Upsert tracks into the catalog and publish the result. The rows must be unique on ``track_id``.

        Most updates write only the tracks changed since the snapshot. Concurrent writers are not supported.
        """
        if (snapshot_dir := self._snapshots.latest()) is None:
            raise FileNotFoundError(
                f"No catalog has been published to {self._snapshots.root.path}"
            )
        self._refresh()
        previous_changes_df = self._changed_tracks()
        changes_df = tracks_df.select(*schemas.TRACK_CATALOG.names)
        if previous_changes_df is not None:
            changes_df = _upsert_tracks(previous_changes_df, changes_df)
            snapshot_bytes = snapshot_dir.size()[1] - self._changes.root.size()[1]
            if (
                self._changes.latest().size()[1]
                > _MAX_CHANGED_FRACTION * snapshot_bytes
            ):
                self._snapshots.write(
                    _upsert_tracks(self._snapshot, changes_df), self._file_format
                )
                return
        self._changes.write(changes_df.hint("rebalance"))

    def _refresh(self) -> None:
        snapshot_dir = self._snapshots.latest()
        catalog_dir = snapshot_dir or self._snapshots.root
        fingerprint = (
            (snapshot_dir.path,) if snapshot_dir else catalog_dir.fingerprint()
        )
        if fingerprint == self._fingerprint:
            return
        reader = (
            self._spark.read.schema(schemas.TRACK_CATALOG)
            .format(self._file_format)
            .option("mode", "FAILFAST")
        )
        catalog_df = reader.load(catalog_dir.path)
        if (
            duplicate := catalog_df.groupBy("track_id")
            .count()
            .filter(col("count") > 1)
            .first()
        ):
            raise ValueError(
                f"The catalog at {catalog_dir.path} has {duplicate[1]} rows for track {duplicate[0]!r}"
            )
        self._fingerprint, self._snapshot = fingerprint, catalog_df
        self._changes = (
            VersionStore(snapshot_dir / "_changes", _OWNED_VERSIONS_TO_RETAIN)
            if snapshot_dir
            else None
        )

    def _changed_tracks(self) -> DataFrame | None:
        return (
            self._changes.read(schemas.TRACK_CATALOG)
            if self._changes and self._changes.latest()
            else None
        )


def _upsert_tracks(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return existing_df.join(updates_df, "track_id", "left_anti").unionByName(updates_df)
