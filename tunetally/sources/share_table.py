"""The share table: one row per artist and second, partitioned by clock hour."""

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally import schemas
from tunetally.functions.times import HOUR, to_epoch_seconds
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.versions import VERSION_COLUMN

SHARE_LAYOUT = TableLayout(
    schemas.SHARES, ("artist", "created_at"), "created_at", "share_hour", HOUR
)

_LOCATION_PROPERTY = "tunetally.location"


class ShareTable(KeyedTable):
    """Path-based access to the share table, which is sufficient for readers and maintenance jobs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, SHARE_LAYOUT)

    def read_for(
        self, as_of: datetime, window: TrailingWindow = LAST_HOUR
    ) -> DataFrame:
        """Read the hourly partitions needed by a query at ``as_of``. Other partitions are neither listed nor read."""
        as_of_seconds = to_epoch_seconds(as_of)
        return self.read(get_hours_to_scan(as_of_seconds, as_of_seconds, window))


class NamedShareTable(ShareTable):
    """A share table that keeps its Spark catalog entry in sync, so it can be queried with SQL."""

    def __init__(
        self, spark: SparkSession, location: str, database: str, table: str
    ) -> None:
        super().__init__(spark, location)
        self.name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
        self._partitions: set[tuple[int, int]] | None = None

    def sync_catalog(self, hours: Iterable[int] | None = None) -> None:
        """Point the catalog at the current version of the given hours, or of all hours by default.

        Only the first sync and full syncs list the catalog's partitions. Others use this writer's cached set.
        """
        versions = self.current_versions(hours)
        if hours is None or self._partitions is None:
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            self._partitions = {
                tuple(map(int, re.findall(r"=(-?\d+)", row[0])))
                for row in partition_rows
            }
        outdated = [
            (hour, version)
            for hour, version in self._partitions
            if versions.get(hour, version) != version
        ]
        missing = sorted(versions.items() - self._partitions)
        # The table is external, so dropping a partition does not delete its files.
        if outdated:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_format_partition_spec, outdated))}"
            )
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, missing))}"
            )
        self._partitions = self._partitions.difference(outdated).union(missing)
        self.spark.catalog.refreshTable(self.name)

    def _written(self, periods: Iterable[int]) -> None:
        self.sync_catalog(periods)


def ensure_share_table(
    spark: SparkSession, database: str, table: str, location: str
) -> NamedShareTable:
    """Create the database and share table if missing. Existing data at ``location`` is kept and registered."""
    shares = NamedShareTable(spark, location, database, table)
    path = shares.root.create().qualified_path()
    partition_ddl = f"{SHARE_LAYOUT.period_column} BIGINT, {VERSION_COLUMN} INT"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(path + '/_database')}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {shares.name} ({schemas.SHARES.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_ddl}) LOCATION {_text(path)} TBLPROPERTIES ({_LOCATION_PROPERTY} = {_text(path)})"
    )
    if (
        dict(spark.sql(f"SHOW TBLPROPERTIES {shares.name}").collect()).get(
            _LOCATION_PROPERTY
        )
        != path
    ):
        raise ValueError(f"{shares.name} exists and is not the share table at {path}")
    shares.sync_catalog()
    return shares


def get_hours_to_scan(
    first_as_of: int, last_as_of: int, window: TrailingWindow
) -> range:
    """Return the hourly partitions needed by queries between two times, given in epoch seconds."""
    return range(
        (first_as_of - window.reach_seconds) // HOUR,
        (last_as_of - window.lag_seconds) // HOUR + 1,
    )


def _format_partition_spec(place: tuple[int, int]) -> str:
    return f"PARTITION ({SHARE_LAYOUT.period_column} = {place[0]}, {VERSION_COLUMN} = {place[1]})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
