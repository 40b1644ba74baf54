"""Keyed, time-partitioned Parquet tables whose writes are safe to retry after a failure.

Rows are stored in ``<location>/<period column>=<number>/version=<number>/``. New keys are appended to the
current version of their partition. To update or delete rows, a job writes a new version of the affected
partitions and publishes it with a single marker, so the change is atomic for readers.
A table supports concurrent readers but only one writer at a time. There is no lock; a writer that detects
a concurrent write fails and can be retried.
"""

import itertools
import math
import secrets
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from tunetally.functions.times import period_index
from tunetally.session import TABLE_SETTINGS, apply_default_settings
from tunetally.sources.folders import Folder, OwnedFolder
from tunetally.sources.versions import VERSION_COLUMN, VersionStore
from tunetally.sources.workspace import cached

ROWS_PER_FILE = 4_000_000
MIN_ROWS_PER_FILE = 100_000

# The version of a partition that has never been rewritten.
_FIRST_VERSION = 0

# How many of its own versions a writer retains per partition, for queries that are still running.
_OWNED_VERSIONS_TO_RETAIN = 4

# The key lookup uses a separate time range for each of the latest N partitions, and one range for all older ones.
_MAX_SEPARATE_RANGES = 8


class ConcurrentWriteError(RuntimeError):
    """Another job modified a partition while this job was writing to it."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key and partitioning, with one partition per period of ``time_column``.

    If ``combine`` is set, an update is appended as an extra row for its key, and the function merges those rows
    on read and during compaction. A batch then never rewrites a partition.

    Set ``in_time_order`` if batches arrive in time order, so their time range rarely contains existing rows.
    A write then checks for such rows first, and compares keys only if there are any.
    """

    schema: StructType
    key: tuple[str, ...]
    time_column: str
    period_column: str
    period_seconds: int
    combine: Callable[[DataFrame], DataFrame] | None = None
    in_time_order: bool = False


def value_for_period(period: Column, values: Mapping[int, int], default: int) -> Column:
    """Look up each row's period in ``values``, falling back to ``default``."""
    entries = ", ".join(
        f"{key}L, {value}L" for key, value in values.items() if value != default
    )
    return (
        coalesce(expr(f"map({entries})")[period], lit(default))
        if entries
        else lit(default)
    )


class KeyedTable:
    """A keyed table at ``location``. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self.root = Folder(spark, location)
        self.versions = VersionStore(self.root / "_versions")
        self._own_folders: dict[int, list[OwnedFolder]] = defaultdict(list)

    @cached_property
    def period(self) -> Column:
        """The partition expression: the index of the period that a row belongs to."""
        return period_index(self.layout.time_column, self.layout.period_seconds)

    def folder(self, period: int, version: int) -> Folder:
        return self._period_folder(period) / f"{VERSION_COLUMN}={version}"

    def current_versions(self, periods: Iterable[int] | None = None) -> dict[int, int]:
        """Return the current version of each partition. If ``periods`` is given, only their folders are listed."""
        is_published = {_FIRST_VERSION: True}
        versions = {}
        for period in (
            self.root.numbers(self.layout.period_column) if periods is None else periods
        ):
            for version in reversed(
                self._period_folder(period).numbers(VERSION_COLUMN)
            ):
                if version not in is_published:
                    is_published[version] = self.versions.is_published(version)
                if is_published[version]:
                    versions[period] = version
                    break
        return versions

    def file_counts(self, versions: Mapping[int, int]) -> dict[int, int]:
        """Count the data files in each of the given partition versions."""
        return {
            period: self.folder(period, version).file_count()
            for period, version in versions.items()
        }

    def retired_folders(self) -> list[str]:
        """List the folders of superseded versions. A retention job can delete them to free space."""
        return [
            self.folder(period, version).path
            for period, current_version in self.current_versions().items()
            for version in self._period_folder(period).numbers(VERSION_COLUMN)
            if version < current_version
        ]

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the current version of the given partitions, or of all partitions by default."""
        return self.read_versions(self.current_versions(periods))

    def read_versions(self, versions: Mapping[int, int]) -> DataFrame:
        """Read the given partition versions, whether or not they are published."""
        if not versions:
            return create_empty_df(self.spark, self.layout.schema)
        paths = [
            self.folder(period, version).path for period, version in versions.items()
        ]
        df = self.spark.read.schema(self.layout.schema).parquet(*paths)
        return self.layout.combine(df) if self.layout.combine else df

    def count_by_period(self, df: DataFrame) -> Counter[int]:
        return Counter(dict(df.groupBy(self.period).agg(F.count("*")).collect()))

    def append(self, df: DataFrame) -> Counter[int]:
        """Append rows without checking keys and return counts per partition. For tables that tolerate duplicates."""
        with cached(df.select(*self.layout.schema.names)) as batch_df:
            row_counts = self.count_by_period(batch_df)
            return self._append(batch_df, row_counts, self.current_versions(row_counts))

    def insert_new(
        self,
        df: DataFrame,
        before_write: Callable[[DataFrame], object] = lambda _: None,
    ) -> Counter[int]:
        """Insert rows with new keys and return their count per partition. Existing rows are never updated.

        ``before_write`` is called with the new rows before any of them is written.
        """
        with self._incoming(df) as (batch_df, row_counts, versions, matched_df):
            if matched_df is None:
                before_write(batch_df)
                return self._append(batch_df, row_counts, versions)
            with cached(
                batch_df.join(matched_df, list(self.layout.key), "left_anti")
            ) as new_df:
                before_write(new_df)
                return self._append(new_df, self.count_by_period(new_df), versions)

    def upsert(self, df: DataFrame) -> Counter[int]:
        """Insert or update rows by key. The input must be unique on the key.

        A partition is rewritten only if one of its existing rows changes. Returns the number of new keys
        for each partition in the input.
        """
        key = list(self.layout.key)
        row_struct = struct(*self.layout.schema.names)
        with self._incoming(df) as (batch_df, row_counts, versions, matched_df):
            if matched_df is None:
                return self._append(batch_df, row_counts, versions)
            stored_df = matched_df.select(*key, row_struct.alias("stored"))
            with cached(
                batch_df.join(stored_df, key, "left").filter(
                    ~row_struct.eqNullSafe(col("stored"))
                )
            ) as changes_df:
                change_counts = (
                    changes_df.groupBy(self.period)
                    .agg(F.count("*"), F.count("stored"))
                    .collect()
                )
                insert_counts = Counter(
                    {
                        period: changed - updated
                        for period, changed, updated in change_counts
                    }
                )
                updated_periods = [
                    period for period, _, updated in change_counts if updated
                ]
                needs_rewrite = self.period.isin(updated_periods)
                self._replace(
                    changes_df.filter(needs_rewrite).drop("stored"),
                    updated_periods,
                    insert_counts,
                )
                append_counts = Counter(
                    {
                        period: n
                        for period, n in insert_counts.items()
                        if period not in updated_periods
                    }
                )
                self._append(changes_df.filter(~needs_rewrite), append_counts, versions)
                return Counter({period: insert_counts[period] for period in row_counts})

    def delete(self, deletes_df: DataFrame, periods: Collection[int]) -> None:
        """Rewrite the given partitions, dropping rows that match ``deletes_df`` on all of its columns."""
        if not periods:
            return
        with self.rewrite(periods) as (stored_df, version):
            remaining_df = stored_df.join(deletes_df, deletes_df.columns, "left_anti")
            self.write(
                remaining_df,
                self.count_by_period(stored_df),
                dict.fromkeys(periods, version),
            )

    @contextmanager
    def rewrite(self, periods: Collection[int]) -> Iterator[tuple[DataFrame, int]]:
        """Yield the partitions' current rows and a new, empty version that replaces them if the block succeeds."""
        base_versions = self.current_versions(periods)
        file_counts = self.file_counts(base_versions)
        with self.versions.draft() as version:
            folders = {
                period: OwnedFolder(self.folder(period, version)) for period in periods
            }
            yield self.read_versions(base_versions), version
            if (
                self.current_versions(periods) != base_versions
                or self.file_counts(base_versions) != file_counts
            ):
                raise ConcurrentWriteError(
                    f"{self.root.path} changed during a rewrite, which was not published"
                )
        self._written(folders)
        for period, folder in folders.items():
            owned_folders = self._own_folders[period]
            owned_folders.append(folder)
            if len(owned_folders) > _OWNED_VERSIONS_TO_RETAIN:
                owned_folders.pop(0).remove()

    def write(
        self,
        df: DataFrame,
        row_counts: Mapping[int, int],
        versions: Mapping[int, int],
        fewest_files: bool = False,
    ) -> None:
        """Append files to the given version of each partition, without checking for duplicate keys.

        ``row_counts`` holds the number of rows per partition. A small partition gets one file, and a large one is
        split by key hash. Unless ``fewest_files`` is set, it is split further to use otherwise idle cores.
        """
        apply_default_settings(df.sparkSession, TABLE_SETTINGS)
        total_rows = sum(row_counts.values())
        cores = self.spark.sparkContext.defaultParallelism
        rows_per_file = (
            ROWS_PER_FILE
            if fewest_files
            else min(ROWS_PER_FILE, max(MIN_ROWS_PER_FILE, total_rows / cores))
        )
        file_counts = {
            period: math.ceil(count / rows_per_file)
            for period, count in row_counts.items()
        }
        offsets = dict(
            zip(file_counts, itertools.accumulate(file_counts.values(), initial=0))
        )
        bucket = pmod(
            xxhash64(*self.layout.key), value_for_period(self.period, file_counts, 1)
        )
        num_tasks = max(
            1,
            math.ceil(total_rows / rows_per_file),
            min(sum(file_counts.values()), cores),
        )
        output_df = df.repartitionById(
            num_tasks, (value_for_period(self.period, offsets, 0) + bucket).cast("int")
        ).select(
            *(col(field.name).cast(field.dataType) for field in self.layout.schema),
            self.period.alias(self.layout.period_column),
            value_for_period(self.period, versions, _FIRST_VERSION).alias(
                VERSION_COLUMN
            ),
        )
        partition_columns = [self.layout.period_column, VERSION_COLUMN]
        sorted_df = output_df.sortWithinPartitions(
            *partition_columns, self.layout.time_column
        )
        # Without distinct attempt IDs, writes share a staging folder and would commit files left by a killed job.
        writer = sorted_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").partitionBy(*partition_columns).parquet(self.root.path)

    def _period_folder(self, period: int) -> Folder:
        return self.root / f"{self.layout.period_column}={period}"

    @contextmanager
    def _incoming(
        self, df: DataFrame
    ) -> Iterator[tuple[DataFrame, Counter[int], dict[int, int], DataFrame | None]]:
        """Yield the cached batch, its counts per partition, current versions, and stored rows with matching keys."""
        micros = unix_micros(self.layout.time_column)
        with cached(df.select(*self.layout.schema.names)) as batch_df:
            period_stats = (
                batch_df.groupBy(self.period)
                .agg(F.count("*"), F.min(micros), F.max(micros))
                .collect()
            )
            row_counts = Counter(
                {period: count for period, count, _, _ in period_stats}
            )
            if None in row_counts:
                raise ValueError(
                    f"{row_counts[None]} rows have no {self.layout.time_column}"
                )
            versions = self.current_versions(row_counts)
            ranges = sorted(
                (start, end)
                for period, _, start, end in period_stats
                if period in versions
            )
            yield batch_df, row_counts, versions, (
                self._stored_under(batch_df, versions, ranges) if versions else None
            )

    def _stored_under(
        self, batch_df: DataFrame, versions: Mapping[int, int], ranges: list[tuple]
    ) -> DataFrame | None:
        """Return stored rows matching the batch's keys, or None if there are known to be none. Spark knows the cached
        batch's size, so for a small batch it filters the table during the scan without a shuffle. Files are sorted by
        time, so if the time column is part of the key, row groups outside the batch's time ``ranges`` are skipped.
        """
        stored_df = self.read_versions(versions)
        time_column = self.layout.time_column
        if time_column in self.layout.key:
            older = ranges[:-_MAX_SEPARATE_RANGES]
            latest = ranges[-_MAX_SEPARATE_RANGES:]
            bounds = [(older[0][0], older[-1][1]), *latest] if older else latest
            predicates = (
                f"{time_column} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
                for start, end in bounds
            )
            stored_df = stored_df.filter(" OR ".join(predicates))
        if self.layout.in_time_order and stored_df.isEmpty():
            return None
        return stored_df.join(batch_df, list(self.layout.key), "left_semi")

    def _append(
        self,
        df: DataFrame,
        row_counts: Counter[int],
        current_versions: Mapping[int, int],
    ) -> Counter[int]:
        if row_counts:
            target_versions = {
                period: current_versions.get(period, _FIRST_VERSION)
                for period in row_counts
            }
            self.write(df, row_counts, target_versions)
            if (
                self.versions.root.exists()
                and self.current_versions(row_counts) != target_versions
            ):
                raise ConcurrentWriteError(
                    f"{self.root.path} was rewritten while rows were added to it"
                )
            self._written(row_counts)
        return row_counts

    def _replace(
        self,
        changes_df: DataFrame,
        periods: Collection[int],
        insert_counts: Counter[int],
    ) -> None:
        if not periods:
            return
        with self.rewrite(periods) as (stored_df, version):
            row_counts = {
                period: n + insert_counts[period]
                for period, n in self.count_by_period(stored_df).items()
            }
            merged_df = stored_df.join(
                changes_df, list(self.layout.key), "left_anti"
            ).unionByName(changes_df)
            self.write(merged_df, row_counts, dict.fromkeys(periods, version))

    def _written(self, periods: Iterable[int]) -> None:
        """Hook for subclasses, called after the given partitions have changed."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
