"""Maintenance jobs for the share table. Each can be interrupted at any point and safely rerun.

Backfill and roll-up write to the table, so they cannot run concurrently with ingestion, which does its own compaction.
"""

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tunetally.functions.times import (
    HOUR,
    to_epoch_seconds,
    floor_time,
    format_iso_timestamp,
    period_index,
    utc_date,
)
from tunetally.operators.charts import compute_hourly_totals
from tunetally.operators.feed import project_first_url, select_posts
from tunetally.operators.shares import distinct_shares
from tunetally.schemas import LONG, STRING, TIMESTAMP, record
from tunetally.settings import LANGUAGES, PHRASES
from tunetally.sources.folders import Folder, OwnedFolder
from tunetally.sources.keyed_table import (
    MIN_ROWS_PER_FILE,
    ROWS_PER_FILE,
    KeyedTable,
    create_empty_df,
    value_for_period,
)
from tunetally.sources.share_table import ShareTable
from tunetally.sources.versions import VERSION_COLUMN, VersionStore

HOURLY_TOTALS_SCHEMA = record(hour_start=TIMESTAMP, artist=STRING, total_count=LONG)

_EXPORT_MARKER = "_SHARE_EXPORT"


class CountMismatchError(RuntimeError):
    """Raised when counts in the new files do not match the files being replaced. The table is left unchanged."""


def backfill(
    table: ShareTable,
    posts: DataFrame,
    catalog: DataFrame,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
) -> DataFrame:
    """Upsert shares from archived posts and return ``rows_before``, ``rows_added`` and ``rows_after`` per hour."""
    added_by_hour = table.upsert(
        distinct_shares(
            project_first_url(select_posts(posts, phrases, languages)), catalog
        )
    )
    counts_after = (
        table.read().groupBy(floor_time("created_at", HOUR).alias("hour_start")).count()
    )
    rows_added = _value_for_hour(added_by_hour)
    return counts_after.select(
        "hour_start",
        (col("count") - rows_added).alias("rows_before"),
        rows_added.alias("rows_added"),
        col("count").alias("rows_after"),
    )


def compact_periods(
    table: KeyedTable,
    periods: Iterable[int] | None = None,
    max_extra_files: int = 0,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact periods that exceed the target of one file per ``rows_per_file`` rows by more than ``max_extra_files``.

    The new files replace the old ones only after their row counts are validated.
    """
    file_counts = table.file_counts(table.current_versions(periods))
    candidates = [
        period for period, count in file_counts.items() if count > 1 + max_extra_files
    ]
    row_counts = table.count_by_period(table.read(candidates)) if candidates else {}
    fragmented = {
        period: row_count
        for period, row_count in row_counts.items()
        if file_counts[period] > math.ceil(row_count / rows_per_file) + max_extra_files
    }
    if not fragmented:
        return
    with table.rewrite(fragmented) as (df, version):
        staged_versions = dict.fromkeys(fragmented, version)
        table.write(df, fragmented, staged_versions, fewest_files=True)
        written_counts = dict(
            table.count_by_period(table.read_versions(staged_versions))
        )
        if written_counts != fragmented:
            raise CountMismatchError(
                f"Rows per period were {fragmented}, but the compacted files hold {written_counts}"
            )


def compact_as_needed(
    table: KeyedTable, periods: Iterable[int], max_extra_files: int = 30
) -> None:
    """Compact after a micro-batch. Only small files trigger this, so high-volume periods are rarely rewritten."""
    compact_periods(table, periods, max_extra_files, MIN_ROWS_PER_FILE)


def compact(table: ShareTable) -> DataFrame:
    """Compact the share table and return hourly row, artist and share counts, plus file counts before and after."""
    files_before = _get_file_counts(table)
    compact_periods(table)
    return (
        table.read()
        .groupBy(floor_time("created_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("artist").alias("artists"),
            F.sum("count").alias("total_count"),
        )
        .withColumns(
            {
                "files_before": _value_for_hour(files_before),
                "files_after": _value_for_hour(_get_file_counts(table)),
            }
        )
    )


def roll_up(table: ShareTable, hourly_location: str, cutoff: datetime) -> None:
    """Replace rows before the hour-aligned ``cutoff`` with hourly totals per artist at ``hourly_location``.

    The totals are stored under the table version that removes their source rows, and become visible only
    when that version is published. A single commit marker makes the move atomic, so rows are never
    duplicated or lost. Late-arriving rows are added by the next run, so the cutoff should be older than
    any message that may still be replayed.
    """
    cutoff_hour, remainder = divmod(to_epoch_seconds(cutoff), HOUR)
    if remainder:
        raise ValueError(f"The cut-off must be a full hour, not {cutoff}")
    old_hours = [
        hour
        for hour, file_count in _get_file_counts(table).items()
        if hour < cutoff_hour and file_count
    ]
    if not old_hours:
        return
    with table.rewrite(old_hours) as (old_rows, version):
        output_dir = OwnedFolder(
            VersionStore(Folder(table.spark, hourly_location)).folder(version)
        )
        compute_hourly_totals(old_rows).write.mode("append").parquet(output_dir.path)
        written_total = (
            table.spark.read.schema(HOURLY_TOTALS_SCHEMA)
            .parquet(output_dir.path)
            .agg(F.sum("total_count"))
            .first()[0]
        )
        expected_total = old_rows.agg(F.sum("count")).first()[0]
        if written_total != expected_total:
            raise CountMismatchError(
                f"The old rows count {expected_total} shares, but their hourly totals {written_total}"
            )


def read_hourly_rollup(table: ShareTable, hourly_location: str) -> DataFrame:
    """Read the hourly totals published by ``roll_up``: ``hour_start``, ``artist`` and ``total_count``."""
    store = VersionStore(Folder(table.spark, hourly_location))
    paths = [
        store.folder(version).path
        for version in store.root.numbers(VERSION_COLUMN)
        if table.versions.is_published(version)
    ]
    if not paths:
        return create_empty_df(table.spark, HOURLY_TOTALS_SCHEMA)
    totals = table.spark.read.schema(HOURLY_TOTALS_SCHEMA).parquet(*paths)
    return totals.groupBy("hour_start", "artist").agg(
        F.sum("total_count").alias("total_count")
    )


def export_json(shares: DataFrame, location: str) -> DataFrame:
    """Export shares as JSON Lines with ISO timestamps, partitioned by UTC day, replacing the previous export.

    The export is staged next to ``location`` and swapped in when complete, leaving only the new partitions so any
    tool can read it. The previous export is archived in ``<location>.history``. Raises ``FileExistsError`` if the
    location contains anything other than an export. Returns the export as read back from storage.
    """
    target = Folder(shares.sparkSession, location)
    if not target.is_empty() and not (target / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{target.path} is neither empty nor an earlier export")
    records = shares.select(
        utc_date("created_at").alias("share_day"),
        format_iso_timestamp("created_at").alias("created_at"),
        "artist",
        "count",
    )
    history_dir = Folder(shares.sparkSession, f"{target.qualified_path()}.history")
    staging_dir = history_dir / f"draft-{uuid.uuid4().hex}"
    # No shuffle is needed because the table's files are already grouped by time.
    records.write.partitionBy("share_day").json(staging_dir.path)
    staging_dir.mark(_EXPORT_MARKER)
    if target.exists():
        target.move_to(
            history_dir
            / f"{VERSION_COLUMN}={max(history_dir.numbers(VERSION_COLUMN), default=0) + 1}"
        )
    staging_dir.move_to(target)
    return (
        shares.sparkSession.read.schema(records.schema)
        .json(target.path)
        .select(*records.columns)
    )


def _get_file_counts(table: ShareTable) -> dict[int, int]:
    return table.file_counts(table.current_versions())


def _value_for_hour(values_by_hour: Mapping[int, int]) -> Column:
    return value_for_period(period_index("hour_start", HOUR), values_by_hour, 0).cast(
        "long"
    )
