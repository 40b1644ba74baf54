"""Streaming jobs that read the link topic and accept out-of-order and arbitrarily late messages."""

import json
import math
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    inline,
    inline_outer,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from tunetally.functions.times import DAY, HOUR, floor_time
from tunetally.functions.urls import is_track_link
from tunetally.operators.maintenance import compact_as_needed
from tunetally.operators.shares import (
    decode_links,
    distinct_shares,
    extract_nonempty_track_links,
)
from tunetally.schemas import LONG, STRING, TIMESTAMP, record
from tunetally.settings import BATCH_SECONDS
from tunetally.sources.folders import Folder
from tunetally.sources.keyed_table import KeyedTable, TableLayout, create_empty_df
from tunetally.sources.share_table import ShareTable
from tunetally.sources.topics import Topic, read_messages
from tunetally.sources.versions import VersionStore
from tunetally.sources.workspace import cached
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    Trigger,
    get_unique_batch_name,
    for_each_batch,
)


def _sum_increments(increments: DataFrame) -> DataFrame:
    """Sum increments per hour and artist. A retried batch counts once, using its first (and largest) increment."""
    time_bounds = F.min("first_share").alias("first_share"), F.max("last_share").alias(
        "last_share"
    )
    deduplicated = increments.groupBy("hour_start", "artist", "batch").agg(
        F.max("total_count").alias("total_count"), *time_bounds
    )
    total = F.sum("total_count").alias("total_count")
    return deduplicated.groupBy("hour_start", "artist").agg(
        total, *time_bounds, lit("").alias("batch")
    )


HOURLY_TOTALS_LAYOUT = TableLayout(
    record(
        hour_start=TIMESTAMP,
        artist=STRING,
        total_count=LONG,
        first_share=TIMESTAMP,
        last_share=TIMESTAMP,
        batch=STRING,
    ),
    key=("hour_start", "artist"),
    time_column="hour_start",
    period_column="hour",
    period_seconds=HOUR,
    combine=_sum_increments,
)
BATCH_COUNTS_LAYOUT = TableLayout(
    record(batch_start=TIMESTAMP, n_links=LONG, n_tracks=LONG),
    key=("batch_start",),
    time_column="batch_start",
    period_column="day",
    period_seconds=DAY,
)
HEAVY_HITTERS_SCHEMA = record(track_id=STRING, estimated_links=LONG, total_links=LONG)

# The error of a frequent-items sketch is bounded by this factor * total count / number of counters.
_SKETCH_ERROR_FACTOR = 3.5
_MAX_RETAINED_REPORTS = 4

# Each dashboard refresh opens every file in two hourly partitions, so keep the share table's file count low.
_MAX_EXTRA_SHARE_FILES = 2


def start_ingest(
    topic: Topic,
    catalog: DataFrame | Callable[[], DataFrame],
    table: ShareTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    batch_log: str | None = None,
) -> StreamingQuery:
    """Upsert the topic's shares into the share table. Invalid messages are dropped; a failed write stops the job.

    The table is the only state, so batch retries and topic replays are idempotent. After each batch the job
    compacts the affected hourly partitions, leaving each with at most three files plus one per 100,000 rows.
    See ``Topic.consumed_with`` for the starting position and the batch size. Pass a ``LiveCatalog`` to pick up
    catalog updates without a restart, and a ``batch_log`` folder to record metrics for ``read_batch_log``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        links = decode_links(batch).select("created_at", "expanded_url")
        # Cache when logging so that counting the messages does not re-read them from the topic.
        with cached(links) if batch_log else nullcontext():
            hours = table.upsert(
                distinct_shares(links, catalog() if callable(catalog) else catalog)
            )
            compact_hourly_partitions(table, hours)
            if batch_log:
                files = table.file_counts(table.current_versions(hours))
                _log_batch(
                    Folder(table.spark, batch_log), batch_id, links.count(), files
                )

    return for_each_batch(
        read_messages(table.spark, topic, streaming=True),
        write_batch,
        checkpoint,
        trigger,
    )


def compact_hourly_partitions(table: ShareTable, hours: Mapping[int, int]) -> None:
    """Compact small files in the hourly partitions affected by a batch."""
    compact_as_needed(table, hours, _MAX_EXTRA_SHARE_FILES)


def read_batch_log(spark: SparkSession, location: str) -> DataFrame:
    """Read each ingest batch's ``batch_id``, ``messages`` count, and resulting ``files`` count per affected hour."""
    schema = (
        "batch_id long, messages long, hours array<struct<hour: long, files: long>>"
    )
    entries = spark.read.schema(schema).json(Folder(spark, location).create().path)
    return entries.select("batch_id", "messages", inline_outer("hours"))


def _log_batch(
    log_folder: Folder, batch_id: int, messages: int, files: Mapping[int, int]
) -> None:
    hours = [{"hour": hour, "files": count} for hour, count in files.items()]
    entry = json.dumps({"batch_id": batch_id, "messages": messages, "hours": hours})
    (log_folder / f"{batch_id}-{uuid.uuid4().hex}.json").write(entry.encode())


def start_hourly_totals(
    messages: DataFrame,
    catalog: DataFrame,
    shares: ShareTable,
    totals: KeyedTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Ingest shares and incrementally update an ``HOURLY_TOTALS_LAYOUT`` table, including past hours.

    Each batch appends only the increments from its new shares, so its cost does not grow with the hour's size.
    Increments are written before the shares, so a retry finds the same new shares or fewer and never double-counts.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def append_increments(new_shares: DataFrame) -> None:
            increments = new_shares.groupBy(
                floor_time("created_at", HOUR).alias("hour_start"), "artist"
            ).agg(
                F.count("*").alias("total_count"),
                F.min("created_at").alias("first_share"),
                F.max("created_at").alias("last_share"),
                lit(get_unique_batch_name(batch, batch_id)).alias("batch"),
            )
            totals.append(increments)

        hours = shares.insert_new(
            distinct_shares(decode_links(batch), catalog), append_increments
        )
        compact_as_needed(shares, hours)
        compact_as_needed(totals, hours)

    return for_each_batch(messages, write_batch, checkpoint, trigger)


def compute_batch_counts(
    links: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count the messages and track links that arrive in each ingest interval."""
    return links.groupBy(
        floor_time("appended_at", batch_seconds).alias("batch_start")
    ).agg(
        F.count("*").alias("n_links"),
        count_if(is_track_link(col("expanded_url"))).alias("n_tracks"),
    )


def start_batch_counts(
    messages: DataFrame,
    counts_table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a ``BATCH_COUNTS_LAYOUT`` table. Intervals are based on arrival time, not micro-batch boundaries."""
    interval_counts = compute_batch_counts(decode_links(messages))
    return for_each_batch(
        interval_counts,
        lambda updated_counts, _: counts_table.upsert(updated_counts),
        checkpoint,
        trigger,
        "update",
    )


def start_heavy_tracks(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    min_fraction: float = 0.005,
    max_error: float = 0.0005,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """After each batch, publish the heavy hitters: tracks with at least ``min_fraction`` of all track links so far.

    State is a single fixed-size sketch whose error is at most ``max_error`` times the total link count. To avoid
    false negatives, tracks within twice that error of the threshold may also be reported.
    """
    if not 0 < 2 * max_error < min_fraction:
        raise ValueError(
            "The error must be positive, and less than half of the fraction to report."
        )
    top_k = math.ceil(1 / (min_fraction - 2 * max_error))
    num_counters = max(top_k, math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    summary = extract_nonempty_track_links(messages).agg(
        call_function(
            "approx_top_k", col("track_id"), lit(top_k), lit(num_counters)
        ).alias("top"),
        F.count("*").alias("total_links"),
    )
    estimates = summary.select(
        inline("top").alias("track_id", "estimated_links"), "total_links"
    )
    heavy_hitters = estimates.filter(
        col("estimated_links") >= (min_fraction - max_error) * col("total_links")
    )
    report_store = VersionStore(
        Folder(messages.sparkSession, location), keep_own=_MAX_RETAINED_REPORTS
    )
    return for_each_batch(
        heavy_hitters,
        lambda report, _: report_store.write(report),
        checkpoint,
        trigger,
        "complete",
    )


def read_heavy_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest report from ``start_heavy_tracks``, or an empty DataFrame before its first batch."""
    report_store = VersionStore(Folder(spark, location))
    return (
        report_store.read(HEAVY_HITTERS_SCHEMA)
        if report_store.latest()
        else create_empty_df(spark, HEAVY_HITTERS_SCHEMA)
    )
