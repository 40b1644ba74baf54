"""Jobs that ingest link topic messages as shares."""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    timestamp_seconds,
    when,
)

from tunetally import schemas
from tunetally.functions.times import HOUR, parse_created_at, period_index
from tunetally.operators.shares import (
    SHARE_OUTCOME,
    project_first_credits,
    classify_messages,
)
from tunetally.plans.common import (
    resolve_output_folder,
    get_or_create_share_table,
    seed_share_table,
)
from tunetally.plans.sql_terms import COMMON_CTES
from tunetally.sources.catalog import LiveCatalog
from tunetally.sources.keyed_table import KeyedTable, value_for_period
from tunetally.sources.share_table import ShareTable
from tunetally.sources.tables import Tables
from tunetally.sources.topics import EARLIEST, Topic, captured_topic
from tunetally.sources.versions import publish
from tunetally.sources.workspace import cached, create_work_folder
from tunetally.streaming.event_time import read_on_time_shares, start_deduplicating
from tunetally.streaming.ingest import (
    BATCH_COUNTS_LAYOUT,
    read_batch_log,
    start_batch_counts,
    start_ingest,
)
from tunetally.streaming.live_catalog import start_ingest_with_live_catalog
from tunetally.streaming.lookups import LOOKUPS, start_awaiting_lookups
from tunetally.streaming.moderation import CLAIMS, start_moderated_ingest
from tunetally.streaming.queries import CATCH_UP_TRIGGER, partition_and_sort_for_join
from tunetally.streaming.replay import Capture, Replay, create_backlog_topic


def ingest_shares_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a share table, one row per artist and second, and return the table."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    topic = captured_topic(tables.path("link_messages"))
    shares = get_or_create_share_table(spark, output_dir)
    start_ingest(
        topic,
        tables.track_catalog,
        shares,
        f"{output_dir}/checkpoint",
        CATCH_UP_TRIGGER,
    ).awaitTermination()
    return shares.read()


INGESTED_SHARES_SQL = f"""{COMMON_CTES}
SELECT DISTINCT created_at, artist, 1 AS count FROM link_shares
"""


def resume_ingest_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest into the existing share table with a restart halfway, then replay the topic from the beginning.

    Each run reopens the table and recovers its state only from the table files and the checkpoint.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    seed_share_table(get_or_create_share_table(spark, output_dir), tables)
    replay = Replay(output_dir, Capture(tables.link_messages, "appended_at"))

    def run_ingest(checkpoint: str) -> None:
        shares = get_or_create_share_table(spark, output_dir)
        start_ingest(
            replay.topic(), tables.track_catalog, shares, checkpoint, CATCH_UP_TRIGGER
        ).awaitTermination()

    for _ in replay.deliveries():
        run_ingest(replay.checkpoint)
    run_ingest(create_work_folder(spark, "checkpoint"))
    return get_or_create_share_table(spark, output_dir).read()


STORE_AFTER_INGEST_SQL = f"""{COMMON_CTES}
SELECT DISTINCT created_at, artist, 1 AS count FROM link_shares
UNION ALL
FROM store ANTI JOIN link_shares USING (artist, created_at)
"""


def unattended_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: Topic | None = None,
    settings: Mapping[str, str] | None = None,
    start: str | datetime = EARLIEST,
    batch_limit: int | None = None,
) -> DataFrame:
    """Ingest the topic's backlog in bounded micro-batches while compacting the share table.

    By default, ``topic`` is built from the captured messages and each batch reads at most a tenth of them. See
    ``Topic.consumed_with`` for the other options. Returns each hour's row count, added row count, distinct
    artist count and peak file count after any batch, along with the size of the largest batch.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    shares = seed_share_table(ShareTable(spark, f"{output_dir}/shares"), tables)
    log_dir = f"{output_dir}/batches"
    if topic is None:
        messages_per_batch = batch_limit or max(
            math.ceil(tables.link_messages.count() / 10), 1
        )
        topic = create_backlog_topic(
            output_dir, tables.link_messages, messages_per_batch
        ).consumed_with(settings, start)
    else:
        topic = topic.consumed_with(settings, start, batch_limit)
    # Cache the catalog for reuse across batches. A hot track sends only one row per second to its join partition.
    with cached(
        partition_and_sort_for_join(
            project_first_credits(tables.track_catalog), "track_id"
        )
    ) as catalog:
        start_ingest(
            topic,
            catalog,
            shares,
            f"{output_dir}/checkpoint",
            CATCH_UP_TRIGGER,
            log_dir,
        ).awaitTermination()

    batch_log = read_batch_log(spark, log_dir)
    hour = period_index("created_at", HOUR).alias("hour")
    current_file_count = value_for_period(
        col("hour"), shares.file_counts(shares.current_versions()), 0
    )
    return (
        shares.read()
        .groupBy(hour)
        .agg(count("*").alias("row_count"), count_distinct("artist").alias("artists"))
        .join(tables.stored_shares.groupBy(hour).count(), "hour", "left")
        .join(
            batch_log.groupBy("hour").agg(F.max("files").alias("files")), "hour", "left"
        )
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "row_count",
            (col("row_count") - coalesce("count", lit(0))).alias("rows_added"),
            "artists",
            greatest("files", current_file_count).alias("peak_files"),
            lit(batch_log.agg(F.max("messages")).first()[0] or 0)
            .cast("long")
            .alias("largest_batch"),
        )
    )


HOURS_AFTER_INGEST_SQL = f"""{COMMON_CTES}
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS row_count, count(*) - count(count) AS rows_added,
    count(DISTINCT artist) AS artists
FROM store FULL JOIN (SELECT DISTINCT artist, created_at FROM link_shares) USING (artist, created_at) GROUP BY 1
"""


def ingest_with_live_catalog_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the catalog from metadata responses during ingestion, so new and renamed tracks need no restart."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    catalog = LiveCatalog(spark, f"{output_dir}/catalog")
    shares = ShareTable(spark, f"{output_dir}/shares")
    catalog.start_from(tables.track_catalog)
    messages = Capture(tables.link_messages, "appended_at", closed=True)
    responses = Capture(tables.track_responses, "fetched_at", closed=True)
    Replay(output_dir, messages, responses).run(
        start_ingest_with_live_catalog, catalog, shares, max_lag_seconds=None
    )
    return shares.read()


SHARES_BY_LIVE_CATALOG_SQL = f"""{COMMON_CTES},
looked_up AS (
    SELECT created_at, if(response_id IS NULL, tracks.artist, answers.artist) AS artist
    FROM links LEFT JOIN tracks USING (track_id)
        LEFT JOIN answers ON answers.track_id = links.track_id
            AND fetched_at < time_bucket(INTERVAL 30 SECOND, appended_at) + INTERVAL 30 SECOND
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT DISTINCT created_at, artist, 1 AS count FROM looked_up WHERE created_at IS NOT NULL AND artist IS NOT NULL
"""


def retract_banned_shares_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest campaign shares as they arrive, and retract shares from accounts banned by moderators."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    shares = ShareTable(spark, f"{output_dir}/shares")
    claims = KeyedTable(spark, f"{output_dir}/claims", CLAIMS)
    # Posts have no arrival timestamp, so replay them in event-time order.
    event_time = coalesce(
        parse_created_at(col("created_at")), timestamp_seconds(lit(0))
    )
    posts = Capture(
        tables.campaign_posts.select(
            "user_id", "created_at", "entities", event_time.alias("at")
        ),
        "at",
    )
    replay = Replay(output_dir, posts, Capture(tables.account_labels, "labelled_at"))
    replay.run(start_moderated_ingest, tables.track_catalog, shares, claims)
    return shares.read()


SHARES_WITHOUT_BANNED_SQL = f"""{COMMON_CTES}
SELECT DISTINCT created_at, artist, 1 AS count
FROM campaign JOIN tracks USING (track_id) ANTI JOIN (FROM account_labels WHERE automated) USING (user_id)
WHERE artist IS NOT NULL AND created_at IS NOT NULL
"""


def triage_link_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify messages by ingestion outcome, and quarantine dropped messages with their raw payload."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    is_dropped = col("outcome") != SHARE_OUTCOME
    outcomes = classify_messages(tables.link_messages, tables.track_catalog)
    triaged = publish(
        outcomes.withColumn("value", when(is_dropped, col("value"))),
        f"{output_dir}/outcomes",
    )
    publish(
        triaged.filter(is_dropped).select(*schemas.LINK_MESSAGES.names, "outcome"),
        f"{output_dir}/quarantine",
    )
    return triaged.select("message_id", "outcome", "track_id", "artist", "created_at")


TRIAGE_LINK_MESSAGES_SQL = f"""{COMMON_CTES}
SELECT message_id,
    CASE WHEN NOT readable THEN 'unreadable' WHEN track_id IS NULL THEN 'no_track'
        WHEN listed IS NULL THEN 'unknown_track' WHEN artist IS NULL THEN 'no_artist'
        WHEN created_at IS NULL THEN 'bad_time' ELSE 'share' END AS outcome,
    track_id, artist, created_at
FROM links LEFT JOIN tracks USING (track_id)
"""


def batch_link_counts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the messages and the track links in each 30-second interval of the topic."""
    output_dir = resolve_output_folder(spark, output)
    counts = KeyedTable(spark, f"{output_dir}/counts", BATCH_COUNTS_LAYOUT)
    messages = Tables(spark, data_dir).stream("link_messages")
    start_batch_counts(
        messages, counts, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
    ).awaitTermination()
    return counts.read()


BATCH_LINK_COUNTS_SQL = f"""{COMMON_CTES}
SELECT time_bucket(INTERVAL 30 SECOND, appended_at) AS batch_start, count(*) AS n_links, count(track_id) AS n_tracks
FROM links GROUP BY 1
"""


def dedupe_shares_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate shares by artist and second with bounded state, excluding those too late for any window."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    replay = Replay(output_dir, Capture(tables.link_messages, "appended_at"))
    replay.run(start_deduplicating, tables.track_catalog, f"{output_dir}/shares")
    return read_on_time_shares(spark, f"{output_dir}/shares")


TIMELY_SHARES_SQL = f"""{COMMON_CTES}
SELECT DISTINCT created_at, artist, 1 AS count FROM timely_shares
"""


def await_track_lookup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold each link to an unknown track for up to an hour, until the metadata service answers for it."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lookups = KeyedTable(spark, f"{output_dir}/lookups", LOOKUPS)
    messages = Capture(tables.link_messages, "appended_at")
    responses = Capture(tables.track_responses, "fetched_at", closed=True)
    Replay(output_dir, messages, responses).run(
        start_awaiting_lookups, tables.track_catalog, lookups, max_lag_seconds=None
    )
    return lookups.read().drop("appended_at")


AWAITED_LOOKUPS_SQL = f"""{COMMON_CTES},
waiting AS (FROM links ANTI JOIN tracks USING (track_id) WHERE track_id <> '')
SELECT message_id, waiting.track_id, response_id, fetched_at, artist
FROM waiting LEFT JOIN answers
    ON waiting.track_id = answers.track_id AND fetched_at BETWEEN appended_at AND appended_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY fetched_at, response_id) = 1
"""
