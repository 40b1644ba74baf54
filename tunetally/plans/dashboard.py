"""Jobs for the dashboard leaderboard and summary, their streaming refresh, and related last-hour metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators import leaderboard
from tunetally.plans.common import (
    DEFAULT_QUERY_TIME,
    resolve_output_folder,
    get_or_create_share_table,
)
from tunetally.plans.sql_terms import (
    HAS_KEYWORDS,
    IN_LAST_HOUR,
    QUERY_DATE,
    IN_TICK_WINDOW,
    COMMON_CTES,
    WINDOW_END,
    rank_by,
)
from tunetally.settings import CHART_LENGTH
from tunetally.sources.keyed_table import KeyedTable
from tunetally.sources.tables import Tables
from tunetally.sources.topics import folder_topic
from tunetally.streaming.dashboard import (
    CHART_SNAPSHOTS_LAYOUT,
    SNAPSHOTS_LAYOUT,
    VISIBLE_SHARES_LAYOUT,
    start_ingest_with_snapshots,
    start_refreshing,
)
from tunetally.streaming.feed import start_publishing
from tunetally.streaming.ingest import start_ingest
from tunetally.streaming.queries import CATCH_UP_TRIGGER
from tunetally.streaming.replay import Capture, Replay


def last_hour_leaderboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_QUERY_TIME,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the ``k`` most shared artists in the window, by default the top 20 of the last hour."""
    return leaderboard.leaderboard(
        Tables(spark, data_dir).stored_shares, as_of, window, k
    )


LAST_HOUR_LEADERBOARD_SQL = f"""{COMMON_CTES}
SELECT {QUERY_DATE} AS date, {rank_by()}, artist, total_count
FROM (SELECT artist, sum(count)::BIGINT AS total_count FROM store WHERE {IN_LAST_HOUR} GROUP BY artist)
QUALIFY rank <= 20
"""


def last_hour_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_QUERY_TIME,
    window: TrailingWindow = LAST_HOUR,
) -> DataFrame:
    """Return the last hour's total share count, with date and time labels, for the dashboard header."""
    return leaderboard.summary(Tables(spark, data_dir).stored_shares, as_of, window)


LAST_HOUR_SUMMARY_SQL = f"""{COMMON_CTES}
SELECT total, total::VARCHAR AS total_label,
    strftime({QUERY_DATE}, '%B %d, %Y') AS date_label, strftime({QUERY_DATE}, '%H:%M:%S') AS time_label
FROM (SELECT coalesce(sum(count), 0)::BIGINT AS total FROM store WHERE {IN_LAST_HOUR})
"""


def refresh_leaderboard_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the leaderboard and total share count at every refresh tick, and return all snapshots."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    snapshots = KeyedTable(spark, f"{output_dir}/snapshots", SNAPSHOTS_LAYOUT)
    ticks = tables.stream("refresh_ticks")
    checkpoint = f"{output_dir}/checkpoint"
    start_refreshing(
        ticks, tables.stored_hours, snapshots, checkpoint, trigger=CATCH_UP_TRIGGER
    ).awaitTermination()
    return snapshots.read()


REFRESH_SNAPSHOTS_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT as_of, artist, sum(count)::BIGINT AS total_count
    FROM tick_seconds JOIN store ON {IN_TICK_WINDOW} GROUP BY ALL),
charts AS (
    SELECT *, {rank_by(per="as_of")}, sum(total_count) OVER (PARTITION BY as_of)::BIGINT AS window_total
    FROM totals QUALIFY rank <= 20)
SELECT as_of AS date, coalesce(rank, 0) AS rank, artist, coalesce(total_count, 0) AS total_count,
    coalesce(window_total, 0) AS window_total
FROM tick_seconds LEFT JOIN charts USING (as_of)
"""


def leaderboard_during_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the leaderboard during ingestion, using only the shares stored as of each refresh tick."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    shares = KeyedTable(spark, f"{output_dir}/visible_shares", VISIBLE_SHARES_LAYOUT)
    snapshots = KeyedTable(spark, f"{output_dir}/snapshots", CHART_SNAPSHOTS_LAYOUT)
    messages = Capture(tables.link_messages, "appended_at", closed=True)
    ticks = Capture(tables.refresh_ticks, "tick_at")
    Replay(output_dir, messages, ticks).run(
        start_ingest_with_snapshots, tables.track_catalog, shares, snapshots
    )
    return snapshots.read()


SNAPSHOTS_DURING_INGEST_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT as_of, artist, count(DISTINCT created_at) AS total_count
    FROM tick_seconds JOIN link_shares ON {IN_TICK_WINDOW}
    WHERE time_bucket(INTERVAL 30 SECOND, appended_at) + INTERVAL 30 SECOND <= as_of
    GROUP BY ALL)
SELECT as_of AS date, {rank_by(per="as_of")}, artist, total_count FROM totals QUALIFY rank <= 20
"""


def feed_to_leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_QUERY_TIME,
) -> DataFrame:
    """Run the pipeline end to end: publish feed links, ingest them, and return the leaderboard with its total."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    topic = folder_topic(f"{output_dir}/topic")
    shares = get_or_create_share_table(spark, output_dir)
    lines = tables.stream("feed_lines")
    start_publishing(
        lines, topic, f"{output_dir}/publish_checkpoint", trigger=CATCH_UP_TRIGGER
    ).awaitTermination()
    start_ingest(
        topic,
        tables.track_catalog,
        shares,
        f"{output_dir}/ingest_checkpoint",
        CATCH_UP_TRIGGER,
    ).awaitTermination()
    return leaderboard.build_leaderboard_with_total(shares.read_for(as_of), as_of)


FEED_LEADERBOARD_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT artist, count(DISTINCT created_at) AS total_count FROM feed JOIN tracks USING (track_id)
    WHERE lang = 'en' AND {HAS_KEYWORDS} AND artist IS NOT NULL AND {IN_LAST_HOUR} GROUP BY artist)
SELECT {QUERY_DATE} AS date, {rank_by()}, artist, total_count, sum(total_count) OVER ()::BIGINT AS window_total
FROM totals QUALIFY rank <= 20
"""


def posts_to_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Compute the last hour's leaderboard in batch, directly from archived posts and the track catalog."""
    tables = Tables(spark, data_dir)
    return leaderboard.build_leaderboard_from_posts(
        tables.posts, tables.track_catalog, as_of
    )


POSTS_LEADERBOARD_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT artist, count(DISTINCT created_at) AS total_count FROM post_shares
    WHERE lang = 'en' AND {HAS_KEYWORDS} AND {IN_LAST_HOUR} GROUP BY artist)
SELECT {QUERY_DATE} AS date, {rank_by()}, artist, total_count FROM totals QUALIFY rank <= 20
"""


def leaderboard_by_language(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Compute the last hour's leaderboard for each post language, not only English."""
    tables = Tables(spark, data_dir)
    return leaderboard.build_leaderboards_by_language(
        tables.posts, tables.track_catalog, as_of
    )


LEADERBOARD_BY_LANGUAGE_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT coalesce(lang, 'und') AS lang, artist, count(DISTINCT created_at) AS total_count FROM post_shares
    WHERE {HAS_KEYWORDS} AND {IN_LAST_HOUR} GROUP BY 1, 2)
SELECT lang, {rank_by(per="lang")}, artist, total_count FROM totals QUALIFY rank <= 20
"""


def artist_totals_by_range(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_QUERY_TIME,
    ranges: Sequence[int] = (10, 60, 1440),
) -> DataFrame:
    """Sum shares per artist over each trailing window in ``ranges``, given in minutes."""
    return leaderboard.compute_totals_by_range(
        Tables(spark, data_dir).stored_shares, as_of, ranges
    )


ARTIST_TOTALS_BY_RANGE_SQL = f"""{COMMON_CTES}
SELECT range_minutes, artist, sum(count)::BIGINT AS total_count
FROM store JOIN (VALUES (10), (60), (1440)) ranges(range_minutes)
    ON created_at BETWEEN {WINDOW_END} - to_minutes(range_minutes) AND {WINDOW_END}
GROUP BY ALL
"""


def leaderboard_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Compute leaderboard entries, exits and rank changes relative to one hour earlier."""
    return leaderboard.compute_rank_changes(
        Tables(spark, data_dir).stored_shares, as_of
    )


LEADERBOARD_MOVERS_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT hours_ago, artist, sum(count)::BIGINT AS total_count
    FROM store JOIN (VALUES (0), (1)) shifts(hours_ago)
        ON created_at + to_hours(hours_ago) BETWEEN {WINDOW_END} - INTERVAL 1 HOUR AND {WINDOW_END}
    GROUP BY ALL),
ranked AS (SELECT *, {rank_by(per="hours_ago")} FROM totals)
SELECT artist, later.rank AS rank_now, earlier.rank AS rank_before,
    coalesce(later.total_count, 0) AS total_now, coalesce(earlier.total_count, 0) AS total_before,
    CASE WHEN coalesce(rank_before, 21) > 20 THEN 'entered' WHEN coalesce(rank_now, 21) > 20 THEN 'left'
        WHEN rank_now < rank_before THEN 'up' WHEN rank_now > rank_before THEN 'down' ELSE 'same' END AS movement
FROM (FROM ranked WHERE hours_ago = 0) later FULL JOIN (FROM ranked WHERE hours_ago = 1) earlier USING (artist)
WHERE later.rank <= 20 OR earlier.rank <= 20
"""


def leader_minute_series(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return per-minute share counts and running totals for each artist on the leaderboard."""
    return leaderboard.build_minute_series(Tables(spark, data_dir).stored_shares, as_of)


LEADER_MINUTE_SERIES_SQL = f"""{COMMON_CTES},
recent AS (SELECT *, date_trunc('minute', created_at) AS minute_start FROM store WHERE {IN_LAST_HOUR}),
leaders AS (SELECT artist, {rank_by("sum(count) DESC, artist")} FROM recent GROUP BY artist QUALIFY rank <= 20),
grid AS (
    SELECT *, unnest(generate_series({WINDOW_END} - INTERVAL 1 HOUR, {WINDOW_END}, INTERVAL 1 MINUTE)) AS minute_start
    FROM leaders),
series AS (
    SELECT artist, rank, minute_start, coalesce(sum(count), 0)::BIGINT AS minute_count
    FROM grid LEFT JOIN recent USING (artist, minute_start) GROUP BY ALL)
SELECT *, sum(minute_count) OVER (PARTITION BY artist ORDER BY minute_start)::BIGINT AS running_total FROM series
"""


def decayed_artist_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Score artists by exponentially decayed share counts (one-hour half-life) instead of a fixed window."""
    return leaderboard.compute_decayed_scores(
        Tables(spark, data_dir).stored_shares, as_of
    )


DECAYED_ARTIST_SCORES_SQL = f"""{COMMON_CTES}
SELECT artist, sum(count * pow(0.5, epoch({WINDOW_END} - created_at) / 3600)) AS score,
    sum(count)::BIGINT AS total_count, max(created_at) AS last_share
FROM store WHERE created_at <= {WINDOW_END} GROUP BY artist
"""
