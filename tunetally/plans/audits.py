"""Audit reports on records excluded by the counting rules and on message arrival delays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import audits, delays
from tunetally.plans.common import DEFAULT_QUERY_TIME
from tunetally.plans.sql_terms import (
    HAS_KEYWORDS,
    IN_LAST_HOUR,
    COMMON_CTES,
    track_id_of,
)
from tunetally.sources.tables import Tables


def feed_funnel_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Count the records remaining after each pipeline stage, from raw feed lines to the dashboard total."""
    tables = Tables(spark, data_dir)
    return audits.feed_funnel(tables.feed_lines, tables.track_catalog, as_of)


FEED_FUNNEL_COUNTS_SQL = f"""{COMMON_CTES},
matching AS (FROM feed LEFT JOIN tracks USING (track_id) WHERE readable AND {HAS_KEYWORDS}),
english AS (FROM matching WHERE lang = 'en'),
timed AS (SELECT artist, created_at FROM english WHERE artist IS NOT NULL AND created_at IS NOT NULL),
pairs AS (SELECT DISTINCT * FROM timed)
SELECT 1 AS step, 'lines' AS stage, count(*) AS remaining FROM feed
UNION ALL SELECT 2, 'readable', count(*) FROM feed WHERE readable
UNION ALL SELECT 3, 'keywords', count(*) FROM matching
UNION ALL SELECT 4, 'language', count(*) FROM english
UNION ALL SELECT 5, 'has_url', count(*) FROM english WHERE url_count > 0
UNION ALL SELECT 6, 'track', count(track_id) FROM english
UNION ALL SELECT 7, 'artist', count(artist) FROM english
UNION ALL SELECT 8, 'time', count(*) FROM timed
UNION ALL SELECT 9, 'stored', count(*) FROM pairs
UNION ALL SELECT 10, 'window', count(*) FROM pairs WHERE {IN_LAST_HOUR}
"""


def same_second_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's undercount caused by deduplicating shares within the same second."""
    tables = Tables(spark, data_dir)
    return audits.same_second_loss(tables.link_messages, tables.track_catalog)


SAME_SECOND_LOSS_SQL = f"""{COMMON_CTES}
SELECT artist, sum(n)::BIGINT AS shares, count(*) AS stored_rows, sum(n - 1)::BIGINT AS lost,
    first(created_at ORDER BY n DESC, created_at) AS peak_second, max(n) AS peak_shares
FROM (SELECT artist, created_at, count(*) AS n FROM link_shares GROUP BY ALL) GROUP BY artist
"""


def all_credits_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's undercount caused by counting only a post's first link and a track's first credit."""
    tables = Tables(spark, data_dir)
    return audits.credit_totals(tables.posts, tables.track_catalog)


ALL_CREDITS_TOTALS_SQL = f"""{COMMON_CTES},
linked AS (SELECT post_id, {track_id_of("url")} AS track_id FROM (SELECT post_id, unnest(urls) AS url FROM archive)),
credited AS (
    SELECT post_id, unnest([entry.name FOR entry IN artists]) AS artist FROM linked JOIN tracks USING (track_id)),
anyhow AS (SELECT artist, count(DISTINCT post_id) AS all_posts FROM credited WHERE artist IS NOT NULL GROUP BY artist),
firsts AS (SELECT artist, count(DISTINCT post_id) AS n FROM archive JOIN tracks USING (track_id) GROUP BY artist)
SELECT artist, all_posts, coalesce(n, 0) AS first_posts, all_posts - first_posts AS missed_posts
FROM anyhow LEFT JOIN firsts USING (artist)
"""


def link_target_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all posted links by host and page type, to show which ones the track filter includes and excludes."""
    return audits.link_targets(Tables(spark, data_dir).posts)


LINK_TARGET_BREAKDOWN_SQL = f"""{COMMON_CTES},
entries AS (
    SELECT unnest(urls) AS url, generate_subscripts(urls, 1) AS position
    FROM (SELECT DISTINCT post_id, urls FROM archive)),
parts AS (
    SELECT *, split_part(split_part(url, '?', 1), '#', 1) AS cut,
        if(contains(cut, '://'), cut[instr(cut, '://') + 3:], '') AS rest
    FROM entries WHERE url IS NOT NULL)
SELECT lower(split_part(split_part(rest, '/', 1), ':', 1)) AS host, split_part(rest, '/', 2) AS section,
    count(*) AS links, count(*) FILTER (position = 1) AS first_links,
    count(*) FILTER (contains(url, 'track/')) AS track_links
FROM parts GROUP BY 1, 2
"""


def arrival_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize topic arrival delays by hour, counting messages that exceed the dashboard's lag or miss its window."""
    return delays.summarize_delays_by_hour(Tables(spark, data_dir).link_messages)


ARRIVAL_DELAY_BY_HOUR_SQL = f"""{COMMON_CTES}
SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 30) AS over_lag, count(*) FILTER (delay > 3630) AS over_window,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay, max(delay) AS max_delay
FROM (SELECT *, date_diff('second', created_at, appended_at) AS delay FROM links WHERE created_at IS NOT NULL)
GROUP BY 1
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily tail quantiles of arrival delay, to tune the dashboard's lag and the allowed lateness."""
    return delays.estimate_delay_quantiles(Tables(spark, data_dir).link_messages)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly artist totals that changed after publication because of late-arriving messages."""
    tables = Tables(spark, data_dir)
    return delays.find_restated_totals(tables.link_messages, tables.track_catalog)


LATE_DATA_RESTATEMENT_SQL = f"""{COMMON_CTES},
arrivals AS (
    SELECT date_trunc('hour', created_at) AS hour_start, artist, min(appended_at) AS arrival
    FROM link_shares GROUP BY artist, created_at)
SELECT hour_start, artist, count(*) FILTER (arrival <= hour_start + INTERVAL 3630 SECOND) AS published_total,
    count(*) AS final_total, max(arrival) AS settled_at
FROM arrivals GROUP BY hour_start, artist HAVING published_total <> final_total
"""
