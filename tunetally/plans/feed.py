"""Jobs on the raw feed and on archived posts: decoding, publishing, routing, archiving and monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunetally.functions.urls import first_url
from tunetally.operators.feed import (
    CORRUPT,
    decode_posts,
    describe_lines,
    encode_links,
    route_posts,
)
from tunetally.operators.shares import decode_links
from tunetally.plans.common import resolve_output_folder
from tunetally.plans.sql_terms import HAS_KEYWORDS, COMMON_CTES, words_of
from tunetally.settings import LANGUAGES, PHRASES
from tunetally.sources.keyed_table import KeyedTable
from tunetally.sources.tables import Tables
from tunetally.sources.topics import folder_topic, read_messages
from tunetally.sources.versions import publish
from tunetally.streaming.feed import (
    FEED_HEALTH_LAYOUT,
    FEED_QUARANTINE_LAYOUT,
    POST_ARCHIVE_LAYOUT,
    start_archiving,
    start_health_monitor,
    start_publishing,
)
from tunetally.streaming.queries import CATCH_UP_TRIGGER
from tunetally.streaming.replay import Capture, Replay


def decode_feed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify feed lines as posts, notices, keep-alives or corrupt records, and quarantine the corrupt ones."""
    output_dir = resolve_output_folder(spark, output)
    lines = publish(
        describe_lines(decode_posts(Tables(spark, data_dir).feed_lines)),
        f"{output_dir}/lines",
    )
    publish(
        lines.filter(col("kind") == CORRUPT).select("line_id", "corrupt_record"),
        f"{output_dir}/quarantine",
    )
    return lines


DECODE_FEED_LINES_SQL = f"""{COMMON_CTES}
SELECT line.line_id, line.kind, post.post_id, post.user_id, post.created_at, post.text, post.lang, post.url_count,
    post.expanded_url AS first_url, CASE WHEN line.kind = 'corrupt' THEN line.value END AS corrupt_record
FROM feed line LEFT JOIN (FROM feed WHERE kind = 'post') post USING (line_id)
"""


def publish_links_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
) -> DataFrame:
    """Publish each matching post's timestamp and first URL to a topic, and return the decoded messages."""
    output_dir = resolve_output_folder(spark, output)
    topic = folder_topic(f"{output_dir}/topic")
    lines = Tables(spark, data_dir).stream("feed_lines")
    start_publishing(
        lines, topic, f"{output_dir}/checkpoint", phrases, languages, CATCH_UP_TRIGGER
    ).awaitTermination()
    return decode_links(read_messages(spark, topic)).select(
        "created_at", "expanded_url"
    )


PUBLISHED_LINKS_SQL = f"""{COMMON_CTES}
SELECT time_text AS created_at, expanded_url FROM feed WHERE lang = 'en' AND url_count > 0 AND {HAS_KEYWORDS}
"""


def route_posts_to_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match archived posts against each topic's filter, and write their links partitioned by topic."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    routed_posts = publish(
        route_posts(tables.posts, tables.feed_filters), f"{output_dir}/routed"
    )
    publish(
        encode_links(routed_posts, "topic"),
        f"{output_dir}/topics",
        "text",
        partition_by=["topic"],
    )
    return routed_posts


ROUTE_POSTS_TO_TOPICS_SQL = f"""{COMMON_CTES},
phrases AS (
    SELECT topic, {words_of("phrase")} AS wanted FROM (SELECT topic, unnest(phrases) AS phrase FROM feed_filters)),
matches AS (
    SELECT DISTINCT topic, post_id FROM archive JOIN phrases ON len(wanted) > 0 AND list_has_all(words, wanted))
SELECT topic, post_id, time_text AS created_at, expanded_url
FROM archive JOIN matches USING (post_id) JOIN feed_filters USING (topic)
WHERE url_count > 0 AND (coalesce(len(languages), 0) = 0 OR list_contains(languages, lang))
"""


def archive_posts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive deduplicated feed posts, partitioned by arrival date, for later backfills."""
    output_dir = resolve_output_folder(spark, output)
    archive = KeyedTable(spark, f"{output_dir}/archive", POST_ARCHIVE_LAYOUT)
    quarantine = KeyedTable(spark, f"{output_dir}/quarantine", FEED_QUARANTINE_LAYOUT)
    Replay(output_dir, Capture(Tables(spark, data_dir).feed_lines, "received_at")).run(
        start_archiving, archive, quarantine
    )
    url = first_url(col("entities")).alias("first_url")
    return archive.read().select(
        "post_id", "received_at", "user_id", "created_at", "lang", url
    )


ARCHIVED_POSTS_SQL = f"""{COMMON_CTES}
SELECT post_id, received_at, user_id, time_text AS created_at, lang, expanded_url AS first_url
FROM feed WHERE kind = 'post'
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) = 1
"""


def feed_health_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-minute counts of feed lines by kind and of posts the source reported as undelivered."""
    output_dir = resolve_output_folder(spark, output)
    health_metrics = KeyedTable(spark, f"{output_dir}/health", FEED_HEALTH_LAYOUT)
    lines = Tables(spark, data_dir).stream("feed_lines")
    start_health_monitor(
        lines, health_metrics, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
    ).awaitTermination()
    return health_metrics.read()


FEED_HEALTH_SQL = f"""{COMMON_CTES}
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_lines,
    count(*) FILTER (kind = 'post') AS n_posts, count(*) FILTER (kind = 'notice') AS n_notices,
    count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'corrupt') AS n_corrupt,
    coalesce(sum(missed) FILTER (kind = 'notice'), 0)::BIGINT AS n_missed
FROM feed GROUP BY 1
"""
