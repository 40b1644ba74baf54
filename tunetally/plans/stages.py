"""Debugging jobs that run each stage of the main pipeline over a full table to inspect its output on real data.

When a total looks wrong, use these to find the stage that dropped or modified a post or message.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from tunetally.functions.lists import primary_artist
from tunetally.functions.times import format_iso_timestamp, parse_created_at
from tunetally.functions.urls import extract_track_id
from tunetally.functions.window import LAST_HOUR
from tunetally.operators import feed, leaderboard, shares
from tunetally.plans.common import (
    DEFAULT_QUERY_TIME,
    resolve_output_folder,
    get_or_create_share_table,
    seed_share_table,
)
from tunetally.plans.sql_terms import (
    HAS_KEYWORDS,
    IN_LAST_HOUR,
    QUERY_DATE,
    COMMON_CTES,
    rank_by,
)
from tunetally.sources.catalog import read_catalog
from tunetally.sources.share_table import ShareTable
from tunetally.sources.tables import Tables
from tunetally.sources.topics import (
    captured_topic,
    folder_topic,
    read_messages,
    read_posts,
    write_messages,
)

_POST_COLUMNS = ("post_id", "lang", "text")


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.decode_links(Tables(spark, data_dir).link_messages).select(
        "message_id", "created_at", "expanded_url"
    )


def raw_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed lines as received by the publishing job."""
    return read_posts(spark, captured_topic(Tables(spark, data_dir).path("feed_lines")))


RAW_FEED_LINES_SQL = "SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, value FROM feed_lines"


def decoded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record type and scalar fields of each feed line, without further parsing."""
    decoded_df = feed.decode_posts(Tables(spark, data_dir).feed_lines)
    return decoded_df.select(
        "line_id", "kind", "post_id", "user_id", "created_at", "lang", "text", "missed"
    )


DECODED_POSTS_SQL = f"""{COMMON_CTES}
SELECT line_id, kind, post_id, user_id, time_text AS created_at, lang, text, missed FROM feed
"""


def posts_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that pass the keyword filter."""
    return feed.filter_keywords(Tables(spark, data_dir).posts).select(*_POST_COLUMNS)


POSTS_WITH_KEYWORDS_SQL = (
    f"{COMMON_CTES} SELECT post_id, lang, text FROM archive WHERE {HAS_KEYWORDS}"
)


def posts_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that pass the language filter."""
    return feed.filter_language(Tables(spark, data_dir).posts).select(*_POST_COLUMNS)


POSTS_IN_LANGUAGE_SQL = "SELECT post_id, lang, text FROM posts WHERE lang = 'en'"


def posts_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that have at least one URL entity."""
    return feed.filter_has_url(Tables(spark, data_dir).posts).select(*_POST_COLUMNS)


POSTS_WITH_LINKS_SQL = (
    "SELECT post_id, lang, text FROM posts WHERE len(entities.urls) > 0"
)


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp string and first URL of each archived post that has a URL entity."""
    return feed.project_first_url(
        feed.filter_has_url(Tables(spark, data_dir).posts), "post_id"
    )


FIRST_LINKS_SQL = f"{COMMON_CTES} SELECT post_id, time_text AS created_at, expanded_url FROM archive WHERE url_count > 0"


def encoded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized link message for each post that has a URL entity."""
    return feed.encode_links(first_links(spark, data_dir), "post_id")


ENCODED_LINKS_SQL = f"""{COMMON_CTES}
SELECT post_id, json_object('created_at', time_text, 'expanded_url', expanded_url)::VARCHAR AS value
FROM archive WHERE url_count > 0
"""


def republished_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the links of matching archived posts to a topic in one batch, and return the decoded messages."""
    topic = folder_topic(f"{resolve_output_folder(spark, output)}/topic")
    write_messages(
        feed.encode_links(
            feed.project_first_url(feed.select_posts(Tables(spark, data_dir).posts))
        ),
        topic,
    )
    return shares.decode_links(read_messages(spark, topic)).select(
        "created_at", "expanded_url"
    )


REPUBLISHED_LINKS_SQL = f"""{COMMON_CTES}
SELECT time_text AS created_at, expanded_url FROM archive WHERE lang = 'en' AND url_count > 0 AND {HAS_KEYWORDS}
"""


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw topic messages as received by the ingest job."""
    return read_messages(
        spark, captured_topic(Tables(spark, data_dir).path("link_messages"))
    )


RAW_MESSAGES_SQL = "SELECT message_id, appended_at AT TIME ZONE 'UTC' AS appended_at, value FROM link_messages"


def decoded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp string and URL, with a flag for whether it could be decoded."""
    return shares.decode_links(Tables(spark, data_dir).link_messages).drop(
        "appended_at", "value"
    )


DECODED_LINKS_SQL = f"{COMMON_CTES} SELECT message_id, readable, time_text AS created_at, expanded_url FROM links"


def url_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived post's first URL and the track ID extracted from it."""
    track_id = extract_track_id(col("expanded_url")).alias("track_id")
    return first_links(spark, data_dir).select("post_id", "expanded_url", track_id)


URL_TRACK_IDS_SQL = f"{COMMON_CTES} SELECT post_id, expanded_url, track_id FROM archive WHERE url_count > 0"


def message_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp string and track ID (null for non-track links)."""
    return shares.project_track(_links(spark, data_dir))


MESSAGE_TRACKS_SQL = (
    f"{COMMON_CTES} SELECT message_id, time_text AS created_at, track_id FROM links"
)


def track_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that link to a track."""
    return shares.filter_tracks(message_tracks(spark, data_dir))


TRACK_LINKS_SQL = f"{MESSAGE_TRACKS_SQL} WHERE track_id IS NOT NULL"


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp string and the timestamp parsed from it."""
    raw_timestamp = col("created_at")
    parsed_timestamp = parse_created_at(raw_timestamp).alias("created_at")
    return _links(spark, data_dir).select(
        "message_id", raw_timestamp.alias("time_text"), parsed_timestamp
    )


PARSED_TIMES_SQL = f"{COMMON_CTES} SELECT message_id, time_text, created_at FROM links"


def checked_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that catalog track IDs are unique, then explode the artist credits with their positions."""
    catalog_df = read_catalog(spark, Tables(spark, data_dir).path("track_catalog"))
    credits_df = catalog_df.select(
        "track_id", "title", posexplode_outer("artists").alias("position", "credit")
    )
    return credits_df.select(
        "track_id", "title", "position", "credit.id", "credit.name"
    )


CHECKED_CATALOG_SQL = """
SELECT track_id, title, position::INT AS position, artists[position + 1].id AS id, artists[position + 1].name AS name
FROM (SELECT *, unnest(if(len(artists) > 0, range(len(artists)), [NULL])) AS position FROM track_catalog)
"""


def track_first_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog track's primary artist, to whom its shares are attributed."""
    return Tables(spark, data_dir).track_catalog.select(
        "track_id", primary_artist(col("artists")).alias("artist")
    )


TRACK_FIRST_ARTISTS_SQL = (
    "SELECT track_id, artists[1].name AS artist FROM track_catalog"
)


def looked_up_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join track links to the catalog to add the artist (null if the catalog has none)."""
    enriched_df = shares.lookup_artist(
        track_links(spark, data_dir), Tables(spark, data_dir).track_catalog
    )
    return enriched_df.select("message_id", "created_at", "track_id", "artist")


LOOKED_UP_LINKS_SQL = f"""{COMMON_CTES}
SELECT message_id, time_text AS created_at, track_id, artist FROM links LEFT JOIN tracks USING (track_id)
WHERE track_id IS NOT NULL
"""


def resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track links with a non-null artist."""
    return shares.filter_resolved(looked_up_links(spark, data_dir))


RESOLVED_LINKS_SQL = f"{LOOKED_UP_LINKS_SQL} AND artist IS NOT NULL"


def share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per share in the topic, before deduplication by artist and second."""
    return shares.to_shares(
        shares.parse_and_filter_times(resolved_links(spark, data_dir))
    )


SHARE_ROWS_SQL = f"{COMMON_CTES} SELECT created_at, artist, 1 AS count FROM link_shares"


def distinct_share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's shares, deduplicated by artist and second."""
    return shares.distinct_shares(
        _links(spark, data_dir), Tables(spark, data_dir).track_catalog
    )


DISTINCT_SHARE_ROWS_SQL = (
    f"{COMMON_CTES} SELECT DISTINCT created_at, artist, 1 AS count FROM link_shares"
)


def adopted_share_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the database and table over existing share files, and count the rows per hour with SQL."""
    output_dir = resolve_output_folder(spark, output)
    ShareTable(spark, f"{output_dir}/shares").insert_new(
        Tables(spark, data_dir).stored_shares
    )
    return spark.sql(
        f"SELECT share_hour, count(*) AS row_count FROM {get_or_create_share_table(spark, output_dir).name} GROUP BY 1"
    )


ROWS_PER_HOUR_SQL = f"""{COMMON_CTES}
SELECT floor(epoch(created_at) / 3600)::BIGINT AS share_hour, count(*) AS row_count FROM store GROUP BY 1
"""


def upserted_share_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the entire topic into the stored shares in one batch, and return the resulting table."""
    table = ShareTable(spark, f"{resolve_output_folder(spark, output)}/shares")
    table.insert_new(Tables(spark, data_dir).stored_shares)
    table.upsert(distinct_share_rows(spark, data_dir))
    return table.read()


def stored_share_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all rows from the share table's current files."""
    table = ShareTable(spark, f"{resolve_output_folder(spark, output)}/shares")
    return seed_share_table(table, Tables(spark, data_dir)).read()


STORED_SHARE_ROWS_SQL = f"{COMMON_CTES} FROM store"


def share_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored share's timestamp and the ISO 8601 string used in exports."""
    return Tables(spark, data_dir).stored_shares.select(
        "artist", "created_at", format_iso_timestamp("created_at").alias("iso")
    )


SHARE_TIMES_AS_TEXT_SQL = f"""{COMMON_CTES}
SELECT artist, created_at, strftime(created_at, '%Y-%m-%dT%H:%M:%S+00:00') AS iso FROM store
"""


def windows_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's window bounds as of each message's arrival time."""
    window_start, window_end = LAST_HOUR.bounds(col("appended_at"))
    messages_df = Tables(spark, data_dir).link_messages
    return messages_df.select(
        "message_id",
        window_start.alias("first_second"),
        window_end.alias("last_second"),
    )


WINDOWS_ON_ARRIVAL_SQL = f"""{COMMON_CTES}
SELECT message_id, date_trunc('second', appended_at) - INTERVAL 3630 SECOND AS first_second,
    date_trunc('second', appended_at) - INTERVAL 30 SECOND AS last_second
FROM links
"""


def shares_in_window(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return the stored shares within the dashboard's window at the query time."""
    return leaderboard.filter_trailing_window(
        Tables(spark, data_dir).stored_shares, as_of
    )


SHARES_IN_WINDOW_SQL = f"{COMMON_CTES} FROM store WHERE {IN_LAST_HOUR}"

_WINDOW_TOTALS = f"(SELECT artist, sum(count)::BIGINT AS total_count FROM store WHERE {IN_LAST_HOUR} GROUP BY artist)"


def totals_in_window(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return each artist's total in the window, before the top-N limit is applied."""
    return leaderboard.compute_artist_totals(shares_in_window(spark, data_dir, as_of))


TOTALS_IN_WINDOW_SQL = f"{COMMON_CTES} FROM {_WINDOW_TOTALS}"


def stamped_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return each artist's total in the window, with the query time as the snapshot date."""
    return leaderboard.add_snapshot_date(
        totals_in_window(spark, data_dir, as_of), as_of
    )


STAMPED_TOTALS_SQL = (
    f"{COMMON_CTES} SELECT {QUERY_DATE} AS date, * FROM {_WINDOW_TOTALS}"
)


def all_time_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most shared artists of all time, with no window filter."""
    return leaderboard.get_top_artists(
        leaderboard.compute_artist_totals(Tables(spark, data_dir).stored_shares)
    )


ALL_TIME_TOP_ARTISTS_SQL = f"""
SELECT {rank_by()}, * FROM (SELECT artist, sum(count)::BIGINT AS total_count FROM stored_shares GROUP BY artist)
QUALIFY rank <= 20
"""


def total_in_window(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return the total share count across all artists in the window."""
    return leaderboard.compute_total_shares(totals_in_window(spark, data_dir, as_of))


TOTAL_IN_WINDOW_SQL = f"{COMMON_CTES} SELECT coalesce(sum(total_count), 0)::BIGINT AS total FROM {_WINDOW_TOTALS}"
