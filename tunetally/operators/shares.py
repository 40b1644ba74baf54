"""Transform link messages into shares. A share is a track link with a valid timestamp and a known artist."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, substring_index, when

from tunetally import schemas
from tunetally.functions.lists import primary_artist
from tunetally.functions.times import parse_created_at
from tunetally.functions.urls import extract_track_id
from tunetally.operators.decoding import with_columns_evaluated_once, decode_json
from tunetally.operators.feed import project_first_url

SHARE_OUTCOME = "share"

# Match the usual publisher format: exactly these two fields, in printable ASCII without escapes.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(32, 127) if chr(code) not in '"\\'
)
_PLAIN_STRING = f'"[{re.escape(_PLAIN_CHARACTERS)}]*"'
_PLAIN_MESSAGE = (
    rf'\A\{{"created_at": ?{_PLAIN_STRING}, ?"expanded_url": ?{_PLAIN_STRING}\}}\z'
)


def decode_links(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON ``value`` into columns, which are null when ``readable`` is false.

    Decoding dominates the cost of most jobs on the topic, so messages in the usual format take a fast path
    that extracts the fields as substrings. All other messages fall back to the JSON parser.
    """
    value = col("value")
    is_plain = col("is_plain")

    def extract_field(name: str, closing_quote_number: int) -> Column:
        fast_path_value = substring_index(
            substring_index(value, '"', closing_quote_number), '"', -1
        )
        return (
            when(is_plain, fast_path_value).otherwise(col("document")[name]).alias(name)
        )

    flagged = messages.withColumn(
        "is_plain", value.rlike(_PLAIN_MESSAGE).eqNullSafe(True)
    )
    decoded = decode_json(
        flagged.withColumn("unusual", when(~is_plain, value)),
        "unusual",
        schemas.LINK_DOCUMENT,
    )
    is_readable = (is_plain | col("document").isNotNull()).alias("readable")
    return decoded.select(
        *messages.columns,
        is_readable,
        extract_field("created_at", 4),
        extract_field("expanded_url", 8),
    )


def project_track(links: DataFrame) -> DataFrame:
    """Replace each link's URL with its ``track_id``, which is null for non-track links."""
    return with_columns_evaluated_once(
        links, track_id=extract_track_id(col("expanded_url"))
    ).drop("expanded_url")


def filter_tracks(tracks: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``track_id``. Empty IDs are kept but have no match in the catalog."""
    return tracks.filter(col("track_id").isNotNull())


def extract_nonempty_track_links(messages: DataFrame) -> DataFrame:
    """Return messages that link to a non-empty track ID, without validating their timestamps."""
    return project_track(decode_links(messages)).filter(col("track_id") != "")


def parse_times(df: DataFrame) -> DataFrame:
    """Parse ``created_at`` into a timestamp with second precision, or null if it is invalid."""
    return with_columns_evaluated_once(
        df, created_at=parse_created_at(col("created_at"))
    )


def parse_and_filter_times(df: DataFrame) -> DataFrame:
    """Parse ``created_at`` and keep the rows where it is valid."""
    return parse_times(df).filter(col("created_at").isNotNull())


def extract_timestamped_tracks(links: DataFrame) -> DataFrame:
    """Return links with a ``track_id`` and a valid parsed timestamp. These are shares if their artist resolves."""
    return parse_and_filter_times(filter_tracks(project_track(links)))


def project_track_artists(catalog: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project the catalog to ``track_id``, ``artist`` and ``extra_cols`` before a join."""
    return catalog.select(
        "track_id", primary_artist(col("artists")).alias("artist"), *extra_cols
    )


def project_first_credits(catalog: DataFrame) -> DataFrame:
    """Prune the catalog to the fields ``lookup_artist`` needs: the track ID and the first credited artist's name."""
    return project_track_artists(catalog).select(
        "track_id", array(struct(col("artist").alias("name"))).alias("artists")
    )


def lookup_artist(
    tracks: DataFrame, catalog: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Left join the catalog to add each track's ``artist`` and ``extra_cols``, which are null where missing.

    The catalog grows with the data, so there is no broadcast hint. Spark broadcasts it while it is small,
    and otherwise uses a shuffle join and splits the skewed partitions of popular tracks.
    """
    return tracks.join(project_track_artists(catalog, *extra_cols), "track_id", "left")


def filter_resolved(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``artist``. An empty string is a valid name."""
    return df.filter(col("artist").isNotNull())


def resolve_artists(
    tracks: DataFrame, catalog: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Look up each track's ``artist`` and drop rows without one."""
    return filter_resolved(lookup_artist(tracks, catalog, *extra_cols))


def to_shares(resolved: DataFrame) -> DataFrame:
    """Project rows to the share table schema: timestamp, artist and a count of 1."""
    return resolved.select("created_at", "artist", lit(1).alias("count"))


def dedupe_shares(shares: DataFrame) -> DataFrame:
    """Deduplicate by artist and second. Counts are not summed, as the table only records that a share occurred."""
    return shares.groupBy("created_at", "artist").agg(F.max("count").alias("count"))


def deduplicate_track_seconds(tracks: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by track, second and ``extra_keys`` to limit join skew from popular tracks."""
    return tracks.select(*extra_keys, "track_id", "created_at").distinct()


def tracks_to_shares(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert timestamped tracks to deduplicated share table rows."""
    return dedupe_shares(to_shares(resolve_artists(tracks, catalog)))


def distinct_shares(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert links to deduplicated share table rows."""
    return tracks_to_shares(
        deduplicate_track_seconds(extract_timestamped_tracks(links)), catalog
    )


def aggregate_share_arrivals(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate timestamped tracks by artist and second into a ``shares`` count and the earliest ``appended_at``."""
    per_track = tracks.groupBy("track_id", "created_at").agg(
        count("*").alias("shares"), F.min("appended_at").alias("appended_at")
    )
    return (
        resolve_artists(per_track, catalog)
        .groupBy("artist", "created_at")
        .agg(F.sum("shares").alias("shares"), F.min("appended_at").alias("appended_at"))
    )


def extract_account_shares(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract shares from posts with a ``user_id``, regardless of language or text. Duplicates are kept."""
    links = project_first_url(
        posts.filter(col("user_id").isNotNull()), "post_id", "user_id", "parent_id"
    )
    return resolve_artists(extract_timestamped_tracks(links), catalog)


def classify_messages(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each message's track, artist and timestamp where available, and its ``outcome``: ``share``, or
    the first reason the ingest job would drop it."""
    tracks = parse_times(project_track(decode_links(messages)))
    outcome = (
        when(~col("readable"), "unreadable")
        .when(col("track_id").isNull(), "no_track")
        .when(col("listed").isNull(), "unknown_track")
        .when(col("artist").isNull(), "no_artist")
        .when(col("created_at").isNull(), "bad_time")
        .otherwise(SHARE_OUTCOME)
    )
    enriched = lookup_artist(tracks, catalog, lit(True).alias("listed"))
    return enriched.select(
        *messages.columns, outcome.alias("outcome"), "track_id", "artist", "created_at"
    )
