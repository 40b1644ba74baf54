"""Jobs that build, update and audit the track catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tunetally import schemas
from tunetally.functions.lists import entry_count, primary_artist
from tunetally.operators import catalog
from tunetally.operators.shares import (
    decode_links,
    tracks_to_shares,
    extract_timestamped_tracks,
    deduplicate_track_seconds,
)
from tunetally.plans.common import resolve_output_folder
from tunetally.plans.sql_terms import COMMON_CTES
from tunetally.sources.catalog import write_catalog
from tunetally.sources.share_table import ShareTable
from tunetally.sources.tables import Tables
from tunetally.sources.versions import publish
from tunetally.sources.workspace import materialize


def load_track_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a catalog from raw responses, quarantining failed calls and tracks with conflicting responses."""
    folder = resolve_output_folder(spark, output)
    is_valid = col("good")
    is_accepted = col("accepted")
    decoded = catalog.decode_responses(Tables(spark, data_dir).track_responses)
    responses = materialize(decoded.withColumn("body", when(~is_valid, col("body"))))
    publish(
        responses.filter(~is_valid).select(*schemas.TRACK_RESPONSES.names),
        f"{folder}/failed_responses",
    )
    tracks = materialize(catalog.check_credit_consistency(responses.filter(is_valid)))
    publish(
        tracks.filter(~is_accepted).select("track_id", "responses", "versions"),
        f"{folder}/conflicts",
    )
    write_catalog(tracks.filter(is_accepted), f"{folder}/catalog")
    artist = when(is_accepted, primary_artist(col("artists"))).alias("artist")
    return tracks.select("track_id", "responses", "versions", "accepted", artist)


REVIEWED_TRACKS_SQL = f"""{COMMON_CTES}
SELECT track_id, responses, versions, versions = 1 AS accepted, CASE WHEN versions = 1 THEN name END AS artist
FROM (
    SELECT track_id, count(*) AS responses, min(artist) AS name,
        count(DISTINCT coalesce([[entry.id, entry.name] FOR entry IN artists], [])) AS versions
    FROM answers GROUP BY track_id)
"""


def merge_catalog_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each track's latest valid response, publish the catalog, and return each track's merge outcome."""
    tables = Tables(spark, data_dir)
    merged = catalog.upsert_catalog(tables.track_catalog, tables.track_responses)
    artists = col("artists")
    return publish(merged, f"{resolve_output_folder(spark, output)}/catalog").select(
        "track_id",
        "title",
        primary_artist(artists).alias("artist"),
        entry_count(artists).alias("credits"),
        "origin",
    )


MERGED_CATALOG_SQL = f"""{COMMON_CTES}
SELECT track_id, title, artist, coalesce(len(artists), 0)::INT AS credits,
    if(track_id IN (SELECT track_id FROM tracks), 'updated', 'inserted') AS origin
FROM latest_answers
UNION ALL
SELECT track_id, title, artist, coalesce(len(artists), 0)::INT, 'kept' FROM tracks ANTI JOIN answers USING (track_id)
"""


def unresolved_track_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List linked tracks with no resolved artist and their dropped message counts, so that they can be fetched."""
    tables = Tables(spark, data_dir)
    return catalog.find_unresolved_tracks(
        tables.link_messages, tables.track_catalog, tables.track_responses
    )


UNRESOLVED_TRACK_WORKLIST_SQL = f"""{COMMON_CTES},
last_calls AS (
    SELECT track_id, status AS last_status FROM track_responses
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT track_id, if(listed, 'no_artist', 'unknown_track') AS reason, count(*) AS messages,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen, last_status
FROM links LEFT JOIN tracks USING (track_id) LEFT JOIN last_calls USING (track_id)
WHERE track_id <> '' AND artist IS NULL GROUP BY ALL
"""


def replay_after_catalog_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add missing tracks to the catalog, replay the topic into the share table, and return the recovered shares."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    tracks = materialize(
        deduplicate_track_seconds(
            extract_timestamped_tracks(decode_links(tables.link_messages))
        )
    )
    table = ShareTable(spark, f"{folder}/shares")
    table.upsert(tracks_to_shares(tracks, tables.track_catalog))
    updated_catalog = write_catalog(
        catalog.insert_missing_tracks(tables.track_catalog, tables.track_responses),
        f"{folder}/catalog",
    )
    replayed = tracks_to_shares(tracks, updated_catalog)
    recovered = materialize(
        replayed.join(table.read(), ["artist", "created_at"], "left_anti")
    )
    table.upsert(recovered)
    return recovered.select(*schemas.SHARES.names)


RECOVERED_SHARES_SQL = f"""{COMMON_CTES}
SELECT created_at, artist, 1 AS count
FROM links JOIN (FROM latest_answers ANTI JOIN tracks USING (track_id)) USING (track_id)
WHERE artist IS NOT NULL AND created_at IS NOT NULL
EXCEPT
SELECT created_at, artist, 1 FROM link_shares
"""


def artist_at_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each track link using the metadata as of its arrival time, reproducing a live lookup."""
    tables = Tables(spark, data_dir)
    return catalog.lookup_artists_as_of_arrival(
        tables.link_messages, tables.track_catalog, tables.track_responses
    )


ARTIST_AT_ARRIVAL_TIME_SQL = f"""{COMMON_CTES}
SELECT message_id, links.track_id, if(response_id IS NULL, tracks.artist, answers.artist) AS artist,
    CASE WHEN response_id IS NOT NULL THEN 'response' WHEN listed THEN 'catalog' ELSE 'none' END AS origin
FROM links LEFT JOIN tracks USING (track_id)
    LEFT JOIN answers ON answers.track_id = links.track_id AND fetched_at <= appended_at
WHERE links.track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def track_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each track's artist name, since renames split an artist's totals."""
    return catalog.build_artist_history(Tables(spark, data_dir).track_responses)


TRACK_ARTIST_HISTORY_SQL = f"""{COMMON_CTES},
kept AS (FROM answers QUALIFY response_id = max(response_id) OVER (PARTITION BY track_id, fetched_at)),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY track_id, artist ORDER BY fetched_at) AS run
    FROM kept),
periods AS (
    SELECT track_id, artist, min(fetched_at) AS valid_from, count(*) AS responses
    FROM runs GROUP BY track_id, artist, run)
SELECT track_id, valid_from, lead(valid_from) OVER (PARTITION BY track_id ORDER BY valid_from) AS valid_to,
    artist, responses
FROM periods
"""


def lookup_failure_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each track's runs of consecutive lookup failures and how many links a live lookup dropped in each."""
    tables = Tables(spark, data_dir)
    return catalog.find_failure_runs(tables.track_responses, tables.link_messages)


LOOKUP_FAILURE_LOSSES_SQL = f"""{COMMON_CTES},
calls AS (
    SELECT response_id, track_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status,
        response_id IN (SELECT response_id FROM answers) AS good
    FROM track_responses),
followed AS (
    SELECT *, min({{'time': fetched_at, 'id': response_id}}) FILTER (good)
        OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) AS recovery
    FROM calls),
runs AS (
    SELECT track_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
        min(fetched_at) AS failed_from, min(recovery.time) AS recovered_at, count(*) AS attempts,
        last(status ORDER BY fetched_at, response_id) AS last_status
    FROM followed WHERE NOT good GROUP BY track_id, recovery)
SELECT runs.*, count(message_id) AS messages
FROM runs LEFT JOIN links ON links.track_id = runs.track_id
    AND appended_at >= failed_from AND appended_at < coalesce(recovered_at, 'infinity')
GROUP BY ALL
"""


def namesake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name collisions that merge distinct artists on the leaderboard, and split their shares by artist ID."""
    tables = Tables(spark, data_dir)
    return catalog.namesakes(tables.track_catalog, decode_links(tables.link_messages))


NAMESAKE_ARTISTS_SQL = f"""{COMMON_CTES},
per_id AS (
    SELECT tracks.artist, tracks.artists[1].id AS artist_id, count(DISTINCT track_id) AS tracks,
        count(message_id) AS shares
    FROM tracks LEFT JOIN link_shares USING (track_id)
    WHERE tracks.artist IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL)
SELECT artist, artist_id, count(*) OVER (PARTITION BY artist) AS namesakes, tracks, shares
FROM per_id QUALIFY namesakes > 1
"""
