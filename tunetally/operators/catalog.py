"""Building and maintaining the track catalog from the metadata service's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    when,
)

from tunetally import schemas
from tunetally.functions.lists import normalize_credits, primary_artist
from tunetally.functions.times import MINUTE, period_index
from tunetally.operators.decoding import decode_json
from tunetally.operators.joins import skew_join, salted_join
from tunetally.operators.sequences import collapse_runs, nearest_event, running_total
from tunetally.operators.shares import (
    decode_links,
    filter_tracks,
    lookup_artist,
    extract_nonempty_track_links,
    project_track,
    extract_timestamped_tracks,
)
from tunetally.sources.workspace import materialize

_HTTP_OK = 200


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add each body's ``title`` and ``artists``, plus a ``good`` flag for HTTP 200 responses with a valid body."""
    document = col("document")
    return decode_json(responses, "body", schemas.TRACK_DOCUMENT).select(
        *responses.columns,
        (col("status").eqNullSafe(_HTTP_OK) & document.isNotNull()).alias("good"),
        document["name"].alias("title"),
        document["artists"].alias("artists"),
    )


def decode_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the decoded HTTP 200 responses that have a valid body. Bodies of failed requests are not parsed."""
    successful = decode_responses(responses.filter(col("status") == _HTTP_OK)).filter(
        "good"
    )
    return successful.select(
        "track_id", "fetched_at", "response_id", "title", "artists"
    )


def extract_response_artists(responses: DataFrame) -> DataFrame:
    """Extract the track's primary ``artist``, which may be null, from each successful response."""
    artist = primary_artist(col("artists")).alias("artist")
    return decode_successful_responses(responses).select(
        "track_id", "fetched_at", "response_id", artist
    )


def check_credit_consistency(successful_responses: DataFrame) -> DataFrame:
    """Return one row per track, flagged ``accepted`` if all its successful responses have the same credits.

    ``versions`` counts the distinct credit lists. Title and credits come from the latest response.
    """
    per_version = successful_responses.groupBy(
        "track_id", normalize_credits(col("artists"))
    ).agg(
        count("*").alias("responses"),
        _latest_response_agg("title", "artists").alias("latest"),
    )
    per_track = per_version.groupBy("track_id").agg(
        F.sum("responses").alias("responses"),
        count("*").alias("versions"),
        F.max("latest").alias("latest"),
    )
    accepted = (col("versions") == 1).alias("accepted")
    return per_track.select(
        "track_id", "responses", "versions", accepted, "latest.title", "latest.artists"
    )


def get_latest_metadata(responses: DataFrame) -> DataFrame:
    """Decode raw responses and return the latest successful one per track as a catalog row."""
    return get_latest_per_track(decode_successful_responses(responses))


def get_latest_per_track(successful_responses: DataFrame) -> DataFrame:
    """Deduplicate decoded successful responses, returning the latest per track as a catalog row."""
    latest = successful_responses.groupBy("track_id").agg(
        _latest_response_agg("title", "artists").alias("latest")
    )
    return latest.select("track_id", "latest.title", "latest.artists")


def upsert_catalog(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each track's latest successful response, even if it is less complete than the existing row.

    ``origin`` records whether a track was inserted, updated or kept.
    """
    content = struct("title", "artists")
    old, new = col("old"), col("new")
    joined = catalog.select("track_id", content.alias("old")).join(
        get_latest_metadata(responses).select("track_id", content.alias("new")),
        "track_id",
        "full",
    )
    origin = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    merged = joined.select(
        "track_id", coalesce(new, old).alias("content"), origin.alias("origin")
    )
    return merged.select("track_id", "content.*", "origin")


def insert_missing_tracks(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Insert tracks that have a successful response but no catalog row. Existing rows are unchanged."""
    return catalog.unionByName(
        get_latest_metadata(responses).join(catalog, "track_id", "left_anti")
    )


def find_unresolved_tracks(
    messages: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find linked tracks with no resolved artist, with the reason, dropped message count and last HTTP status."""
    linked_tracks = (
        extract_nonempty_track_links(messages)
        .groupBy("track_id")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    last_statuses = responses.groupBy("track_id").agg(
        _latest_response_agg("status")["status"].alias("last_status")
    )
    reason = when(col("listed"), "no_artist").otherwise("unknown_track")
    return (
        lookup_artist(linked_tracks, catalog, lit(True).alias("listed"))
        .filter(col("artist").isNull())
        .join(last_statuses, "track_id", "left")
        .select(
            "track_id",
            reason.alias("reason"),
            "messages",
            "first_seen",
            "last_seen",
            "last_status",
        )
    )


def lookup_artists_as_of_arrival(
    messages: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Resolve each track link's artist with an as-of join to the latest successful response at arrival time,
    falling back to the catalog. ``origin`` is ``response``, ``catalog`` or ``none``."""
    links = filter_tracks(project_track(decode_links(messages))).select(
        "message_id", "track_id", "appended_at"
    )
    joined = nearest_event(
        materialize(links),
        extract_response_artists(responses),
        "track_id",
        "appended_at",
        "fetched_at",
    )
    has_response = col("event").isNotNull()
    return lookup_artist(joined, catalog, lit(True).alias("listed")).select(
        "message_id",
        "track_id",
        when(has_response, col("event.artist"))
        .otherwise(col("artist"))
        .alias("artist"),
        when(has_response, "response")
        .when(col("listed"), "catalog")
        .otherwise("none")
        .alias("origin"),
    )


def build_artist_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's artist name. The current period has a null ``valid_to``."""
    per_timestamp = (
        extract_response_artists(responses)
        .groupBy("track_id", "fetched_at")
        .agg(_latest_response_agg("artist")["artist"].alias("artist"))
    )
    periods = collapse_runs(
        per_timestamp,
        "fetched_at",
        keys=["track_id"],
        same=["artist"],
        chunk_seconds=MINUTE,
    )
    return periods.select(
        "track_id",
        col("first").alias("valid_from"),
        col("next_first").alias("valid_to"),
        "artist",
        col("length").alias("responses"),
    )


def find_failure_runs(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Find runs of consecutive failed requests per track and count the links that arrived during each run.

    The running count of successful requests is constant within a run, so it serves as the run ID. It is computed
    in time chunks, and links are pre-aggregated per timestamp, so a hot track's rows never all land in one task.
    """
    requests = decode_responses(responses).select(
        "track_id",
        col("fetched_at").alias("time"),
        "response_id",
        "status",
        col("good").cast("int").alias("good"),
    )
    links = filter_tracks(project_track(decode_links(messages)))
    links = links.groupBy("track_id", col("appended_at").alias("time")).count()
    events = materialize(requests.unionByName(links, allowMissingColumns=True))
    # On timestamp ties, requests sort by response ID and precede links.
    is_link = col("response_id").isNull()
    has_failed = col("good") == 0
    chunk = period_index("time", MINUTE)
    sort_key = struct("time", is_link, "response_id")
    cumulative = running_total(events, "good", ["track_id"], chunk, sort_key)
    with_run_id = materialize(
        cumulative.withColumn(
            "run", coalesce("running", lit(0)) - coalesce("good", lit(0))
        )
    )

    failure = when(has_failed, struct("time", "response_id", "status"))
    runs = materialize(
        with_run_id.filter(~is_link)
        .groupBy("track_id", "run")
        .agg(
            F.min(failure)["response_id"].alias("first_response_id"),
            F.min(failure)["time"].alias("failed_from"),
            F.max(when(~has_failed, col("time"))).alias("recovered_at"),
            count_if(has_failed).alias("attempts"),
            F.max(failure)["status"].alias("last_status"),
        )
        .filter(col("attempts") > 0)
    )
    run_starts = runs.select(
        struct("track_id", "run").alias("stretch"), "first_response_id", "failed_from"
    )
    arrivals = with_run_id.filter(is_link).select(
        struct("track_id", "run").alias("stretch"), "time", "count"
    )
    affected_arrivals = salted_join(
        arrivals, run_starts, "stretch", spread_by="time"
    ).filter("time >= failed_from")
    message_counts = affected_arrivals.groupBy("first_response_id").agg(
        F.sum("count").alias("messages")
    )
    columns = runs.drop("run").columns
    return (
        runs.join(message_counts, "first_response_id", "left")
        .fillna({"messages": 0})
        .select(*columns, "messages")
    )


def namesakes(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Find names used by multiple primary artist IDs, with track and share counts for each ID."""
    primary_credit = get("artists", 0)
    track_artists = catalog.select(
        "track_id",
        primary_credit["name"].alias("artist"),
        primary_credit["id"].alias("artist_id"),
    ).dropna()
    share_counts = (
        extract_timestamped_tracks(links)
        .groupBy("track_id")
        .agg(count("*").alias("shares"))
    )
    per_artist_id = (
        track_artists.join(share_counts, "track_id", "left")
        .groupBy("artist", "artist_id")
        .agg(
            count("*").alias("tracks"),
            coalesce(F.sum("shares"), lit(0)).alias("shares"),
        )
    )
    id_counts = track_artists.groupBy("artist").agg(
        count_distinct("artist_id").alias("namesakes")
    )
    ambiguous = skew_join(
        per_artist_id, id_counts.filter(col("namesakes") > 1), "artist"
    )
    return ambiguous.select("artist", "artist_id", "namesakes", "tracks", "shares")


def _latest_response_agg(*columns: str) -> Column:
    """Select a group's latest response. Partial aggregation reduces a hot track's rows before the shuffle."""
    return F.max(struct("fetched_at", "response_id", *columns))
