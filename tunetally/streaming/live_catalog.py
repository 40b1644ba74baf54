"""Streaming ingest with a catalog that is continuously updated from metadata service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    greatest,
    some,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunetally.functions.lists import primary_artist
from tunetally.functions.times import MINUTE, add_seconds, floor_time
from tunetally.operators.catalog import (
    decode_successful_responses,
    get_latest_per_track,
)
from tunetally.operators.joins import skew_join
from tunetally.operators.sequences import nearest_event
from tunetally.operators.shares import (
    decode_links,
    dedupe_shares,
    filter_resolved,
    lookup_artist,
    extract_timestamped_tracks,
    to_shares,
)
from tunetally.schemas import CREDITS_TYPE, LONG, STRING, TIMESTAMP, record
from tunetally.settings import BATCH_SECONDS
from tunetally.sources.catalog import LiveCatalog
from tunetally.sources.share_table import ShareTable
from tunetally.sources.workspace import cached
from tunetally.streaming.ingest import compact_hourly_partitions
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    BatchStateTable,
    Trigger,
    for_each_batch,
    get_max_timestamps,
    union_by_name,
)

# Pending links have a ``due_at``; responses not yet merged into the catalog have a ``response_id``. A single row
# with neither stores each stream's high-water mark.
_STATE_SCHEMA = record(
    track_id=STRING,
    created_at=TIMESTAMP,
    due_at=TIMESTAMP,
    response_id=LONG,
    title=STRING,
    artists=CREDITS_TYPE,
    fetched_at=TIMESTAMP,
    appended_at=TIMESTAMP,
)


def start_ingest_with_live_catalog(
    messages: DataFrame,
    responses: DataFrame,
    catalog: LiveCatalog,
    table: ShareTable,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
    max_lag_seconds: int | None = 5 * MINUTE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Merge successful responses into the published catalog, and upsert shares using point-in-time metadata.

    A link is looked up at the end of the ``batch_seconds`` interval in which it arrived, using responses fetched
    before then. To keep results independent of processing speed, a link is buffered until the response stream
    reaches that time, and a response is merged only once no link can still need the catalog entry it replaces.
    Each stream must be ordered by its own timestamp. Neither is assumed to lag the other by more than
    ``max_lag_seconds``, which bounds the delay an idle stream can cause. With None the lag is unbounded, and an
    idle stream must send heartbeats (rows with only a timestamp).
    """
    state_table = BatchStateTable(messages.sparkSession, checkpoint, _STATE_SCHEMA)
    decoded = decode_links(messages.select("appended_at", "value")).select(
        "appended_at", "created_at", "expanded_url"
    )

    def get_lookup_time(arrival_time: Column) -> Column:
        return add_seconds(floor_time(arrival_time, batch_seconds), batch_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.load(batch_id)
        message_watermark, response_watermark = get_max_timestamps(
            union_by_name(batch, previous_state), "appended_at", "fetched_at"
        )
        if max_lag_seconds is not None:
            min_watermark = add_seconds(
                greatest(message_watermark, response_watermark), -max_lag_seconds
            )
            message_watermark = greatest(message_watermark, min_watermark)
            response_watermark = greatest(response_watermark, min_watermark)
        new_links = extract_timestamped_tracks(batch.select(*decoded.columns))
        new_links = new_links.select(
            "track_id",
            "created_at",
            get_lookup_time(col("appended_at")).alias("due_at"),
        ).distinct()
        pending_links = union_by_name(
            new_links, previous_state.select(*new_links.columns)
        ).filter(col("due_at").isNotNull())
        is_due = (col("due_at") <= response_watermark).eqNullSafe(True)
        fetched_at = col("fetched_at")
        is_mergeable = (
            (fetched_at < get_lookup_time(message_watermark))
            & (fetched_at < response_watermark)
        ).eqNullSafe(True)

        with (
            cached(
                union_by_name(
                    decode_successful_responses(batch), previous_state
                ).filter(col("response_id").isNotNull())
            ) as pending_responses,
            # Spark splits a skewed partition in a sort-merge join. A broadcast join could cache it unsplit.
            cached(
                skew_join(
                    pending_links.hint("merge"),
                    _summarize_responses_by_track(pending_responses),
                    "track_id",
                    "left",
                )
            ) as links,
        ):
            # Count first to populate the cache; otherwise the lookup branches would race and each decode the bodies.
            mergeable_count = pending_responses.filter(is_mergeable).count()
            # A batch retried after its catalog merge must not repeat its lookups against the updated catalog.
            if not state_table.is_saved(batch_id):
                compact_hourly_partitions(
                    table,
                    table.upsert(
                        _shares_when_due(
                            links.filter(is_due), pending_responses, catalog()
                        )
                    ),
                )
                watermark_columns = message_watermark.alias(
                    "appended_at"
                ), response_watermark.alias("fetched_at")
                progress = batch.sparkSession.range(0, 1, 1, 1).select(
                    *watermark_columns
                )
                next_state = union_by_name(
                    links.filter(~is_due),
                    pending_responses.filter(~is_mergeable),
                    progress,
                )
                state_table.save(next_state.hint("rebalance"), batch_id)
            if mergeable_count:
                catalog.update(
                    get_latest_per_track(pending_responses.filter(is_mergeable))
                )

    def cache_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch, batch_id)

    return for_each_batch(
        union_by_name(decoded, responses), cache_and_process_batch, checkpoint, trigger
    )


def _summarize_responses_by_track(answers: DataFrame) -> DataFrame:
    """Return each track's earliest response time (``first_answer``), and ``agreed_artist`` if all responses agree.

    ``untimed_answer`` flags a response with a null timestamp, which sorts before any link, as in the as-of join.
    """
    artist = primary_artist(col("artists"))
    has_consistent_artist = every(artist.isNotNull()) & (F.min(artist) == F.max(artist))
    return answers.groupBy("track_id").agg(
        F.min("fetched_at").alias("first_answer"),
        some(col("fetched_at").isNull()).alias("untimed_answer"),
        when(has_consistent_artist, F.min(artist)).alias("agreed_artist"),
    )


def _shares_when_due(
    links: DataFrame, answers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Resolve links to shares using the latest response strictly before ``due_at``, falling back to the catalog.

    ``links`` must include the columns from ``_summarize_responses_by_track``. Response order matters only for
    tracks with no ``agreed_artist``, so only their links go through the as-of join.
    """
    lookup_cutoff = timestamp_micros(unix_micros("due_at") - 1).alias("known_until")
    response_artists = answers.select(
        "track_id",
        "fetched_at",
        "response_id",
        primary_artist(col("artists")).alias("artist"),
    )
    has_prior_response = (
        col("untimed_answer") | (col("first_answer") < col("due_at"))
    ).eqNullSafe(True)
    has_consistent_artist = col("agreed_artist").isNotNull()
    ambiguous_links = links.filter(has_prior_response & ~has_consistent_artist).select(
        "track_id", "created_at", lookup_cutoff
    )
    lookup_results = union_by_name(
        lookup_artist(links.filter(~has_prior_response), catalog).select(
            "created_at", "artist"
        ),
        links.filter(has_prior_response & has_consistent_artist).select(
            "created_at", col("agreed_artist").alias("artist")
        ),
        nearest_event(
            ambiguous_links, response_artists, "track_id", "known_until", "fetched_at"
        ).select("created_at", "event.artist"),
    )
    return dedupe_shares(to_shares(filter_resolved(lookup_results)))
