"""Holding links to unknown tracks until their metadata arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tunetally.functions.times import HOUR, add_seconds
from tunetally.operators.catalog import extract_response_artists
from tunetally.operators.maintenance import compact_as_needed
from tunetally.operators.sequences import nearest_event
from tunetally.operators.shares import extract_nonempty_track_links
from tunetally.schemas import LONG, STRING, TIMESTAMP, record
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.workspace import cached
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    BatchStateTable,
    Trigger,
    for_each_batch,
    get_max_timestamps,
    union_by_name,
)

LOOKUPS = TableLayout(
    record(
        message_id=LONG,
        track_id=STRING,
        appended_at=TIMESTAMP,
        response_id=LONG,
        fetched_at=TIMESTAMP,
        artist=STRING,
    ),
    key=("message_id", "appended_at"),
    time_column="appended_at",
    period_column="hour",
    period_seconds=HOUR,
)

_MESSAGE_COLUMNS = ["message_id", "track_id", "appended_at"]
_RESPONSE_COLUMNS = ["track_id", "fetched_at", "response_id", "artist"]


def start_awaiting_lookups(
    messages: DataFrame,
    responses: DataFrame,
    catalog: DataFrame,
    lookups: KeyedTable,
    checkpoint: str,
    wait_seconds: int = HOUR,
    max_lag_seconds: int | None = HOUR,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Write one row to a ``LOOKUPS`` table for each link whose track is missing from the catalog, with the first
    successful response that follows it within ``wait_seconds``, or with nulls on timeout.

    A message without an id fails the job. Each stream must be ordered by its own timestamp. Responses are assumed to
    lag messages by at most ``max_lag_seconds``, so links time out even while the metadata service is idle. With
    None the lag is unbounded, and only a later response or heartbeat finalizes a pending link.

    A stream-stream join would pair every link to an unknown hot track with every response for it in a single
    task. An as-of join instead matches each link to only its next response.
    """
    # State holds the pending messages, the responses that may still be needed, and a row with null ids that
    # stores each stream's high-water mark.
    state_table = BatchStateTable(messages.sparkSession, checkpoint, LOOKUPS.schema)
    is_message = col("message_id").isNotNull()
    is_response = col("response_id").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.load(batch_id)
        message_watermark, response_watermark = get_max_timestamps(
            union_by_name(batch, previous_state), "appended_at", "fetched_at"
        )
        if max_lag_seconds is not None:
            response_watermark = greatest(
                response_watermark, add_seconds(message_watermark, -max_lag_seconds)
            )
        unmatched_links = extract_nonempty_track_links(batch.filter(is_message)).join(
            catalog, "track_id", "left_anti"
        )
        with cached(
            union_by_name(
                unmatched_links.select(*_MESSAGE_COLUMNS),
                extract_response_artists(batch.filter(is_response)),
                previous_state,
            )
        ) as events:
            buffered_responses = events.filter(is_response).select(*_RESPONSE_COLUMNS)
            pending_links = events.filter(is_message).select(*_MESSAGE_COLUMNS)
            deadline = add_seconds("appended_at", wait_seconds)
            # More responses may still arrive with the watermark's timestamp, so only earlier results are final.
            is_final = (
                least("event.fetched_at", deadline) < response_watermark
            ).eqNullSafe(True)
            on_time_response = when(col("event.fetched_at") <= deadline, col("event"))
            is_expired = (col("fetched_at") < message_watermark) & (
                col("fetched_at") < response_watermark
            )

            matches = nearest_event(
                pending_links,
                buffered_responses,
                "track_id",
                "appended_at",
                "fetched_at",
                forward=True,
            )
            with cached(matches) as cached_matches:
                finalized_lookups = (
                    cached_matches.filter(is_final)
                    .withColumn("event", on_time_response)
                    .select(*_MESSAGE_COLUMNS, "event.*")
                )
                compact_as_needed(lookups, lookups.insert_new(finalized_lookups))
                progress = batch.sparkSession.range(0, 1, 1, 1).select(
                    message_watermark.alias("appended_at"),
                    response_watermark.alias("fetched_at"),
                )
                remaining_links = cached_matches.filter(~is_final).select(
                    *_MESSAGE_COLUMNS
                )
                next_state = union_by_name(
                    remaining_links,
                    buffered_responses.filter(~is_expired.eqNullSafe(True)),
                    progress,
                )
                state_table.save(next_state.hint("rebalance"), batch_id)

    return for_each_batch(
        union_by_name(_with_required_ids(messages), responses),
        process_batch,
        checkpoint,
        trigger,
    )


def _with_required_ids(messages: DataFrame) -> DataFrame:
    missing_id_error = raise_error(
        lit(
            "Awaiting lookups needs message ids, which a folder of lines does not have."
        )
    )
    return messages.withColumn(
        "message_id",
        coalesce("message_id", when(col("value").isNotNull(), missing_id_error)),
    )
