"""Streaming jobs that read the live feed to publish links, archive posts, and monitor feed health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunetally import schemas
from tunetally.functions.times import DAY, MINUTE, floor_time
from tunetally.operators.feed import (
    BLANK,
    CORRUPT,
    NOTICE,
    POST,
    decode_posts,
    encode_links,
    project_first_url,
    select_posts,
)
from tunetally.schemas import LONG, TIMESTAMP, record
from tunetally.settings import LANGUAGES, PHRASES
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.topics import Topic, create_message_writer
from tunetally.sources.workspace import cached
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    Trigger,
    every,
    for_each_batch,
    union_by_name,
    start,
)

POST_ARCHIVE_LAYOUT = TableLayout(
    StructType([*schemas.POSTS, *record(received_at=TIMESTAMP, line_id=LONG)]),
    key=("post_id", "received_at"),
    time_column="received_at",
    period_column="arrival_day",
    period_seconds=DAY,
    in_time_order=True,
)
FEED_QUARANTINE_LAYOUT = TableLayout(
    schemas.FEED_LINES,
    key=("received_at", "value"),
    time_column="received_at",
    period_column="arrival_day",
    period_seconds=DAY,
    in_time_order=True,
)
FEED_HEALTH_LAYOUT = TableLayout(
    record(
        minute_start=TIMESTAMP,
        n_lines=LONG,
        n_posts=LONG,
        n_notices=LONG,
        n_blank=LONG,
        n_corrupt=LONG,
        n_missed=LONG,
    ),
    key=("minute_start",),
    time_column="minute_start",
    period_column="day",
    period_seconds=DAY,
)

_LOW_LATENCY_TRIGGER = every(1)

# Sort key that orders feed lines by arrival.
_ARRIVAL_ORDER_COLUMNS = ("received_at", "line_id")


def start_publishing(
    lines: DataFrame,
    topic: Topic,
    checkpoint: str,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
    trigger: Trigger = _LOW_LATENCY_TRIGGER,
) -> StreamingQuery:
    """Publish the timestamp and first link of each matching post. The query is stateless and needs no shuffle."""
    messages = encode_links(
        project_first_url(select_posts(decode_posts(lines), phrases, languages))
    )
    return start(
        lines.sparkSession, create_message_writer(messages, topic), checkpoint, trigger
    )


def start_archiving(
    lines: DataFrame,
    archive: KeyedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Archive each post's first occurrence and quarantine corrupt lines.

    The tables use ``POST_ARCHIVE_LAYOUT`` and ``FEED_QUARANTINE_LAYOUT``. Lines must be ordered by arrival.
    A post can be redelivered at any time, so the state store retains each id's first arrival position indefinitely.
    A batch looks up only its own ids and reads only its own time range of the archive. The checkpoint is therefore
    tied to the archive and must be kept with it.
    """
    decoded = decode_posts(lines)
    is_post = col("kind") == POST
    is_corrupt = col("kind") == CORRUPT
    # Full lines bypass the aggregation; otherwise the state store would retain every post's text indefinitely.
    first_arrivals = (
        decoded.filter(is_post)
        .groupBy("post_id")
        .agg(F.min(struct(*_ARRIVAL_ORDER_COLUMNS)).alias("first"))
    )
    raw_text = when(is_corrupt, col("value")).alias("value")
    incoming_lines = decoded.filter(is_post | is_corrupt).select(
        "kind", *POST_ARCHIVE_LAYOUT.schema.names, raw_text
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            quarantine.insert_new(batch.filter(is_corrupt))
            archive.upsert(_deduplicate_posts(batch.filter(col("post_id").isNotNull())))

    return for_each_batch(
        union_by_name(first_arrivals, incoming_lines),
        write_batch,
        checkpoint,
        trigger,
        "update",
    )


def start_health_monitor(
    lines: DataFrame,
    health: KeyedTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a ``FEED_HEALTH_LAYOUT`` table of per-minute counts of lines by kind and posts withheld by the source.

    There is no watermark, so late lines are never dropped. State is one row per minute regardless of volume.
    """
    kind = col("kind")
    minute_counts = (
        decode_posts(lines)
        .groupBy(floor_time("received_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n_lines"),
            count_if(kind == POST).alias("n_posts"),
            count_if(kind == NOTICE).alias("n_notices"),
            count_if(kind == BLANK).alias("n_blank"),
            count_if(kind == CORRUPT).alias("n_corrupt"),
            coalesce(F.sum(when(kind == NOTICE, col("missed"))), lit(0)).alias(
                "n_missed"
            ),
        )
    )
    return for_each_batch(
        minute_counts,
        lambda updated_counts, _: health.upsert(updated_counts),
        checkpoint,
        trigger,
        "update",
    )


def _deduplicate_posts(posts_and_first_arrivals: DataFrame) -> DataFrame:
    """Return each post's earliest line in the batch, dropping posts whose ``first`` arrival was in another batch."""
    content_columns = [name for name in schemas.POSTS.names if name != "post_id"]
    line = when(col("kind") == POST, struct(*_ARRIVAL_ORDER_COLUMNS, *content_columns))
    earliest_lines = posts_and_first_arrivals.groupBy("post_id").agg(
        F.min(line).alias("line"), F.min("first").alias("first")
    )
    return earliest_lines.select("post_id", "first", "line.*").filter(
        struct(*_ARRIVAL_ORDER_COLUMNS) == col("first")
    )
