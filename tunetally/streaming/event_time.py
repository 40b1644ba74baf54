"""Streaming jobs with bounded state that exclude shares arriving too late for any dashboard window.

Messages must be ordered by arrival time. Lateness depends only on a share's own event time and arrival time, so
results are independent of micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    row_number,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from tunetally import schemas
from tunetally.functions.times import DAY, HOUR, MINUTE, add_seconds, floor_time
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.maintenance import compact_as_needed
from tunetally.operators.shares import (
    decode_links,
    resolve_artists,
    aggregate_share_arrivals,
    extract_timestamped_tracks,
)
from tunetally.schemas import LONG, STRING, TIMESTAMP, record
from tunetally.settings import BATCH_SECONDS, SLIDE_SECONDS
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.workspace import cached
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    BatchStateTable,
    Trigger,
    for_each_batch,
    union_by_name,
    start,
)

MAX_LATENESS_SECONDS = LAST_HOUR.reach_seconds

CLASSIFIED_SHARES_SCHEMA = StructType(
    [
        *schemas.SHARES,
        *record(track_id=STRING, appended_at=TIMESTAMP, late=BooleanType()),
    ]
)
SHARE_SESSIONS_SCHEMA = record(
    artist=STRING, first_share=TIMESTAMP, last_share=TIMESTAMP, total_count=LONG
)
SLIDING_TOTALS_LAYOUT = TableLayout(
    record(as_of=TIMESTAMP, artist=STRING, total_count=LONG),
    key=("as_of", "artist"),
    time_column="as_of",
    period_column="hour",
    period_seconds=HOUR,
    # Totals increase monotonically, so the maximum appended value is the latest.
    combine=lambda totals: totals.groupBy("as_of", "artist").agg(
        F.max("total_count").alias("total_count")
    ),
)
ALERTS_LAYOUT = TableLayout(
    record(artist=STRING, hour_start=TIMESTAMP, alerted_at=TIMESTAMP),
    key=("artist", "hour_start"),
    time_column="hour_start",
    period_column="day",
    period_seconds=DAY,
)

# Extra watermark delay, because a topic's partitions are not exactly synchronized.
_MAX_OUT_OF_ORDER_SECONDS = BATCH_SECONDS

# Number of salt buckets used to spread duplicates of one link across tasks.
_NUM_SALT_BUCKETS = 32


def deduplicate_on_time_shares(
    messages: DataFrame,
    catalog: DataFrame,
    lateness_seconds: int = MAX_LATENESS_SECONDS,
) -> DataFrame:
    """Return a stream of on-time shares, deduplicated by ``artist`` and ``created_at``.

    The watermark is based on arrival time, so a future-dated post cannot make other posts appear late. It is
    propagated to ``event_time``, the share's creation time, which drives state eviction here and downstream.

    Deduplication does no partial aggregation before its shuffle, and a stateful query cannot split a hot join key.
    Duplicates are therefore dropped in two stages: first by salted track, which reduces even a hot track to a few
    rows per second before the catalog join, and then by artist.
    """
    watermarked = messages.withWatermark(
        "appended_at", f"{lateness_seconds + _MAX_OUT_OF_ORDER_SECONDS} seconds"
    )
    on_time_links = extract_timestamped_tracks(decode_links(watermarked)).filter(
        ~_is_late(lateness_seconds)
    )
    salted_tracks = on_time_links.select(
        "track_id",
        "created_at",
        col("created_at").alias(
            "event_time", metadata=watermarked.schema["appended_at"].metadata
        ),
        pmod(xxhash64("message_id", "appended_at"), lit(_NUM_SALT_BUCKETS)).alias(
            "salt"
        ),
    )
    return (
        resolve_artists(salted_tracks.dropDuplicates(), catalog)
        .select("artist", "created_at", "event_time")
        .dropDuplicates()
    )


def start_deduplicating(
    messages: DataFrame,
    catalog: DataFrame,
    location: str,
    checkpoint: str,
    lateness_seconds: int = MAX_LATENESS_SECONDS,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append one row per artist and second to the ``late=false`` partition, and late links to ``late=true``.

    Late links bypass the state store and are never shuffled, so a backlog after an outage stays distributed across
    the tasks that read it. ``read_late_shares`` resolves their artists.
    """
    shares = deduplicate_on_time_shares(
        messages, catalog, lateness_seconds
    ).withColumns({"count": lit(1), "late": lit(False)})
    late_links = (
        extract_timestamped_tracks(decode_links(messages))
        .filter(_is_late(lateness_seconds))
        .withColumn("late", lit(True))
    )
    writer = (
        union_by_name(shares, late_links)
        .select(*CLASSIFIED_SHARES_SCHEMA.names)
        .writeStream.format("parquet")
        .option("path", location)
    )
    return start(messages.sparkSession, writer.partitionBy("late"), checkpoint, trigger)


def read_on_time_shares(spark: SparkSession, location: str) -> DataFrame:
    """Read the on-time shares written by ``start_deduplicating``."""
    return (
        spark.read.schema(CLASSIFIED_SHARES_SCHEMA)
        .parquet(location)
        .filter(~col("late"))
        .select(*schemas.SHARES.names)
    )


def read_late_shares(location: str, catalog: DataFrame) -> DataFrame:
    """Aggregate late links from ``start_deduplicating`` into ``shares`` and first arrival per artist and second."""
    return aggregate_share_arrivals(
        catalog.sparkSession.read.schema(CLASSIFIED_SHARES_SCHEMA)
        .parquet(location)
        .filter("late"),
        catalog,
    )


def start_sliding_totals(
    messages: DataFrame,
    catalog: DataFrame,
    totals: KeyedTable,
    checkpoint: str,
    window: TrailingWindow = LAST_HOUR,
    slide_seconds: int = SLIDE_SECONDS,
    lateness_seconds: int = MAX_LATENESS_SECONDS,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain artist totals per sliding window, including open windows, in a ``SLIDING_TOTALS_LAYOUT`` table.

    Each batch appends only the totals that it changed.
    """
    # Spark windows are end-exclusive. Timestamps are whole seconds, so adding one second includes the end.
    sliding_window = F.window(
        "event_time",
        f"{window.minutes * MINUTE + 1} seconds",
        f"{slide_seconds} seconds",
        f"{-window.reach_seconds % slide_seconds} seconds",
    )
    window_totals = (
        deduplicate_on_time_shares(messages, catalog, lateness_seconds)
        .groupBy(sliding_window, "artist")
        .agg(count("*").alias("total_count"))
        .select(
            add_seconds("window.start", window.reach_seconds).alias("as_of"),
            "artist",
            "total_count",
        )
    )

    def write_batch(updated_totals: DataFrame, _: int) -> None:
        compact_as_needed(totals, totals.append(updated_totals))

    return for_each_batch(window_totals, write_batch, checkpoint, trigger, "update")


def start_waves(
    messages: DataFrame,
    catalog: DataFrame,
    location: str,
    checkpoint: str,
    max_gap_seconds: int = 10 * MINUTE,
    lateness_seconds: int = MAX_LATENESS_SECONDS,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Sessionize each artist's shares with gaps of at most ``max_gap_seconds``, and append finalized sessions."""
    # Pad the gap by half a second so that shares exactly max_gap_seconds apart fall in the same session.
    session_window = F.session_window(
        "event_time", f"{max_gap_seconds * 1000 + 500} milliseconds"
    )
    sessions = (
        deduplicate_on_time_shares(messages, catalog, lateness_seconds)
        .groupBy("artist", session_window)
        .agg(
            F.min("created_at").alias("first_share"),
            F.max("created_at").alias("last_share"),
            count("*").alias("total_count"),
        )
    )
    writer = (
        sessions.select(*SHARE_SESSIONS_SCHEMA.names)
        .writeStream.format("parquet")
        .option("path", location)
    )
    return start(
        messages.sparkSession, writer, checkpoint, trigger, emits_on_expiry=True
    )


def start_alerts(
    messages: DataFrame,
    catalog: DataFrame,
    alerts: KeyedTable,
    checkpoint: str,
    threshold: int = 5,
    lateness_seconds: int = MAX_LATENESS_SECONDS,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Insert a row into an ``ALERTS_LAYOUT`` table in the batch where an artist's total for a clock hour reaches the
    threshold. State holds only the first ``threshold`` distinct seconds per artist and open hour.
    """
    state_schema = record(artist=STRING, created_at=TIMESTAMP, appended_at=TIMESTAMP)
    state_table = BatchStateTable(messages.sparkSession, checkpoint, state_schema)
    arrival_window = Window.partitionBy("artist", "hour_start").orderBy(
        "appended_at", "created_at"
    )
    arrival_seconds = unix_seconds("appended_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_start, batch_end = batch.agg(
            F.min(arrival_seconds), F.max(arrival_seconds)
        ).first()
        on_time_links = extract_timestamped_tracks(decode_links(batch)).filter(
            ~_is_late(lateness_seconds)
        )
        ranked_shares = (
            aggregate_share_arrivals(on_time_links, catalog)
            .select(*state_schema.names)
            .union(state_table.load(batch_id))
            .groupBy("artist", "created_at")
            .agg(F.min("appended_at").alias("appended_at"))
            .withColumn("hour_start", floor_time("created_at", HOUR))
            .withColumn("position", row_number().over(arrival_window))
        )
        with cached(
            ranked_shares.filter(col("position") <= threshold)
        ) as earliest_shares:
            new_alerts = earliest_shares.filter(
                (col("position") == threshold) & (arrival_seconds >= lit(batch_start))
            )
            alerts.insert_new(new_alerts.withColumnRenamed("appended_at", "alerted_at"))
            is_hour_closed = unix_seconds("hour_start") + HOUR + lateness_seconds < lit(
                batch_end
            )
            state_table.save(
                earliest_shares.filter(~is_hour_closed.eqNullSafe(True)), batch_id
            )

    return for_each_batch(messages, process_batch, checkpoint, trigger)


def _is_late(lateness_seconds: int) -> Column:
    return col("appended_at") > add_seconds("created_at", lateness_seconds)
