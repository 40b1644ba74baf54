"""Streaming jobs that write a dashboard snapshot at every refresh tick."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunetally import schemas
from tunetally.functions.times import HOUR, add_seconds, floor_time, period_index
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.history import (
    Ticks,
    build_leaderboards_at_ticks,
    build_snapshots_at_ticks,
)
from tunetally.operators.maintenance import compact_periods
from tunetally.operators.shares import (
    decode_links,
    aggregate_share_arrivals,
    extract_timestamped_tracks,
)
from tunetally.schemas import INT, LONG, STRING, TIMESTAMP, record
from tunetally.settings import BATCH_SECONDS, CHART_LENGTH, REFRESH_SECONDS
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.share_table import SHARE_LAYOUT, get_hours_to_scan
from tunetally.sources.workspace import cached
from tunetally.streaming.queries import BatchStateTable, Trigger, every, for_each_batch

# All rows of a snapshot have the same key, so a snapshot is written as a whole and never appended to.
CHART_SNAPSHOTS_LAYOUT = TableLayout(
    record(date=TIMESTAMP, rank=INT, artist=STRING, total_count=LONG),
    key=("date",),
    time_column="date",
    period_column="hour",
    period_seconds=HOUR,
)
SNAPSHOTS_LAYOUT = replace(
    CHART_SNAPSHOTS_LAYOUT,
    schema=StructType([*CHART_SNAPSHOTS_LAYOUT.schema, *record(window_total=LONG)]),
)
VISIBLE_SHARES_LAYOUT = replace(
    SHARE_LAYOUT, schema=StructType([*schemas.SHARES, *record(visible_at=TIMESTAMP)])
)

_REFRESH_TRIGGER = every(REFRESH_SECONDS)
_MAX_LISTED_TICKS = 12
_SPARE_SNAPSHOT_FILES = 60


def create_tick_stream(
    spark: SparkSession, seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Create a stream that emits ``tick_at`` at a fixed interval, so old shares age out even when none arrive."""
    rate_df = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .option("numPartitions", 1)
        .load()
    )
    return rate_df.filter(col("value") % seconds == 0).select(
        col("timestamp").alias("tick_at")
    )


def start_refreshing(
    ticks: DataFrame,
    read_hours: Callable[[Collection[int]], DataFrame],
    snapshots: KeyedTable,
    checkpoint: str,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
    trigger: Trigger = _REFRESH_TRIGGER,
) -> StreamingQuery:
    """Write the chart and window total to a ``SNAPSHOTS_LAYOUT`` table, once for each second that has a tick.

    ``read_hours``, such as ``ShareTable.read``, is called in each batch to load the current shares. An empty
    window is recorded as a single row with rank 0.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ticks_df = batch_df.select(floor_time("tick_at").alias("as_of")).distinct()
        batch_ticks, hours = _get_ticks_and_hours(ticks_df, window)
        if not hours:
            return
        charts_df = build_snapshots_at_ticks(read_hours(hours), batch_ticks, window, k)
        _write_snapshots(snapshots, ticks_df.join(charts_df, "as_of", "left").fillna(0))

    return for_each_batch(ticks, process_batch, checkpoint, trigger)


def start_ingest_with_snapshots(
    messages: DataFrame,
    ticks: DataFrame,
    catalog: DataFrame,
    shares: KeyedTable,
    snapshots: KeyedTable,
    checkpoint: str,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
    batch_seconds: int = BATCH_SECONDS,
    trigger: Trigger = _REFRESH_TRIGGER,
) -> StreamingQuery:
    """Ingest shares and write chart snapshots that do not depend on processing speed.

    ``shares`` uses ``VISIBLE_SHARES_LAYOUT`` and ``snapshots`` uses ``CHART_SNAPSHOTS_LAYOUT``.
    A share becomes visible at the end of the ``batch_seconds`` interval in which it arrived. A tick stays
    pending until the topic has passed the end of the last interval visible to it, and then counts exactly the
    shares visible at its timestamp. Messages must be in arrival order; ticks may be out of order.
    """
    # Pending ticks have an ``as_of``. The single row with a null ``as_of`` holds the topic's latest arrival time.
    state_table = BatchStateTable(
        messages.sparkSession,
        checkpoint,
        record(as_of=TIMESTAMP, appended_at=TIMESTAMP),
    )
    is_tick = col("as_of").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = aggregate_share_arrivals(
            extract_timestamped_tracks(decode_links(batch_df.filter(~is_tick))), catalog
        )
        visible_at = add_seconds(
            floor_time("appended_at", batch_seconds), batch_seconds
        )
        shares.insert_new(
            arrivals_df.withColumns({"count": lit(1), "visible_at": visible_at})
        )

        combined_df = batch_df.select("as_of", "appended_at").union(
            state_table.load(batch_id)
        )
        with cached(
            combined_df.groupBy("as_of").agg(F.max("appended_at").alias("appended_at"))
        ) as state_df:
            latest_interval = state_df.agg(
                F.max(period_index("appended_at", batch_seconds))
            ).first()[0]
            is_due = (
                period_index("as_of", batch_seconds) <= lit(latest_interval)
            ).eqNullSafe(True)
            due_ticks, hours = _get_ticks_and_hours(state_df.filter(is_due), window)
            if hours:
                _write_snapshots(
                    snapshots,
                    build_leaderboards_at_ticks(
                        shares.read(hours), due_ticks, window, k
                    ),
                )
            state_table.save(state_df.filter(~is_due), batch_id)

    events_df = messages.select("appended_at", "value").unionByName(
        ticks.select(floor_time("tick_at").alias("as_of")), allowMissingColumns=True
    )
    return for_each_batch(events_df, process_batch, checkpoint, trigger)


def _write_snapshots(snapshots: KeyedTable, df: DataFrame) -> None:
    """Insert snapshots and compact periodically: each tick adds a small file that the hour's later ticks must scan."""
    insert_counts = snapshots.insert_new(df.withColumnRenamed("as_of", "date"))
    compact_periods(snapshots, insert_counts, _SPARE_SNAPSHOT_FILES)


def _get_ticks_and_hours(
    ticks_df: DataFrame, window: TrailingWindow
) -> tuple[Ticks, list[int]]:
    """Return a batch's ticks (a list, or a DataFrame for a backlog) and the hourly share partitions they need."""
    as_of_seconds = unix_seconds("as_of")
    collected_ticks = [
        row[0] for row in ticks_df.select(as_of_seconds).take(_MAX_LISTED_TICKS + 1)
    ]
    if len(collected_ticks) <= _MAX_LISTED_TICKS:
        ticks, time_ranges = collected_ticks, zip(collected_ticks, collected_ticks)
    else:
        hour_bounds_df = ticks_df.groupBy(period_index("as_of", HOUR)).agg(
            F.min(as_of_seconds), F.max(as_of_seconds)
        )
        ticks, time_ranges = ticks_df, (row[1:] for row in hour_bounds_df.collect())
    return ticks, sorted(
        {
            hour
            for start, end in time_ranges
            for hour in get_hours_to_scan(start, end, window)
        }
    )
