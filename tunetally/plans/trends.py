"""Jobs that compute totals, sessions, alerts and top tracks directly from the link topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import charts
from tunetally.operators.shares import decode_links
from tunetally.plans.common import DEFAULT_QUERY_TIME, resolve_output_folder
from tunetally.plans.sql_terms import (
    IN_LAST_HOUR,
    IN_TICK_WINDOW,
    COMMON_CTES,
    rank_by,
    ticks_after,
)
from tunetally.sources.keyed_table import KeyedTable
from tunetally.sources.share_table import ShareTable
from tunetally.sources.tables import Tables
from tunetally.streaming.event_time import (
    ALERTS_LAYOUT,
    SLIDING_TOTALS_LAYOUT,
    SHARE_SESSIONS_SCHEMA,
    start_alerts,
    start_sliding_totals,
    start_waves,
)
from tunetally.streaming.ingest import (
    HOURLY_TOTALS_LAYOUT,
    read_heavy_tracks,
    start_heavy_tracks,
    start_hourly_totals,
)
from tunetally.streaming.queries import CATCH_UP_TRIGGER
from tunetally.streaming.replay import Capture, Replay


def top_tracks_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Return the 20 most shared tracks of the last hour, with title and artist."""
    tables = Tables(spark, data_dir)
    return charts.get_top_tracks(
        decode_links(tables.link_messages), tables.track_catalog, as_of
    )


TOP_TRACKS_LAST_HOUR_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT track_id, title, artist, count(DISTINCT created_at) AS total_count
    FROM link_shares WHERE {IN_LAST_HOUR} GROUP BY ALL)
SELECT {rank_by("total_count DESC, track_id")}, * FROM totals QUALIFY rank <= 20
"""


def top_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's three most shared tracks."""
    tables = Tables(spark, data_dir)
    return charts.get_top_tracks_per_artist(
        decode_links(tables.link_messages), tables.track_catalog
    )


TOP_TRACKS_PER_ARTIST_SQL = f"""{COMMON_CTES},
totals AS (SELECT artist, track_id, title, count(DISTINCT created_at) AS total_count FROM link_shares GROUP BY ALL)
SELECT artist, {rank_by("total_count DESC, track_id", per="artist")}, track_id, title, total_count,
    total_count / sum(total_count) OVER (PARTITION BY artist) AS fraction
FROM totals QUALIFY rank <= 3
"""


def approx_heavy_tracks_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find heavy-hitter tracks (at least 0.5% of all links), using memory independent of track cardinality."""
    output_dir = resolve_output_folder(spark, output)
    messages_df = Tables(spark, data_dir).stream("link_messages")
    start_heavy_tracks(
        messages_df,
        f"{output_dir}/tracks",
        f"{output_dir}/checkpoint",
        trigger=CATCH_UP_TRIGGER,
    ).awaitTermination()
    return read_heavy_tracks(spark, f"{output_dir}/tracks")


def hourly_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly artist totals, updating past hours when late shares arrive."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    share_table = ShareTable(spark, f"{output_dir}/shares")
    totals_table = KeyedTable(spark, f"{output_dir}/totals", HOURLY_TOTALS_LAYOUT)
    messages_df = tables.stream("link_messages")
    catalog_df = tables.track_catalog
    start_hourly_totals(
        messages_df,
        catalog_df,
        share_table,
        totals_table,
        f"{output_dir}/checkpoint",
        CATCH_UP_TRIGGER,
    ).awaitTermination()
    return totals_table.read().drop("batch")


HOURLY_TOTALS_SQL = f"""{COMMON_CTES}
SELECT date_trunc('hour', created_at) AS hour_start, artist, count(DISTINCT created_at) AS total_count,
    min(created_at) AS first_share, max(created_at) AS last_share
FROM link_shares GROUP BY 1, 2
"""


def sliding_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain artist totals over a one-hour event-time window that slides every five minutes."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    totals_table = KeyedTable(spark, f"{output_dir}/totals", SLIDING_TOTALS_LAYOUT)
    Replay(output_dir, Capture(tables.link_messages, "appended_at")).run(
        start_sliding_totals, tables.track_catalog, totals_table
    )
    return totals_table.read()


TIMELY_SLIDING_TOTALS_SQL = f"""{COMMON_CTES}
SELECT as_of, artist, count(DISTINCT created_at) AS total_count
FROM {ticks_after("timely_shares", 300)} JOIN timely_shares ON {IN_TICK_WINDOW} GROUP BY ALL
"""


def share_waves_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each artist's shares, starting a new session after a gap of more than ten minutes."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    replay = Replay(
        output_dir, Capture(tables.link_messages, "appended_at", closed=True)
    )
    replay.run(start_waves, tables.track_catalog, f"{output_dir}/waves")
    return spark.read.schema(SHARE_SESSIONS_SCHEMA).parquet(f"{output_dir}/waves")


SHARE_WAVES_SQL = f"""{COMMON_CTES},
steps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY artist ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT artist, created_at FROM timely_shares)),
waves AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 600 SECOND) OVER (PARTITION BY artist ORDER BY created_at) AS wave
    FROM steps)
SELECT artist, min(created_at) AS first_share, max(created_at) AS last_share, count(*) AS total_count
FROM waves GROUP BY artist, wave
"""


def artist_threshold_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = 5
) -> DataFrame:
    """Emit one alert as soon as an artist's total for a clock hour reaches the threshold."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    alerts_table = KeyedTable(spark, f"{output_dir}/alerts", ALERTS_LAYOUT)
    replay = Replay(output_dir, Capture(tables.link_messages, "appended_at"))
    replay.run(start_alerts, tables.track_catalog, alerts_table, threshold=threshold)
    return alerts_table.read()


THRESHOLD_ALERTS_SQL = f"""{COMMON_CTES}
SELECT artist, date_trunc('hour', created_at) AS hour_start, arrival AS alerted_at
FROM (SELECT artist, created_at, min(appended_at) AS arrival FROM timely_shares GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY artist, hour_start ORDER BY arrival) = 5
"""
