"""Artist charts and trends by clock period, and track rankings."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
)

from tunetally.functions.times import DAY, HOUR, MINUTE, floor_time, period_index
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.leaderboard import (
    compute_artist_totals,
    filter_trailing_window,
)
from tunetally.operators.ranking import top, get_top_k_per_group
from tunetally.operators.sequences import collapse_runs
from tunetally.operators.shares import resolve_artists, extract_timestamped_tracks
from tunetally.settings import CHART_LENGTH
from tunetally.sources.workspace import materialize


def compute_hourly_totals(shares: DataFrame) -> DataFrame:
    """Compute ``total_count`` per clock hour (``hour_start``) and artist."""
    return compute_artist_totals(
        shares, floor_time("created_at", HOUR).alias("hour_start")
    )


def build_period_charts(shares: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Rank the top ``k`` artists per clock hour and calendar day, with their ``fraction`` of the period's shares."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("hour_start", seconds).alias("period_start"),
        )
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    ]
    hourly_totals = compute_hourly_totals(shares).select(
        "artist", col("total_count").alias("count"), inline(array(*periods))
    )
    charts = _get_top_k_with_fraction(
        compute_artist_totals(hourly_totals, "grain", "period_start"),
        ["grain", "period_start"],
        k,
        "artist",
    )
    return charts.select(
        "grain", "period_start", "rank", "artist", "total_count", "fraction"
    )


def find_chart_streaks(shares: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Find runs of consecutive clock hours in which an artist is in the hourly top ``k``."""
    streaks = collapse_runs(
        get_top_k_per_group(compute_hourly_totals(shares), ["hour_start"], k),
        "hour_start",
        keys=["artist"],
        max_step_seconds=HOUR,
        measures={"rank": F.min, "total_count": F.sum},
        chunk_seconds=30 * DAY,
    )
    return streaks.select(
        "artist",
        col("first").alias("first_hour"),
        col("last").alias("last_hour"),
        col("length").cast("int").alias("hours"),
        col("rank").alias("best_rank"),
        "total_count",
    )


def detect_share_spikes(
    shares: DataFrame,
    slot_seconds: int = 10 * MINUTE,
    prior_slots: int = 6,
    spike_factor: int = 3,
    min_total: int = 3,
) -> DataFrame:
    """Find time slots where an artist has at least ``min_total`` shares and more than ``spike_factor`` times the mean
    of the preceding ``prior_slots`` slots. ``lift`` is the ratio to that mean, or null if the mean is zero.
    """
    slot_totals = shares.groupBy(
        "artist", period_index("created_at", slot_seconds).alias("slot")
    ).agg(F.sum("count").alias("slot_total"))
    # Each window partition has at most one row per slot, regardless of the artist's share volume.
    lookback_window = (
        Window.partitionBy("artist").orderBy("slot").rangeBetween(-prior_slots, -1)
    )
    slot_total = col("slot_total")
    prior_total = col("prior_total")
    return (
        slot_totals.withColumn(
            "prior_total", coalesce(F.sum(slot_total).over(lookback_window), lit(0))
        )
        .filter(
            (slot_total >= min_total)
            & (slot_total * prior_slots > prior_total * spike_factor)
        )
        .select(
            "artist",
            timestamp_seconds(col("slot") * slot_seconds).alias("slot_start"),
            slot_total,
            prior_total,
            try_divide(slot_total, prior_total / prior_slots).alias("lift"),
        )
    )


def get_top_tracks(
    links: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the window's top ``k`` tracks by distinct seconds with a share, including title and artist."""
    totals = _compute_track_totals(
        filter_trailing_window(extract_timestamped_tracks(links), as_of, window),
        catalog,
    )
    return top(totals, k, name="track_id").select(
        "rank", "track_id", "title", "artist", "total_count"
    )


def get_top_tracks_per_artist(
    links: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return each artist's ``k`` most shared tracks, with their ``fraction`` of the artist's total."""
    top_tracks = _get_top_k_with_fraction(
        _compute_track_totals(extract_timestamped_tracks(links), catalog),
        ["artist"],
        k,
        "track_id",
    )
    return top_tracks.select(
        "artist", "rank", "track_id", "title", "total_count", "fraction"
    )


def _compute_track_totals(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count distinct share timestamps per track before joining the catalog, so each track is looked up once."""
    totals = tracks.groupBy("track_id").agg(
        count_distinct("created_at").alias("total_count")
    )
    return resolve_artists(totals, catalog, "title")


def _get_top_k_with_fraction(
    totals: DataFrame, group_cols: list[str], k: int, name_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``fraction`` of the group total.

    The total is aggregated separately because a window function would shuffle the whole group to one task.
    """
    totals = materialize(totals)
    group_totals = totals.groupBy(*group_cols).agg(
        F.sum("total_count").alias("group_total")
    )
    top_k = get_top_k_per_group(totals, group_cols, k, name=name_col).join(
        group_totals, group_cols
    )
    return top_k.withColumn("fraction", col("total_count") / col("group_total"))
