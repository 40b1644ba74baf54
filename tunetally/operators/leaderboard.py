"""Dashboard leaderboards and summaries for a single query time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_format,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from tunetally.functions.times import (
    HOUR,
    MINUTE,
    format_time_of_day,
    floor_time,
    period_index,
    time_literal,
    utc_date,
)
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.feed import (
    filter_has_url,
    filter_keywords,
    filter_language,
    project_first_url,
)
from tunetally.operators.ranking import (
    rank_leaders_across_boards,
    top,
    get_top_k_per_group,
)
from tunetally.operators.shares import (
    parse_times,
    project_track,
    resolve_artists,
    tracks_to_shares,
    deduplicate_track_seconds,
)
from tunetally.settings import BATCH_SECONDS, CHART_LENGTH, LANGUAGES, PHRASES

_UNKNOWN_LANGUAGE = "und"


def filter_trailing_window(
    df: DataFrame, as_of: datetime, window: TrailingWindow = LAST_HOUR
) -> DataFrame:
    """Keep the rows whose ``created_at`` is in the window at the query time."""
    return df.filter(window.holds(col("created_at"), as_of))


def compute_artist_totals(shares: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``total_count``, grouped by ``group_cols`` and exact artist name."""
    return shares.groupBy(*group_cols, "artist").agg(
        F.sum("count").alias("total_count")
    )


def artist_row_counts(shares: DataFrame) -> DataFrame:
    """Count the stored rows for each artist."""
    return shares.groupBy("artist").agg(count("*").alias("row_count"))


def get_top_artists(totals: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` artists with the highest totals, ranked."""
    return top(totals, k)


def compute_total_shares(totals: DataFrame) -> DataFrame:
    """Return one row with the ``total`` over all artists, or 0 if there are none."""
    return totals.agg(coalesce(F.sum("total_count"), lit(0)).alias("total"))


def add_snapshot_date(df: DataFrame, as_of: datetime) -> DataFrame:
    """Prepend a ``date`` column with the query time, not adjusted for lag."""
    return df.select(time_literal(as_of).alias("date"), *df.columns)


def format_summary_labels(total: DataFrame, as_of: datetime) -> DataFrame:
    """Return the total with three header labels, such as ``1234``, ``July 04, 2021`` and ``09:05:00``."""
    query_time = time_literal(as_of)
    return total.select(
        "total",
        col("total").cast("string").alias("total_label"),
        date_format(utc_date(query_time), "MMMM dd, yyyy").alias("date_label"),
        format_time_of_day(query_time).alias("time_label"),
    )


def leaderboard(
    shares: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return ``date``, ``rank``, ``artist`` and ``total_count`` for the top ``k`` artists in the window."""
    return add_snapshot_date(
        get_top_artists(
            compute_artist_totals(filter_trailing_window(shares, as_of, window)), k
        ),
        as_of,
    )


def window_total(
    shares: DataFrame, as_of: datetime, window: TrailingWindow = LAST_HOUR
) -> DataFrame:
    """Return one row with the window's ``total``, without grouping by artist."""
    return compute_total_shares(
        filter_trailing_window(shares, as_of, window).withColumnRenamed(
            "count", "total_count"
        )
    )


def summary(
    shares: DataFrame, as_of: datetime, window: TrailingWindow = LAST_HOUR
) -> DataFrame:
    """Return the window's total over all artists, with labels for the dashboard header."""
    return format_summary_labels(window_total(shares, as_of, window), as_of)


def build_leaderboard_with_total(
    shares: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Build the leaderboard and its ``window_total`` from the same rows, so the two are consistent."""
    total = window_total(shares, as_of, window).scalar()
    return leaderboard(shares, as_of, window, k).withColumn("window_total", total)


def compute_totals_by_range(
    shares: DataFrame,
    as_of: datetime,
    range_minutes: Sequence[int],
    lag_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Compute each artist's total for several window lengths, using one scan and one shuffle."""
    windows = [
        TrailingWindow(minutes, lag_seconds) for minutes in sorted(set(range_minutes))
    ]
    conditions = {
        window.minutes: window.holds(col("created_at"), as_of) for window in windows
    }
    totals = _compute_conditional_totals(
        filter_trailing_window(shares, as_of, windows[-1]), "range_minutes", conditions
    )
    return totals.select("range_minutes", "artist", "total_count")


def compute_rank_changes(
    shares: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Classify each artist's rank movement relative to the leaderboard one window length earlier."""
    query_times = {"now": as_of, "before": as_of - timedelta(minutes=window.minutes)}
    recent = filter_trailing_window(
        shares, as_of, TrailingWindow(2 * window.minutes, window.lag_seconds)
    )
    conditions = {
        board: window.holds(col("created_at"), time)
        for board, time in query_times.items()
    }
    rankings = rank_leaders_across_boards(
        _compute_conditional_totals(recent, "board", conditions), "board", k
    )

    def get_board_value(board: str, column: str) -> Column:
        return F.max(when(col("board") == board, col(column)))

    current_rank = col("rank_now")
    previous_rank = col("rank_before")
    movement = (
        when(previous_rank.isNull() | (previous_rank > k), "entered")
        .when(current_rank.isNull() | (current_rank > k), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        rankings.groupBy("artist")
        .agg(
            *(
                get_board_value(board, "rank").alias(f"rank_{board}")
                for board in query_times
            ),
            *(
                coalesce(get_board_value(board, "total_count"), lit(0)).alias(
                    f"total_{board}"
                )
                for board in query_times
            ),
        )
        .withColumn("movement", movement)
    )


def build_minute_series(
    shares: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return each top ``k`` artist's count and running total for every clock minute in the window."""
    recent = filter_trailing_window(shares, as_of, window)
    top_artists = get_top_artists(compute_artist_totals(recent), k).select(
        "artist", "rank"
    )
    counts = (
        recent.join(broadcast(top_artists), "artist")
        .groupBy(
            "artist", "rank", floor_time("created_at", MINUTE).alias("minute_start")
        )
        .agg(F.sum("count").alias("minute_count"))
        .groupBy("artist", "rank")
        .agg(
            map_from_entries(
                collect_list(struct("minute_start", "minute_count"))
            ).alias("by_minute")
        )
    )
    minutes = sequence(*(period_index(bound, MINUTE) for bound in window.bounds(as_of)))
    minute_start = timestamp_seconds(col("minute") * MINUTE)
    series = counts.withColumn("minute", explode(minutes)).select(
        "artist",
        "rank",
        minute_start.alias("minute_start"),
        coalesce(col("by_minute")[minute_start], lit(0)).alias("minute_count"),
    )
    cumulative_window = Window.partitionBy("artist", "rank").orderBy("minute_start")
    return series.withColumn(
        "running_total", F.sum("minute_count").over(cumulative_window)
    )


def compute_decayed_scores(
    shares: DataFrame,
    as_of: datetime,
    half_life_seconds: int = HOUR,
    lag_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Compute each artist's ``score`` using exponential time decay instead of a fixed window."""
    _, end = TrailingWindow(0, lag_seconds).bounds(as_of)
    age_seconds = (unix_micros(end) - unix_micros("created_at")) / 1e6
    return (
        shares.filter(col("created_at") <= end)
        .groupBy("artist")
        .agg(
            F.sum(col("count") * F.pow(0.5, age_seconds / half_life_seconds)).alias(
                "score"
            ),
            F.sum("count").alias("total_count"),
            F.max("created_at").alias("last_share"),
        )
    )


def build_leaderboard_from_posts(
    posts: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
) -> DataFrame:
    """Build the same leaderboard as the streaming jobs directly from posts, with no intermediate topic or table."""
    tracks = _get_recent_tracks(
        filter_language(posts, languages), as_of, window, phrases
    )
    return leaderboard(
        tracks_to_shares(deduplicate_track_seconds(tracks), catalog), as_of, window, k
    )


def build_leaderboards_by_language(
    posts: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
    phrases: Sequence[str] = PHRASES,
) -> DataFrame:
    """Build one leaderboard per post language. Posts with a null language are treated as undetermined."""
    tracks = _get_recent_tracks(
        posts.fillna({"lang": _UNKNOWN_LANGUAGE}), as_of, window, phrases
    )
    totals = (
        resolve_artists(deduplicate_track_seconds(tracks, "lang"), catalog)
        .groupBy("lang", "artist")
        .agg(count_distinct("created_at").alias("total_count"))
    )
    return get_top_k_per_group(totals, ["lang"], k).select(
        "lang", "rank", "artist", "total_count"
    )


def _get_recent_tracks(
    posts: DataFrame, as_of: datetime, window: TrailingWindow, phrases: Sequence[str]
) -> DataFrame:
    """Extract tracks from matching posts, applying the highly selective window filter before the text search."""
    recent = filter_trailing_window(parse_times(filter_has_url(posts)), as_of, window)
    return project_track(project_first_url(filter_keywords(recent, phrases), "lang"))


def _compute_conditional_totals(
    shares: DataFrame, label_col: str, conditions: dict[int | str, Column]
) -> DataFrame:
    """Compute one total per artist and labelled condition, omitting combinations with no matching rows."""
    totals = [
        struct(
            lit(label).alias(label_col),
            F.sum(when(condition, col("count"))).alias("total_count"),
        )
        for label, condition in conditions.items()
    ]
    per_artist = shares.groupBy("artist").agg(array(*totals).alias("totals"))
    return per_artist.select("artist", inline("totals")).filter(
        col("total_count").isNotNull()
    )
