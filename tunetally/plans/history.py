"""Jobs that compute leaderboards and totals over the full share history."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import charts, history
from tunetally.plans.sql_terms import IN_TICK_WINDOW, COMMON_CTES, rank_by, ticks_after
from tunetally.sources.tables import Tables

_REFRESH_TOTALS_CTE = f"""
refresh_totals AS (
    SELECT as_of, artist, sum(count)::BIGINT AS total_count
    FROM {ticks_after("store", 5)} JOIN store ON {IN_TICK_WINDOW} GROUP BY ALL)"""


def sliding_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shares per artist over a one-hour window that slides every five minutes."""
    return history.compute_sliding_totals(Tables(spark, data_dir).stored_shares)


SLIDING_ARTIST_TOTALS_SQL = f"""{COMMON_CTES}
SELECT as_of, artist, sum(count)::BIGINT AS total_count
FROM {ticks_after("store", 300)} JOIN store ON {IN_TICK_WINDOW} GROUP BY ALL
"""


def approx_sliding_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding window's approximate distinct artist count and total shares every five minutes."""
    return history.estimate_sliding_distinct_artists(
        Tables(spark, data_dir).stored_shares
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the leaderboard for every five-second dashboard refresh."""
    return history.build_leaderboard_history(Tables(spark, data_dir).stored_shares)


LEADERBOARD_HISTORY_SQL = f"""{COMMON_CTES}, {_REFRESH_TOTALS_CTE}
SELECT as_of, {rank_by(per="as_of")}, artist, total_count FROM refresh_totals QUALIFY rank <= 20
"""


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each streak in which an artist ranked first on the live leaderboard."""
    return history.find_leader_streaks(Tables(spark, data_dir).stored_shares)


NUMBER_ONE_REIGNS_SQL = f"""{COMMON_CTES}, {_REFRESH_TOTALS_CTE},
leaders AS (SELECT *, {rank_by(per="as_of")} FROM refresh_totals QUALIFY rank = 1),
runs AS (SELECT *, epoch(as_of) - 5 * row_number() OVER (PARTITION BY artist ORDER BY as_of) AS run FROM leaders)
SELECT min(as_of) AS first_tick, max(as_of) AS last_tick, artist, count(*) AS ticks, max(total_count) AS peak_total
FROM runs GROUP BY artist, run
"""


def artist_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of each artist's trailing-hour total at five-second resolution."""
    return history.compute_total_changes(Tables(spark, data_dir).stored_shares)


ARTIST_TOTAL_CHANGES_SQL = f"""{COMMON_CTES}, {_REFRESH_TOTALS_CTE},
earlier AS (SELECT as_of + INTERVAL 5 SECOND AS as_of, artist, total_count AS old_total FROM refresh_totals)
SELECT artist, as_of, coalesce(total_count, 0) AS total_count,
    coalesce(total_count, 0) - coalesce(old_total, 0) AS delta
FROM refresh_totals FULL JOIN earlier USING (as_of, artist) WHERE delta <> 0
"""


def hourly_and_daily_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists per clock hour and calendar day, with their fraction of the period's shares."""
    return charts.build_period_charts(Tables(spark, data_dir).stored_shares)


HOURLY_AND_DAILY_CHARTS_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT grain, date_trunc(grain, created_at) AS period_start, artist, sum(count)::BIGINT AS total_count
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM store) GROUP BY ALL)
SELECT grain, period_start, {rank_by(per="grain, period_start")}, artist, total_count,
    total_count / sum(total_count) OVER (PARTITION BY grain, period_start) AS fraction
FROM totals QUALIFY rank <= 20
"""


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's streaks of consecutive hours in the hourly top 20."""
    return charts.find_chart_streaks(Tables(spark, data_dir).stored_shares)


CHART_STREAKS_SQL = f"""{COMMON_CTES},
totals AS (SELECT date_trunc('hour', created_at) AS hour, artist, sum(count) AS total_count FROM store GROUP BY ALL),
charts AS (SELECT *, {rank_by(per="hour")} FROM totals QUALIFY rank <= 20),
runs AS (SELECT *, epoch(hour) - 3600 * row_number() OVER (PARTITION BY artist ORDER BY hour) AS run FROM charts)
SELECT artist, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::INT AS hours, min(rank) AS best_rank,
    sum(total_count)::BIGINT AS total_count
FROM runs GROUP BY artist, run
"""


def artist_share_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute windows in which an artist's share rate spikes relative to the preceding hour."""
    return charts.detect_share_spikes(Tables(spark, data_dir).stored_shares)


ARTIST_SHARE_SPIKES_SQL = f"""{COMMON_CTES},
slots AS (
    SELECT artist, time_bucket(INTERVAL 10 MINUTE, created_at) AS slot_start, sum(count)::BIGINT AS slot_total
    FROM store GROUP BY ALL),
compared AS (
    SELECT slots.*, coalesce(sum(count), 0)::BIGINT AS prior_total
    FROM slots LEFT JOIN store
        ON store.artist = slots.artist AND created_at >= slot_start - INTERVAL 1 HOUR AND created_at < slot_start
    GROUP BY ALL)
SELECT *, slot_total / (nullif(prior_total, 0) / 6) AS lift
FROM compared WHERE slot_total >= 3 AND 2 * slot_total > prior_total
"""
