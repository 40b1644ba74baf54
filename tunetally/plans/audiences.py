"""Jobs that analyze which accounts share each artist."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import audiences, overlap
from tunetally.operators.shares import extract_account_shares
from tunetally.plans.common import DEFAULT_QUERY_TIME, resolve_output_folder
from tunetally.plans.sql_terms import IN_LAST_HOUR, COMMON_CTES, rank_by
from tunetally.sources.tables import Tables
from tunetally.sources.versions import publish


def _load_account_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return extract_account_shares(tables.posts, tables.track_catalog)


def distinct_sharer_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_QUERY_TIME
) -> DataFrame:
    """Rank the last hour's artists by distinct accounts, so that one high-volume account cannot inflate a rank."""
    return audiences.sharer_leaderboard(_load_account_shares(spark, data_dir), as_of)


DISTINCT_SHARER_LEADERBOARD_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT artist, count(DISTINCT user_id) AS accounts, count(*) AS shares, count(parent_id) AS reposts
    FROM account_posts WHERE {IN_LAST_HOUR} GROUP BY artist)
SELECT {rank_by("accounts DESC, artist")}, * FROM totals QUALIFY rank <= 20
"""


def top_sharer_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each artist's shares that comes from its top account, to detect automated promotion."""
    return audiences.top_sharers(_load_account_shares(spark, data_dir))


TOP_SHARER_PER_ARTIST_SQL = f"""{COMMON_CTES}
SELECT artist, sum(n)::BIGINT AS shares, count(*) AS accounts, first(user_id ORDER BY n DESC, user_id) AS top_user_id,
    max(n) AS top_user_shares, max(n) / sum(n) AS top_fraction
FROM (SELECT artist, user_id, count(*) AS n FROM account_posts GROUP BY ALL) GROUP BY artist
"""


def approx_artist_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches of each artist's accounts, and use them to estimate daily and overall reach."""
    summaries = audiences.daily_reach_summaries(_load_account_shares(spark, data_dir))
    return audiences.estimate_reach(
        publish(summaries, f"{resolve_output_folder(spark, output)}/daily_reach")
    )


def co_shared_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other artists for each artist, ranked by the number of accounts that shared both."""
    return overlap.find_co_shared_artists(
        overlap.audiences(_load_account_shares(spark, data_dir))
    )


CO_SHARED_ARTISTS_SQL = f"""{COMMON_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS audience
    FROM (SELECT DISTINCT user_id, artist FROM account_posts)),
pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS common_accounts,
        count(*) / (min(a.audience) + min(b.audience) - count(*)) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.artist <> b.artist
    GROUP BY 1, 2 HAVING common_accounts >= 2)
SELECT artist, {rank_by("common_accounts DESC, other_artist", per="artist")}, other_artist, common_accounts, jaccard
FROM pairs QUALIFY rank <= 5
"""


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs with similar audiences, using a scalable approximation that may miss a few pairs."""
    return overlap.find_similar_audiences(
        overlap.audiences(_load_account_shares(spark, data_dir))
    )
