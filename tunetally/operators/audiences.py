"""Audience metrics per artist. These operators take the output of ``shares.extract_account_shares``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
)

from tunetally.functions.times import utc_date
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.leaderboard import filter_trailing_window
from tunetally.operators.ranking import top
from tunetally.settings import CHART_LENGTH

ALL_DAYS = "all"

# HyperLogLog with 2^13 registers has a standard error of about 1.1%, in at most 8 KB.
_SKETCH_BITS = 13


def sharer_leaderboard(
    shares: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the window's top ``k`` artists by distinct accounts, with their post and repost counts."""
    per_artist = (
        _count_posts_per_account(filter_trailing_window(shares, as_of, window))
        .groupBy("artist")
        .agg(
            count("*").alias("accounts"),
            F.sum("shares").alias("shares"),
            F.sum("reposts").alias("reposts"),
        )
    )
    return top(per_artist, k, score="accounts")


def top_sharers(shares: DataFrame) -> DataFrame:
    """Return the account that shared each artist most, with its fraction of the artist's shares."""
    top_account = F.min(struct((-col("shares")).alias("order"), "user_id"))
    return (
        _count_posts_per_account(shares)
        .groupBy("artist")
        .agg(
            F.sum("shares").alias("shares"),
            count("*").alias("accounts"),
            top_account["user_id"].alias("top_user_id"),
            F.max("shares").alias("top_user_shares"),
        )
        .withColumn("top_fraction", col("top_user_shares") / col("shares"))
    )


def daily_reach_summaries(shares: DataFrame) -> DataFrame:
    """Compute the exact post count and a mergeable HyperLogLog sketch of accounts per artist and UTC ``day``."""
    return (
        shares.select(
            "post_id", "user_id", "artist", utc_date("created_at").alias("day")
        )
        .distinct()
        .groupBy("artist", "day")
        .agg(
            count("*").alias("shares"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Compute each artist's daily and overall post counts and estimated distinct accounts from the summaries."""
    daily = summaries.select(
        "artist", col("day").cast("string").alias("period"), "shares", "accounts"
    )
    overall = summaries.groupBy("artist").agg(
        lit(ALL_DAYS).alias("period"),
        F.sum("shares").alias("shares"),
        hll_union_agg("accounts").alias("accounts"),
    )
    estimated_accounts = hll_sketch_estimate("accounts").alias("estimated_accounts")
    return daily.unionByName(overall).select(
        "artist", "period", "shares", estimated_accounts
    )


def _count_posts_per_account(shares: DataFrame) -> DataFrame:
    """Count posts per artist and account. Duplicate posts match on every column, so ``distinct`` removes them."""
    posts = shares.select(
        "post_id", "user_id", "artist", col("parent_id").isNotNull().alias("is_repost")
    )
    return (
        posts.distinct()
        .groupBy("artist", "user_id")
        .agg(count("*").alias("shares"), count_if("is_repost").alias("reposts"))
    )
