"""Detection of accounts that promote artists through automated or coordinated posting.

The job is unsupervised: it fits thresholds on all accounts and flags the outliers.
The expected input is the output of ``shares.extract_account_shares``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log,
    percentile_approx,
    size,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from tunetally.functions.times import DAY, MINUTE, period_index
from tunetally.operators.joins import skew_join
from tunetally.operators.ranking import rank_leaders_across_boards
from tunetally.settings import CHART_LENGTH
from tunetally.sources.workspace import materialize

# volume: post count. repetition: posts per track. lockstep: times an account posted in sync with the same group.
# steadiness: posts whose interval matches the previous interval. Every signal is at least 1.
SIGNALS = ("volume", "repetition", "lockstep", "steadiness")

# Accounts co-occur when they post the same track within one time slot of this length.
SLOT_SECONDS = 5 * MINUTE

# This many bands keeps the false negative rate below 1% for an account that has a quarter of its visits
# (track and slot pairs) in common with each of three others.
_MINHASH_BANDS = 32

# Relative tolerance for treating two posting intervals as equal.
_INTERVAL_TOLERANCE = 0.1

# Tukey's outer fence lies this many interquartile ranges above the third quartile, here on the log scale.
_IQR_MULTIPLIER = 3.0

# Lower bound on the interquartile range, since a signal can have the same value for most accounts.
_MIN_IQR = 0.4


@dataclass(frozen=True)
class PromotionResult:
    """Fitted thresholds per signal (``limits``), the flagged ``accounts``, and the ``leaderboard`` excluding them."""

    limits: dict[str, float]
    accounts: DataFrame
    leaderboard: DataFrame


def detect_promotion(
    shares: DataFrame, k: int = CHART_LENGTH, slot_seconds: int = SLOT_SECONDS
) -> PromotionResult:
    """Flag outlier accounts with their ``reasons``, and rank artists with and without those accounts."""
    posts = deduplicate_posts(shares)
    signals = materialize(compute_account_signals(posts, slot_seconds))
    thresholds = fit_outlier_thresholds(signals)
    flagged = signals.withColumn(
        "reasons", signals_above_thresholds(thresholds)
    ).filter(size("reasons") > 0)
    return PromotionResult(thresholds, flagged, _compare_rankings(posts, flagged, k))


def deduplicate_posts(shares: DataFrame) -> DataFrame:
    """Deduplicate shares by ``post_id``, add an ``is_original`` flag, and materialize the result."""
    is_original = col("parent_id").isNull().alias("is_original")
    posts = shares.select(
        "post_id", "user_id", "track_id", "artist", "created_at", is_original
    )
    return materialize(posts.dropDuplicates(["post_id"]))


def signals_above_thresholds(thresholds: dict[str, float]) -> Column:
    """Return an array column with the names of the signals that exceed their thresholds."""
    return array_compact(
        array(*(when(col(name) > value, name) for name, value in thresholds.items()))
    )


def compute_account_signals(
    posts: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Compute each account's ``SIGNALS`` from the output of ``deduplicate_posts``."""
    # Add-one smoothing keeps a few posts of a single track from inflating the ratio.
    repetition = (F.sum("count") + 1) / (count("*") + 1)
    count_signals = (
        posts.groupBy("user_id", "track_id")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("volume"), repetition.alias("repetition"))
    )
    # Exclude reposts: they inherently follow other posts, so their timing is uninformative.
    originals = posts.filter("is_original")
    timing_signals = _compute_steadiness(originals).join(
        _compute_lockstep(originals, slot_seconds), "user_id", "full"
    )
    return count_signals.join(timing_signals, "user_id", "left").fillna(
        {"lockstep": 1, "steadiness": 1}
    )


def fit_outlier_thresholds(signals: DataFrame) -> dict[str, float]:
    """Compute each signal's upper outlier threshold from its quartiles, which are robust to bot activity."""
    quartiles = signals.agg(
        *(percentile_approx(log(name), [0.25, 0.75]) for name in SIGNALS)
    ).first()
    thresholds = {}
    for name, signal_quartiles in zip(SIGNALS, quartiles):
        q1, q3 = signal_quartiles or (0.0, 0.0)
        thresholds[name] = math.exp(q3 + _IQR_MULTIPLIER * max(q3 - q1, _MIN_IQR))
    return thresholds


def _compute_lockstep(posts: DataFrame, slot_seconds: int) -> DataFrame:
    """Count how often each account posted the same track in the same slot as most of a single group.

    A visit is a (track, slot) pair. Candidate groups come from MinHash LSH: each band buckets accounts by their
    minimum and maximum visit hash, so a collision requires two common visits and becomes likelier with more overlap.
    Each group is then verified using the visits made by at least half of its members, and by at least two. There is
    no pairwise comparison, so cost is linear in the visits, and neither unrelated accounts nor ids affect the result.
    """
    visit = xxhash64("track_id", period_index("created_at", slot_seconds)).alias(
        "visit"
    )
    visits = materialize(posts.select("user_id", visit).distinct())
    hashes = [xxhash64(lit(band), "visit") for band in range(_MINHASH_BANDS)]
    bands = array(*(xxhash64(F.min(value), F.max(value)) for value in hashes))
    signatures = visits.groupBy("user_id").agg(
        count("*").alias("own_visits"), bands.alias("bands")
    )
    memberships = materialize(
        signatures.filter(col("own_visits") > 2).select(
            "user_id", "own_visits", explode("bands").alias("group")
        )
    )
    group_sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    group_visits = materialize(
        skew_join(visits, skew_join(memberships, group_sizes, "group"), "user_id")
    )
    counts = group_visits.groupBy("group", "visit").agg(
        count("*").alias("present"), F.max("members").alias("members")
    )
    common_visits = counts.filter(
        col("present") >= greatest(col("members") / 2, lit(2))
    ).select("group", "visit")
    return (
        skew_join(group_visits, common_visits, ["group", "visit"])
        .groupBy("user_id", "own_visits", "group")
        .count()
        .filter(_is_recurring(col("count"), col("own_visits")))
        .groupBy("user_id")
        .agg(F.max("count").alias("lockstep"))
    )


def _compute_steadiness(posts: DataFrame) -> DataFrame:
    """Count repeated intervals between an account's distinct posting seconds. Partitioning by day bounds each sort."""
    seconds = posts.select(
        "user_id", unix_seconds("created_at").alias("second")
    ).distinct()
    window = Window.partitionBy("user_id", floor(col("second") / DAY)).orderBy("second")
    lag_1, lag_2 = (lag("second", offset).over(window) for offset in (1, 2))
    interval = col("second") - lag_1
    steady_flags = seconds.withColumn(
        "is_steady", F.abs(interval - (lag_1 - lag_2)) <= _INTERVAL_TOLERANCE * interval
    )
    counts = steady_flags.groupBy("user_id").agg(
        count_if("is_steady").alias("steadiness"), count("*").alias("all")
    )
    return counts.filter(_is_recurring(col("steadiness"), col("all"))).drop("all")


def _is_recurring(match_count: Column, total_count: Column) -> Column:
    """Require at least three matches and a 20% match rate, since high-volume accounts often match by chance."""
    return (match_count > 2) & (5 * match_count >= total_count)


def _compare_rankings(posts: DataFrame, flagged: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` artists with or without flagged accounts, counting distinct seconds as the store does."""
    posts_with_flags = posts.join(
        flagged.select("user_id", lit(True).alias("flagged")), "user_id", "left"
    )
    boards = [
        struct(lit(board).alias("board"), total.alias("total_count"))
        for board, total in (("organic", count_if("organic")), ("raw", count("*")))
    ]
    totals = (
        posts_with_flags.groupBy("artist", "created_at")
        .agg(bool_or(col("flagged").isNull()).alias("organic"))
        .groupBy("artist")
        .agg(array(*boards).alias("boards"))
        .select("artist", inline("boards"))
        .filter(col("total_count") > 0)
    )

    def get_board_value(board: str, column: str) -> Column:
        return F.max(when(col("board") == board, col(column)))

    return (
        rank_leaders_across_boards(materialize(totals), "board", k)
        .groupBy("artist")
        .agg(
            get_board_value("organic", "rank").alias("rank"),
            coalesce(get_board_value("organic", "total_count"), lit(0)).alias(
                "total_count"
            ),
            get_board_value("raw", "rank").alias("raw_rank"),
            get_board_value("raw", "total_count").alias("raw_total"),
        )
        .withColumn("promoted_fraction", 1 - col("total_count") / col("raw_total"))
    )
