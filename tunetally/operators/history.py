"""Trailing-window aggregations evaluated at many query times ("ticks") at once.

A share falls in the window of about 720 five-second ticks. To avoid replicating it for each one, these
operators use the times at which it enters and exits the window. Terminology:

- A *pane* is the sum of the shares that are visible at exactly the same ticks.
- A *visibility interval* is the range of query seconds at which a share is visible.
- A *block* is a fixed range of query seconds, and a *segment* is the part of an interval inside one block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from tunetally.functions.times import DAY, MINUTE, ceil_to, floor_to
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.joins import skew_join
from tunetally.operators.leaderboard import compute_artist_totals
from tunetally.operators.ranking import get_top_k_per_group
from tunetally.operators.sequences import collapse_runs, running_total
from tunetally.settings import CHART_LENGTH, REFRESH_SECONDS, SLIDE_SECONDS
from tunetally.sources.workspace import materialize

# Distinct whole-second query times: an ``as_of`` column of any size, or a short, non-empty list of epoch seconds.
Ticks = DataFrame | Sequence[int]

# Top-k candidates are pruned in two stages: three long blocks per window, then ten short blocks per long block.
_LONG_BLOCKS_PER_WINDOW = 3
_SHORT_BLOCKS_PER_LONG = 10

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_sliding_totals(
    shares: DataFrame,
    window: TrailingWindow = LAST_HOUR,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute each artist's total at every multiple of ``slide_seconds`` at which the artist is in the window."""
    panes = shares.groupBy("artist", *_tick_range(window, slide_seconds)).agg(
        F.sum("count").alias("count")
    )
    # An artist has at most two panes per tick. Repartition before exploding them to avoid shuffling the copies.
    return compute_artist_totals(
        _aggregate_per_tick(panes.repartition("artist"), slide_seconds), "as_of"
    )


def estimate_sliding_distinct_artists(
    shares: DataFrame,
    window: TrailingWindow = LAST_HOUR,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute the exact ``window_total`` and a HyperLogLog estimate of distinct artists at each tick."""
    # Names are hashed first because the sketch would skip an empty name.
    panes = shares.groupBy(*_tick_range(window, slide_seconds)).agg(
        F.sum("count").alias("count"),
        hll_sketch_agg(xxhash64("artist"), _HLL_LG_CONFIG_K).alias("artists"),
    )
    return (
        _aggregate_per_tick(panes, slide_seconds)
        .groupBy("as_of")
        .agg(
            F.sum("count").alias("window_total"),
            hll_sketch_estimate(hll_union_agg("artists")).alias("estimated_artists"),
        )
    )


def compute_total_changes(
    shares: DataFrame,
    window: TrailingWindow = LAST_HOUR,
    step_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Return a row for each tick at which an artist's total changes, with the new total and the ``delta``."""
    count = col("count").cast("long")
    entry_event = struct(col("first_tick").alias("tick"), count.alias("delta"))
    exit_event = struct(
        (col("last_tick") + step_seconds).alias("tick"), (-count).alias("delta")
    )
    changes = (
        shares.select("artist", "count", *_tick_range(window, step_seconds))
        .select("artist", inline(array(entry_event, exit_event)))
        .groupBy("artist", "tick")
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )
    tick = col("tick")
    totals = running_total(
        changes, "delta", ["artist"], chunk=floor_to(tick, DAY), order=tick
    )
    return totals.select(
        "artist",
        timestamp_seconds("tick").alias("as_of"),
        col("running").alias("total_count"),
        "delta",
    )


def build_leaderboard_history(
    shares: DataFrame,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
    step_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Return the top ``k`` artists at every multiple of ``step_seconds`` with a non-empty window."""
    segments = _get_candidate_segments(
        _to_visibility_intervals(shares, window), window, k
    )
    first_tick = ceil_to(col("first"), step_seconds)
    last_tick = floor_to(col("last"), step_seconds)
    return _rank_artists_per_tick(
        _aggregate_per_tick(
            segments.withColumns({"first_tick": first_tick, "last_tick": last_tick}),
            step_seconds,
        ),
        k,
    )


def build_leaderboards_at_ticks(
    shares: DataFrame,
    ticks: Ticks,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` artists at each tick. If ``visible_at`` is present, a share counts only from that time."""
    if not isinstance(ticks, DataFrame):
        return _rank_artists_per_tick(_expand_to_listed_ticks(shares, ticks, window), k)
    segments = _get_candidate_segments(
        _to_visibility_intervals(shares, window), window, k, ticks
    )
    return _rank_artists_per_tick(
        _range_join_ticks(segments, ticks, _short_block_seconds(window)), k
    )


def build_snapshots_at_ticks(
    shares: DataFrame,
    ticks: Ticks,
    window: TrailingWindow = LAST_HOUR,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` artists at each tick, with the ``window_total`` over all artists.

    When ``ticks`` is a list, both derive from the same per-artist totals, so Spark scans the window once.
    """
    if isinstance(ticks, DataFrame):
        counts_by_time = shares.groupBy("created_at").agg(F.sum("count").alias("count"))
        block_seconds = _short_block_seconds(window)
        subtotals = _range_join_ticks(
            _merged(
                _split_into_blocks(
                    _to_visibility_intervals(counts_by_time, window), block_seconds
                )
            ),
            ticks,
            block_seconds,
        )
    else:
        totals = compute_artist_totals(
            _expand_to_listed_ticks(shares, ticks, window), "as_of"
        )
        subtotals = totals.withColumnRenamed("total_count", "count")
    window_totals = subtotals.groupBy("as_of").agg(F.sum("count").alias("window_total"))
    return build_leaderboards_at_ticks(shares, ticks, window, k).join(
        window_totals, "as_of"
    )


def find_leader_streaks(
    shares: DataFrame,
    window: TrailingWindow = LAST_HOUR,
    step_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Find streaks of consecutive ticks with the same leader. A tick with an empty window ends a streak."""
    streaks = collapse_runs(
        build_leaderboard_history(shares, window, 1, step_seconds),
        "as_of",
        same=["artist"],
        max_step_seconds=step_seconds,
        measures={"total_count": F.max},
    )
    return streaks.select(
        col("first").alias("first_tick"),
        col("last").alias("last_tick"),
        "artist",
        col("length").alias("ticks"),
        col("total_count").alias("peak_total"),
    )


def _tick_range(window: TrailingWindow, step_seconds: int) -> list[Column]:
    """Return the first and last tick at which a share is visible. Shares with equal ranges can be pre-aggregated."""
    first, last = window.query_seconds("created_at")
    return [
        ceil_to(first, step_seconds).alias("first_tick"),
        floor_to(last, step_seconds).alias("last_tick"),
    ]


def _aggregate_per_tick(panes: DataFrame, step_seconds: int) -> DataFrame:
    visible_panes = panes.filter(col("first_tick") <= col("last_tick"))
    ticks = visible_panes.withColumn(
        "tick", explode(sequence("first_tick", "last_tick", lit(step_seconds)))
    )
    return ticks.withColumn("as_of", timestamp_seconds("tick"))


def _short_block_seconds(window: TrailingWindow) -> int:
    return max(
        1, window.minutes * MINUTE // (_LONG_BLOCKS_PER_WINDOW * _SHORT_BLOCKS_PER_LONG)
    )


def _to_visibility_intervals(shares: DataFrame, window: TrailingWindow) -> DataFrame:
    """Convert each share to the ``first`` and ``last`` query second at which it is visible."""
    first, last = window.query_seconds("created_at")
    if "visible_at" in shares.columns:
        first = greatest(first, unix_seconds("visible_at"))
    intervals = shares.withColumns({"first": first, "last": last}).drop(
        "created_at", "visible_at"
    )
    return intervals.filter(col("first") <= col("last"))


def _split_into_blocks(intervals: DataFrame, block_seconds: int) -> DataFrame:
    """Split intervals into segments that each lie within one ``block`` of query seconds."""
    first = col("first")
    last = col("last")
    block = col("block")
    blocks = sequence(
        floor_to(first, block_seconds),
        floor_to(last, block_seconds),
        lit(block_seconds),
    )
    return intervals.withColumn("block", explode(blocks)).withColumns(
        {
            "first": greatest(first, block),
            "last": least(last, block + block_seconds - 1),
        }
    )


def _merged(segments: DataFrame) -> DataFrame:
    """Sum ``count`` over otherwise identical segments. Most cover a full block and merge into one row per artist."""
    return segments.groupBy(
        *(name for name in segments.columns if name != "count")
    ).agg(F.sum("count").alias("count"))


def _assign_tick_blocks(ticks: DataFrame, block_seconds: int) -> DataFrame:
    return ticks.select(
        "as_of", floor_to(unix_seconds("as_of"), block_seconds).alias("block")
    )


def _range_join_ticks(
    segments: DataFrame, ticks: DataFrame, block_seconds: int
) -> DataFrame:
    return segments.join(_assign_tick_blocks(ticks, block_seconds), "block").filter(
        unix_seconds("as_of").between(col("first"), col("last"))
    )


def _expand_to_listed_ticks(
    shares: DataFrame, ticks: Sequence[int], window: TrailingWindow
) -> DataFrame:
    """Explode each share to the ticks at which it is visible. For a few ticks, this is faster than pruning artists."""
    earliest = min(ticks) - window.reach_seconds
    latest = max(ticks) - window.lag_seconds
    recent = shares.filter(
        col("created_at").between(
            *(timestamp_seconds(lit(bound)) for bound in (earliest, latest))
        )
    )
    return (
        _to_visibility_intervals(recent, window)
        .withColumn("tick", explode(lit(list(ticks))))
        .filter(col("tick").between(col("first"), col("last")))
        .withColumn("as_of", timestamp_seconds("tick"))
    )


def _get_candidate_segments(
    intervals: DataFrame, window: TrailingWindow, k: int, ticks: DataFrame | None = None
) -> DataFrame:
    """Return the short-block segments of the artists that can reach the top ``k`` in each block."""

    def build_segments(df: DataFrame, block_seconds: int) -> DataFrame:
        segments = _split_into_blocks(
            df.select("artist", "count", "first", "last"), block_seconds
        )
        if ticks is None:
            return segments
        # Safe to broadcast: one value per block that contains a tick, regardless of the number of shares.
        return segments.join(
            broadcast(
                _assign_tick_blocks(ticks, block_seconds).select("block").distinct()
            ),
            "block",
            "left_semi",
        )

    def prune_segments(segments: DataFrame, bounds: DataFrame) -> DataFrame:
        # Materialize the candidates so Spark knows their size and can broadcast them when they are small enough.
        return _merged(
            segments.join(
                materialize(_select_top_k_candidates(bounds, k)),
                ["block", "artist"],
                "left_semi",
            )
        )

    short_seconds = _short_block_seconds(window)
    long_seconds = short_seconds * _SHORT_BLOCKS_PER_LONG
    long_segments = build_segments(intervals, long_seconds)
    candidates = materialize(
        prune_segments(
            long_segments,
            materialize(_compute_block_bounds(long_segments, long_seconds)),
        )
    )
    short_segments = build_segments(candidates, short_seconds)
    return prune_segments(
        short_segments, _compute_block_bounds(short_segments, short_seconds)
    )


def _compute_block_bounds(segments: DataFrame, block_seconds: int) -> DataFrame:
    """Bound each artist's total per block: ``least`` sums the full-block segments and ``most`` sums all segments."""
    covers_block = col("last") - col("first") == block_seconds - 1
    return segments.groupBy("block", "artist").agg(
        F.sum(when(covers_block, col("count"))).alias("least"),
        F.sum("count").alias("most"),
    )


def _select_top_k_candidates(bounds: DataFrame, k: int) -> DataFrame:
    """Prune artists that are outranked by ``k`` others for an entire block. The top ``k`` remains exact."""
    kth_ranked = get_top_k_per_group(
        bounds.dropna(), ["block"], k, score="least"
    ).filter(col("rank") == k)
    thresholds = kth_ranked.select(
        "block", col("least").alias("bar"), col("artist").alias("bar_artist")
    )
    is_candidate = (
        col("bar").isNull()
        | (col("most") > col("bar"))
        | ((col("most") == col("bar")) & (col("artist") <= col("bar_artist")))
    )
    return (
        skew_join(bounds, thresholds, "block", "left")
        .filter(is_candidate)
        .select("block", "artist")
    )


def _rank_artists_per_tick(visible_shares: DataFrame, k: int) -> DataFrame:
    ranked = get_top_k_per_group(
        compute_artist_totals(visible_shares, "as_of"), ["as_of"], k
    )
    return ranked.select("as_of", "rank", "artist", "total_count")
