"""Ranking operators. Rows are ordered by descending score, with ties broken by name in ascending code point order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top(
    df: DataFrame, k: int, score: str = "total_count", name: str = "artist"
) -> DataFrame:
    """Return the top ``k`` rows in order, with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(desc(score), name).limit(k)
    entry = struct(
        (-col(score)).alias("order"), col(name), struct(*df.columns).alias("row")
    )
    indexed = top_rows.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return indexed.select((col("pos") + 1).alias("rank"), "col.row.*")


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    score: str = "total_count",
    name: str = "artist",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a skewed group.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score), name)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def rank_leaders_across_boards(totals: DataFrame, board_col: str, k: int) -> DataFrame:
    """Return the total and ``rank`` on each leaderboard for artists in the top ``k`` of any leaderboard.

    Ranks beyond ``k`` are computed by counting higher-ranked artists, which avoids a global sort.
    Intended for a few leaderboards: each broadcast holds at most ``k`` rows per pair of leaderboards.
    """
    leaders = get_top_k_per_group(totals, [board_col], k).select("artist")
    leader_totals = totals.join(broadcast(leaders), "artist", "left_semi")
    all_totals = totals.select(
        board_col, col("artist").alias("rival"), col("total_count").alias("rival_total")
    )
    ranks_at_or_above = (col("rival_total") > col("total_count")) | (
        (col("rival_total") == col("total_count")) & (col("rival") <= col("artist"))
    )
    return (
        all_totals.join(broadcast(leader_totals), board_col)
        .filter(ranks_at_or_above)
        .groupBy(board_col, "artist", "total_count")
        .agg(count("*").cast("int").alias("rank"))
    )
