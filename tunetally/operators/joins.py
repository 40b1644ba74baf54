"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Approximate number of group members per tile when generating pairs.
TILE_SIZE = 128


def skew_join(
    df: DataFrame, per_key_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to one computed per key, such as an aggregate.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so it is rebalanced to force one. If it is small enough,
    Spark broadcasts it instead.
    """
    return df.join(
        per_key_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that distributes each key of ``df`` across all tasks, with or without AQE.

    Rows are salted by the ``spread_by`` column. ``lookup_df`` is replicated only for the salts that occur with
    each key, so rare keys add no overhead. ``df`` is read twice and should be cheap to compute.

    A sort-merge join is forced. Low-cardinality data is so small on disk that Spark would otherwise broadcast
    millions of rows and produce the entire result in the single task that holds the replicated rows.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = salted.select(on, "_salt").distinct().join(lookup_df, on)
    return salted.join(replicated.hint("merge"), [on, "_salt"], how).drop("_salt")


def count_cooccurrences(
    members: DataFrame, group_col: str, item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the ``groups`` shared by each pair of co-occurring items, with ``first`` less than ``second``.
    ``members`` must be distinct.

    Large groups are never collected in a single task: they are split into tiles, and each pair of tiles
    is processed independently. The cost is still quadratic in group size, so callers should handle their
    largest groups separately first.
    """
    sizes = (
        members.groupBy(group_col)
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    tiled = skew_join(
        members,
        sizes.select(group_col, ceil(col("members") / tile_size).alias("tiles")),
        group_col,
    )
    tile_assignments = tiled.select(
        group_col,
        item_col,
        pmod(xxhash64(item_col), col("tiles")).alias("tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("partner"),
    )
    tile_pair_keys = [group_col, "low", "high"]
    # Repartition explicitly, or the rows would stay partitioned by group after the join.
    tile_pairs = (
        tile_assignments.withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition(*tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(
            collect_list(when(col("tile") == col("low"), col(item_col))).alias(
                "low_items"
            ),
            collect_list(when(col("tile") == col("high"), col(item_col))).alias(
                "high_items"
            ),
        )
    )
    return (
        tile_pairs.withColumn("one", explode("low_items"))
        .withColumn("other", explode("high_items"))
        .filter((col("low") < col("high")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
        .agg(count("*").alias("groups"))
    )
