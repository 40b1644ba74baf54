"""Artist recommendations using item-based collaborative filtering."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tunetally.functions.times import time_literal
from tunetally.models.evaluation import EvaluationResult, build_score_report
from tunetally.operators.joins import skew_join, salted_join
from tunetally.operators.overlap import find_co_shared_artists
from tunetally.operators.ranking import get_top_k_per_group
from tunetally.operators.sequences import running_total
from tunetally.sources.workspace import materialize

# Shrinks an artist's similarity scores toward zero unless its audience is well above this size.
_SHRINKAGE = 5

# Approximate limit on the candidates a task generates or aggregates, and the target size of an audience shard.
_CANDIDATES_PER_TASK = 1_000_000
_ACCOUNTS_PER_SHARD = 1024


def recommend(
    shares: DataFrame, cut_off: datetime, k: int = 10, neighbours: int = 30
) -> EvaluationResult:
    """Recommend ``k`` new artists to each account based on its shares before ``cut_off``. A recommendation is a
    ``hit`` if the account shared that artist later. Expects the output of ``shares.extract_account_shares``.

    The model is item-based collaborative filtering. It scores each artist's nearest ``neighbours`` by the
    fraction of its audience that also shares them, and sums these scores over an account's artists. Short
    lists are padded with popular artists; the baseline recommends by popularity alone.
    """
    is_before_cut_off = col("created_at") < time_literal(cut_off)
    interactions = materialize(
        shares.groupBy("user_id", "artist").agg(
            bool_or(is_before_cut_off).alias("early"),
            bool_or(~is_before_cut_off).alias("later"),
        )
    )
    known = interactions.filter("early").select("user_id", "artist")
    popularity = materialize(_rank_by_popularity(known))
    baseline = materialize(_popularity_baseline(known, popularity, k))

    candidates = (
        _generate_candidates(known, popularity, baseline, neighbours)
        .groupBy("user_id", "artist")
        .agg(coalesce(F.sum("vote"), -F.min("place")).alias("score"))
        .join(interactions, ["user_id", "artist"], "left")
        .filter(~col("early").eqNullSafe(True))
        .select(
            "user_id", "artist", "score", col("later").eqNullSafe(True).alias("hit")
        )
    )
    top_k = get_top_k_per_group(candidates, ["user_id"], k, score="score")
    recommendations = materialize(top_k.select("user_id", "rank", "artist", "hit"))

    baseline_hits = baseline.join(
        interactions.filter("later"), ["user_id", "artist"], "left_semi"
    )
    all_hits = recommendations.filter("hit").unionByName(
        baseline_hits, allowMissingColumns=True
    )
    return EvaluationResult(
        recommendations,
        build_score_report(all_hits, "hits", count("rank"), count("place")),
    )


def _generate_candidates(
    known: DataFrame, popularity: DataFrame, baseline: DataFrame, neighbours: int
) -> DataFrame:
    """Return a similarity score (``vote``) for every neighbour of each account's artists, plus the baseline rows.

    Spark sizes tasks by their input, but this join fans out each share into many candidates. If they exceed one
    task's limit, both the join and the aggregation are repartitioned based on the estimated row count. Large
    audiences are then sharded, with the artist's neighbours replicated to each shard.
    """
    similar_artists = find_co_shared_artists(known, neighbours).join(
        popularity, "artist"
    )
    score = (col("common_accounts") / (col("accounts") + _SHRINKAGE)).alias("vote")

    def with_baseline(candidates: DataFrame) -> DataFrame:
        renamed = candidates.select(
            "user_id", col("other_artist").alias("artist"), "vote"
        )
        return renamed.unionByName(baseline, allowMissingColumns=True)

    max_rows = known.count() * neighbours + baseline.count()
    if max_rows <= _CANDIDATES_PER_TASK:
        return with_baseline(
            skew_join(
                known, similar_artists.select("artist", "other_artist", score), "artist"
            )
        )

    num_partitions = max(
        math.ceil(max_rows / _CANDIDATES_PER_TASK),
        known.sparkSession.sparkContext.defaultParallelism,
    )
    num_shards = ceil(col("accounts") / _ACCOUNTS_PER_SHARD)
    model = similar_artists.select(
        "artist",
        "other_artist",
        score,
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
    )
    sharded = skew_join(known, popularity, "artist").withColumn(
        "shard", pmod(xxhash64("user_id"), num_shards)
    )
    candidates = sharded.repartition(num_partitions, "artist", "shard").join(
        model, ["artist", "shard"]
    )
    return with_baseline(candidates).repartition(num_partitions, "user_id", "artist")


def _rank_by_popularity(known: DataFrame) -> DataFrame:
    """Rank artists (``place``) by number of ``accounts``, breaking ties by name, without a single-partition sort.

    Rows are range-partitioned and then materialized, because the partition boundaries come from sampling.
    """
    counts = known.groupBy("artist").agg(
        count("*").alias("accounts"), lit(1).alias("one")
    )
    partitioned = counts.repartitionByRange(desc("accounts"), "artist").withColumn(
        "range", spark_partition_id()
    )
    sort_key = struct(-col("accounts"), "artist")
    ranked = running_total(
        materialize(partitioned), "one", [], chunk=col("range"), order=sort_key
    )
    return ranked.select("artist", "accounts", col("running").alias("place"))


def _popularity_baseline(known: DataFrame, popularity: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most popular artists that each account has not shared, with their rank (``place``).

    Each is within ``k`` ranks of the top or of an artist that the account has shared, so the number of
    candidates scales with the shares, not with accounts times artists.
    """
    rank = col("place")
    artist_counts = known.groupBy("user_id").agg(count("*").alias("width"))
    seen_ranks = skew_join(
        known.join(popularity, "artist"), artist_counts, "user_id"
    ).filter(rank <= col("width") + k)
    start_ranks = seen_ranks.select("user_id", "place").union(
        artist_counts.select("user_id", lit(0))
    )
    unseen_ranks = (
        start_ranks.select(
            "user_id", posexplode(sequence(rank, rank + k)).alias("offset", "place")
        )
        .groupBy("user_id", "place")
        .agg(F.min("offset").alias("offset"))
        .filter(col("offset") > 0)
    )
    top_k = get_top_k_per_group(
        unseen_ranks.withColumn("score", -rank),
        ["user_id"],
        k,
        score="score",
        name="place",
    )
    # Salt the join because its key is skewed: nearly all accounts need the same few ranks.
    selected_ranks = materialize(top_k.select("user_id", "place"))
    return salted_join(selected_ranks, popularity, "place", spread_by="user_id").select(
        "user_id", "artist", "place"
    )
