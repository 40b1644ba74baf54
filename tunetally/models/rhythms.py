"""Clustering of artists by the time of day at which they are shared."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    sqrt,
    transform,
    when,
)

from tunetally.functions.times import HOUR, period_index
from tunetally.sources.workspace import materialize

_HOURS = range(24)


def daily_profiles(shares: DataFrame, min_total: int) -> DataFrame:
    """Compute each artist's ``profile`` (the fraction of its shares in each UTC hour of the day) and peak hour."""
    hour = pmod(period_index("created_at", HOUR), lit(len(_HOURS)))
    counts = (
        shares.withColumn("hour", hour)
        .groupBy("artist")
        .agg(
            F.sum("count").alias("total_count"),
            array(
                *(
                    F.sum(when(col("hour") == h, col("count")).otherwise(0))
                    for h in _HOURS
                )
            ).alias("counts"),
        )
    )
    return counts.filter(col("total_count") >= min_total).select(
        "artist",
        "total_count",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("counts", lambda count: count / col("total_count")).alias("profile"),
    )


def cluster_rhythms(
    shares: DataFrame, num_clusters: int = 3, min_total: int = 20, num_runs: int = 3
) -> DataFrame:
    """Return the k-means ``cluster`` and ``distance`` to its centroid for artists with at least ``min_total`` shares.
    Uses the lowest-cost of ``num_runs`` fits, since an outlier can trap a single run in a local optimum.
    """
    profiles = materialize(daily_profiles(shares, min_total)).withColumn(
        "features", array_to_vector("profile")
    )
    effective_k = len(profiles.select("profile").distinct().take(num_clusters))
    if effective_k > 1:
        kmeans = KMeans(k=effective_k, initSteps=3, predictionCol="cluster")
        models = [kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs)]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    else:
        clustered = profiles.withColumn("cluster", lit(0))

    profile = col("profile")
    centroid = col("mean")
    centroids = clustered.groupBy("cluster").agg(
        array(*(avg(profile[h]) for h in _HOURS)).alias("mean")
    )
    distance = sqrt(
        reduce(operator.add, (F.pow(profile[h] - centroid[h], 2) for h in _HOURS))
    )
    return clustered.join(broadcast(centroids), "cluster").select(
        "artist", "total_count", "peak_hour", "cluster", distance.alias("distance")
    )
