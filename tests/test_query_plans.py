"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from tests.support import NOON, at
from tunetally.functions.times import to_epoch_seconds, time_literal
from tunetally.models import recommendations
from tunetally.operators.history import build_snapshots_at_ticks
from tunetally.operators.joins import skew_join, count_cooccurrences, salted_join
from tunetally.operators.shares import lookup_artist
from tunetally.plans import audits, dashboard, history, stages, store
from tunetally.plans.common import DEFAULT_QUERY_TIME
from tunetally.session import configured
from tunetally.sources.tables import Tables
from tunetally.sources.workspace import materialize

# Simulate cluster-scale planning on small data: disable auto-broadcast and lower the AQE size thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def make_skewed_shares(spark, num_accounts: int) -> DataFrame:
    """Build skewed data: each account shares the hot-key artist and three artists specific to its group of twenty."""
    artist_expr = "if(id % 4 = 0, 'hit', concat(id div 80, '/', id % 4)) AS artist"
    shares = spark.range(4 * num_accounts).selectExpr(
        "id div 4 AS user_id", artist_expr
    )
    return shares.withColumn("created_at", time_literal(at(-1)))


@pytest.fixture
def hit_links(spark):
    ids = spark.range(0, 150_000, 1, 8)
    return ids.selectExpr(
        "xxhash64(id) AS id", "string(if(id % 3 = 0, 0, id % 5000)) AS track_id"
    )


def test_leaderboard_pushes_down_window_filter_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_final_plan(dashboard.last_hour_leaderboard(spark, sample_dir))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "rangepartitioning" not in plan


def test_scan_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<artist:string>" in get_final_plan(
        store.artist_row_counts(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        stages.distinct_share_rows,
        audits.feed_funnel_counts,
        audits.late_data_restatement,
    ],
)
def test_each_string_is_parsed_once_in_the_jvm(spark, sample_dir, job):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(job(spark, sample_dir))
    # The second from_json is conditional and only runs for values that may be nested.
    assert plan.count("from_json(") == 2
    assert plan.count("track/([^.?]*)") == plan.count("Mon|Tue") == 1
    assert "Python" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_period_charts_apply_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_final_plan(
        history.chart_streaks(spark, sample_dir)
    )


def test_running_totals_scan_the_shares_once(spark, sample_dir):
    assert (
        get_final_plan(history.artist_total_changes(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_snapshot_computes_leaderboard_and_total_in_one_scan(spark, sample_dir):
    snapshot = build_snapshots_at_ticks(
        Tables(spark, sample_dir).stored_shares, [to_epoch_seconds(DEFAULT_QUERY_TIME)]
    )
    assert get_final_plan(snapshot).count("FileScan") == 1


def test_artist_lookup_uses_skew_join_when_catalog_is_too_large_to_broadcast(
    spark, hit_links
):
    catalog = spark.range(5000).selectExpr(
        "string(id) AS track_id", "array(struct(string(id) AS name)) AS artists"
    )
    with configured(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(lookup_artist(hit_links, catalog))


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, hit_links):
    track_counts = hit_links.groupBy("track_id").agg(count("*"))
    with configured(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_final_plan(
            hit_links.join(track_counts, "track_id")
        )
        assert "skew=true" in get_final_plan(
            skew_join(hit_links, track_counts, "track_id")
        )


def test_salted_join_distributes_hot_key_without_aqe(spark, hit_links):
    tracks = spark.range(5000).selectExpr("string(id) AS track_id", "id AS number")
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": False}):
        joined = salted_join(hit_links, tracks, "track_id", spread_by="id")
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 150_000 and max(sizes) < 150_000 / 20


def test_salted_join_distributes_input_that_is_small_on_disk(spark):
    user_ranks = materialize(
        spark.range(150_000).selectExpr("id div 10 AS user_id", "id % 10 AS place")
    )
    artists = spark.range(10).selectExpr("id AS place", "string(id) AS artist")
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    with configured(spark, small_partition_conf):
        sizes = get_partition_sizes(
            salted_join(user_ranks, artists, "place", spread_by="user_id")
        )
    assert sum(sizes) == 150_000 and max(sizes) < 150_000 / 3


def test_votes_are_aggregated_after_shuffle_whose_partition_count_scales_with_input(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    monkeypatch.setattr(
        recommendations, "_CANDIDATES_PER_TASK", 10 * (4 * 30 + 10), raising=False
    )
    cores = max(spark.sparkContext.defaultParallelism, 5)
    for num_accounts in (20 * cores, 40 * cores):
        recommendations.recommend(make_skewed_shares(spark, num_accounts), NOON)
    vote_shuffle_pattern = r"partial_sum\(vote.*\n.*\n.*Exchange hashpartitioning\(user_id#\w+, artist#\w+, (\d+)\)"
    assert [
        int(num_partitions)
        for num_partitions in re.findall(vote_shuffle_pattern, "".join(plans))
    ] == [2 * cores, 4 * cores]


def test_candidate_generation_shards_hot_artist_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 10_000)
    monkeypatch.setattr(recommendations, "_ACCOUNTS_PER_SHARD", 20)
    interactions = make_skewed_shares(spark, 2000).select("user_id", "artist")
    popularity = interactions.groupBy("artist").agg(count("*").alias("accounts"))
    votes = recommendations._generate_candidates(
        interactions, popularity, baseline=interactions.limit(0), neighbours=30
    )
    assert re.search(
        r"hashpartitioning\(artist#\w+, shard#\w+, \d\d+\)", get_final_plan(votes)
    )
    sizes = get_partition_sizes(votes)
    assert sum(sizes) == 2000 * (30 + 3 * 3) and max(sizes) < sum(sizes) / 10


def test_cooccurrence_count_partitions_large_groups_by_tile(spark):
    members = spark.range(600).selectExpr("id % 2 AS team", "id AS item")
    with configured(spark, LARGE_DATA_CONF):
        assert re.search(
            r"hashpartitioning\(team#\w+, low#",
            get_final_plan(count_cooccurrences(members, "team", "item")),
        )
