"""Tests for the ML jobs: accuracy on held-out data, temporal leakage and detection of injected patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col

from tests.support import (
    NOON,
    assert_rows_equal,
    at,
    make_df,
    rows,
    run_sql,
    make_shares_df,
)
from tunetally.models import hourly as hourly_models
from tunetally.models import recommendations
from tunetally.models.automation import classify_accounts
from tunetally.models.hourly import TrainTestSplit, forecast_totals, predict_chart
from tunetally.models.promotion import detect_promotion
from tunetally.models.recommendations import recommend
from tunetally.models.rhythms import cluster_rhythms
from tunetally.operators.shares import extract_account_shares
from tunetally.plans.learning import HOURLY_CUT_OFF, RECOMMENDATION_CUT_OFF
from tunetally.plans.sql_terms import COMMON_CTES
from tunetally.sources.tables import Tables

HOUR = timedelta(hours=1)
TEST_HOURS = [HOURLY_CUT_OFF + step * HOUR for step in range(12)]
ACCOUNT_SHARES_SCHEMA = "post_id long, user_id long, parent_id long, track_id string, artist string, created_at timestamp"


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return Tables(spark, sample_dir).stored_shares


@pytest.fixture(scope="module")
def hourly(stored) -> Counter:
    return Counter(
        (artist, time.replace(minute=0, second=0)) for time, artist, _ in rows(stored)
    )


def test_forecast_beats_previous_hour_baseline(stored, hourly):
    result = forecast_totals(stored, TrainTestSplit(HOURLY_CUT_OFF))
    predictions = rows(result.predictions)
    train_artists = {artist for artist, hour in hourly if hour < HOURLY_CUT_OFF}
    assert sorted(row[:3] for row in predictions) == sorted(
        (a, hour, hourly[a, hour]) for a in train_artists for hour in TEST_HOURS
    )
    assert all(0 <= row[3] < math.inf for row in predictions)

    def compute_rmsle(forecasts):
        return np.sqrt(
            np.mean(
                (np.log1p(forecasts) - np.log1p([row[2] for row in predictions])) ** 2
            )
        )

    model_rmsle = compute_rmsle([row[3] for row in predictions])
    baseline_rmsle = compute_rmsle(
        [hourly[row[0], row[1] - HOUR] for row in predictions]
    )
    assert model_rmsle < 0.97 * baseline_rmsle
    assert rows(result.report)[0][1:] == pytest.approx((model_rmsle, baseline_rmsle))


def test_chart_probabilities_beat_no_change_baseline(stored, hourly):
    def get_top_artists(hour):
        ranked = sorted(
            (-total, name)
            for (name, share_hour), total in hourly.items()
            if share_hour == hour
        )
        return {name for _, name in ranked[:20]}

    charts = {
        hour: get_top_artists(hour) for hour in [HOURLY_CUT_OFF - HOUR, *TEST_HOURS]
    }
    result = predict_chart(stored, TrainTestSplit(HOURLY_CUT_OFF))
    predictions = rows(result.predictions)
    assert sorted(row[:4] for row in predictions) == sorted(
        (artist, hour + HOUR, artist in charts[hour], artist in charts[hour + HOUR])
        for artist, hour in hourly
        if hour + HOUR in TEST_HOURS
    )
    assert all(0 <= row[4] <= 1 for row in predictions)
    model_brier, baseline_brier = (
        np.mean([(row[column] - row[3]) ** 2 for row in predictions])
        for column in (4, 2)
    )
    assert model_brier < 0.9 * baseline_brier
    assert rows(result.report)[0][1:] == pytest.approx((model_brier, baseline_brier))


@pytest.mark.parametrize("job", [forecast_totals, predict_chart])
def test_hourly_predictions_do_not_leak_future_data(stored, job):
    horizon = TEST_HOURS[3]

    def predict_to_horizon(shares):
        return {
            row[:2]: row[-1]
            for row in rows(job(shares, TrainTestSplit(HOURLY_CUT_OFF)).predictions)
            if row[1] <= horizon
        }

    assert predict_to_horizon(
        stored.filter(col("created_at") < horizon)
    ) == pytest.approx(predict_to_horizon(stored), abs=1e-7)


def test_forecast_trains_on_every_hour_of_long_history(spark, monkeypatch):
    hour_counts = []
    original_fit = hourly_models.LinearRegression.fit

    def fit_spy(regression, training):
        hour_counts.append(training.select("hour").distinct().count())
        return original_fit(regression, training)

    monkeypatch.setattr(hourly_models.LinearRegression, "fit", fit_spy)
    month_of_shares = [
        ("Ada", second - 3600 * hour)
        for hour in range(1, 721)
        for second in range(1 + hour % 3)
    ]
    forecast_totals(make_shares_df(spark, *month_of_shares), TrainTestSplit(NOON))
    # The first hour is excluded because it has no history to build features from.
    assert hour_counts == [719]


def test_falls_back_to_baseline_without_training_data(spark):
    shares = make_shares_df(spark, ("Ada", -1), ("Ada", -2), ("Bo", 5))
    split = TrainTestSplit(NOON, test_hours=2)
    assert_rows_equal(
        forecast_totals(shares, split).predictions,
        [("Ada", at(0), 0, 2.0), ("Ada", at(3600), 0, 0.0)],
    )
    chart_predictions = predict_chart(shares, split).predictions
    assert_rows_equal(
        chart_predictions,
        [("Ada", at(0), True, False, 1.0), ("Bo", at(3600), True, False, 1.0)],
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_artists = defaultdict(set)
    test_artists = defaultdict(set)
    posts = run_sql(
        sample_dir,
        f"{COMMON_CTES} SELECT user_id, artist, created_at FROM account_posts",
    )
    for account, artist, time in rows(posts):
        (train_artists if time < RECOMMENDATION_CUT_OFF else test_artists)[account].add(
            artist
        )
    account_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular = sorted(
        account_counts, key=lambda artist: (-account_counts[artist], artist)
    )
    baseline_hits = sum(
        len(test_artists[account] & set([a for a in popular if a not in seen][:10]))
        for account, seen in train_artists.items()
    )

    tables = Tables(spark, sample_dir)
    result = recommend(
        extract_account_shares(tables.posts, tables.track_catalog),
        RECOMMENDATION_CUT_OFF,
    )
    predictions = rows(result.predictions)
    assert sorted(row[:2] for row in predictions) == [
        (account, rank) for account in sorted(train_artists) for rank in range(1, 11)
    ]
    assert len({(account, artist) for account, _, artist, _ in predictions}) == len(
        predictions
    )
    for account, _, artist, hit in predictions:
        assert artist in account_counts and artist not in train_artists[account]
        assert hit == (artist in test_artists[account])
    hits = sum(row[3] for row in predictions)
    assert hits >= 1.1 * baseline_hits
    assert rows(result.report) == [("hits", hits, baseline_hits)]


def test_recommends_all_unseen_artists_when_fewer_than_k(spark):
    history = [
        (1, "Ada", -1),
        (1, "Bo", -1),
        (1, "Cy", -1),
        (2, "Bo", -1),
        (2, "Cy", 0),
        (3, "Di", 5),
    ]
    records = [
        (0, account, None, "", artist, at(second))
        for account, artist, second in history
    ]
    shares = make_df(spark, records, ACCOUNT_SHARES_SCHEMA)
    assert_rows_equal(
        recommend(shares, NOON).predictions, [(2, 1, "Ada", False), (2, 2, "Cy", True)]
    )


@pytest.mark.parametrize("task_size", [100, 1_000_000])
def test_recommendations_and_hits_are_independent_of_sharding(
    spark, monkeypatch, task_size
):
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", task_size)
    monkeypatch.setattr(recommendations, "_ACCOUNTS_PER_SHARD", 2)
    train_artists = ["AB", "AB", "AB", "AC", "AC", "A", "D", "D", "D", "D", "BC"]
    history = [
        (account, artist, -1)
        for account, artists in enumerate(train_artists)
        for artist in artists
    ]
    history += [
        (0, "D", 0),
        (1, "C", 0),
        (2, "D", 0),
        (5, "B", 0),
        (6, "A", 0),
        (6, "A", 1),
        (7, "D", 0),
    ]
    records = [
        (0, account, None, "", artist, at(second))
        for account, artist, second in history
    ]
    result = recommend(make_df(spark, records, ACCOUNT_SHARES_SCHEMA), NOON, k=1)
    expected = [
        (account, 1, artist, account in (1, 5, 6))
        for account, artist in enumerate("CCCBBBAAAAA")
    ]
    assert_rows_equal(result.predictions, expected)
    assert rows(result.report) == [("hits", 3, 4)]


def test_rhythm_clusters_are_compact_and_converged(stored, hourly):
    counts = defaultdict(lambda: np.zeros(24))
    for (artist, hour), total in hourly.items():
        counts[artist][hour.hour] += total
    actual = rows(cluster_rhythms(stored))
    expected = [
        (artist, histogram.sum(), histogram.argmax())
        for artist, histogram in counts.items()
        if histogram.sum() >= 20
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)

    profiles = np.array([counts[row[0]] / row[1] for row in actual])
    labels = np.array([row[3] for row in actual])
    assert set(labels) == {0, 1, 2}
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == label].mean(0), axis=1)
            for label in range(3)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(actual))]
    assert [row[4] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(0) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("profiles", [1, 2, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    shares = [
        (f"artist {i}", i % profiles * 3600 + second)
        for i in range(9)
        for second in range(20)
    ]
    actual = rows(
        cluster_rhythms(make_shares_df(spark, *shares)).select("cluster", "distance")
    )
    assert set(actual) == {(cluster, 0.0) for cluster in range(profiles)}


def test_injected_bots_and_rings_are_flagged_and_excluded_from_ranking(spark):
    """Simulate organic listeners, a high-volume bot, a single-track spammer, an eight-account ring and viral reposts."""
    rng = random.Random(1)

    def make_random_posts(account: int, num_posts: int) -> list[tuple]:
        tracks = (rng.randrange(300) for _ in range(num_posts))
        return [
            (
                account,
                None,
                f"track {track}",
                f"artist {track % 30}",
                rng.randrange(86_400),
            )
            for track in tracks
        ]

    posts = [
        post
        for account in range(100, 500)
        for post in make_random_posts(account, rng.randint(2, 9))
    ]
    posts += make_random_posts(1, 1000)
    posts += [(2, None, "single", "Pushed", i * 500) for i in range(150)]
    ring, bursts = range(10, 18), range(20)
    posts += [
        (user, None, f"song {burst}", "Ringed", burst * 3600 + user)
        for user in ring
        for burst in bursts
    ]
    posts += [
        (user, 7, f"hit {track}", "Viral", track * 999 + user)
        for user in range(100, 140)
        for track in range(5)
    ]
    shares = make_df(
        spark,
        [(post_id, *post[:-1], at(post[-1])) for post_id, post in enumerate(posts)],
        ACCOUNT_SHARES_SCHEMA,
    )

    result = detect_promotion(shares, k=3)
    reasons = dict(rows(result.accounts.select("user_id", "reasons")))
    solo_bot_reasons = {
        1: ["volume", "repetition"],
        2: ["volume", "repetition", "steadiness"],
    }
    assert reasons == solo_bot_reasons | dict.fromkeys(ring, ["lockstep", "steadiness"])
    ranks_by_artist = {
        artist: ranks
        for artist, *ranks in rows(
            result.leaderboard.select("artist", "rank", "raw_rank")
        )
    }
    assert [ranks_by_artist[name] for name in ("Viral", "Ringed", "Pushed")] == [
        [1, 1],
        [None, 2],
        [None, 3],
    ]


@pytest.mark.parametrize(
    "ids",
    [range(1000), random.Random(0).sample(range(1000), 1000)],
    ids=["middle", "permuted"],
)
def test_ring_is_detected_in_organic_traffic_regardless_of_ids(spark, ids):
    """Simulate twenty ring accounts that skip some bursts, with ten organic listeners sharing each track at the same time."""
    rng, ring, posts = random.Random(2), range(490, 510), []
    listeners = [account for account in range(1000) if account not in ring]
    for burst, second in enumerate(rng.sample(range(86_400), 20)):
        participants = [
            *(account for account in ring if rng.random() < 0.8),
            *rng.sample(listeners, 10),
        ]
        posts += [
            (account, f"pushed {burst}", second + rng.randrange(90))
            for account in participants
        ]
    posts += [
        (account, f"track {rng.randrange(300)}", rng.randrange(86_400))
        for account in [*range(1000)] * 6
    ]
    records = [
        (post_id, ids[account], None, track, "Ada", at(second))
        for post_id, (account, track, second) in enumerate(posts)
    ]
    flagged = detect_promotion(make_df(spark, records, ACCOUNT_SHARES_SCHEMA)).accounts
    lockstep_accounts = flagged.filter(array_contains("reasons", "lockstep")).select(
        "user_id"
    )
    assert_rows_equal(lockstep_accounts, [(ids[account],) for account in ring])


def test_account_classifier_is_accurate_on_held_out_labels(spark, data_root):
    """Only the largest sample has enough held-out labels (a few hundred) to measure accuracy."""
    tables = Tables(spark, data_root / "sf0.1")
    result = classify_accounts(
        extract_account_shares(tables.campaign_posts, tables.track_catalog),
        tables.account_labels,
    )
    held_out = rows(
        result.predictions.filter("held_out")
        .select("probability", "automated")
        .dropna()
    )
    accuracy = np.mean(
        [(probability >= 0.5) == automated for probability, automated in held_out]
    )
    assert accuracy > 0.93 and rows(result.report)[0][1] == pytest.approx(accuracy)
