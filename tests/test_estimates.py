"""Tests comparing the approximate jobs with exact results from the sample tables."""

import bisect
import itertools
import math

from tests.support import rows, run_sql
from tunetally.plans import audiences, audits, history, trends
from tunetally.plans.sql_terms import IN_TICK_WINDOW, COMMON_CTES, ticks_after


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return rows(run_sql(data_dir, f"{COMMON_CTES} {query}"))


def assert_counts_are_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    estimates = {row[:-1]: row[-1] for row in actual}
    assert len(actual) == len(expected) > 0
    for *key, count in expected:
        assert abs(estimates[tuple(key)] - count) <= max(2, 0.05 * count)


def test_approx_artist_reach(spark, sample_dir):
    query = """
        SELECT artist, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([created_at::DATE::VARCHAR, 'all']) AS period FROM account_posts) GROUP BY ALL"""
    assert_counts_are_close(
        rows(audiences.approx_artist_reach(spark, sample_dir)),
        run_exact_query(sample_dir, query),
    )


def test_approx_sliding_distinct_artists(spark, sample_dir):
    query = f"""
        SELECT as_of, sum(count)::BIGINT, count(DISTINCT artist)
        FROM {ticks_after("store", 300)} JOIN store ON {IN_TICK_WINDOW} GROUP BY ALL"""
    assert_counts_are_close(
        rows(history.approx_sliding_distinct_artists(spark, sample_dir)),
        run_exact_query(sample_dir, query),
    )


def test_approx_delay_quantiles(spark, sample_dir):
    query = """
        SELECT appended_at::DATE, list_sort(list(date_diff('second', created_at, appended_at)))
        FROM links WHERE created_at IS NOT NULL GROUP BY ALL"""
    delays = dict(run_exact_query(sample_dir, query))
    actual = rows(audits.approx_delay_quantiles(spark, sample_dir))
    assert sorted(row[:2] for row in actual) == list(
        itertools.product(sorted(delays), (500, 900, 990, 999))
    )
    for day, per_mille, message_count, delay in actual:
        min_rank = bisect.bisect_left(delays[day], delay) + 1
        max_rank = bisect.bisect_right(delays[day], delay)
        tolerance = message_count / 2000 + 1
        assert message_count == len(delays[day])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= message_count * per_mille / 1000
            <= max_rank + tolerance
        )


def test_approx_heavy_tracks(spark, sample_dir):
    counts = dict(
        run_exact_query(
            sample_dir,
            "SELECT track_id, count(*) FROM links WHERE track_id <> '' GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    actual = rows(trends.approx_heavy_tracks_stream(spark, sample_dir))
    assert (
        {row[0] for row in actual}
        >= {track_id for track_id, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for track_id, estimate, total_links in actual:
        assert total_links == total
        assert counts[track_id] >= 0.003 * total
        assert abs(estimate - counts[track_id]) <= math.ceil(0.001 * total)


def test_approx_similar_audiences(spark, sample_dir):
    query = "SELECT artist, list(DISTINCT user_id) AS ids FROM account_posts GROUP BY ALL HAVING len(ids) >= 5"
    exact_jaccard = {
        (a, b): len(set(audience_a) & set(audience_b))
        / len(set(audience_a) | set(audience_b))
        for (a, audience_a), (b, audience_b) in itertools.combinations(
            sorted(run_exact_query(sample_dir, query)), 2
        )
    }
    actual = {
        (a, b): similarity
        for a, b, similarity in rows(
            audiences.approx_similar_audiences(spark, sample_dir)
        )
    }
    expected_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.3
    }
    assert len(expected_pairs - actual.keys()) < len(expected_pairs) / 10
    assert all(
        exact_jaccard[pair] >= 0.2 and abs(similarity - exact_jaccard[pair]) <= 0.1
        for pair, similarity in actual.items()
    )
