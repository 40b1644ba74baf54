"""End-to-end tests of the leaderboard pipeline, using sixteen synthetic posts and hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    HOST,
    assert_rows_equal,
    make_catalog_df,
    entities,
    make_df,
    rows,
)
from tunetally import schemas
from tunetally.functions.window import TrailingWindow
from tunetally.operators import feed, leaderboard, shares

AS_OF = datetime(2019, 10, 27, 19, 50, 30, tzinfo=UTC)

POSTS = [
    ("18:50:00 +0000", "en", "on the window's first second", [f"{HOST}/track/T1?si=x"]),
    ("18:50:00 +0000", "en", "same artist, same second", [f"{HOST}/track/T2"]),
    ("18:50:01 +0000", "en", "same artist, next second", [f"{HOST}/track/T1"]),
    ("18:49:59 +0000", "en", "a second too old", [f"{HOST}/track/T3"]),
    ("19:50:00 +0000", "en", "on the window's last second", [f"{HOST}/track/T3"]),
    ("19:50:01 +0000", "en", "hidden by the lag", [f"{HOST}/track/T3"]),
    ("21:10:00 +0200", "en", "from another zone", [f"{HOST}/track/T4"]),
    ("19:00:00 +0000", "de", "in another language", [f"{HOST}/track/T1"]),
    ("19:00:01 +0000", "en", "TuneWick dot EXAMPLE is down", []),
    (
        "19:00:02 +0000",
        "en",
        "the track comes second",
        [f"{HOST}/album/A1", f"{HOST}/track/T1"],
    ),
    ("19:00:03 +0000", "en", "unknown track", [f"{HOST}/track/T9"]),
    ("19:00:04 +0000", "en", "no credits", [f"{HOST}/track/T5"]),
    ("19:00:05 +0000", "en", "empty id", [f"{HOST}/track/?si=x"]),
    ("19:00:06 +0000", "en", "another service", ["https://music.example.org/track/T1"]),
    ("19:00:07 +0000", "en", "tunewick example", [None]),
    ("19:00:8 +0000", "en", "broken time", [f"{HOST}/track/T1"]),
]


@pytest.fixture(scope="module")
def posts(spark):
    records = [
        (post_id, None, None, f"Sun Oct 27 {time} 2019", text, lang, entities(*urls))
        for post_id, (time, lang, text, urls) in enumerate(POSTS)
    ]
    return make_df(spark, records, schemas.POSTS)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog_df(
        spark, T1=["Ada"], T2=["Ada", "Bo"], T3=["Bo"], T4=["Zoë"], T5=[]
    )


@pytest.fixture(scope="module")
def stored(posts, catalog):
    return shares.distinct_shares(
        feed.project_first_url(feed.select_posts(posts)), catalog
    )


def test_row_count_after_each_stage(posts, catalog):
    stages = [
        (feed.filter_keywords, 15),
        (feed.filter_language, 14),
        (feed.filter_has_url, 13),
        (
            lambda df: shares.filter_tracks(
                shares.project_track(feed.project_first_url(df))
            ),
            11,
        ),
        (lambda df: shares.filter_resolved(shares.lookup_artist(df, catalog)), 8),
        (lambda df: shares.to_shares(shares.parse_and_filter_times(df)), 7),
        (shares.dedupe_shares, 6),
        (lambda df: leaderboard.filter_trailing_window(df, AS_OF), 4),
    ]
    for stage, expected_count in stages:
        posts = stage(posts)
        assert posts.count() == expected_count


def test_leaderboard_is_sorted_with_ties_broken_by_name(posts, catalog):
    chart = leaderboard.build_leaderboard_from_posts(posts, catalog, AS_OF)
    assert rows(chart) == [
        (AS_OF, 1, "Ada", 2),
        (AS_OF, 2, "Bo", 1),
        (AS_OF, 3, "Zoë", 1),
    ]


def test_total_includes_artists_outside_top_k(stored):
    chart = leaderboard.build_leaderboard_with_total(stored, AS_OF, k=2)
    assert rows(chart) == [(AS_OF, 1, "Ada", 2, 4), (AS_OF, 2, "Bo", 1, 4)]
    assert rows(leaderboard.summary(stored, AS_OF)) == [
        (4, "4", "October 27, 2019", "19:50:30")
    ]


def test_window_length_and_lag_are_configurable(stored):
    assert rows(leaderboard.leaderboard(stored, AS_OF, TrailingWindow(1, 0))) == [
        (AS_OF, 1, "Bo", 2)
    ]


def test_empty_window(stored):
    later = AS_OF + timedelta(days=5, hours=5)
    assert rows(leaderboard.leaderboard(stored, later)) == []
    assert rows(leaderboard.summary(stored, later)) == [
        (0, "0", "November 02, 2019", "00:50:30")
    ]


@pytest.mark.parametrize(
    ("phrases", "languages", "expected"),
    [
        (["ANOTHER org", "album tunewick"], ["en"], [9, 13]),
        (["another"], ["de", "fr"], [7]),
        (["another"], None, [6, 7, 13]),
        (["tune", " - "], None, []),
        ([], None, []),
    ],
)
def test_phrases_and_languages_are_configurable(posts, phrases, languages, expected):
    assert_rows_equal(
        feed.select_posts(posts, phrases, languages).select("post_id"),
        [(post_id,) for post_id in expected],
    )
