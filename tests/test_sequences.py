"""Tests comparing the chunked sequence operators and tick calculations with plain Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor

from tests.support import assert_rows_equal, at, make_df, make_shares_df
from tunetally.functions.window import TrailingWindow
from tunetally.operators import history
from tunetally.operators.sequences import collapse_runs, nearest_event, running_total


def test_running_total_accumulates_across_chunks(spark):
    rng = random.Random(1)
    records = [
        (key, position, rng.randint(-5, 5))
        for key in "ab"
        for position in rng.sample(range(-99, 99), 60)
    ]
    position = col("position")
    df = make_df(spark, records, "key string, position int, value int")
    assert_rows_equal(
        running_total(df, "value", ["key"], chunk=floor(position / 7), order=position),
        [
            (
                *row,
                sum(
                    other[2]
                    for other in records
                    if other[0] == row[0] and other[1] <= row[1]
                ),
            )
            for row in records
        ],
    )


@pytest.mark.parametrize("chunk_seconds", [1, 13, 10_000])
@pytest.mark.parametrize("max_step", [None, 2])
def test_collapse_runs_is_independent_of_chunk_size(spark, chunk_seconds, max_step):
    rng = random.Random(2)
    labels = ["x"] * 9 + ["y", None]
    points = sorted(
        (key, second, rng.choice(labels))
        for key in "ab"
        for second in rng.sample(range(200), 140)
    )
    expected = []
    for key, group in itertools.groupby(points, lambda point: point[0]):
        runs = []
        for _, second, label in group:
            if (
                runs
                and runs[-1][0] == label
                and second - runs[-1][1][-1] <= (max_step or 999)
            ):
                runs[-1][1].append(second)
            else:
                runs.append((label, [second]))
        next_starts = [at(seconds[0]) for _, seconds in runs[1:]] + [None]
        for (label, run), next_start in zip(runs, next_starts):
            expected.append((key, label, at(run[0]), at(run[-1]), len(run), next_start))

    records = [(key, at(second), label) for key, second, label in points]
    df = make_df(spark, records, "key string, at timestamp, label string")
    actual = collapse_runs(
        df, "at", ["key"], ["label"], max_step, chunk_seconds=chunk_seconds
    )
    assert_rows_equal(
        actual.select("key", "label", "first", "last", "length", "next_first"), expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_nearest_event(spark, forward):
    rng = random.Random(3)
    probes = [(rng.choice("abc"), at(rng.randrange(400) / 2)) for _ in range(400)]
    events = [
        (rng.choice("ab"), at(rng.randrange(10, 60) * 3), number)
        for number in range(40)
    ]

    def find_nearest(key, time):
        key_events = [event[1:] for event in events if event[0] == key]
        candidates = [
            event
            for event in key_events
            if (event[0] >= time if forward else event[0] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined = nearest_event(
        make_df(spark, probes, "key string, asked timestamp"),
        make_df(spark, events, "key string, happened timestamp, number int"),
        "key",
        "asked",
        "happened",
        forward,
    )
    assert_rows_equal(
        joined.select("key", "asked", "event.number"),
        [(*probe, find_nearest(*probe)) for probe in probes],
    )


@pytest.fixture(scope="module")
def bursts():
    """Return two bursts of shares separated by a long gap, with many ties among the less popular artists."""
    rng = random.Random(4)
    artists = [f"artist {i}" for i in range(25)]
    weights = [1 / (i + 1) for i in range(25)]
    seconds = [*range(500), *range(2000, 2500)]
    return sorted(
        {(rng.choices(artists, weights)[0], rng.choice(seconds)) for _ in range(500)}
    )


def totals_at(shares, tick, window) -> Counter:
    return Counter(
        artist
        for artist, second in shares
        if window.lag_seconds <= tick - second <= window.reach_seconds
    )


def leaderboard_at(shares, tick, window, k) -> list[tuple]:
    top_k = sorted(
        totals_at(shares, tick, window).items(), key=lambda entry: (-entry[1], entry[0])
    )[:k]
    return [(at(tick), rank, *entry) for rank, entry in enumerate(top_k, 1)]


def ticks_every(step: int) -> list[int]:
    return [
        second for second in range(-200, 3400) if at(second).timestamp() % step == 0
    ]


SETTINGS = [
    (TrailingWindow(5, 30), 5),
    (TrailingWindow(2, 0), 7),
    (TrailingWindow(1, 3), 100),
]


@pytest.mark.parametrize(("window", "step"), SETTINGS)
def test_history_matches_leaderboard_at_every_tick(spark, bursts, window, step):
    actual = history.build_leaderboard_history(
        make_shares_df(spark, *bursts), window, 4, step
    )
    assert_rows_equal(
        actual,
        [
            row
            for tick in ticks_every(step)
            for row in leaderboard_at(bursts, tick, window, 4)
        ],
    )


@pytest.mark.parametrize(("window", "step"), SETTINGS)
def test_sliding_totals_and_their_changes(spark, bursts, window, step):
    totals = {tick: totals_at(bursts, tick, window) for tick in ticks_every(step)}
    shares = make_shares_df(spark, *bursts)
    assert_rows_equal(
        history.compute_sliding_totals(shares, window, step),
        [
            (at(tick), *entry)
            for tick, counts in totals.items()
            for entry in counts.items()
        ],
    )
    assert_rows_equal(
        history.compute_total_changes(shares, window, step),
        [
            (artist, at(tick), current[artist], current[artist] - previous[artist])
            for (_, previous), (tick, current) in itertools.pairwise(totals.items())
            for artist in previous | current
            if current[artist] != previous[artist]
        ],
    )


@pytest.mark.parametrize("listed", [False, True])
def test_leaderboards_and_totals_at_irregular_ticks(spark, bursts, listed):
    window = TrailingWindow(5, 30)
    seconds = random.Random(5).sample(range(-50, 3000), 150)
    shares = make_shares_df(spark, *bursts)
    ticks = make_df(spark, [(at(second),) for second in seconds], "as_of timestamp")
    if listed:
        ticks = [int(at(second).timestamp()) for second in seconds]
    charts = [
        row for tick in seconds for row in leaderboard_at(bursts, tick, window, 3)
    ]
    totals = [
        (at(tick), total)
        for tick in seconds
        if (total := totals_at(bursts, tick, window).total())
    ]
    assert_rows_equal(
        history.build_leaderboards_at_ticks(shares, ticks, window, 3), charts
    )
    assert_rows_equal(
        history.build_snapshots_at_ticks(shares, ticks, window, 3),
        [(*row, dict(totals)[row[0]]) for row in charts],
    )
