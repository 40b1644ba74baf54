"""Tests comparing the graph and overlap operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df, rows
from tunetally import schemas
from tunetally.operators import graphs, overlap
from tunetally.operators.joins import count_cooccurrences

MEMBERS_SCHEMA = "user_id long, artist string"


@pytest.fixture(scope="module")
def line_ups():
    """Return track credits forming a long shuffled path, a star, a clique and a random graph, plus some with no edges."""
    rng = random.Random(1)
    chain = [f"chain {i}" for i in rng.sample(range(150), 150)]
    return [
        *map(list, itertools.pairwise(chain)),
        *([f"guest {i}", "host"] for i in range(120)),
        [f"band {i}" for i in range(8)],
        *(
            [f"web {rng.randrange(60)}" for _ in range(rng.randint(1, 3))]
            for _ in range(50)
        ),
        ["solo", "solo", None],
        [],
    ]


def make_line_up_catalog(spark, line_ups):
    credits = (
        [{"id": artist, "name": "x"} for artist in artist_ids]
        for artist_ids in line_ups
    )
    tracks = [(str(i), None, artists) for i, artists in enumerate(credits)]
    return make_df(spark, tracks, schemas.TRACK_CATALOG)


def reference_neighbours(line_ups) -> dict[str, set]:
    neighbours = defaultdict(set)
    for artist_ids in line_ups:
        for artist in filter(None, artist_ids):
            neighbours[artist] |= set(artist_ids) - {artist, None}
    return neighbours


def test_collaboration_components_match_brute_force(spark, line_ups):
    neighbours = reference_neighbours(line_ups)
    expected = []
    for artist in neighbours:
        component, frontier = set(), {artist}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        expected.append(
            (artist, min(component), len(component), len(neighbours[artist]))
        )
    assert_rows_equal(
        graphs.find_collaboration_components(make_line_up_catalog(spark, line_ups)),
        expected,
    )


def test_collaboration_pagerank_is_close_to_exact_solution(spark, line_ups):
    neighbours = {
        artist: adjacent
        for artist, adjacent in reference_neighbours(line_ups).items()
        if adjacent
    }
    transitions = np.array(
        [
            [(target in adjacent) / len(adjacent) for adjacent in neighbours.values()]
            for target in neighbours
        ]
    )
    exact_scores = np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions, np.full(len(transitions), 0.15)
    )

    actual = rows(
        graphs.compute_collaboration_pagerank(make_line_up_catalog(spark, line_ups))
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (artist, len(adjacent)) for artist, adjacent in neighbours.items()
    )
    assert {artist: score for artist, _, score in actual} == pytest.approx(
        dict(zip(neighbours, exact_scores)), rel=1e-3
    )


def test_repost_roots_with_deep_chains_and_cycles(spark):
    rng = random.Random(2)
    parents = {
        post: rng.choice([None, *rng.sample(range(220), 19)]) for post in range(200)
    }
    parents |= {1000: None, **{post: post - 1 for post in range(1001, 1300)}}
    parents |= {post: 2000 + (post + 1) % 50 for post in range(2000, 2060)}

    def find_root(post):
        for depth in range(len(parents)):
            if parents[post] not in parents:
                return post, depth
            post = parents[post]
        return None, None

    roots = {post: find_root(post) for post in parents}
    tree_sizes = dict(Counter(root for root, _ in roots.values() if root is not None))
    posts_df = make_df(spark, [*parents.items()] * 2, "post_id long, parent_id long")
    assert_rows_equal(
        graphs.find_repost_roots(posts_df),
        [
            (post, root, depth, tree_sizes.get(root), parents.get(root, 0) is None)
            for post, (root, depth) in roots.items()
        ],
    )


def test_tiled_cooccurrences_count_each_pair_once_per_group(spark):
    groups = {1: range(30), 2: range(25, 33), 3: [4, 5], 4: [7]}
    members_df = make_df(
        spark,
        [(group, item) for group, items in groups.items() for item in items],
        "team int, item int",
    )
    expected = Counter(
        pair for items in groups.values() for pair in itertools.combinations(items, 2)
    )
    pairs_df = count_cooccurrences(members_df, "team", "item", tile_size=4)
    assert_rows_equal(pairs_df, [(*pair, count) for pair, count in expected.items()])


def reference_audiences(members) -> dict[str, set]:
    audiences = defaultdict(set)
    for account, artist in members:
        audiences[artist].add(account)
    return audiences


@pytest.mark.parametrize("hubs", [0, 1, 2, 5, 15, 70])
def test_co_shared_artists_match_brute_force_for_any_hub_count(
    spark, hubs, monkeypatch
):
    monkeypatch.setattr(overlap, "_SETS_PER_TASK", 25)
    rng = random.Random(hubs)
    artists = [f"artist {i}" for i in range(90)]
    degrees = [rng.randint(25, 90) for _ in range(hubs)] + [
        rng.randint(1, 6) for _ in range(70)
    ]
    members = [
        (account, artist)
        for account, degree in enumerate(degrees)
        for artist in rng.sample(artists, degree)
    ]
    audiences = reference_audiences(members)
    expected = []
    for artist, audience in audiences.items():
        candidates = sorted(
            (-len(audience & other_audience), other)
            for other, other_audience in audiences.items()
            if other != artist
        )
        expected += [
            (
                artist,
                rank,
                other,
                -neg_overlap,
                float(f"{-neg_overlap / len(audience | audiences[other]):.10g}"),
            )
            for rank, (neg_overlap, other) in enumerate(candidates[:5], 1)
            if neg_overlap <= -2
        ]
    assert_rows_equal(
        overlap.find_co_shared_artists(
            make_df(spark, members, MEMBERS_SCHEMA), hub_size=10
        ),
        expected,
    )


def test_hub_accounts_do_not_cause_pair_explosion(spark):
    """Enumerating all artist pairs for these three accounts would produce 15 billion rows."""
    members_df = spark.range(300_000).selectExpr(
        "id % 3 AS user_id", "lpad(id div 3, 6, '0') AS artist"
    )
    counts_df = (
        overlap.find_co_shared_artists(members_df)
        .groupBy("other_artist", "common_accounts")
        .count()
    )
    assert_rows_equal(
        counts_df, [*((f"00000{i}", 3, 99_999) for i in range(5)), ("000005", 3, 5)]
    )


def make_members_with_stations(spark, num_artists: int):
    """Build memberships where each artist has 20 accounts in common with three others, plus about 15 of 50 hub accounts."""
    slots_df = spark.range(70 * num_artists).selectExpr(
        "id div 70 AS number", "id % 70 AS slot"
    )
    sampled_df = slots_df.filter("slot < 20 OR pmod(xxhash64(number, slot), 10) < 3")
    return sampled_df.selectExpr(
        "if(slot < 20, number div 4 * 20 + slot, -slot) AS user_id",
        "string(number) AS artist",
    )


def test_candidate_count_scales_linearly_with_artists_despite_hubs(spark, monkeypatch):
    counts = []
    original_fn = overlap._with_both_artists

    def record_pair_count(pairs, artists):
        counts.append(pairs.count())
        return original_fn(pairs, artists)

    monkeypatch.setattr(overlap, "_with_both_artists", record_pair_count)
    for num_artists in (1000, 2000):
        overlap.find_co_shared_artists(make_members_with_stations(spark, num_artists))
        overlap.find_similar_audiences(make_members_with_stations(spark, num_artists))
    assert counts[3:] == pytest.approx([2 * count for count in counts[:3]], rel=0.05)
    assert 0 < max(counts) <= 6 * 2000


def test_similarity_candidates_include_all_similar_pairs(spark):
    rng = random.Random(3)
    members = {
        (int(rng.paretovariate(0.7)), f"artist {rng.randrange(150)}")
        for _ in range(2500)
    }
    audiences = sorted(
        item for item in reference_audiences(members).items() if len(item[1]) >= 5
    )
    pairs = itertools.combinations(audiences, 2)
    expected_pairs = {
        (a, b)
        for (a, audience_a), (b, audience_b) in pairs
        if 10 * len(audience_a & audience_b) >= 3 * len(audience_a | audience_b)
    }
    assert (
        set()
        < expected_pairs
        <= set(
            rows(
                overlap.generate_similarity_candidates(
                    make_df(spark, members, MEMBERS_SCHEMA)
                )
            )
        )
    )


def test_finds_small_and_large_similar_audiences_despite_hub(spark):
    members = [(-1, f"small {i}") for i in range(300)]
    members += [
        (i * 10 + offset, f"small {i}") for i in range(300) for offset in range(4)
    ]
    members += [(account, "large a") for account in range(100_000, 130_000)]
    members += [(account, "large b") for account in range(110_000, 140_000)]
    members += [
        (account, name) for account in (-1, 0, 1, 2) for name in ("twin", "too small")
    ] + [(9, "twin")]
    actual = {
        (a, b): similarity
        for a, b, similarity in rows(
            overlap.find_similar_audiences(make_df(spark, members, MEMBERS_SCHEMA))
        )
    }
    assert actual == pytest.approx(
        {("large a", "large b"): 0.5, ("small 0", "twin"): 4 / 6}, abs=0.03
    )
