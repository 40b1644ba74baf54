"""Audience overlap between artists. An artist's audience is the set of accounts that shared it.

An account's degree (the ``width`` column) is its number of distinct artists. A self-join on account is quadratic
in the degree, so both jobs avoid enumerating all artist pairs for high-degree accounts such as radio stations.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tunetally.operators.joins import TILE_SIZE, skew_join, count_cooccurrences
from tunetally.operators.ranking import get_top_k_per_group
from tunetally.sources.workspace import materialize, distribute_library

# Target number of hub sets on each side of a task's comparison, and the cell limit for each matrix chunk.
_SETS_PER_TASK = 16_384
_MAX_CELLS_PER_CHUNK = 2**22
_PARTNERS_SCHEMA = pa.schema(
    {"kind": pa.string(), "other_artist": pa.string(), "common": pa.int64()}
)

# Theta sketches are exact up to 2^12 accounts. Above that, similarity estimates are accurate to about 0.01.
_THETA_LG_NOM_ENTRIES = 12
_THETA_MARGIN = 0.03
_EPSILON = 1e-9

# Number of 64-bit words in an audience's parity bitmap.
_BITMAP_WORDS = 8


def audiences(shares: DataFrame) -> DataFrame:
    """Return distinct (``user_id``, ``artist``) pairs, materialized because all callers read them repeatedly."""
    return materialize(shares.select("user_id", "artist").distinct())


def find_co_shared_artists(
    members: DataFrame, k: int = 5, min_common: int = 2, hub_size: int = TILE_SIZE
) -> DataFrame:
    """Return the exact top ``k`` other artists for each artist, ranked by the number of accounts in common.

    An account is a hub if its degree exceeds both ``hub_size`` and the square root of the total artist count.
    Hubs are excluded from pair generation, however many there are. Instead, each artist stores its set of hubs,
    and the sets are intersected for each pair. Hub-only matches are searched for only when they could still
    enter an artist's top ``k``, and only once per distinct hub set.
    """
    max_degree = max(hub_size, math.isqrt(members.select("artist").distinct().count()))
    hub_accounts = _count_artists_per_account(members).filter(col("width") > max_degree)
    flagged_members = materialize(skew_join(members, hub_accounts, "user_id", "left"))
    hubs = sort_array(collect_list(when(col("width").isNotNull(), col("user_id"))))
    artists = materialize(
        flagged_members.groupBy("artist")
        .agg(count("*").alias("audience"), hubs.alias("hubs"))
        .filter(col("audience") >= min_common)
    )

    def score_symmetric_pairs(pairs: DataFrame) -> DataFrame:
        overlap = col("groups") + F.size(array_intersect("first_hubs", "second_hubs"))
        jaccard = overlap / (col("first_audience") + col("second_audience") - overlap)
        scored = _with_both_artists(pairs, artists).withColumns(
            {"common_accounts": overlap, "jaccard": jaccard}
        )
        return scored.filter(col("common_accounts") >= min_common).select(
            _explode_symmetric_pairs(), "common_accounts", "jaccard"
        )

    def get_top_matches(matches: DataFrame) -> DataFrame:
        return get_top_k_per_group(
            matches, ["artist"], k, score="common_accounts", name="other_artist"
        )

    non_hub_members = flagged_members.filter(col("width").isNull()).join(
        artists, "artist", "left_semi"
    )
    initial_matches = materialize(
        get_top_matches(
            score_symmetric_pairs(
                count_cooccurrences(non_hub_members, "user_id", "artist")
            )
        )
    )
    cutoff_scores = initial_matches.filter(col("rank") == k).select(
        "artist", "common_accounts"
    )
    needs_hub_search = F.size("hubs") >= coalesce(
        "common_accounts", lit(max(min_common, 1))
    )
    query_artists = artists.join(cutoff_scores, "artist", "left").filter(
        needs_hub_search
    )
    hub_pairs = _find_pairs_via_hubs(
        query_artists, artists, k, max(min_common, 1)
    ).withColumn("groups", lit(0))
    # Deduplicate pairs found by both passes. Taking the max keeps the full count from the first pass.
    grouped_pairs = (
        initial_matches.drop("rank")
        .union(score_symmetric_pairs(hub_pairs))
        .groupBy("artist", "other_artist")
    )
    top_matches = get_top_matches(
        grouped_pairs.agg(
            F.max("common_accounts").alias("common_accounts"),
            F.max("jaccard").alias("jaccard"),
        )
    )
    return top_matches.select(
        "artist", "rank", "other_artist", "common_accounts", "jaccard"
    )


def find_similar_audiences(
    members: DataFrame, threshold: float = 0.3, min_accounts: int = 5
) -> DataFrame:
    """Return artist pairs whose audiences have a Jaccard similarity of at least ``threshold``.

    ``generate_similarity_candidates`` has no false negatives. Candidates are scored with bounded-size sketches, so
    the similarity is approximate above a few thousand accounts. Pairs just below the threshold may be included.
    """
    sketches = members.groupBy("artist").agg(
        theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("sketch")
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("first_sketch", "second_sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("first_sketch", "second_sketch", _THETA_LG_NOM_ENTRIES)
    )
    return (
        _with_both_artists(
            generate_similarity_candidates(members, threshold, min_accounts),
            materialize(sketches),
        )
        .select("first", "second", intersection_size / union_size)
        .toDF("artist_a", "artist_b", "similarity")
        .filter(col("similarity") >= threshold - _THETA_MARGIN)
    )


def generate_similarity_candidates(
    members: DataFrame, threshold: float = 0.3, min_accounts: int = 5
) -> DataFrame:
    """Return all (``first``, ``second``) pairs that could reach ``threshold``, using prefix, size and bitmap filters.

    Accounts are ordered by ascending degree. A pair's first common account must occur early enough in both
    audiences for the remaining accounts to provide the required overlap. High-degree accounts sort last, so they
    only generate pairs for artists with few other accounts. See Xiao et al., "Efficient Similarity Joins" (2008).
    These pairs are pruned in the join: the Hamming distance between two bitmaps is a lower bound on the size of
    the audiences' symmetric difference.
    """
    accounts = materialize(
        skew_join(members, _count_artists_per_account(members), "user_id")
    )
    # An artist has few distinct account degrees regardless of audience size, so window partitions stay small.
    degree_window = Window.partitionBy("artist").orderBy(desc("width"))
    positions = (
        accounts.groupBy("artist", "width")
        .count()
        .select(
            "artist",
            "width",
            F.sum("count").over(degree_window).alias("left"),
            F.sum("count")
            .over(
                degree_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("size"),
        )
    )
    size = col("size")
    remaining = col("left")
    min_similarity = threshold - _EPSILON
    prefix_positions = positions.filter(
        (size >= min_accounts)
        & (col("width") > 1)
        & (remaining >= min_similarity * size)
    )
    bit = pmod(xxhash64("user_id"), lit(64 * _BITMAP_WORDS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    words = (
        bit_xor(when(floor(bit / 64) == word, mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    bitmaps = members.groupBy("artist").agg(array(*words).alias("bitmap"))
    prefixes = materialize(
        skew_join(
            accounts, prefix_positions.join(bitmaps, "artist"), ["artist", "width"]
        )
    )

    # The overlap must cover a larger fraction of the smaller audience, so that side is indexed by a shorter prefix.
    # Salt the join: hash each account's indexed artists into tiles and replicate the larger side to every tile.
    index_prefixes = prefixes.filter(
        remaining >= 2 * min_similarity / (1 + min_similarity) * size
    )
    tile_counts = index_prefixes.groupBy("user_id").agg(
        ceil(count("*") / TILE_SIZE).alias("tiles")
    )
    smaller = skew_join(index_prefixes, tile_counts, "user_id").select(
        "user_id",
        pmod(xxhash64("artist"), "tiles").alias("tile"),
        struct("artist", size, remaining, "bitmap").alias("other"),
    )
    larger = skew_join(prefixes, tile_counts, "user_id").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    other = col("other")
    is_smaller = (other["size"] < size) | (other["size"] == size) & (
        other["artist"] < col("artist")
    )
    hamming_distance = sum(
        bit_count(col("bitmap")[n].bitwiseXOR(other["bitmap"][n]))
        for n in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        remaining, other["left"], (size + other["size"] - hamming_distance) / 2
    )
    can_reach_threshold = max_overlap >= min_similarity / (1 + min_similarity) * (
        size + other["size"]
    )
    pairs = larger.join(smaller, ["user_id", "tile"]).filter(
        is_smaller & can_reach_threshold
    )
    names = col("artist"), other["artist"]
    return pairs.select(
        least(*names).alias("first"), greatest(*names).alias("second")
    ).distinct()


def _count_artists_per_account(members: DataFrame) -> DataFrame:
    return members.groupBy("user_id").agg(count("*").alias("width"))


def _with_both_artists(pairs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join both artists' attributes to each pair, prefixed with ``first_`` and ``second_``."""
    for side in ("first", "second"):
        names = (
            side if name == "artist" else f"{side}_{name}" for name in artists.columns
        )
        pairs = pairs.join(artists.toDF(*names), side)
    return pairs


def _explode_symmetric_pairs() -> Column:
    def build_pair(artist_col: str, other_col: str) -> Column:
        return struct(
            col(artist_col).alias("artist"), col(other_col).alias("other_artist")
        )

    return inline(array(build_pair("first", "second"), build_pair("second", "first")))


def _find_pairs_via_hubs(
    query_artists: DataFrame, artists: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Pair each query artist (``first``) with its top ``k`` or ``k + 1`` matches by hub overlap alone.

    No other artist can reach the top ``k`` through hubs alone. Artists with identical hub sets share a hash
    (``kind``), so only the first ``k + 1`` names per hash are candidates. The extra one allows for a self-match.
    """
    hub_set_hash = sha2(col("hubs").cast("string"), 256).alias("kind")
    query_sets = materialize(query_artists.select(hub_set_hash, "hubs").distinct())
    artist_sets = artists.select(
        hub_set_hash,
        "hubs",
        col("artist").alias("other_artist"),
        F.size("hubs").alias("common"),
    )
    candidates = get_top_k_per_group(
        artist_sets.filter(col("common") >= min_common),
        ["kind"],
        k + 1,
        "common",
        "other_artist",
    )
    candidates = materialize(candidates.select("other_artist", "hubs"))
    row_tiles, column_tiles = (
        max(math.ceil(df.count() / _SETS_PER_TASK), 1)
        for df in (query_sets, candidates)
    )

    def group_by_tile(
        df: DataFrame,
        hash_axis: str,
        num_buckets: int,
        replica_axis: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            hash_axis, pmod(xxhash64(df.columns[0]), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.groupBy("row", "column")

    def find_tile_matches(
        tile_queries: pa.Table, tile_candidates: pa.Table
    ) -> pa.Table:
        return _top_k_by_hub_overlap(
            tile_queries, tile_candidates.sort_by("other_artist"), k + 1, min_common
        )

    distribute_library(artists.sparkSession)
    tiles = group_by_tile(query_sets, "row", row_tiles, "column", column_tiles).cogroup(
        group_by_tile(candidates, "column", column_tiles, "row", row_tiles)
    )
    matches = tiles.applyInArrow(
        find_tile_matches, "kind string, other_artist string, common long"
    )
    top_matches = get_top_k_per_group(
        matches, ["kind"], k + 1, score="common", name="other_artist"
    )
    pairs = skew_join(
        query_artists.select("artist", hub_set_hash), top_matches, "kind"
    ).filter(col("artist") != col("other_artist"))
    return pairs.select("artist", "other_artist").toDF("first", "second")


def _top_k_by_hub_overlap(
    query_sets: pa.Table, candidates: pa.Table, k: int, min_common: int
) -> pa.Table:
    """Return each hub set's top ``k`` matches by multiplying incidence matrices. Candidates must be sorted by name."""
    results = [_PARTNERS_SCHEMA.empty_table()]
    if not len(candidates):
        return results[0]
    candidate_hubs = candidates["hubs"].combine_chunks()
    chunk_size = max(_MAX_CELLS_PER_CHUNK // max(len(candidates), 2048), 1)
    for query_offset in range(0, len(query_sets), chunk_size):
        chunk = query_sets.slice(query_offset, chunk_size)
        query_hubs = chunk["hubs"].combine_chunks()
        accounts = query_hubs.flatten().unique()
        overlaps = np.zeros((len(chunk), len(candidates)))
        for account_offset in range(0, len(accounts), chunk_size):
            overlaps += (
                _build_incidence_matrix(
                    query_hubs, accounts.slice(account_offset, chunk_size)
                )
                @ _build_incidence_matrix(
                    candidate_hubs, accounts.slice(account_offset, chunk_size)
                ).T
            )
        num_matches = min(k, len(candidates))
        candidate_idx = np.argpartition(
            np.arange(len(candidates)) - len(candidates) * overlaps,
            num_matches - 1,
            axis=1,
        )[:, :num_matches].ravel()
        query_idx = np.repeat(np.arange(len(chunk)), num_matches)
        columns = [
            chunk["kind"].take(query_idx),
            candidates["other_artist"].take(candidate_idx),
            overlaps[query_idx, candidate_idx],
        ]
        results.append(
            pa.table(columns, _PARTNERS_SCHEMA.names)
            .filter(columns[2] >= min_common)
            .cast(_PARTNERS_SCHEMA)
        )
    return pa.concat_tables(results)


def _build_incidence_matrix(sets: pa.ListArray, accounts: pa.Array) -> np.ndarray:
    """Build a matrix with one row per set and one column per account, with 1 where the set contains the account."""
    matrix = np.zeros((len(sets), len(accounts) + 1), np.float32)
    matrix[
        sets.value_parent_indices(),
        pc.index_in(sets.flatten(), accounts).fill_null(len(accounts)),
    ] = 1
    return matrix[:, :-1]
