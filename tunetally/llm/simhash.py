"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are globally sorted by Gray rank and split into tiles of bounded size. Each tile is indexed
and searched by one task. Fingerprints within a small Hamming distance match on whole blocks of bits, so the sort
runs once per choice of leading blocks, and only fingerprints that match on those blocks are compared. Tiles are
compared only if they share such a key and the common bits of each allow a match. Each task emits a spanning
forest instead of all matching pairs, so a large cluster of near-duplicates produces few edges.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, inline, when

from tunetally.llm.arrays import find_runs, iter_slices
from tunetally.llm.gray_index import GrayIndex, gray_code, gray_rank, common_bits_mask
from tunetally.llm.tasks import add_columns, map_batches, store
from tunetally.operators.graphs import find_connected_components
from tunetally.operators.joins import salted_join

_SEED = 42
_SIGN_BIT = np.uint64(2**63)
_SHINGLES_PER_STEP = 2**16

# A boundary group holds a tile's rows with its first or last key, which other tiles may share. ``pattern`` is its
# first code and identifies it within the layout, and ``mask`` marks the bits on which all its codes agree.
_BOUNDARY_GROUP_SCHEMA = (
    "layout: int, key: long, mask: long, pattern: long, codes: binary, ids: binary"
)
_EDGES_SCHEMA = "nodes array<long>, parents array<long>"


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add each text's 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingle hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, hashed with XXH64. A text with fewer words is a single shingle. Null and blank texts get 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def fingerprint_batch(texts: pa.Array):
        return [
            np.frombuffer(
                b"".join(
                    _simhash(text or b"", shingle_words) for text in texts.to_pylist()
                ),
                np.int64,
            )
        ]

    return add_columns(
        docs, fingerprint_batch, "fingerprint long", col("text").cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see ``cluster_fingerprints``.

    Null and blank texts all have fingerprint 0 and are clustered like any others. Long texts are not truncated,
    and a bit with tied votes is 0. Other columns are ignored. Empty input returns no rows.
    """
    return cluster_fingerprints(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words),
        max_distance,
        tile_size,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its rows and columns.

    Rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return docs.join(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "doc_id",
        "left_anti",
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    tile_size: int = 4096,
    key_blocks: int = 2,
) -> DataFrame:
    """Group fingerprints into connected components, linking those within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component. The result is exact.
    ``tile_size`` bounds the work per task. More ``key_blocks`` mean more sorts but longer keys, which pays off from
    about ten billion documents. Duplicate rows are preserved. A row with a null id or fingerprint creates no edges
    and has a null ``component_id``.
    """
    layouts = _BitLayouts(max_distance, key_blocks)
    docs = store(fingerprints.select(col("doc_id").cast("long"), "fingerprint"))
    nodes = store(
        docs.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = find_connected_components(_links(nodes, layouts, tile_size))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("id")
    )
    return salted_join(
        docs, components, "fingerprint", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "fingerprint",
        when(col("doc_id").isNotNull(), col("id")).alias("component_id"),
    )


class _BitLayouts:
    """Bit permutations for sorting fingerprints. Any pair within ``max_distance`` shares a key in at least one."""

    def __init__(self, max_distance: int, key_blocks: int) -> None:
        if max_distance < 0 or key_blocks < 1 or max_distance + key_blocks > 64:
            raise ValueError(
                "max_distance must be at least 0, key_blocks at least 1, and their sum at most 64."
            )
        self.max_distance = max_distance
        offsets = [
            64 * block // (max_distance + key_blocks)
            for block in range(max_distance + key_blocks + 1)
        ]
        blocks = [(low, high - low) for low, high in itertools.pairwise(offsets)]
        keys = list(itertools.combinations(blocks, key_blocks))
        self._orders = [
            [*key, *(block for block in blocks if block not in key)] for key in keys
        ]
        self.key_masks = [
            np.uint64(2**64 - 2 ** (64 - sum(size for _, size in key))) for key in keys
        ]

    def codes(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the fingerprints with their bits permuted for each layout."""
        for permutation in self._orders:
            codes = np.zeros_like(fingerprints)
            for low, size in permutation:
                codes = codes << size | fingerprints >> low & np.uint64(2**size - 1)
            yield codes


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for chunk in iter_slices(len(hashes), _SHINGLES_PER_STEP):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _links(
    distinct_fingerprints: DataFrame, layouts: _BitLayouts, tile_size: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges with the same connected components as the full near-duplicate graph."""

    def compute_ranks(batches):
        for batch in batches:
            for layout, codes in enumerate(
                layouts.codes(batch["fingerprint"].to_numpy().view(np.uint64))
            ):
                yield np.full(len(batch), layout), (gray_rank(codes) ^ _SIGN_BIT).view(
                    np.int64
                ), batch["node"]

    def search_within_tiles(batches):
        for layout, codes, ids in _iter_tiles(batches, tile_size):
            key_mask = layouts.key_masks[layout]
            pairs = GrayIndex(codes).search(
                codes, layouts.max_distance, key_mask, limits=np.arange(len(codes))
            )
            nodes, parents = _spanning_forest(ids, pairs)
            yield [nodes], [parents], [
                list(_iter_boundary_groups(layout, codes & key_mask, codes, ids))
            ]

    def search_across_tiles(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            codes, other_codes = (
                np.frombuffer(row[name], np.uint64) for name in ("codes", "other_codes")
            )
            pairs = GrayIndex(codes).search(other_codes, layouts.max_distance)
            ids = np.frombuffer(row["ids"] + row["other_ids"], np.int64)
            nodes, parents = _spanning_forest(
                ids, ((queries + len(codes), matches) for queries, matches in pairs)
            )
            yield [nodes], [parents]

    ranked = map_batches(
        distinct_fingerprints, compute_ranks, "layout int, rank long, node long"
    )
    ordered = ranked.repartitionByRange("layout", "rank").sortWithinPartitions(
        "layout", "rank"
    )
    tiles = store(
        map_batches(
            ordered,
            search_within_tiles,
            f"{_EDGES_SCHEMA}, fringes array<struct<{_BOUNDARY_GROUP_SCHEMA}>>",
        )
    )
    cross_tile_edges = map_batches(
        _pair_boundary_groups(tiles.select(inline("fringes")), layouts.max_distance),
        search_across_tiles,
        _EDGES_SCHEMA,
    )
    forests = tiles.select("nodes", "parents").union(cross_tile_edges)
    return store(
        forests.select(inline(arrays_zip("nodes", "parents")))
        .toDF("node", "parent")
        .distinct()
    )


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], tile_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (layout, codes, ids) for tiles of at most ``tile_size`` consecutive sorted rows with the same layout."""
    for batch in batches:
        layouts, ranks, ids = (column.to_numpy() for column in batch.columns)
        codes = gray_code(ranks.view(np.uint64) ^ _SIGN_BIT)
        for start, size in zip(*find_runs(layouts)):
            for tile in iter_slices(size, tile_size):
                yield int(layouts[start]), codes[start:][tile], ids[start:][tile]


def _iter_boundary_groups(
    layout: int, keys: np.ndarray, codes: np.ndarray, ids: np.ndarray
) -> Iterator[tuple]:
    for key in sorted({keys[0], keys[-1]}):
        group_codes = codes[keys == key]
        group_ids = ids[keys == key]
        key, mask, pattern = (
            np.array([key, common_bits_mask(group_codes), group_codes[0]])
            .view(np.int64)
            .tolist()
        )
        yield layout, key, mask, pattern, group_codes.tobytes(), group_ids.tobytes()


def _pair_boundary_groups(boundary_groups: DataFrame, max_distance: int) -> DataFrame:
    """Return the codes and ids of each pair of boundary groups that share a key and whose common bits allow a match.

    This is the top level of the index. Only the summaries are self-joined; members are joined in after pruning.
    """
    summaries = boundary_groups.select("layout", "key", "mask", "pattern")
    other_summaries = summaries.toDF("layout", "key", "other_mask", "other_pattern")
    distance_lower_bound = expr(
        "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    )
    pairs = summaries.join(other_summaries, ["layout", "key"])
    pairs = pairs.filter(
        (col("pattern") < col("other_pattern")) & (distance_lower_bound <= max_distance)
    )
    members = boundary_groups.select("layout", "pattern", "codes", "ids")
    return (
        pairs.join(members, ["layout", "pattern"])
        .join(
            members.toDF("layout", "other_pattern", "other_codes", "other_ids"),
            ["layout", "other_pattern"],
        )
        .repartition("layout", "pattern", "other_pattern")
        .select("codes", "ids", "other_codes", "other_ids")
    )


def _spanning_forest(
    ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on pairs of indices into ``ids``. Return each non-root id and its component's smallest id."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    for left, right in pairs:
        left = roots[inverse[left]]
        right = roots[inverse[right]]
        while (needs_merge := left != right).any():
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
            left, right = roots[left], roots[right]
    has_parent = unique_ids[roots] != unique_ids
    return unique_ids[has_parent], unique_ids[roots][has_parent]
