"""A hierarchical index for Hamming-distance search, based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Codes that are close in Gray order share many bits. Each node represents a range of such codes and stores their
common bits, excluding those stored by its ancestors. A search accumulates the distance as it descends, so each bit
is compared once and a subtree is pruned as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

from tunetally.llm.arrays import iter_slices

_BRANCHING_FACTOR = 4
_VISITS_PER_STEP = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def gray_code(ranks: np.ndarray) -> np.ndarray:
    return ranks ^ (ranks >> 1)


def common_bits_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bits that are equal across all codes along the last axis."""
    return ~np.bitwise_or.reduce(codes ^ codes[..., :1], axis=-1)


class GrayIndex:
    """A Hamming-distance index. The input codes must be non-empty and sorted by Gray rank."""

    def __init__(self, codes: np.ndarray) -> None:
        self._size = len(codes)
        # The (masks, patterns) of each level, from leaves to root. Each row holds the children of one node.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        masks, patterns = np.full(len(codes), ~np.uint64(0)), codes
        while len(patterns) > 1:
            padding = (0, -len(patterns) % _BRANCHING_FACTOR)
            masks, patterns = (
                np.pad(level, padding, "edge").reshape(-1, _BRANCHING_FACTOR)
                for level in (masks, patterns)
            )
            parent_masks = np.bitwise_and.reduce(masks, axis=1) & common_bits_mask(
                patterns
            )
            self._levels.append((masks & ~parent_masks[:, None], patterns))
            masks, patterns = parent_masks, patterns[:, 0]
        self._levels.append((masks[:, None], patterns[:, None]))

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        exact_mask: int = 0,
        limits: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, code indices) for pairs within Hamming distance ``max_distance``.

        Bits set in ``exact_mask`` must match exactly. ``limits`` is each query's exclusive upper bound on code indices.
        """
        limits = np.full(len(queries), self._size) if limits is None else limits
        zeros = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            level, query, parent, distance = stack.pop()
            masks, patterns = self._levels[level]
            diff_bits = (patterns.take(parent, 0) ^ queries[query, None]) & masks.take(
                parent, 0
            )
            distance = distance[:, None] + np.bitwise_count(diff_bits)
            row, child = np.nonzero(
                (distance <= max_distance) & (diff_bits & np.uint64(exact_mask) == 0)
            )
            query = query[row]
            node = parent[row] * _BRANCHING_FACTOR + child
            distance = distance[row, child]
            in_range = node * _BRANCHING_FACTOR**level < limits[query]
            query = query[in_range]
            node = node[in_range]
            distance = distance[in_range]
            if level == 0:
                yield query, node
                continue
            for batch in iter_slices(len(query), _VISITS_PER_STEP):
                stack.append((level - 1, query[batch], node[batch], distance[batch]))
