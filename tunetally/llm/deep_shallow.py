"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm" (2004).

Multikey quicksort sorts suffixes up to a shallow depth, which resolves most of them. The remaining ties have
long common prefixes and are sorted with blind tries, using one string comparison per suffix. Both phases are
vectorised across all unsorted groups, so the inner loops run in NumPy.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tunetally.llm.arrays import parent_indices, find_runs

# Suffixes are compared eight bytes at a time.
_WORD_BYTES = 8


def suffix_ranks(
    text: np.ndarray,
    starts: np.ndarray,
    length: int,
    shallow_depth: int = 24,
    max_trie_size: int = 16,
) -> np.ndarray:
    """Return the suffix array rank of the suffix at each offset in ``starts``.

    Suffixes are sorted by their first ``length`` bytes (at least 8), which must lie within ``text``. Ties all
    get the lowest rank of their group. Groups with more than ``max_trie_size`` suffixes continue in quicksort
    beyond ``shallow_depth`` until they are small enough for a trie.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    suffixes = _Suffixes(text, length)
    ranks, is_deep = _multikey_quicksort(suffixes, starts, shallow_depth, max_trie_size)
    tied = np.flatnonzero(is_deep)
    tied = tied[np.argsort(ranks[tied])]
    ranks[tied] += _BlindTries(
        suffixes, starts[tied], *find_runs(ranks[tied]), shallow_depth
    ).smaller_counts()
    return ranks


class _Suffixes:
    """A view of the first ``length`` bytes of each suffix, addressed by start offset."""

    def __init__(self, text: np.ndarray, length: int) -> None:
        self.length = length
        self._text = text
        self._words = sliding_window_view(text, _WORD_BYTES).view(">u8")[:, 0]

    def word(self, starts: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return the sort key at ``depth``. The last word overlaps the previous one to avoid reading past the end."""
        return self._words[
            starts + np.minimum(depth, self.length - _WORD_BYTES)
        ].astype(np.uint64)

    def bit(self, starts: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._text[starts + (position >> 3)] >> (7 - (position & 7)) & 1

    def common_bits(
        self, starts: np.ndarray, other_starts: np.ndarray, prefix_bytes: int
    ) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length in bits, assuming the first ``prefix_bytes`` match."""
        lcp = np.full(len(starts), 8 * self.length)
        active = np.arange(len(starts))
        for depth in range(prefix_bytes, self.length, _WORD_BYTES):
            diff_bits = self.word(starts[active], depth) ^ self.word(
                other_starts[active], depth
            )
            differs = diff_bits != 0
            mask = diff_bits[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                mask |= mask >> shift
            lcp[active[differs]] = 8 * min(
                depth + _WORD_BYTES, self.length
            ) - np.bitwise_count(mask).astype(np.int64)
            active = active[~differs]
        return lcp


def _multikey_quicksort(
    suffixes: _Suffixes, starts: np.ndarray, shallow_depth: int, max_trie_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest rank of each suffix's group, and whether that group still needs sorting with a trie.

    Each pass does a three-way partition of every active group around a random pivot. The partition equal to
    the pivot advances to the next word.
    """
    ranks = np.zeros(len(starts), np.int64)
    is_deep = np.zeros(len(starts), bool)
    suffix_ids = np.random.default_rng(0).permutation(len(starts))
    keys = suffixes.word(starts[suffix_ids], 0)
    group = np.zeros(len(starts), np.int64)
    group_ranks = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(suffix_ids):
        pivots = np.empty(len(depths), np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        bucket = 3 * group + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(bucket, minlength=3 * len(depths)).reshape(-1, 3)
        group_ranks = (group_ranks[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, _WORD_BYTES, 0]).ravel()
        sizes = sizes.ravel()
        is_sorted = (sizes <= 1) | (depths >= suffixes.length)
        is_active = ~is_sorted & ((depths < shallow_depth) | (sizes > max_trie_size))

        is_pending = is_active[bucket]
        pivot_ties = np.flatnonzero(is_pending & (keys == pivot))
        keys[pivot_ties] = suffixes.word(
            starts[suffix_ids[pivot_ties]], depths[bucket[pivot_ties]]
        )
        if len(done := np.flatnonzero(~is_pending)):
            ranks[suffix_ids[done]], is_deep[suffix_ids[done]] = (
                group_ranks[bucket[done]],
                ~is_sorted[bucket[done]],
            )
            suffix_ids = suffix_ids[is_pending]
            keys = keys[is_pending]
            bucket = bucket[is_pending]
        group = (is_active.cumsum() - 1)[bucket]
        group_ranks = group_ranks[is_active]
        depths = depths[is_active]
    return ranks, is_deep


class _BlindTries:
    """One binary blind trie for each group of suffixes.

    A branch node stores only the bit position where its subtrees differ, not their common prefix. Suffix ``i``
    of ``n`` is allocated leaf ``i`` and branch node ``n + i``. Child pointers are stored in slots ``2 * node``
    and ``2 * node + 1``. Leaves have no children, so a group's root pointer reuses the slot of its first leaf.
    """

    def __init__(
        self,
        suffixes: _Suffixes,
        starts: np.ndarray,
        group_offsets: np.ndarray,
        sizes: np.ndarray,
        prefix_bytes: int,
    ) -> None:
        self._suffixes = suffixes
        self._starts = starts
        self._known_bytes = prefix_bytes
        self._end = 8 * suffixes.length
        self._positions = np.full(2 * len(starts), self._end)
        self._weights = np.ones(2 * len(starts), np.int64)
        self._links = np.zeros(4 * len(starts), np.int64)
        self._links[2 * group_offsets] = group_offsets
        self._root_slots = 2 * group_offsets[parent_indices(sizes)]
        for i in range(1, sizes.max(initial=0)):
            self._insert(group_offsets[sizes > i] + i)

    def smaller_counts(self) -> np.ndarray:
        """Count the smaller suffixes in each suffix's group by summing the subtree sizes to the left of its path."""
        counts = np.zeros(len(self._starts), np.int64)
        suffix_ids = np.arange(len(self._starts))
        for active, slots in self._walk(
            suffix_ids, np.full(len(suffix_ids), self._end)
        ):
            counts[active] += (slots & 1) * self._weights[self._links[slots & ~1]]
        return counts

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert at most one suffix per trie. A blind search finds the leaf with the longest common prefix."""
        starts = self._starts[suffix_ids]
        leaf_slots = self._root_slots[suffix_ids]
        targets = self._root_slots[suffix_ids]
        for active, slots in self._walk(
            suffix_ids, np.full(len(suffix_ids), self._end)
        ):
            leaf_slots[active] = slots
        lcp = self._suffixes.common_bits(
            starts, self._starts[self._links[leaf_slots]], self._known_bytes
        )
        for active, slots in self._walk(suffix_ids, lcp):
            targets[active] = slots
            self._weights[slots >> 1] += 1

        is_new = lcp < self._end
        self._weights[self._links[targets[~is_new]]] += 1
        suffix_ids = suffix_ids[is_new]
        targets = targets[is_new]
        lcp = lcp[is_new]
        branches = suffix_ids + len(self._starts)
        side = self._suffixes.bit(starts[is_new], lcp)
        self._positions[branches], self._weights[branches] = (
            lcp,
            self._weights[self._links[targets]] + 1,
        )
        self._links[2 * branches + side], self._links[2 * branches + 1 - side] = (
            suffix_ids,
            self._links[targets],
        )
        self._links[targets] = branches

    def _walk(
        self, suffix_ids: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse branch nodes at bit positions below ``limits``, yielding each step's active indices and slots."""
        active = np.arange(len(suffix_ids))
        slots = self._root_slots[suffix_ids]
        while len(active):
            nodes = self._links[slots]
            can_descend = self._positions[nodes] < limits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots = 2 * nodes + self._suffixes.bit(
                self._starts[suffix_ids[active]], self._positions[nodes]
            )
            yield active, slots
