"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds the rank of the pair that starts at symbol ``i``, with ``i`` packed into its low bits. Each internal
node holds the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge changes
three leaves, whose paths to the root are updated in logarithmic time. Merging stops when no pair matches a rule.
"""

import functools

import numpy as np
import pandas as pd

from tunetally.llm.arrays import (
    groups,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    segment_sums,
)

# Sentinel for a symbol that was merged into its left neighbour. Also used to pad each piece.
_GAP = -1
_POSITION_BITS = 32
_SYMBOLS_PER_STEP = 2**17

# With fewer pieces than this, NumPy's per-call overhead outweighs the benefit of vectorization.
_SMALL_BATCH_PIECES = 16


class MergeRules:
    """BPE merge rules in rank order: ``left`` and ``right`` combine into ``merged``, all as token ids."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._pairs = left << 32 | right
        self._merged = merged
        self._no_rank = len(merged)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules within each piece delimited by ``offsets``. Returns the tokens and their offsets."""
        sizes = np.diff(offsets)
        result = np.empty(len(symbols), np.int32)
        for height, pieces in groups(np.frexp(sizes)[1].astype(np.uint8)):
            width = 2**height
            for chunk in iter_slices(len(pieces), max(_SYMBOLS_PER_STEP // width, 1)):
                batch = pieces[chunk]
                positions = concat_ranges(offsets[batch], sizes[batch])
                valid_mask = np.arange(width) < sizes[batch, None]
                padded = np.full((len(batch), width), _GAP)
                padded[valid_mask] = symbols[positions]
                if len(batch) < _SMALL_BATCH_PIECES:
                    padded = np.array(
                        [self._merge_one(piece) for piece in padded.tolist()]
                    )
                else:
                    self._merge_in_step(padded.ravel(), height)
                result[positions] = padded[valid_mask]
        return result[result != _GAP], sizes_to_offsets(
            segment_sums(result != _GAP, offsets)
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single piece, which must be padded to a power-of-two length with at least one ``_GAP``."""
        width = len(symbols)
        get_rank = self._rank_by_pair.get
        no_rank = self._no_rank
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(pos: int) -> int:
            return (
                get_rank(symbols[pos] << 32 | symbols[next_pos[pos]], no_rank)
                << _POSITION_BITS
                | pos
            )

        tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> _POSITION_BITS < no_rank:
            rank, pos = divmod(tree[1], 2**_POSITION_BITS)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self._merged[rank]), _GAP
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], right_pos, pos):
                node = width + changed_pos
                min_value = encode_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_in_step(self, symbols: np.ndarray, height: int) -> None:
        """Vectorized, in-place ``_merge_one`` for equal-width pieces. Their trees are concatenated level by level."""
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def encode_leaves(positions: np.ndarray) -> np.ndarray:
            ranks = self._pair_index.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            return (
                np.where(ranks < 0, self._no_rank, ranks) << _POSITION_BITS | positions
            )

        levels = [encode_leaves(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] >> _POSITION_BITS < self._no_rank]):
            positions = roots & 2**_POSITION_BITS - 1
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = (
                self._merged[roots >> _POSITION_BITS],
                _GAP,
            )
            next_pos[positions], prev_pos[next_pos[right_positions]] = (
                next_pos[right_positions],
                positions,
            )
            nodes = np.concatenate([prev_pos[positions], right_positions, positions])
            levels[0][nodes] = encode_leaves(nodes)
            for children, parents in zip(levels, levels[1:]):
                nodes >>= 1
                parents[nodes] = np.minimum(children[::2][nodes], children[1::2][nodes])

    @functools.cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    @functools.cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)
