"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np

# Odd multipliers from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
# Powers of the hash base are factored into a per-block and a within-block term to keep the lookup tables small.
_BLOCK_BITS = 12


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and the indices where it occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    for start, size in zip(*find_runs(keys[order])):
        yield int(keys[order[start]]), order[start : start + size]


def iter_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` that cover ``count`` elements."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that any subset of the bits can be used as a hash."""
    values = (values ^ (values >> 31)) * _SCRAMBLE
    return values ^ (values >> 29)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per row of a byte matrix with at least 8 columns. The high bits are the best mixed."""
    width = rows.shape[1]
    hashes = np.full(len(rows), _SCRAMBLE)
    for start in (*range(0, width - 8, 8), width - 8):
        hashes ^= hashes >> 32
        hashes ^= rows[:, start : start + 8].view("<u8")[:, 0]
        hashes *= _GOLDEN
    return hashes


class SpanHasher:
    """Computes a polynomial hash of any span in constant time. Equal spans have equal hashes across sequences."""

    def __init__(self, symbols: np.ndarray) -> None:
        blocks = np.zeros(
            (1 + (len(symbols) >> _BLOCK_BITS), 2**_BLOCK_BITS), np.uint64
        )
        n_blocks, block_size = blocks.shape
        self._sums = blocks.ravel()
        self._sums[1 : 1 + len(symbols)] = symbols
        blocks *= _hash_base_powers(1, block_size)
        blocks *= _hash_base_powers(block_size, n_blocks)[:, None]
        np.cumsum(self._sums, out=self._sums)
        self._undo_place = _hash_base_powers(-1, block_size)
        self._undo_block = _hash_base_powers(-block_size, n_blocks)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse_powers = self._undo_place.take(
            starts & 2**_BLOCK_BITS - 1
        ) * self._undo_block.take(starts >> _BLOCK_BITS)
        return mix_bits(
            (self._sums.take(ends) - self._sums.take(starts)) * inverse_powers
        )


def _hash_base_powers(step: int, count: int) -> np.ndarray:
    """Return the hash base raised to ``step``, ``2 * step``, ..., ``count * step``, modulo 2 ** 64."""
    return np.full(count, pow(int(_GOLDEN), step, 2**64), np.uint64).cumprod()
