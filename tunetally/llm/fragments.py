"""Split texts into fragments so that identical byte windows can be co-located with a small shuffle.

A window's anchor (minimizer) is its 12-byte substring with the smallest hash, the leftmost on a tie. Identical
windows have identical anchors, and adjacent windows usually share one. A fragment holds the consecutive windows
that share an anchor, so a text of ``n`` windows shuffles a small multiple of ``n`` bytes instead of ``n`` windows.

Fragments are NumPy records. ``text`` has the anchor at a fixed column and is zero-padded outside the windows, which
start at ``count`` consecutive columns beginning at ``first``. ``origin`` is the document offset of column 0.
"""

from collections.abc import Iterator

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tunetally.llm.arrays import (
    hash_rows,
    mix_bits,
    find_runs,
    iter_slices,
    sliding_min,
)

ANCHOR_BYTES = 12
MAX_WINDOW_BYTES = 1024

_HEADER = np.dtype(
    [("doc_id", "<i8"), ("origin", "<i4"), ("first", "<i2"), ("count", "<i2")]
)
_WINDOWS_PER_STEP = 2**16
_POSITION_BITS = np.uint64(2**20 - 1)


class Fragmenter:
    """Builds, partitions and serialises fragments for windows of ``window_bytes`` bytes."""

    def __init__(self, window_bytes: int) -> None:
        if not ANCHOR_BYTES <= window_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"The length of a repeat must be from {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes."
            )
        self.window = window_bytes
        self._anchor_column = window_bytes - ANCHOR_BYTES
        self.width = self._anchor_column + window_bytes
        self.record = np.dtype([*_HEADER.descr, ("text", "u1", (self.width,))])
        self.mean_windows = self._anchor_column / 2 + 1
        # A key covers a whole fragment, half of one or a single window. Fewer windows have more bytes in common.
        self.whole, self.half = self._anchor_column + 1, self._anchor_column // 2 + 1
        self._bytes_before = np.tri(
            self.width + 1, self.width, -1, np.uint8
        ) * np.uint8(255)

    def cut(
        self,
        doc_ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        shard: int = 0,
        num_shards: int = 1,
    ) -> Iterator[np.ndarray]:
        """Yield the documents' fragments in batches, keeping only those whose anchor hashes to ``shard``."""
        sizes = np.diff(offsets)
        window_counts = np.maximum(sizes - self.window + 1, 0)
        doc_rows = np.column_stack(
            [np.arange(len(sizes)), np.full(len(sizes), -1)]
        ).astype(np.int32)
        doc_rows = np.repeat(
            doc_rows.ravel(),
            np.column_stack([window_counts, sizes - window_counts]).ravel(),
        )
        contexts = sliding_window_view(
            np.pad(data, (self._anchor_column, self.window)), self.width
        )
        for batch in iter_slices(len(data) - self.window + 1, _WINDOWS_PER_STEP):
            hashes = hash_rows(
                sliding_window_view(
                    data[batch.start : batch.stop + self.window - 1], ANCHOR_BYTES
                )
            )
            minima = sliding_min(
                hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64),
                self.whole,
            )
            starts, counts = find_runs(minima, doc_rows[batch])
            in_shard = (doc_rows[batch][starts] >= 0) & (
                minima[starts] // (_POSITION_BITS + 1) % num_shards == shard
            )
            starts = starts[in_shard]
            counts = counts[in_shard]
            rows = doc_rows[batch][starts]
            anchors = batch.start + (minima[starts] & _POSITION_BITS).astype(np.int64)

            fragments = np.empty(len(starts), self.record)
            fragments["doc_id"], fragments["origin"] = (
                doc_ids[rows],
                anchors - self._anchor_column - offsets[rows],
            )
            fragments["text"] = contexts[anchors]
            first = batch.start + starts - anchors + self._anchor_column
            yield self._without_periodic_runs(
                self._narrowed(fragments, first, first + counts)
            )

    def keys(
        self, fragments: np.ndarray, windows_per_key: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first column, fragment indices, keys) for the windows starting in each ``windows_per_key`` columns.
        A key hashes the bytes common to all windows in that range, so identical windows get identical keys.
        """
        first = fragments["first"].copy()
        end = fragments["first"] + fragments["count"]
        for low in range(0, self.whole, windows_per_key):
            high = min(low + windows_per_key, self.whole)
            rows = np.flatnonzero((first < high) & (end > low))
            yield low, rows, mix_bits(
                hash_rows(fragments["text"][rows, high - 1 : low + self.window])
            )

    def route(
        self, fragments: np.ndarray, hot_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield fragments with their partition keys, recursively splitting those with hot keys to reduce skew."""

        def split(pending: np.ndarray, windows_per_key: int, *fallback_sizes: int):
            for low, rows, keys in self.keys(pending, windows_per_key):
                parts = pending
                if windows_per_key < self.whole:
                    parts = pending.take(rows)
                    first = parts["first"]
                    end = parts["first"] + parts["count"]
                    parts = self._narrowed(
                        parts,
                        np.maximum(first, low),
                        np.minimum(end, low + windows_per_key),
                    )
                if fallback_sizes and (is_hot := np.isin(keys, hot_keys)).any():
                    yield from split(parts.compress(is_hot), *fallback_sizes)
                    parts = parts.compress(~is_hot)
                    keys = keys[~is_hot]
                yield parts, keys

        return split(fragments, self.whole, self.half, 1)

    def distinct(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, ignoring ``doc_id`` and ``origin``. Return the unique ones and the inverse indices."""
        content = np.ascontiguousarray(
            self._as_bytes(fragments)[:, _HEADER.fields["first"][1] :]
        )
        _, rows, inverse = np.unique(
            content.view(f"V{content.shape[1]}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        return fragments.take(rows), inverse

    def join(self, batches: list[np.ndarray]) -> np.ndarray:
        return np.frombuffer(b"".join(batches), self.record)

    def pack(
        self, fragments: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        """Return the compressed headers (transposed into byte planes) and the compressed texts."""
        headers = self._as_bytes(fragments)[:, : _HEADER.itemsize]
        return compressor.compress(headers.T.tobytes()), compressor.compress(
            fragments["text"].tobytes()
        )

    def unpack(
        self, headers: bytes, texts: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> np.ndarray:
        headers, texts = (
            np.frombuffer(decompressor.decompress(packed), np.uint8)
            for packed in (headers, texts)
        )
        fragments = np.empty(len(texts) // self.width, self.record)
        self._as_bytes(fragments)[:, : _HEADER.itemsize] = headers.reshape(
            _HEADER.itemsize, -1
        ).T
        fragments["text"] = texts.reshape(-1, self.width)
        return fragments

    def _as_bytes(self, fragments: np.ndarray) -> np.ndarray:
        return fragments.view(np.uint8).reshape(-1, self.record.itemsize)

    def _narrowed(
        self, fragments: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Trim fragments in place to the windows that start in columns ``[first, end)``."""
        fragments["first"], fragments["count"] = first, end - first
        fragments["text"] &= self._bytes_before.take(
            end - 1 + self.window, 0
        ) ^ self._bytes_before.take(first, 0)
        return fragments

    def _without_periodic_runs(self, fragments: np.ndarray) -> np.ndarray:
        """Drop redundant fragments from periodic text such as ``aaaa...``, which yields the same one at every byte.
        The copies are all deduplicated the same way, and one per half window covers the same bytes.
        """
        bucket = fragments["origin"] // (self.window // 2)
        distance = np.diff(fragments["origin"])
        is_close = (0 < distance) & (distance <= self.window // 2)
        redundant = 1 + np.flatnonzero(
            (bucket[1:-1] == bucket[:-2]) & is_close[:-1] & is_close[1:]
        )
        for column in ("doc_id", "first", "count", "text"):
            previous, current, following = (
                fragments[column][redundant + shift] for shift in (-1, 0, 1)
            )
            is_same = (previous == current) & (current == following)
            redundant = redundant[is_same.all(axis=1) if column == "text" else is_same]
        return np.delete(fragments, redundant) if len(redundant) else fragments
