"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at each local minimum of the hash. A boundary
depends on only a few dozen nearby bytes, so a passage is chunked the same way wherever it occurs, and an
insertion affects only adjacent chunks. Chunks are then compared by a 128-bit digest. This is much cheaper than
a suffix array, but can leave a chunk or two at each end of a duplicate passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from tunetally.llm.arrays import concat_ranges, find_runs, sliding_min
from tunetally.llm.spans import remove_spans
from tunetally.llm.tasks import map_batches, store
from tunetally.llm.texts import flatten_utf8, is_char_start

# One pseudo-random number per byte value. With a 16-bit hash, each byte is shifted out after 16 steps.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) >> 16 for value in range(256)], np.uint16
)
_NO_BOUNDARY = np.iinfo(np.uint16).max

_CHUNKS_SCHEMA = "doc_id long, start int, end int, digest_high long, digest_low long"
_CHUNKS_PER_BLOCK = 2**19


def remove_duplicate_chunks(
    docs: DataFrame, min_chunk: int = 24, max_chunk: int = 256, min_span_bytes: int = 50
) -> DataFrame:
    """Deduplicate chunks by digest, keeping the first occurrence ordered by ``doc_id`` and then position.

    Adds the result columns of ``remove_spans``. Runs of duplicate chunks shorter than ``min_span_bytes`` are kept,
    because they are common phrases rather than copies. Null and empty texts have nothing removed. Rows that share a
    ``doc_id`` count as one document, and rows with a null ``doc_id`` skip deduplication and are returned intact.
    Long texts are chunked in full. Other columns pass through unless they share a name with a result column.
    Empty input produces empty output.
    """

    def chunk_and_flag_duplicates(batches):
        for block in _iter_chunk_blocks(batches, min_chunk, max_chunk):
            yield *block, _is_duplicate_chunk(*block)

    chunks = map_batches(
        _prepare_texts(docs, min_chunk, max_chunk),
        chunk_and_flag_duplicates,
        f"{_CHUNKS_SCHEMA}, is_known boolean",
    )
    # Chunks already flagged as duplicates within their task need no further comparison, so salt them to avoid
    # skew. A hot digest then sends only one chunk per input block to its window partition.
    salt = when(col("is_known"), xxhash64("doc_id", "start"))
    salted_chunks = chunks.withColumn("digest_low", coalesce(salt, "digest_low"))
    rank = F.rank().over(
        Window.partitionBy("digest_high", "digest_low").orderBy("doc_id", "start")
    )
    duplicates = salted_chunks.withColumn("place", rank).filter(
        col("is_known") | (col("place") > 1)
    )
    return remove_spans(
        docs, store(duplicates.select("doc_id", "start", "end")), min_span_bytes
    )


def split_into_chunks(
    docs: DataFrame, min_chunk: int = 24, max_chunk: int = 256
) -> DataFrame:
    """Split each text into contiguous, non-overlapping chunks.

    Returns ``doc_id``, the ``start`` and ``end`` byte offsets, and the high and low halves of the digest.
    Chunks average twice ``min_chunk`` and never split a character. A chunk is shorter than ``min_chunk`` only
    if it is the entire text. Text with no content-defined boundaries, such as one repeated letter, is split
    every ``max_chunk`` bytes.
    """

    def chunk_partition(batches):
        return _iter_chunk_blocks(batches, min_chunk, max_chunk)

    return map_batches(
        _prepare_texts(docs, min_chunk, max_chunk), chunk_partition, _CHUNKS_SCHEMA
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + _GEAR_TABLE[byte]`` at every byte, doubling the window width on each pass."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _prepare_texts(docs: DataFrame, min_chunk: int, max_chunk: int) -> DataFrame:
    if min_chunk < 4 or max_chunk < 2 * min_chunk:
        raise ValueError(
            "min_chunk must be at least 4, and max_chunk at least twice min_chunk."
        )
    return docs.select(col("doc_id").cast("long"), col("text").cast("binary")).dropna()


def _iter_chunk_blocks(
    batches: Iterator[pa.RecordBatch], min_chunk: int, max_chunk: int
) -> Iterator[np.ndarray]:
    """Yield the result columns of ``split_into_chunks`` in blocks of about half a million chunks."""
    pending = []
    for batch in batches:
        data, offsets = flatten_utf8(batch["text"])
        boundaries, content = (
            _find_chunk_boundaries(data, offsets, min_chunk, max_chunk),
            data.tobytes(),
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(content[start:end])
                for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
            ]
        )
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        spans = (
            batch["doc_id"].to_numpy()[doc_indices],
            boundaries[:-1] - offsets[doc_indices],
            boundaries[1:] - offsets[doc_indices],
        )
        pending.append(
            np.vstack([*spans, np.frombuffer(digests, np.int64).reshape(-1, 2).T])
        )
        if sum(part.shape[1] for part in pending) >= _CHUNKS_PER_BLOCK:
            block, pending = np.hstack(pending), []
            yield block
    if pending:
        yield np.hstack(pending)


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, min_chunk: int, max_chunk: int
) -> np.ndarray:
    """Return all chunk boundaries in a batch of texts, including the boundaries between texts."""
    # Score each candidate boundary by the hash of the preceding bytes, which must all belong to the same text.
    scores = np.where(is_char_start(data), np.roll(gear_hashes(data), 1), _NO_BOUNDARY)
    scores[
        concat_ranges(
            offsets[:-1], np.minimum(np.diff(offsets), 8 * _GEAR_TABLE.itemsize)
        )
    ] = _NO_BOUNDARY
    radius = min_chunk - 1
    window_min = sliding_min(
        np.pad(scores, radius, constant_values=_NO_BOUNDARY), radius
    )
    boundaries = np.flatnonzero(
        (scores < window_min[: len(data)]) & (scores <= window_min[radius + 1 :])
    )
    doc_indices = np.searchsorted(offsets, boundaries, "right") - 1
    boundaries = boundaries[
        (boundaries - offsets[doc_indices] >= min_chunk)
        & (offsets[doc_indices + 1] - boundaries >= min_chunk)
    ]
    boundaries = np.sort(np.concatenate([boundaries, np.unique(offsets)]))

    forced_counts = np.maximum(np.diff(boundaries) - min_chunk, 0) // max_chunk
    forced_boundaries = (
        np.repeat(boundaries[:-1], forced_counts)
        + concat_ranges(1, forced_counts) * max_chunk
    )
    for _ in range(3):
        forced_boundaries -= ~is_char_start(data[forced_boundaries])
    return np.sort(np.concatenate([boundaries, forced_boundaries]))


def _is_duplicate_chunk(
    doc_id: np.ndarray,
    start: np.ndarray,
    _end: np.ndarray,
    digest_high: np.ndarray,
    digest_low: np.ndarray,
) -> np.ndarray:
    order = np.lexsort((start, doc_id, digest_high))
    first_occurrence = np.empty_like(order)
    run_starts, run_lengths = find_runs(digest_high[order], digest_low[order])
    first_occurrence[order] = np.repeat(order[run_starts], run_lengths)
    return (doc_id != doc_id[first_occurrence]) | (start != start[first_occurrence])
