"""Exact substring deduplication across documents, using a partitioned suffix array.

Texts are split into fragments and partitioned so that identical windows land in the same bucket (see
``fragments``). Each bucket runs a deep-shallow suffix sort. Suffixes that match for a whole window form a run in the
suffix array, and every suffix from a later document than the run's earliest marks a duplicate.

Buckets have a fixed size, and their number grows with the corpus. A block of fragments fans out to at most about a
thousand buckets, so that its payloads stay large enough to compress; with more buckets, fragments are routed in
several hops. Every block is sorted before the shuffle, and only unresolved fragments are forwarded, so a very common
passage is reduced to one copy per block at each hop. Hot anchors that would still skew a bucket are split.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
)

from tunetally.llm.arrays import (
    groups,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tunetally.llm.deep_shallow import suffix_ranks
from tunetally.llm.fragments import Fragmenter
from tunetally.llm.spans import SPANS_SCHEMA, remove_spans
from tunetally.llm.tasks import map_batches, get_shuffle_partitions, store
from tunetally.llm.texts import flatten_utf8

# A payload sent from a task to a bucket: unresolved fragments, or duplicate spans that are only passed through.
_BUCKET_PAYLOAD_SCHEMA = "bucket int, headers binary, texts binary, spans binary"
_SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_SUFFIXES_PER_SORT = 2**17
_BUCKETS_PER_TASK = 8

# Key frequencies are estimated from text chunks of this size, with this many samples per bucket.
_PIECE_BYTES = 1024
_SAMPLES_PER_BUCKET = 128
_MAX_HOT_KEYS = 1_000_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    bucket_bytes: int = 24 * 2**20,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Adds the output columns of ``remove_spans``. Substrings are matched against the original input and never cross
    document boundaries, and repeats within a single document are ignored. Null, empty and shorter texts are
    unchanged. Rows that share a ``doc_id`` count as one document; rows with a null id are excluded from matching and
    returned intact. A long text is distributed over many buckets. Existing columns are preserved unless they share a
    name with an output column. Empty input returns no rows.

    ``bucket_bytes`` is the total size of the fragments that a task processes at once, and ``max_fan_out`` the maximum
    number of buckets that it partitions them into. Neither affects the result.
    """
    fragmenter = Fragmenter(min_length)
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).dropna()
    fragment_count = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / fragmenter.mean_windows
    bucket_size = max(bucket_bytes // fragmenter.record.itemsize, 1)
    network = _Network.of(
        max(get_shuffle_partitions(spark), math.ceil(fragment_count / bucket_size)),
        max_fan_out,
    )
    hot_keys = _find_hot_keys(
        texts, fragmenter, fragment_count / (network.buckets * network.hops)
    )
    search = _DuplicateSearch(
        fragmenter, network, bucket_size, spark.sparkContext.broadcast(hot_keys)
    )
    # Split the anchors over as many passes as there are hops, so that extra hops do not increase peak disk usage.
    spans_by_pass = (
        store(search.spans(texts, shard, network.hops)) for shard in range(network.hops)
    )
    return remove_spans(docs, functools.reduce(DataFrame.union, spans_by_pass))


@dataclass(frozen=True)
class _Network:
    """A butterfly network over one pass's buckets. Each hop replaces one digit of the bucket id with the key's."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, total_buckets: int, max_fan_out: int) -> "_Network":
        hops = next(
            hops
            for hops in itertools.count(1)
            if hops * max(max_fan_out, 2) ** hops >= total_buckets
        )
        return cls(math.ceil((total_buckets / hops) ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def destinations(self, source: int, keys: np.ndarray, hop: int) -> np.ndarray:
        stride = self.fan_out**hop
        return (
            source
            + (
                (keys // stride % self.fan_out).astype(np.int64)
                - source // stride % self.fan_out
            )
            * stride
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    fragmenter: Fragmenter
    network: _Network
    bucket_size: int
    hot_keys: Broadcast

    def spans(self, texts: DataFrame, shard: int, num_shards: int) -> DataFrame:
        """Return possibly overlapping byte ranges that cover the duplicate windows whose anchors are in ``shard``."""

        def fragment_and_partition(batches):
            for block in _blocks(
                _iter_fragments(batches, self.fragmenter, shard, num_shards),
                self.fragmenter,
                self.bucket_size,
            ):
                yield from self._deal(
                    xxhash.xxh64_intdigest(block[:1]) % self.network.buckets,
                    block,
                    b"",
                    0,
                )

        def make_hop_stage(hop: int):
            def sort_and_partition(batches):
                for bucket in self._buckets(batches):
                    yield from self._deal(*bucket, hop)

            return sort_and_partition

        def sort_buckets(batches):
            for _, block, passthrough in self._buckets(batches):
                spans = np.frombuffer(
                    passthrough
                    + _find_duplicate_spans(block, self.fragmenter)[0].tobytes(),
                    _SPAN,
                )
                yield [spans[name].copy() for name in _SPAN.names]

        num_tasks = max(
            get_shuffle_partitions(texts.sparkSession),
            math.ceil(self.network.buckets / _BUCKETS_PER_TASK),
        )
        df = texts
        for stage in (
            fragment_and_partition,
            *map(make_hop_stage, range(1, self.network.hops)),
        ):
            payloads = map_batches(df, stage, _BUCKET_PAYLOAD_SCHEMA).repartitionById(
                num_tasks, "bucket"
            )
            # Sort on all columns so that a retried task emits identical payloads.
            df = payloads.sortWithinPartitions(*payloads.columns)
        return map_batches(df, sort_buckets, SPANS_SCHEMA)

    def _deal(
        self, source: int, block: np.ndarray, passthrough: bytes, hop: int
    ) -> Iterator[Iterable]:
        spans, unresolved = _find_duplicate_spans(block, self.fragmenter)
        yield [source], [None], [None], [passthrough + spans.tobytes()]
        compressor = zstandard.ZstdCompressor(level=1)
        for fragments, keys in _route_fragments(
            unresolved, self.fragmenter, self.hot_keys.value, self.bucket_size
        ):
            rows_by_bucket = groups(self.network.destinations(source, keys, hop))
            yield zip(
                *(
                    (
                        bucket_id,
                        *self.fragmenter.pack(fragments.take(rows), compressor),
                        b"",
                    )
                    for bucket_id, rows in rows_by_bucket
                )
            )

    def _buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, bytes]]:
        """Yield each bucket's id, fragments and pass-through spans. Payloads must be sorted by bucket."""
        decompressor = zstandard.ZstdDecompressor()
        payloads = (
            payload for batch in batches for payload in zip(*batch.to_pydict().values())
        )
        for bucket_id, bucket_payloads in itertools.groupby(
            payloads, key=lambda payload: payload[0]
        ):
            _, headers, texts, passthrough = zip(*bucket_payloads)
            unpacked = (
                self.fragmenter.unpack(*packed, decompressor)
                for packed in zip(headers, texts)
                if all(packed)
            )
            yield bucket_id, self.fragmenter.join(list(unpacked)), b"".join(passthrough)


def _find_hot_keys(
    texts: DataFrame, fragmenter: Fragmenter, bucket_load: float
) -> np.ndarray:
    """Find keys that would each fill at least a quarter of a bucket. They only affect routing, so a sample suffices."""

    def extract_keys(batches):
        for fragments in _iter_fragments(batches, fragmenter):
            for granularity in (fragmenter.whole, fragmenter.half):
                yield from (
                    [keys.view(np.int64)]
                    for _, _, keys in fragmenter.keys(fragments, granularity)
                )

    start = explode(sequence(lit(0), octet_length("text"), lit(_PIECE_BYTES))).alias(
        "start"
    )
    chunk = substring(
        "text", col("start") + 1, _PIECE_BYTES + fragmenter.window - 1
    ).alias("text")
    fraction = _SAMPLES_PER_BUCKET / max(bucket_load, _SAMPLES_PER_BUCKET)
    sample = (
        texts.select("*", start)
        .sample(fraction=fraction, seed=0)
        .select("doc_id", chunk)
    )
    counts = map_batches(sample, extract_keys, "key long").groupBy("key").count()
    hot_keys = (
        counts.filter(col("count") >= _SAMPLES_PER_BUCKET / 4)
        .orderBy(desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.toArrow()["key"].to_numpy().view(np.uint64)


def _iter_fragments(
    batches: Iterable[pa.RecordBatch],
    fragmenter: Fragmenter,
    shard: int = 0,
    num_shards: int = 1,
) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from fragmenter.cut(
            batch["doc_id"].to_numpy(), *flatten_utf8(batch["text"]), shard, num_shards
        )


def _blocks(
    chunks: Iterable[np.ndarray], fragmenter: Fragmenter, block_size: int
) -> Iterator[np.ndarray]:
    """Combine chunks into blocks of about ``block_size`` fragments."""
    pending, count = [], 0
    for chunk in chunks:
        pending.append(chunk)
        if (count := count + len(chunk)) >= block_size:
            block = fragmenter.join(pending)
            pending = []
            count = 0
            yield block
    if count:
        yield fragmenter.join(pending)


def _route_fragments(
    fragments: np.ndarray, fragmenter: Fragmenter, hot_keys: np.ndarray, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of fragments with their routing keys. Splitting hot fragments can produce several blocks."""
    keys = []

    def iter_chunks():
        for chunk, chunk_keys in fragmenter.route(fragments, hot_keys):
            keys.append(chunk_keys)
            yield chunk

    for block in _blocks(iter_chunks(), fragmenter, block_size):
        yield block, np.concatenate(keys)
        keys.clear()


def _find_duplicate_spans(
    fragments: np.ndarray, fragmenter: Fragmenter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate spans found in ``fragments``, and the fragments that still have a non-duplicate window."""
    spans = [np.zeros(0, _SPAN)]
    is_unresolved = np.ones(len(fragments), bool)
    candidates = _filter_shared_fragments(fragments, fragmenter)
    _, _, anchors = next(fragmenter.keys(fragments.take(candidates), fragmenter.whole))
    num_sorts = 1 + int(fragments["count"][candidates].sum()) // _SUFFIXES_PER_SORT
    for _, rows in groups((anchors >> 32) % num_sorts):
        chunk = fragments.take(candidates[rows])
        is_duplicate = _duplicate_window_mask(chunk, fragmenter)
        fragment_idx = parent_indices(chunk["count"])
        run_starts, run_lengths = find_runs(fragment_idx, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        fragment_idx = fragment_idx[run_starts]
        starts = (
            chunk["origin"][fragment_idx]
            + chunk["first"][fragment_idx]
            + run_starts
            - sizes_to_offsets(chunk["count"])[fragment_idx]
        )
        spans.append(
            np.rec.fromarrays(
                [
                    chunk["doc_id"][fragment_idx],
                    starts,
                    starts + run_lengths - 1 + fragmenter.window,
                ],
                _SPAN,
            )
        )
        is_unresolved[
            candidates[rows[fragment_idx[run_lengths == chunk["count"][fragment_idx]]]]
        ] = False
    return np.concatenate(spans), fragments.compress(is_unresolved)


def _filter_shared_fragments(
    fragments: np.ndarray, fragmenter: Fragmenter
) -> np.ndarray:
    """Return indices of fragments that share a key with another document. The rest cannot match, so need no sort."""
    is_shared = np.zeros(len(fragments), bool)
    for _, rows, keys in fragmenter.keys(fragments, fragmenter.half):
        order = np.argsort(keys)
        rows, (starts, sizes) = rows[order], find_runs(keys[order])
        doc_ids = fragments["doc_id"][rows]
        has_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        is_shared[rows[np.repeat(has_multiple_docs, sizes)]] = True
    return np.flatnonzero(is_shared)


def _duplicate_window_mask(fragments: np.ndarray, fragmenter: Fragmenter) -> np.ndarray:
    """Return a mask of the windows whose run in the suffix array contains a suffix from an earlier document."""
    distinct, inverse = fragmenter.distinct(fragments)
    starts = concat_ranges(
        np.arange(len(distinct)) * fragmenter.width + distinct["first"],
        distinct["count"],
    )
    ranks = suffix_ranks(distinct["text"].ravel(), starts, fragmenter.window)
    run_ids = ranks[
        concat_ranges(sizes_to_offsets(distinct["count"])[inverse], fragments["count"])
    ]
    doc_ids = np.repeat(fragments["doc_id"], fragments["count"])
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, run_ids, doc_ids)
    return min_doc_ids[run_ids] < doc_ids
