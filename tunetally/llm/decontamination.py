"""Detect benchmark contamination in a corpus, including paraphrased items.

Items are split into overlapping word windows (probes), and every corpus passage is compared with every probe by
cosine similarity in a latent semantic space. Similar pairs are candidates, which are then verified by word-level
longest common subsequence (LCS) and the presence of the item's answer. Case, punctuation and whitespace are ignored.

The benchmark is broadcast in blocks of bounded size, and the corpus is scanned once per block without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tunetally.llm.arrays import parent_indices, concat_ranges, iter_slices
from tunetally.llm.latent import LatentSpace, Words, fit_latent_space, normalize_rows
from tunetally.llm.tasks import map_batches, store, sanitize_utf8

# Passage (width, step) in words. A probe has width + step - 1 words, so an exact copy of it always contains
# a whole passage. Each item is searched with the widest passages that its length allows.
_PASSAGE_SHAPES = ((16, 8), (8, 8), (4, 4))

# Number of trailing words used as the answer when an item has none.
_TRAILING_WORDS = 5
# Words of context on each side of a candidate, to allow for insertions in a paraphrase.
_MARGIN = 16
# Paraphrasing replaces rare words first, so IDF-weighted overlap only needs to reach this fraction of the threshold.
_RARE_WORD_ALLOWANCE = 0.8
_COSINES_PER_STEP = 2**18
_CANDIDATES_PER_STEP = 2**12


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a document span as a leak of a benchmark item.

    Overlap is the fraction of the item's words that appear in the span in the same order. The span must also have
    enough IDF-weighted overlap, so that common words alone do not produce a match.
    """

    min_cosine: float = 0.45
    """Minimum cosine similarity for a candidate. Lowered per probe as needed so that exact copies are never missed."""
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_run: int = 13
    """Number of consecutive matching words that counts as a leak regardless of item length."""


class _Leak(NamedTuple):
    overlap: float
    longest_run: int
    has_answer: bool
    cosine: float
    start: int
    end: int


_LEAK_SCHEMA = "overlap double, longest_run int, has_answer boolean, cosine double, start int, end int"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace | None = None,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id`` and the best match.

    The match columns are ``overlap``, ``longest_run`` (in words), ``has_answer``, the candidate's ``cosine``, and
    the run's ``start`` and ``end`` character offsets. ``benchmark`` has ``item_id``, ``text`` and optionally
    ``answer``; it is broadcast in blocks of about ``block_bytes``. By default, ``space`` is fitted on ``docs``.

    Null and empty texts never match. Items that are null or under seven words are skipped, as their matches are
    indistinguishable from chance. Items are deduplicated, but duplicate documents produce duplicate rows. Long texts
    are searched in full, and ties go to the last match. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    space = space or fit_latent_space(docs)
    answer = (
        sanitize_utf8("answer")
        if "answer" in benchmark.columns
        else lit(None).cast("string")
    )
    items = benchmark.select(
        "item_id", sanitize_utf8().alias("text"), answer.alias("answer")
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts = docs.select("doc_id", sanitize_utf8().alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, {_LEAK_SCHEMA}"

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64(*items.columns), num_blocks) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(block_items, space, rules)
        )

        def search_batches(batches):
            for batch in batches:
                if hits := index.value.search(batch["text"]):
                    rows, item_rows = zip(*hits)
                    yield batch["doc_id"].take(list(rows)), index.value.ids.take(
                        list(item_rows)
                    ), *zip(*hits.values())

        block_leaks = store(map_batches(texts, search_batches, schema))
        index.destroy()
        return block_leaks

    leaks = find_block_leaks(0)
    for block_id in range(1, num_blocks):
        leaks = leaks.union(find_block_leaks(block_id))
    return leaks


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the maximum ``overlap`` (0 for clean rows).

    Rows with the same ``doc_id`` get the same values, and rows with a null ``doc_id`` are treated as clean.
    """
    doc_leaks = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")), F.max("overlap")
    )
    joined = docs.drop("item_ids", "overlap").join(
        doc_leaks.toDF("doc_id", "item_ids", "overlap"), "doc_id", "left"
    )
    return joined.withColumns(
        {
            "contaminated": col("overlap").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "overlap": coalesce("overlap", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, keeping the original columns."""
    return docs.join(
        find_leaks(docs, benchmark, rules=rules).select("doc_id"), "doc_id", "left_anti"
    )


def common_subsequence(
    item_words: list[int], span_words: list[int]
) -> tuple[int, int, int]:
    """Return the LCS length, and the length and end offset in ``span_words`` of the longest contiguous match.

    The LCS length is computed with the bit-parallel algorithm of Allison and Dix (1986).
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(item_words)) - 1
    # run_ends[n] is a bitmask of the item positions where a matching run of more than n words ends.
    run_ends, longest_run = [], (0, 0)
    for end, word in enumerate(span_words, 1):
        word_mask = word_masks.get(word, 0)
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        run_ends = [
            bits
            for shifted in (-1, *(bits << 1 for bits in run_ends))
            if (bits := shifted & word_mask)
        ]
        if len(run_ends) > longest_run[0]:
            longest_run = len(run_ends), end
    return len(item_words) - unmatched.bit_count(), *longest_run


class _Probes:
    """The probes for one passage shape. Each item is fully covered by probes that overlap by about half."""

    def __init__(
        self,
        words: Words,
        items: np.ndarray,
        shape: tuple[int, int],
        space: LatentSpace,
        rules: LeakRules,
    ):
        self.width, self.step = shape
        self.size = self.width + self.step - 1
        max_starts = words.counts[items] - self.size
        counts = 1 + -(-max_starts // ((self.size + 1) // 2))
        parents = parent_indices(counts)
        self.items = items[parents]
        self.places = (
            concat_ranges(0, counts)
            * max_starts[parents]
            // np.maximum(counts[parents] - 1, 1)
        )
        self._terms = space.terms(
            words.hashes[
                (words.offsets[self.items] + self.places)[:, None] + range(self.size)
            ]
        )
        self._vectors = normalize_rows(space.project(self._terms))
        self._thresholds = np.full(len(self.items), rules.min_cosine, np.float32)
        for shift in range(self.step):
            passage_vectors = normalize_rows(
                space.project(self._terms[:, shift : shift + self.width])
            )
            self._thresholds = np.minimum(
                self._thresholds, (passage_vectors * self._vectors).sum(axis=1) - 1e-3
            )
        self._min_common = min(
            math.ceil(rules.min_overlap_with_answer * self.size), rules.min_run
        )

    def candidates(
        self, step_vectors: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (word offset, probe index, cosine) for each candidate, given one latent vector per step."""
        passage_vectors = step_vectors.copy()
        for shift in range(1, self.width // self.step):
            passage_vectors[:-shift] += step_vectors[shift:]
        passage_vectors = normalize_rows(passage_vectors)
        contexts = sliding_window_view(
            np.pad(terms, (_MARGIN, _MARGIN + self.width)), self.width + 2 * _MARGIN
        )
        for passage, probe, cosine in self._close_pairs(passage_vectors):
            is_candidate = (
                self._common_words(contexts[passage * self.step], probe)
                >= self._min_common
            )
            yield from zip(
                *(
                    column[is_candidate].tolist()
                    for column in (passage * self.step, probe, cosine)
                )
            )

    def _close_pairs(self, passage_vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield batches of passage indices, probe indices and cosines for pairs that meet the cosine threshold."""
        pending = []
        for batch in iter_slices(
            len(passage_vectors), max(_COSINES_PER_STEP // len(self.items), 64)
        ):
            cosines = passage_vectors[batch] @ self._vectors.T
            passage, probe = np.divmod(
                np.flatnonzero(cosines >= self._thresholds), len(self.items)
            )
            pending.append((batch.start + passage, probe, cosines[passage, probe]))
            if (
                batch.stop == len(passage_vectors)
                or sum(len(pairs[0]) for pairs in pending) >= _CANDIDATES_PER_STEP
            ):
                yield [np.concatenate(column) for column in zip(*pending)]
                pending = []

    def _common_words(self, spans: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the LCS length of each span-probe pair, as a cheap vectorised filter for false positives."""
        terms = np.pad(self._terms[probes], ((0, 0), (0, 32 - self.size)))
        full_mask = np.uint32(2**self.size - 1)
        unmatched = np.full(len(probes), full_mask)
        for word in spans.T:
            matched = unmatched & np.packbits(
                terms == word[:, None], bitorder="little"
            ).view("<u4")
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.size - np.bitwise_count(unmatched)


class _ItemIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        self.ids = items["item_id"].combine_chunks()
        self._space, self._rules = space, rules
        self._items, self._answers = (
            Words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._probes = []
        is_unassigned = np.ones(len(items), bool)
        for shape in _PASSAGE_SHAPES:
            if len(
                eligible := np.flatnonzero(
                    is_unassigned & (self._items.counts >= sum(shape) - 1)
                )
            ):
                self._probes.append(_Probes(self._items, eligible, shape, space, rules))
                is_unassigned[eligible] = False

    def search(self, texts: pa.Array) -> dict[tuple[int, int], _Leak]:
        """Return the best match for each text and leaked item, keyed by (text index, item index)."""
        words, leaks = Words(texts), {}
        terms = self._space.terms(words.hashes)
        step_vectors = {
            step: self._space.project(terms.reshape(-1, step))
            for step in {p.step for p in self._probes}
        }
        for probes in self._probes:
            for offset, probe, cosine in probes.candidates(
                step_vectors[probes.step], terms
            ):
                row = int(words.offsets.searchsorted(offset, "right")) - 1
                item = int(probes.items[probe])
                if (row, item) in leaks and leaks[
                    row, item
                ].longest_run == self._items.counts[item]:
                    continue
                # Extend the span around this probe to fit the whole item, even if paraphrasing made it 50% longer.
                offset = offset - words.offsets[row]
                probe_offset = probes.places[probe]
                start = max(offset - 3 * probe_offset // 2 - _MARGIN, 0)
                end = (
                    offset
                    + 3 * (self._items.counts[item] - probe_offset) // 2
                    + _MARGIN
                )
                if leak := self._confirm(words, row, start, end, item, cosine):
                    leaks[row, item] = max(leak, leaks.get((row, item), leak))
        return leaks

    def _confirm(
        self, words: Words, row: int, start: int, end: int, item: int, cosine: float
    ) -> _Leak | None:
        rules = self._rules
        item_words = self._items.of(item)
        span_words = words.of(row)[start:end].tolist()
        lcs_length, run_length, run_end = common_subsequence(
            item_words.tolist(), span_words
        )
        overlap = lcs_length / len(item_words)
        if run_length < rules.min_run and overlap < min(
            rules.min_overlap, rules.min_overlap_with_answer
        ):
            return None
        answer = (
            self._answers.of(item)
            if self._answers.counts[item]
            else item_words[-_TRAILING_WORDS:]
        )
        has_answer = (
            answer.tobytes() in words.of(row)[start : end + len(answer)].tobytes()
        )
        weights = self._space.idf[self._space.terms(item_words)]
        span_vocab = set(span_words)
        idf_overlap = (
            weights
            @ [word in span_vocab for word in item_words.tolist()]
            / weights.sum()
        )
        threshold = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        if (
            run_length < rules.min_run
            and min(overlap, idf_overlap / _RARE_WORD_ALLOWANCE) < threshold
        ):
            return None
        char_span = words.character_span(
            row, start + run_end - run_length, start + run_end - 1
        )
        return _Leak(overlap, run_length, has_answer, round(cosine, 3), *char_span)
