"""Word-based language identification with character n-gram backoff, following Jauhiainen et al., "HeLI, a
Word-Based Backoff Method for Language Identification" (2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its highest-order n-grams found in the model. A word is a lowercased run of letters and marks.

The model is a table of every word and n-gram in the training texts, so it grows with the corpus. Its most frequent
entries are also broadcast, so most of a text is scored map-side. The rest is looked up with joins, once per
distinct word. Scores are integer sums, so they do not depend on which lookup path found an entry.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    md5,
    monotonically_increasing_id,
    posexplode,
    rank,
    rint,
    size,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tunetally.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_slices,
)
from tunetally.llm.tasks import map_batches, store, sanitize_utf8
from tunetally.llm.texts import (
    CharClass,
    join_as_code_points,
    classify_chars,
    to_list_array,
    to_lowercase,
    find_true_runs,
)
from tunetally.operators.joins import skew_join, salted_join

UNDETERMINED = "und"

_MAX_LANGUAGES = 10_000
# The n-gram order reserved for whole words.
_WHOLE_WORD_ORDER = 0
# A task aggregates its counts after buffering this many new rows, and flushes them if at least this many remain.
_ROWS_PER_AGGREGATION = 2**19
_SCORES_PER_STEP = 2**21
# Fixed-point scale for storing log frequencies as integers.
_GAIN_SCALE = 1000

_TEXTS_SCHEMA = "digest binary, n_words long, totals array<long>, rare array<struct<word: long, spelling: string, n: int>>"
_NGRAMS_SCHEMA = (
    "word long, order int, known long, totals array<long>, rare array<long>"
)


@dataclass(frozen=True, eq=False)
class FrequentEntries:
    """The broadcast subset of a model. All entries for ``keys[i]`` are included, starting at ``offsets[i]``."""

    n_languages: int
    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def sums(
        self, parents: np.ndarray, keys: np.ndarray, n_parents: int
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return the gains of matched keys summed by parent and language, and the indices of unmatched keys."""
        totals = np.zeros(n_parents * self.n_languages, np.int64)
        key_indices = self._index.get_indexer(keys)
        missing = np.flatnonzero(key_indices < 0)
        parents = parents[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        for chunk in iter_slices(
            len(key_indices), _SCORES_PER_STEP // self.n_languages
        ):
            sizes = (
                self.offsets[key_indices[chunk] + 1] - self.offsets[key_indices[chunk]]
            )
            entries = concat_ranges(self.offsets[key_indices[chunk]], sizes)
            flat_indices = (
                np.repeat(parents[chunk], sizes) * self.n_languages
                + self.languages[entries]
            )
            np.add.at(totals, flat_indices, self.gains[entries])
        return (
            to_list_array(totals, np.arange(n_parents + 1) * self.n_languages),
            missing,
        )

    @functools.cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``table`` has one row per hashed word or n-gram: its ``key``, and ``entries`` of ``language`` and ``gain``.

    ``language`` is an index into ``languages``. ``gain`` is the key's log frequency in that language minus the
    baseline log frequency assumed for unseen keys.
    """

    languages: list[str]
    max_order: int
    table: DataFrame
    frequent: FrequentEntries


def train_language_model(
    docs: DataFrame, max_order: int = 5, broadcast_entries: int = 1_000_000
) -> LanguageModel | None:
    """Train a model by counting words and n-grams up to ``max_order`` in rows with non-null ``lang`` and ``text``.

    All such rows are counted, including duplicates, and the vocabulary is not pruned.
    ``broadcast_entries`` limits the broadcast size and does not affect results. Returns None if no
    labelled text contains a word.
    """

    def count_words(batches):
        def count_batch_words(batch: pa.RecordBatch) -> pa.Table:
            words = _Words(batch["text"])
            occurrences = pa.table(
                {"lang": batch["lang"].take(words.owners), "word": words.strings()}
            )
            return occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )

        return _partial_aggregate(map(count_batch_words, batches))

    def count_keys(batches):
        def iter_key_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
            words = _Words(batch["word"])
            hasher = SpanHasher(words.characters)
            for order in range(max_order + 1):
                word_indices, keys = _hash_ngrams(
                    hasher, words.starts, words.ends, order
                )
                rows = batch.select(["lang", "n"]).take(words.owners[word_indices])
                yield pa.table(
                    {
                        "lang": rows["lang"],
                        "order": np.full(len(keys), order),
                        "key": keys,
                        "n": rows["n"],
                    }
                )

        return _partial_aggregate(
            table for batch in batches for table in iter_key_counts(batch)
        )

    total = F.sum("n").alias("n")
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .select(sanitize_utf8("lang").alias("lang"), sanitize_utf8().alias("text"))
    )
    word_counts = (
        map_batches(labelled, count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(total)
    )
    key_counts = map_batches(
        word_counts, count_keys, "lang string, order int, key long, n long"
    )
    return _build_model(
        store(key_counts.groupBy("lang", "order", "key").agg(total)),
        max_order,
        broadcast_entries,
    )


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and ``lang_scores``, the summed word scores by language.

    Results depend only on the full text; ``doc_id`` just distributes duplicate texts across tasks. A text that is null
    or has no letters gets ``und`` with score 0, as does every text if ``model`` is None. Ties go to the language whose
    name sorts first. Duplicate rows get the same result. Other columns pass through unless they share a name with an
    output column. Empty input gives empty output.
    """
    if model is None:
        empty_scores = create_map().cast("map<string, double>")
        return docs.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "lang_scores": empty_scores,
            }
        )
    digest_input = concat_ws(
        " ", xxhash64("doc_id").cast("string"), col("text").cast("string")
    )
    digest = unhex(md5(digest_input)).alias("digest")
    totals = _sum_gains_by_text(
        docs.select(digest, sanitize_utf8().alias("text")), model
    )
    # Rename columns by position for the join, which avoids name collisions and keeps unused columns out of the shuffle.
    alias_to_name = {f"column_{index}": name for index, name in enumerate(docs.columns)}
    scored = skew_join(
        docs.select("*", digest).toDF(*alias_to_name, "digest"),
        totals,
        "digest",
        "left",
    )

    languages = lit(model.languages)
    max_total = array_max("totals")
    has_words = col("n_words") > 0
    # Words in a text are far from independent, so confidence grows only with the square root of the word count.
    temperature = _GAIN_SCALE * sqrt("n_words")
    exp_sum = aggregate(
        "totals",
        lit(0.0),
        lambda acc, total: acc + exp((total - max_total) / temperature),
    )
    results = {
        "lang_pred": when(
            has_words, get(languages, array_position("totals", max_total) - 1)
        ).otherwise(UNDETERMINED),
        "score": when(has_words, F.round(1 / exp_sum, 9)).otherwise(0.0),
        "lang_scores": map_from_arrays(
            languages, transform("totals", lambda total: total / _GAIN_SCALE)
        ),
    }
    passthrough_columns = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in results
    ]
    return scored.select(
        *passthrough_columns, *(result.alias(name) for name, result in results.items())
    )


def _sum_gains_by_text(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_words`` (words containing a letter) and ``totals`` (word gains by language) for each ``digest``."""
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(model.frequent)

    def score_frequent_words(batches):
        for batch in batches:
            words = _Words(batch["text"])
            _, keys = _hash_ngrams(
                SpanHasher(words.characters),
                words.starts,
                words.ends,
                _WHOLE_WORD_ORDER,
            )
            totals, rare_indices = frequent_broadcast.value.sums(
                words.owners, keys, len(batch)
            )
            rare_indices = rare_indices[
                np.lexsort((keys[rare_indices], words.owners[rare_indices]))
            ]
            run_starts, counts = find_runs(
                words.owners[rare_indices], keys[rare_indices]
            )
            rare_indices = rare_indices[run_starts]
            rare_words = pa.record_batch(
                {
                    "word": keys[rare_indices],
                    "spelling": words.strings(rare_indices),
                    "n": counts,
                }
            )
            rare_by_text = _group_by_parent(
                rare_words.to_struct_array(), words.owners[rare_indices], len(batch)
            )
            yield batch["digest"], np.bincount(
                words.owners[words.have_letter], minlength=len(batch)
            ), totals, rare_by_text

    # A numeric row id is much cheaper to shuffle than a digest, and is stable once materialized.
    row_id = monotonically_increasing_id()
    partial_scores = store(
        map_batches(texts, score_frequent_words, _TEXTS_SCHEMA).withColumn(
            "serial", row_id
        )
    )
    rare_words = partial_scores.select("serial", inline("rare"))
    word_gains = _compute_word_gains(
        rare_words.select("word", "spelling"), model, frequent_broadcast
    )
    rare_gains = salted_join(
        rare_words.drop("spelling"), word_gains, "word", spread_by="serial"
    )
    # A text's rare words are scattered across partitions, so map-side aggregation would not help.
    weighted_gains = rare_gains.select(
        "serial", "language", (col("n") * col("gain")).alias("gain")
    ).repartition("serial")
    sums = weighted_gains.groupBy("serial", "language").agg(F.sum("gain").alias("gain"))
    rare_totals = sums.groupBy("serial").agg(
        map_from_entries(collect_list(struct("language", "gain"))).alias("added")
    )
    totals = transform(
        "totals", lambda total, language: total + zeroifnull(col("added")[language])
    )
    final_scores = partial_scores.join(rare_totals, "serial", "left").select(
        "digest", "n_words", totals.alias("totals")
    )
    return store(final_scores.distinct())


def _compute_word_gains(
    rare_words: DataFrame, model: LanguageModel, frequent_broadcast: Broadcast
) -> DataFrame:
    """Return ``word``, ``language`` and ``gain`` rows, backing off to the mean n-gram gain for unseen words."""
    max_order = model.max_order

    def score_frequent_ngrams(batches):
        for batch in batches:
            words = _Words(batch["spelling"])
            hasher = SpanHasher(words.characters)
            pending = np.arange(len(words.starts))
            for order in range(max_order, 0, -1):
                parents, keys = _hash_ngrams(
                    hasher, words.starts[pending], words.ends[pending], order
                )
                totals, rare_indices = frequent_broadcast.value.sums(
                    parents, keys, len(pending)
                )
                n_matched = np.bincount(
                    np.delete(parents, rare_indices), minlength=len(pending)
                )
                rare_by_word = _group_by_parent(
                    keys[rare_indices], parents[rare_indices], len(pending)
                )
                yield batch["word"].take(words.owners[pending]), np.full(
                    len(pending), order
                ), n_matched, totals, rare_by_word
                pending = pending[n_matched == 0]

    word_entries = store(
        rare_words.distinct().join(
            model.table.withColumnRenamed("key", "word"), "word", "left"
        )
    )
    unseen_words = word_entries.where(col("entries").isNull()).drop("entries")
    ngrams = store(map_batches(unseen_words, score_frequent_ngrams, _NGRAMS_SCHEMA))
    rare_ngrams = salted_join(
        ngrams.select("word", "order", explode("rare").alias("key")),
        model.table,
        "key",
        "word",
    )
    partial_gains = ngrams.where(col("known") > 0).select(
        "word", "order", "known", posexplode(_totals_to_entries("totals"))
    )
    partial_gains = partial_gains.union(
        rare_ngrams.select("word", "order", lit(1), posexplode("entries"))
    )
    sums = partial_gains.groupBy("word", "order", "col.language").agg(
        F.sum("col.gain").alias("gain"),
        F.sum(when(col("pos") == 0, col("known"))).alias("known"),
    )
    word_window = Window.partitionBy("word").orderBy(desc("order"))
    ranked = sums.withColumns(
        {"place": rank().over(word_window), "known": F.sum("known").over(word_window)}
    )
    mean_gain = rint(col("gain") / col("known")).cast("long")
    backoff_gains = ranked.where(col("place") == 1).select(
        "word", "language", mean_gain
    )
    return store(word_entries.select("word", inline("entries")).union(backoff_gains))


def _totals_to_entries(totals: str) -> Column:
    return transform(
        totals,
        lambda gain, language: struct(language.alias("language"), gain.alias("gain")),
    )


def _group_by_parent(
    values: np.ndarray | pa.Array, parents: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Group values into one list per parent. The values must be sorted by parent index."""
    return to_list_array(values, np.searchsorted(parents, np.arange(n_parents + 1)))


class _Words:
    """The words in a batch of texts, as spans of ``characters``. Non-word characters are replaced with spaces."""

    def __init__(self, texts: pa.Array) -> None:
        characters, offsets = join_as_code_points(texts)
        self._kinds = classify_chars(characters)
        self.characters = np.where(
            self._kinds <= CharClass.MARK, to_lowercase(characters), np.uint32(ord(" "))
        )
        self.starts, self.ends = find_true_runs(self._kinds <= CharClass.MARK)
        self.owners = parent_indices(np.diff(np.searchsorted(self.starts, offsets)))

    @property
    def have_letter(self) -> np.ndarray:
        return np.minimum.reduceat(self._kinds, self.starts) <= CharClass.CAPITAL

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` as strings, or all words by default."""
        characters = self.characters
        count = len(self.starts)
        if indices is not None:
            starts, count = self.starts[indices], len(indices)
            characters = characters[
                concat_ranges(starts, self.ends[indices] + 1 - starts)
            ]
        return (
            pc.ascii_split_whitespace(
                pa.array([str(characters, "utf-32-le").strip(" ")])
            )
            .flatten()
            .slice(0, count)
        )


def _hash_ngrams(
    hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words, or the n-grams of the space-padded words. Returns each key's word index and the keys."""
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(starts)), hasher(starts, ends).view(np.int64)
    counts = np.maximum(ends - starts + 3 - order, 0)
    ngram_starts = concat_ranges(starts - 1, counts)
    return (
        parent_indices(counts),
        hasher(ngram_starts, ngram_starts + order).view(np.int64) ^ order,
    )


def _partial_aggregate(tables: Iterable[pa.Table]) -> Iterator[list[pa.Array]]:
    """Sum the last column grouped by the others. Memory is bounded, so a group may be emitted more than once."""

    def sum_by_key(chunks: list[pa.Table]) -> pa.Table:
        *keys, count_column = names = chunks[0].column_names
        summed = (
            pa.concat_tables(chunks)
            .group_by(keys, use_threads=False)
            .aggregate([(count_column, "sum")])
        )
        return summed.rename_columns(names)

    def iter_batch_columns(table: pa.Table) -> Iterator[list[pa.Array]]:
        return (batch.columns for batch in table.to_batches(2**16))

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer[1:])) >= _ROWS_PER_AGGREGATION:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) >= _ROWS_PER_AGGREGATION:
                yield from iter_batch_columns(buffer.pop())
    if buffer:
        yield from iter_batch_columns(sum_by_key(buffer))


def _build_model(
    counts: DataFrame, max_order: int, broadcast_entries: int
) -> LanguageModel | None:
    max_rows = _MAX_LANGUAGES * (max_order + 1)
    totals = counts.groupBy("lang", "order").agg(
        F.sum("n").alias("total"), F.min("n").alias("least")
    )
    totals = totals.limit(max_rows + 1).toArrow()
    if len(totals) > max_rows:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values.")
    if not len(totals):
        return None
    languages = sorted(set(totals["lang"].to_pylist()))
    totals = totals.append_column(
        "language", pc.index_in(totals["lang"], pa.array(languages))
    )
    # Smoothing: a key unseen in a language gets one tenth of the model's lowest relative frequency.
    unseen_frequency = (
        float((totals["least"].to_numpy() / totals["total"].to_numpy()).min()) / 10
    )
    gain = (
        rint(_GAIN_SCALE * log(col("n") / col("total") / unseen_frequency))
        .cast("long")
        .alias("gain")
    )
    counts_with_totals = counts.join(
        broadcast(counts.sparkSession.createDataFrame(totals)), ["lang", "order"]
    )
    table = store(
        counts_with_totals.groupBy("key").agg(
            collect_list(struct("language", gain)).alias("entries")
        )
    )
    return LanguageModel(
        languages,
        max_order,
        table,
        _select_frequent_entries(table, len(languages), broadcast_entries),
    )


def _select_frequent_entries(
    table: DataFrame, n_languages: int, max_entries: int
) -> FrequentEntries:
    """Select the top keys by maximum gain, up to ``max_entries`` entries. Tied keys are kept or dropped together."""
    max_gain = array_max("entries.gain")
    histogram = (
        table.groupBy(max_gain.alias("level"))
        .agg(F.sum(size("entries")).alias("size"))
        .toArrow()
    )
    histogram = histogram.sort_by([("level", "descending")])
    excluded_gains = histogram["level"].to_numpy()[
        histogram["size"].to_numpy().cumsum() > max_entries
    ]
    selected = table.where(max_gain > int(excluded_gains.max(initial=0))).toArrow()
    entries = selected["entries"].combine_chunks()
    languages, gains = (field.to_numpy() for field in entries.flatten().flatten())
    offsets = sizes_to_offsets(entries.value_lengths().to_numpy())
    return FrequentEntries(
        n_languages, selected["key"].to_numpy(), offsets, languages, gains
    )
