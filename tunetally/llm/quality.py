"""A line-level document quality classifier.

A conditional random field (CRF) labels each line good or bad from its own features and those of its neighbours. A
document's score is the expected fraction of its characters that are in good lines. The features describe structure
and repetition rather than vocabulary, so one model works for several languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tunetally.llm.arrays import (
    SpanHasher,
    mix_bits,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tunetally.llm.crf import ChainCrf
from tunetally.llm.tasks import add_columns, map_batches, sanitize_utf8
from tunetally.llm.texts import (
    CharClass,
    join_as_code_points,
    to_code_points,
    classify_chars,
    to_list_array,
    find_true_runs,
)

# Sentence-ending punctuation, and other punctuation that is common in prose.
_SENTENCE_TERMINATORS = ".!?。！？।؟"
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—。、，"

# Training sequences are built from segments of at most this many lines.
_SEGMENT_LINES = 16
# Minimum word count at which a line's ratio features are considered fully reliable.
_RELIABLE_WORDS = 20


@dataclass(frozen=True, eq=False)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    crf: ChainCrf

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, is_first: np.ndarray
    ) -> QualityModel:
        # Floor the standard deviation so that near-constant training features do not blow up on unseen text.
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        return cls(
            mean,
            std,
            ChainCrf.fit(_build_design_matrix(features, mean, std), labels, is_first),
        )

    def line_scores(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        return self.crf.marginals(
            _build_design_matrix(features, self.mean, self.spread), is_first
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 64_000,
) -> QualityModel | None:
    """Train on documents whose ``quality`` in ``labels`` is 0 or 1. Return None if none has a non-blank line.

    The model is fitted on the driver, on a hash-based sample of at most ``max_documents`` documents and
    ``max_lines`` of their lines. Lines inherit their document's label, and each training sequence concatenates
    segments of two documents, so that the CRF also sees quality transitions within a text. Other label values are
    ignored, conflicting labels resolve to 0, and duplicate rows count once.
    """
    valid = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    matched = valid.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(matched.limit(max_documents)), "doc_id"
    )
    sample = sample.select(
        xxhash64("doc_id", "text").alias("draw"), sanitize_utf8().alias("text"), "label"
    ).distinct()

    def extract_segments(batches):
        for batch in batches:
            lines = _Lines(batch["text"])
            starts = np.flatnonzero(lines.places % _SEGMENT_LINES == 0)
            doc_indices = lines.owners[starts]
            num_features = lines.features.shape[1]
            features = to_list_array(
                lines.features.ravel(),
                num_features * np.append(starts, len(lines.owners)),
            )
            sizes = np.diff(starts, append=len(lines.owners))
            yield batch["draw"].take(doc_indices), lines.places[starts], batch[
                "label"
            ].take(doc_indices), sizes, features

    segments = map_batches(
        sample,
        extract_segments,
        "draw long, place long, label int, lines int, features array<double>",
    )
    train_data = (
        segments.orderBy(xxhash64("draw", "place"))
        .limit(max(max_lines // _SEGMENT_LINES, 1))
        .toArrow()
    )
    if not len(train_data):
        return None
    sizes = train_data["lines"].to_numpy()
    features = (
        train_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sizes.sum(), -1)
    )
    is_first = np.isin(np.arange(sizes.sum()), sizes_to_offsets(sizes)[::2])
    return QualityModel.fit(
        features, np.repeat(train_data["label"].to_numpy(), sizes), is_first
    )


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (each line's probability of being good) without a shuffle.

    Scores depend only on the text, which is never truncated, so duplicate rows get the same score. Blank lines have
    a null score and zero weight, and a null or blank text scores 0. If ``model`` is None, all other lines and texts
    score 1. Existing columns are preserved unless they share a name with an output column. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array):
        lines = _Lines(texts)
        probs = (
            model.line_scores(lines.features, lines.places == 0)
            if model
            else np.ones(len(lines.sizes))
        )
        good_chars, total_chars = (
            np.bincount(lines.owners, lines.sizes * weight, len(texts))
            for weight in (probs, 1)
        )
        line_scores = np.zeros(len(lines.is_blank))
        line_scores[~lines.is_blank] = probs
        scores = (good_chars / np.maximum(total_chars, 1)).round(9)
        return scores, to_list_array(
            pa.array(line_scores, mask=lines.is_blank), lines.first_lines
        )

    return add_columns(
        docs, score_batch, "score double, line_scores array<double>", sanitize_utf8()
    )


def filter_quality_documents(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input columns."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") >= threshold).select("row.*")


class _Lines:
    """Line-level features for a batch of texts. Only ``first_lines`` and ``is_blank`` include blank lines."""

    def __init__(self, texts: pa.Array) -> None:
        characters, offsets = join_as_code_points(texts)
        char_classes = classify_chars(characters)
        newlines = np.flatnonzero(characters == ord("\n"))
        starts, ends = find_true_runs(char_classes != CharClass.SPACE)
        word_offsets = np.searchsorted(starts, newlines)
        self.first_lines = np.searchsorted(newlines, offsets - 1)
        self.is_blank = np.diff(word_offsets) == 0

        has_words = ~self.is_blank
        self.owners = parent_indices(np.diff(self.first_lines))[has_words]
        self.places = concat_ranges(0, np.bincount(self.owners, minlength=len(texts)))
        self.sizes = np.diff(newlines)[has_words] - 1
        word_counts, word_offsets = (
            np.diff(word_offsets)[has_words],
            word_offsets[:-1][has_words],
        )

        def char_fraction(mask: np.ndarray) -> np.ndarray:
            return (
                np.diff(np.searchsorted(np.flatnonzero(mask), newlines))[has_words]
                / self.sizes
            )

        def mean_over_words(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, word_offsets, dtype=np.float64) / word_counts

        hashes = SpanHasher(characters)(starts, ends)
        hashes = mix_bits(
            hashes
            + parent_indices(np.diff(np.searchsorted(starts, offsets))).astype(
                np.uint64
            )
        )
        bigrams = mix_bits(hashes) + np.roll(hashes, 1)
        is_repeated_word = hashes == np.roll(hashes, 1)
        # The first word of a text has no predecessor.
        first_words = word_offsets[self.places == 0]
        bigrams[first_words], is_repeated_word[first_words] = hashes[first_words], False
        is_repeated_bigram = pd.Index(bigrams).duplicated(keep=False)
        is_letter = char_classes <= CharClass.MARK
        is_prose_punct = np.isin(
            characters, to_code_points(_PROSE_PUNCTUATION), kind="table"
        )
        self.features = np.column_stack(
            [
                np.minimum(word_counts / _RELIABLE_WORDS, 1),
                np.log(np.minimum(self.sizes, 1000)),
                char_fraction(char_classes == CharClass.CAPITAL),
                char_fraction(char_classes == CharClass.NUMBER),
                char_fraction(is_prose_punct),
                char_fraction((char_classes == CharClass.SYMBOL) & ~is_prose_punct),
                char_fraction(
                    (characters == np.roll(characters, 1))
                    & (char_classes != CharClass.SPACE)
                ),
                mean_over_words(np.minimum(ends - starts, 15)),
                mean_over_words(~is_letter[starts]),
                mean_over_words(~is_letter[ends - 1] & ~is_prose_punct[ends - 1]),
                mean_over_words(is_letter[starts] & (ends - starts <= 3)),
                mean_over_words(is_repeated_word),
                mean_over_words(is_repeated_bigram),
                char_classes[starts[word_offsets]] == CharClass.CAPITAL,
                np.isin(
                    characters[ends[word_offsets + word_counts - 1]],
                    to_code_points(_SENTENCE_TERMINATORS),
                ),
            ]
        )


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Stack an intercept, the standardised features, and their interactions with the first feature (reliability)."""
    standardised = (features - mean) / std
    return np.column_stack(
        [np.ones(len(features)), standardised, standardised * features[:, :1]]
    )
