"""A latent semantic space for passages, from a randomised SVD of the corpus's TF-IDF matrix.

The matrix ``A`` has one row per passage and one column per hashed term. It is never materialized.
As in Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011), ``Z = A G`` for a random ``G`` spans
its dominant subspace. Tasks sum ``A' Z`` over their own rows, and the SVD is computed from that small sketch alone.
Fitting scans the corpus twice, once for the IDF and once for the sketch. Shuffle size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunetally.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    iter_slices,
)
from tunetally.llm.tasks import sum_over_texts
from tunetally.llm.texts import (
    CharClass,
    join_as_code_points,
    classify_chars,
    to_lowercase,
    find_true_runs,
)

PASSAGE_WORDS = 16

_OVERSAMPLING = 8
_PASSAGES_PER_STEP = 512
# Terms with more occurrences than this in a batch are summed one at a time; the rest are vectorized across terms.
_FREQUENT_TERM_THRESHOLD = 32


class Words:
    """The words in a batch of texts: runs of letters, marks and digits, lowercased before hashing.

    ``hashes`` is a flat array of word hashes, with each text zero-padded to a whole number of passages. Text ``i``
    starts at ``offsets[i]`` and has ``counts[i]`` words, excluding padding.
    """

    def __init__(self, texts: pa.Array) -> None:
        characters, self._text_starts = join_as_code_points(texts)
        self._starts, self._ends = find_true_runs(
            classify_chars(characters) <= CharClass.NUMBER
        )
        self._first_words = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self._first_words)
        self.offsets = sizes_to_offsets(self.counts + -self.counts % PASSAGE_WORDS)
        self.hashes = np.zeros(self.offsets[-1], np.uint64)
        hasher = SpanHasher(to_lowercase(characters))
        self.hashes[concat_ranges(self.offsets[:-1], self.counts)] = hasher(
            self._starts, self._ends
        )

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[
            self.offsets[text_index] : self.offsets[text_index]
            + self.counts[text_index]
        ]

    def character_span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end character offsets of words ``first`` through ``last`` within a text."""
        word_offset = self._first_words[text_index]
        text_start = self._text_starts[text_index]
        return int(self._starts[word_offset + first] - text_start), int(
            self._ends[word_offset + last] - text_start
        )


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A fitted LSA model. Its size depends only on the term count and rank. Term 0 is padding and has zero weight."""

    idf: np.ndarray
    singular_values: np.ndarray
    term_vectors: np.ndarray
    """Each term occurrence's contribution to a passage vector: IDF * right singular vectors / singular values."""

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        return _terms(hashes, len(self.idf))

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project each row of term ids into the latent space."""
        return _sum_term_vectors(self.term_vectors, passages)


def fit_latent_space(
    docs: DataFrame, rank: int = 120, terms: int = 2**14, seed: int = 0
) -> LatentSpace:
    """Fit the latent space on all passages. A corpus with few passages gives a lower rank; an empty one gives rank 0."""

    def accumulate_frequencies(texts: pa.Array, acc: np.ndarray) -> None:
        passages, prior_counts = _sort_passage_terms(texts, terms)
        acc[1:] += np.bincount(passages[prior_counts == 0], minlength=terms)[1:]
        acc[0] += len(passages)

    frequencies = sum_over_texts(
        docs, accumulate_frequencies, np.zeros(terms, np.int64)
    )
    idf = np.log((2 + frequencies[0]) / (1 + frequencies)).astype(np.float32)
    idf[0] = 0
    random_matrix = np.random.default_rng(seed).standard_normal(
        (terms, rank + _OVERSAMPLING), np.float32
    )
    projection_broadcast = docs.sparkSession.sparkContext.broadcast(
        idf[:, None] * random_matrix
    )

    def accumulate_sketch(texts: pa.Array, acc: np.ndarray) -> None:
        passages, prior_counts = _sort_passage_terms(texts, terms)
        # A term that occurs n times adds n * n = 1 + 3 + 5 + ... times its squared IDF to the squared norm.
        squared_norms = ((2 * prior_counts + 1) * (idf**2)[passages]).sum(
            axis=1, keepdims=True
        )
        _scatter_add_to_terms(
            acc,
            passages,
            _sum_term_vectors(projection_broadcast.value, passages) / squared_norms,
        )

    sketch = idf[:, None] * sum_over_texts(
        docs, accumulate_sketch, np.zeros_like(random_matrix)
    ).astype(np.float64)
    projection_broadcast.destroy()
    # Whitening by Z' Z = G' A' Z turns A' Z into A' Q for an orthonormal Q. The SVD is then computed from A' Q.
    sqrt_eigenvalues, axes = _principal_axes(random_matrix.T @ sketch)
    projected = sketch @ (axes / sqrt_eigenvalues)
    singular_values, axes = (
        factor[..., :rank] for factor in _principal_axes(projected.T @ projected)
    )
    term_vectors = idf[:, None] * (projected @ (axes / singular_values**2))
    return LatentSpace(idf, singular_values, term_vectors.astype(np.float32))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _terms(hashes: np.ndarray, terms: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(terms - 1) >> 32).astype(
        np.min_scalar_type(terms)
    ) + (hashes != 0)


def _sort_passage_terms(texts: pa.Array, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's term ids in ascending order, and each one's count of prior occurrences in the passage."""
    passages = np.sort(
        _terms(Words(texts).hashes, terms).reshape(-1, PASSAGE_WORDS), axis=1
    )
    prior_counts = np.zeros(passages.shape, np.uint8)
    for column in range(1, PASSAGE_WORDS):
        prior_counts[:, column] = (prior_counts[:, column - 1] + 1) * (
            passages[:, column] == passages[:, column - 1]
        )
    return passages, prior_counts


def _sum_term_vectors(term_vectors: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Sum the rows of ``term_vectors`` indexed by each passage's term ids."""
    sums = np.zeros((len(passages), term_vectors.shape[1]), term_vectors.dtype)
    for chunk in iter_slices(len(passages), _PASSAGES_PER_STEP):
        for terms in passages[chunk].T:
            sums[chunk] += term_vectors.take(terms, 0)
    return sums


def _scatter_add_to_terms(
    term_sums: np.ndarray, passages: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each passage's vector to the rows of all its terms, in place. The transpose of ``_sum_term_vectors``."""
    order = np.argsort(passages, axis=None, kind="stable")
    terms = passages.ravel()[order]
    rows = order // passages.shape[1]
    starts, sizes = find_runs(terms)
    for start, size in zip(
        starts[sizes > _FREQUENT_TERM_THRESHOLD].tolist(),
        sizes[sizes > _FREQUENT_TERM_THRESHOLD].tolist(),
    ):
        term_sums[terms[start]] += np.ones(size, term_sums.dtype) @ vectors.take(
            rows[start : start + size], 0
        )
    for size in range(1, _FREQUENT_TERM_THRESHOLD + 1):
        run_starts = starts[sizes == size]
        term_sums[terms[run_starts]] += _sum_term_vectors(
            vectors, rows[run_starts[:, None] + np.arange(size)]
        )


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of a Gram matrix's non-negligible eigenvalues, descending, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    significant_indices = np.flatnonzero(
        eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    )[::-1]
    return (
        np.sqrt(eigenvalues[significant_indices]),
        eigenvectors[:, significant_indices],
    )
