import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentence,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, rows
from tunetally.llm import jobs
from tunetally.llm.crf import ChainCrf, forward_backward
from tunetally.llm.quality import (
    filter_quality_documents,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def good_lines(chance: random.Random, count: int) -> list[str]:
    return [random_sentence(chance, chance.randint(5, 40)) for _ in range(count)]


def junk_lines(chance: random.Random, count: int) -> list[str]:
    """Generate synthetic low-quality lines."""
    return [
        " $$ ".join(words(chance, chance.randint(5, 40))).upper() for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        "\n".join((good_lines if doc_id % 3 else junk_lines)(rng, 6))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(160)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "quality"
    )
    return train_quality_model(
        docs_df, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = 2 * rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    is_first = np.isin(np.arange(11), [0, 1, 8])
    label_sequences = np.array(list(itertools.product([0, 1], repeat=11)))
    transition_ids = (2 * label_sequences[:, :-1] + label_sequences[:, 1:])[
        :, ~is_first[1:]
    ]
    weights = np.exp(
        label_sequences @ emissions + transitions.ravel()[transition_ids].sum(axis=1)
    )
    marginals, transition_counts, log_partition = forward_backward(
        emissions, transitions, is_first
    )
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert transition_counts.ravel() == pytest.approx(
        [weights @ (transition_ids == n).sum(axis=1) / weights.sum() for n in range(4)]
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize("shift", [1, -1])
def test_crf_learns_from_neighbouring_features(shift):
    features = np.random.default_rng(1).normal(size=(2000, 2))
    labels = (np.roll(features[:, 0], shift) > 0).astype(int)
    is_first = np.arange(2000) % 100 == 0
    marginals = ChainCrf.fit(features, labels, is_first).marginals(features, is_first)
    assert ((marginals > 0.5) == labels).mean() > 0.97


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    lines = [*good_lines(rng, 6), "", *junk_lines(rng, 6)]
    row = collect_by_id(score_quality(documents(spark, ["\n".join(lines)]), model))[0]
    scores = row["line_scores"]
    assert min(scores[:5]) > 0.9 and scores[6] is None and max(scores[8:]) < 0.1
    assert row["score"] == pytest.approx(
        np.average([score or 0 for score in scores], weights=list(map(len, lines)))
    )


def test_held_out_recall_exceeds_per_class_thresholds(spark, sample_dir):
    predictions = collect_by_id(jobs.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in predictions.values()
    )
    labelled_rows = [
        (row["quality"], predictions[row["doc_id"]])
        for row in read_table_rows(sample_dir, "labels")
    ]
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            row["predicted"] == label
            for true_label, row in labelled_rows
            if true_label == label and row["held_out"]
        ]
        assert np.mean(is_correct) > min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs_df, labels_df = (
        jobs.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model, flipped_model = (
        jobs.build_quality_model(spark, data_dir, docs_df)
        for data_dir in (small_dir, tmp_path)
    )
    assert (baseline_model.crf.weights == flipped_model.crf.weights).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    good_text = "\n".join(good_lines(random.Random(3), 5))
    texts = [*EDGE_CASE_TEXTS, good_text, good_text, "Short line.\n" * 100_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score"
    )
    scores = rows(score_quality(docs_df, model).select("text", "score"))
    assert len(scores) == len(texts) and len(set(scores)) == len(texts) - 1
    assert all(
        0 <= score <= 1 and (score == 0 or (text or "").strip())
        for text, score in scores
    )
    filtered_df = filter_quality_documents(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and rows(filtered_df.select("text", "score")).count((good_text, "extra")) == 2
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_rejects_only_blank_texts(spark):
    docs_df = documents(spark, ["$$$", " ", None])
    model = train_quality_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(
        score_quality(docs_df, model).select("doc_id", "score"),
        [(0, 1), (1, 0), (2, 0)],
    )
