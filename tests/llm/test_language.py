import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    random_sentence,
    read_table_rows,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tunetally.llm import jobs
from tunetally.llm.language import identify_language, train_language_model

LABELLED_SCHEMA = "lang string, text string"
# Alphabets for synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "aeiklmnö", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, str]]:
    rng = random.Random(0)
    return [
        (lang, random_sentence(rng, 300, make_vocabulary(letters)))
        for lang, letters in ALPHABETS.items()
        for _ in range(3)
    ]


def reference_scores(examples: list[tuple[str, str]], text: str) -> list[float]:
    def extract_features(word: str, order: int) -> list[str]:
        return (
            [
                f" {word} "[start : start + order]
                for start in range(len(word) + 3 - order)
            ]
            if order
            else [word]
        )

    counts = {(lang, order): Counter() for lang in ALPHABETS for order in range(6)}
    for lang, example in examples:
        for word in re.findall(r"\w+", example.lower()):
            for order in range(6):
                counts[lang, order].update(extract_features(word, order))
    log_probs = {
        key: {feature: math.log(n / counter.total()) for feature, n in counter.items()}
        for key, counter in counts.items()
    }
    oov_log_prob = min(
        value for table in log_probs.values() for value in table.values()
    ) - math.log(10)
    totals = np.zeros(len(ALPHABETS))
    for word in re.findall(r"\w+", text.lower()):
        for order in (0, 5, 4, 3, 2, 1):
            tables = [log_probs[lang, order] for lang in ALPHABETS]
            if known := [
                feature
                for feature in extract_features(word, order)
                if any(feature in table for table in tables)
            ]:
                totals += [
                    np.mean(
                        [
                            table.get(feature, oov_log_prob) - oov_log_prob
                            for feature in known
                        ]
                    )
                    for table in tables
                ]
                break
    return list(totals)


def test_scores_match_reference_backoff_regardless_of_broadcast_limit(spark, examples):
    texts = [examples[0][1][:80], "Hhhhhhhhhh ÖMÖMÖM, дежзабв xyz", "q", "xyz abcd xyz"]
    labelled_df = make_df(spark, examples, LABELLED_SCHEMA).repartition(3)
    docs = documents(spark, texts)
    models = (
        train_language_model(labelled_df, broadcast_entries=limit)
        for limit in (1_000_000, 500, 0)
    )
    actual, *other_results = (
        collect_by_id(identify_language(docs, model)) for model in models
    )
    assert other_results == [actual, actual]
    for row in actual.values():
        assert list(dict(row["lang_scores"]).values()) == pytest.approx(
            reference_scores(examples, row["text"]), abs=0.02
        )


def test_word_seen_once_takes_precedence_over_character_ngrams(spark, examples):
    model = train_language_model(
        make_df(spark, [*examples, ("cc", "hgfhgfdcb")], LABELLED_SCHEMA),
        broadcast_entries=100,
    )
    predictions_df = identify_language(documents(spark, ["hgfhgfdcb", "hg fd"]), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(0, "cc"), (1, "aa")]
    )


def test_model_respects_broadcast_limit_and_classifies_unseen_words(spark, examples):
    model = train_language_model(
        make_df(spark, examples, LABELLED_SCHEMA), broadcast_entries=500
    )
    unseen_words = [
        "".join(random.Random(1).choices(letters, k=14))
        for letters in ALPHABETS.values()
    ]
    assert 0 < len(model.frequent.gains) <= 500 < model.table.count()
    assert_rows_equal(
        identify_language(documents(spark, unseen_words), model).select(
            "doc_id", "lang_pred"
        ),
        enumerate(ALPHABETS),
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    predictions = collect_by_id(jobs.predicted_languages(spark, sample_dir))
    held_out = [
        row
        for row in read_table_rows(sample_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_handles_edge_case_rows_and_conflicting_columns(spark, examples):
    edge_case_rows = [
        (None, "zzz"),
        ("dd", None),
        ("dd", ""),
        ("dd", "123"),
        examples[0],
    ]
    model = train_language_model(
        with_conflicting_columns(
            make_df(spark, examples + edge_case_rows, LABELLED_SCHEMA), "word", "n"
        )
    )
    long_mixed_text = examples[0][1] + " " + examples[3][1] * 400
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("́", "und"),
        (long_mixed_text, "bb"),
        *[("где", "cc")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in cases], [None] * len(cases)),
        "score",
        "lang",
    )
    predictions_df = identify_language(docs, model).select("text", "lang_pred", "lang")
    assert_rows_equal(predictions_df, [(*case, "extra") for case in cases])
    assert identify_language(documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs = documents(spark, ["same"])
    tied_model = train_language_model(
        make_df(spark, [("zz", "same"), ("yy", "same")], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        identify_language(docs, tied_model).select("lang_pred", "score"), [("yy", 0.5)]
    )
    untrained_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_language(docs, untrained_model).select("lang_pred", "score"),
        [("und", 0)],
    )
