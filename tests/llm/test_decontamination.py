"""Tests for benchmark decontamination. All benchmark items defined here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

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
from tunetally.llm.decontamination import (
    LeakRules,
    common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tunetally.llm.latent import PASSAGE_WORDS, Words, fit_latent_space

ITEMS_SCHEMA = "item_id long, text string"


def embed_in_random_text(rng: random.Random, passage: str) -> str:
    return f"{random_sentence(rng, rng.randrange(120))} {passage} {random_sentence(rng, rng.randrange(120))}"


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 3), max_size=70)
)
def test_common_subsequence_matches_dynamic_programming(item, passage):
    lcs, run_lengths = (
        np.zeros((len(item) + 1, len(passage) + 1), int) for _ in range(2)
    )
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            lcs[i, j] = max(
                lcs[i - 1, j],
                lcs[i, j - 1],
                lcs[i - 1, j - 1] + (item_word == passage_word),
            )
            run_lengths[i, j] = (run_lengths[i - 1, j - 1] + 1) * (
                item_word == passage_word
            )
    assert common_subsequence(item, passage) == (
        lcs[-1, -1],
        run_lengths.max(),
        run_lengths.max(axis=0).argmax(),
    )


def test_randomised_svd_matches_exact_svd_for_low_rank_matrix(spark):
    rng = random.Random(0)
    texts = [random_sentence(rng, 50, [f"w{n}" for n in range(20)]) for _ in range(80)]
    space = fit_latent_space(documents(spark, texts), rank=16, terms=4096)
    passages = space.terms(Words(pa.array(texts)).hashes).reshape(-1, PASSAGE_WORDS)
    counts = np.array([np.bincount(passage, minlength=4096) for passage in passages])
    assert space.idf[1:] == pytest.approx(
        np.log((2 + len(counts)) / (1 + (counts[:, 1:] > 0).sum(axis=0)))
    )
    tfidf = counts * space.idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    assert space.singular_values == pytest.approx(
        np.linalg.svd(tfidf, compute_uv=False)[:16], rel=1e-2
    )


def test_detects_copies_paraphrases_and_excerpts_without_false_positives(spark):
    rng = random.Random(1)
    items = [words(rng, size) for size in range(7, 67)]

    def paraphrase(item: list[str]) -> str:
        return " ".join(
            {3: words(rng, 1)[0], 6: f"{word} indeed"}.get(n % 7, word)
            for n, word in enumerate(item)
        )

    texts = [embed_in_random_text(rng, ", ".join(item).upper()) for item in items]
    texts += [embed_in_random_text(rng, paraphrase(item)) for item in items]
    texts += [embed_in_random_text(rng, " ".join(item[-30:])) for item in items]
    texts += [embed_in_random_text(rng, " ".join(item[:3])) for item in items * 3]
    benchmark_df = make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    leaks = collect_by_id(
        find_leaks(documents(spark, texts), benchmark_df, block_bytes=8000)
    )
    assert all(
        doc_id < 180 and leak["item_id"] == doc_id % 60
        for doc_id, leak in leaks.items()
    )
    for doc_id, item in enumerate(items):
        assert (
            texts[doc_id][leaks[doc_id]["start"] : leaks[doc_id]["end"]]
            == ", ".join(item).upper()
        )
    assert (
        len(leaks.keys() & range(60, 120)) >= 54
        and len(leaks.keys() & range(120, 180)) == 60
    )


def test_cosine_candidates_have_high_recall_against_exhaustive_search(spark):
    rng = random.Random(4)
    items = [words(rng, rng.randint(15, 50)) for _ in range(30)]
    noisy_items = [
        [words(rng, 1)[0] if rng.random() < 0.3 else word for word in item]
        for item in items * 5
    ]
    docs = documents(
        spark, [embed_in_random_text(rng, " ".join(item)) for item in noisy_items]
    )
    inputs = (
        docs,
        make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
        fit_latent_space(docs),
    )
    actual_ids, exhaustive_ids = (
        collect_by_id(find_leaks(*inputs, rules)).keys()
        for rules in (LeakRules(), LeakRules(min_cosine=-1))
    )
    assert (
        actual_ids <= exhaustive_ids
        and len(actual_ids) >= 0.9 * len(exhaustive_ids) > 100
    )


def test_partial_question_match_is_a_leak_only_with_answer(spark):
    rng = random.Random(2)
    question = [f"term{n}" for n in range(24)]
    partial_question = " ".join(
        word if n % 2 else "other" for n, word in enumerate(question)
    )
    docs = documents(
        spark,
        [
            embed_in_random_text(rng, text)
            for text in (
                f"{partial_question}? Forty-two!",
                partial_question,
                "forty two",
            )
        ],
    )
    benchmark_df = make_df(
        spark,
        [("q1", " ".join(question), "forty two")],
        "item_id string, text string, answer string",
    )
    leaks_df = find_leaks(docs, benchmark_df, rules=LeakRules(min_cosine=0.2))
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "overlap", "has_answer"),
        [(0, "q1", 0.5, True)],
    )


def test_report_flags_documents_quoting_benchmark_items(spark, sample_dir):
    def extract_ngrams(text: str, size: int) -> set:
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[start:] for start in range(size))))

    flagged_ids = collect_by_id(
        jobs.contaminated_documents(spark, sample_dir).filter("contaminated")
    ).keys()
    docs = read_table_rows(sample_dir, "documents")
    matching_ids = {}
    for size in (13, 5):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(row["text"], size)
                for row in read_table_rows(sample_dir, "benchmark")
            )
        )
        matching_ids[size] = {
            row["doc_id"]
            for row in docs
            if extract_ngrams(row["text"], size) & benchmark_ngrams
        }
    assert set() < matching_ids[13] <= flagged_ids <= matching_ids[5]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(3)
    item = random_sentence(rng, 30)
    texts = [
        item,
        item,
        item,
        f"{random_sentence(rng, 100_000)} {item}",
        *EDGE_CASE_TEXTS,
    ]
    ids = [1, 1, None, *range(2, len(texts) - 1)]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "overlap", "item_id", "contaminated"
    )
    items = [
        (5, item),
        (5, item),
        (6, None),
        (7, ""),
        (8, "x"),
        (None, random_sentence(rng, 20)),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, ITEMS_SCHEMA), "doc_id"
    )
    flagged = rows(
        flag_contaminated(docs, find_leaks(docs, benchmark_df)).select(
            "doc_id", "item_ids", "item_id"
        )
    )
    assert len(flagged) == len(ids) and all(
        row[1:] == ([5] * (row[0] in (1, 2)), "extra") for row in flagged
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(ids)
    assert drop_contaminated(docs.limit(0), benchmark_df).collect() == []
