import random

from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_sentence,
    with_conflicting_columns,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS
from tests.support import assert_rows_equal, make_df
from tunetally.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from tunetally.sources.workspace import materialize

EDITED_DOCS_SCHEMA = f"doc_id long, text string, edits {EDITS_TYPE}"


def random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    edits = []
    for _ in range(rng.randrange(8)):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 1, 2, 30, 400]), len(text))
        replacement = "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 200]))
        )
        edits.append((start, end, replacement))
        text = text[:start] + replacement + text[end:]
    return edits, text


def test_incremental_token_counts_match_reference_across_two_revisions(
    spark, tokenizer, library_ids
):
    rng = random.Random(0)
    input_rows = []
    expected = []
    for doc_id in range(1500):
        fragments = rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 12))
        text = "".join(rng.choices(fragments, k=rng.choice([0, 3, 40, 300])))
        first_edits, edited_text = random_edits(rng, text)
        second_edits, final_text = random_edits(rng, edited_text)
        input_rows.append((doc_id, text, first_edits, second_edits))
        expected.append(
            [
                (doc_id, version, len(library_ids(version)))
                for version in (text, edited_text, final_text)
            ]
        )
    counts_df = count_tokens(
        make_df(spark, input_rows, f"{EDITED_DOCS_SCHEMA}, later {EDITS_TYPE}"),
        tokenizer,
    )
    first_revision_df = materialize(apply_edits(counts_df, tokenizer))
    second_revision_df = apply_edits(
        first_revision_df.withColumn("edits", col("later")), tokenizer
    )
    for result_df, expected_rows in zip(
        (counts_df, first_revision_df, second_revision_df), zip(*expected)
    ):
        assert_rows_equal(result_df.select("doc_id", "text", "n_tokens"), expected_rows)


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, tokenizer, library_ids
):
    docs_df = make_df(
        spark,
        [
            (
                1,
                random_sentence(random.Random(1), 100_000),
                [(250_000, 250_010, "changed")],
            )
        ],
        EDITED_DOCS_SCHEMA,
    )
    row = collect_by_id(apply_edits(count_tokens(docs_df, tokenizer), tokenizer))[1]
    assert (
        row["n_tokens"] == len(library_ids(row["text"]))
        and row["reencoded_chars"] < 300
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, library_ids):
    malformed_edits = [
        None,
        (None, 2, "ignored"),
        (-5, None, "<"),
        (99, 1, ">"),
        (1, 2, None),
    ]
    cases = [(text, None, text or "") for text in EDGE_CASE_TEXTS] + [
        ("abc", malformed_edits, "<bc>")
    ] * 2
    cases += [(None, [(0, 9, "new")], "new"), ("all gone", [(0, 99, "")], "")]
    docs_df = make_df(
        spark, [(None, text, edits) for text, edits, _ in cases], EDITED_DOCS_SCHEMA
    )
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "n_tokens", "token_tree"), tokenizer
    )
    expected = [
        (edited_text, len(library_ids(edited_text)), "extra")
        for *_, edited_text in cases
    ]
    for input_df in (
        counts_df,
        counts_df.withColumn("token_tree", lit(None).cast("binary")),
    ):
        assert_rows_equal(
            apply_edits(input_df, tokenizer).select("text", "n_tokens", "start"),
            expected,
        )
    assert (
        apply_edits(count_tokens(docs_df.limit(0), tokenizer), tokenizer).collect()
        == []
    )
