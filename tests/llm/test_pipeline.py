import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_sentence,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tunetally.llm.jobs import read_table
from tunetally.sources.workspace import materialize

ORIGINAL, COPY, JUNK, QUOTING, LEAKING = range(1000, 1005)


def copy_tables(source_dir: str, target_dir, transform) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def test_each_stage_removes_expected_content(spark, small_dir, tmp_path, library_ids):
    rng = random.Random(0)
    passage = random_sentence(rng, 60)
    unique_text = random_sentence(rng, 90)
    original = f"{random_sentence(rng, 90)}\n{passage}"
    # Synthetic documents, one to exercise each stage.
    synthetic_texts = [
        original,
        original.replace(" ", "  ", 1),
        "BUY!! NOW!! " * 60,
        f"{unique_text} {passage}",
    ]
    synthetic_texts.append(
        f"{random_sentence(rng, 70)} {read_table_rows(small_dir, 'benchmark')[0]['text'].title()} {random_sentence(rng, 70)}"
    )

    def add_synthetic_data(name: str, table: pa.Table) -> pa.Table:
        if name != "documents":
            return table
        extra_rows = [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [*synthetic_texts, *EDGE_CASE_TEXTS], ORIGINAL
            )
        ]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        for conflicting_column in ("score", "row", "kept_text", "n_removed"):
            table = table.append_column(
                conflicting_column, pa.array(["extra"] * len(table))
            )
        return table

    data_dir = copy_tables(small_dir, tmp_path, add_synthetic_data)
    input_df = docs = read_table(spark, data_dir, "documents")
    removed_ids = set()
    for (_, stage), stage_removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{JUNK}, {COPY}, set(), {LEAKING}]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        removed_ids = removed_ids | stage_removed_ids
        assert (
            docs.dtypes == input_df.dtypes
            and set(range(ORIGINAL, LEAKING + 1)) - collect_by_id(docs).keys()
            == removed_ids
        )

    actual = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert (
        actual.keys() == collect_by_id(docs).keys()
        and len(actual) > 0.7 * input_df.count()
    )
    assert (
        actual[ORIGINAL]["text"] == original
        and actual[QUOTING]["text"] == f"{unique_text} "
    )
    assert all(row["n_chars"] == len(row["text"]) for row in actual.values())
    assert all(row["token_ids"] == library_ids(row["text"]) for row in actual.values())
    assert {row["kept_text"] for row in actual.values()} == {"extra"}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [1, 1, 2, None, 5]),
        ("simhash_near_dedup", [1, 1, None, 3, 5]),
        ("suffix_array_dedup", [1, 1, None, 3, 4, 5]),
        ("benchmark_decontamination", [1, 1, 2, None, 3, 4, 5]),
        ("bpe_encoding", [1, 1, 2, None, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir, name, kept):
    rng = random.Random(1)
    text = random_sentence(rng, 80)
    long_text = "\n".join(random_sentence(rng, 40) for _ in range(500))
    edge_case_rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    docs = make_df(
        spark,
        [(*row, None, None) for row in edge_case_rows],
        "doc_id long, text string, lang string, n_chars long",
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, with_conflicting_columns(docs), small_dir
    )
    assert_rows_equal(
        result_df.select("doc_id", "row", "`a.b`"),
        [(doc_id, "extra", "extra") for doc_id in kept],
    )
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        <= 1
    )


def test_empty_tables_produce_empty_corpus(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, copy_tables(small_dir, tmp_path, lambda _, table: table[:0])
        ).collect()
        == []
    )
