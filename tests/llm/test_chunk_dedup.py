import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from tunetally.llm import jobs
from tunetally.llm.chunk_dedup import (
    split_into_chunks,
    gear_hashes,
    remove_duplicate_chunks,
)


def collect_chunks(spark, texts) -> list[list[bytes]]:
    chunks = [[] for _ in texts]
    for doc_id, start, end, *_ in sorted(
        rows(split_into_chunks(documents(spark, texts)))
    ):
        chunks[doc_id].append(texts[doc_id].encode()[start:end])
    return chunks


def test_gear_hashes_match_rolling_recurrence():
    data = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    rolling_hashes = [0]
    for offset in range(len(data)):
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(gear_hashes(data[offset : offset + 1])[0]))
            % 2**16
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunks_reconstruct_text_and_respect_size_limits(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(random.Random(1), 20_000),
        "a" * 3000,
        "😀" * 700,
        "東" * 777,
    ]
    for text, chunks in zip(texts, collect_chunks(spark, texts)):
        assert "".join(chunk.decode() for chunk in chunks) == (text or "")
        assert len(chunks) <= 1 or all(
            24 <= len(chunk) < 256 + 24 + 4 for chunk in chunks
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = random_sentence(random.Random(2), 2000)
    before, after = collect_chunks(
        spark, [text, "New title\n" + text[:5000] + " inserted " + text[5000:]]
    )
    assert len(before) > 150 and len(set(before) - set(after)) <= 5


def test_chunk_deduplication_matches_brute_force(spark):
    rng = random.Random(3)
    passages = [random_sentence(rng, 60) for _ in range(5)]
    texts = [
        random_sentence(rng, 30)
        + rng.choice(passages) * rng.randint(1, 2)
        + random_sentence(rng, 9)
        for _ in range(90)
    ]
    seen, expected = set(), []
    for doc_id, chunks in enumerate(collect_chunks(spark, texts)):
        mask = ""
        for chunk in chunks:
            mask += ("x" if chunk in seen else ".") * len(chunk)
            seen.add(chunk)
        mask = re.sub("x{50,}", lambda match: "-" * len(match[0]), mask)
        expected.append(
            (
                doc_id,
                "".join(char for char, flag in zip(texts[doc_id], mask) if flag != "-"),
            )
        )
    assert_rows_equal(
        remove_duplicate_chunks(documents(spark, texts)).select("doc_id", "kept_text"),
        expected,
    )


def test_deduplicates_shifted_passages_and_preserves_originals(spark):
    rng = random.Random(4)
    passages = [random_sentence(rng, 51) for _ in range(100)]
    texts = [
        f"{random_sentence(rng, rng.randint(5, 90))} {passage} {random_sentence(rng, 30)}"
        for passage in passages * 2
    ]
    actual = collect_by_id(
        remove_duplicate_chunks(documents(spark, [*texts, texts[0]]))
    )
    assert all(actual[doc_id]["kept_text"] == texts[doc_id] for doc_id in range(100))
    assert all(actual[doc_id]["n_removed"] >= 50 for doc_id in range(100, 200))
    assert actual[200]["kept_text"] == ""


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = random_sentence(random.Random(5), 40)
    docs = documents(
        spark,
        [text, text, text, text, None, "", "hi", "hi"],
        [1, 1, 2, None, 3, 4, 5, 6],
    )
    result_df = remove_duplicate_chunks(
        with_conflicting_columns(docs, "n_removed", "place")
    )
    expected = [
        (1, text),
        (1, text),
        (2, ""),
        (None, text),
        (3, None),
        (4, ""),
        (5, "hi"),
        (6, "hi"),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "kept_text", "place"),
        [(*row, "extra") for row in expected],
    )
    assert remove_duplicate_chunks(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_chunks(docs, min_chunk=64, max_chunk=100)


def test_report_byte_counts_are_consistent(spark, small_dir):
    report = collect_by_id(jobs.duplicate_chunks(spark, small_dir)).values()
    assert all(
        row["n_bytes"] == row["n_removed"] + len(row["text"].encode()) for row in report
    )
    assert 0 < sum(row["n_spans"] > 0 for row in report) < len(report)
