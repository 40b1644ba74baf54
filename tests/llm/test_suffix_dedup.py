import bisect
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentence,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tunetally.llm import jobs
from tunetally.llm.deep_shallow import suffix_ranks
from tunetally.llm.fragments import Fragmenter
from tunetally.llm.suffix_dedup import remove_duplicate_substrings
from tunetally.llm.texts import flatten_utf8


def brute_force_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def collect_removals(result_df) -> dict[int, tuple[list, bytes]]:
    return {
        doc_id: (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for doc_id, row in collect_by_id(result_df).items()
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 29, b"ab" * 9, b"\xff", b"\0", b"b"]),
        min_size=1,
        max_size=40,
    ),
    st.integers(8, 70),
    st.sampled_from([8, 24]),
    st.sampled_from([1, 3, 16, 1000]),
)
def test_suffix_ranks_match_naive_sort(chunks, length, shallow_depth, trie_size):
    text = b"".join(chunks) + bytes(length)
    prefixes = [text[start : start + length] for start in range(len(text) - length + 1)]
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8),
        np.arange(len(prefixes)),
        length,
        shallow_depth,
        trie_size,
    )
    sorted_prefixes = sorted(prefixes)
    assert ranks.tolist() == [
        bisect.bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "length, bucket_bytes, max_fan_out",
    [
        (50, 2**24, 1024),
        (50, 20_000, 1024),
        (50, 20_000, 3),
        (12, 100_000, 8),
        (13, 2**24, 1024),
        (201, 50_000, 1024),
    ],
)
def test_substring_dedup_matches_brute_force(spark, length, bucket_bytes, max_fan_out):
    rng = random.Random(length)
    passage = random_sentence(rng, 80)
    footer = "é" * 7 + random_sentence(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage[:length],
        passage[: length - 1],
        random_sentence(rng, 30_000) + passage,
    ]
    texts += [
        random_sentence(rng, 20) + footer + random_sentence(rng, rng.randrange(9))
        for _ in range(150)
    ]
    texts += [
        passage[: rng.randrange(300)] + "#" + passage[rng.randrange(300) :]
        for _ in range(40)
    ]
    texts += [
        pattern * count
        for pattern in ("a", "ab", "東京 ", "abcdefg")
        for count in (30, 700, 90)
    ]
    texts += ["a" * 300 + "b" + "a" * 60, random_sentence(rng, 40) * 3]
    doc_ids = rng.sample(range(-(2**40), 2**40), len(texts))
    result_df = remove_duplicate_substrings(
        documents(spark, texts, doc_ids), length, bucket_bytes, max_fan_out
    )
    assert collect_removals(result_df) == brute_force_dedup(
        dict(zip(doc_ids, texts)), length
    )


def test_repeated_text_job_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (
            doc_id,
            (size := len(texts[doc_id].encode())),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_dedup(texts, 50).items()
    ]
    assert_rows_equal(jobs.repeated_text(spark, small_dir), expected)


def test_splits_hot_keys_and_limits_fragments_for_periodic_text():
    fragmenter, rng = Fragmenter(50), random.Random(1)

    def build_fragments(texts):
        return fragmenter.join(
            list(fragmenter.cut(np.arange(len(texts)), *flatten_utf8(pa.array(texts))))
        )

    def count_by_key(hot_keys):
        return np.unique(
            np.concatenate(
                [keys for _, keys in fragmenter.route(skewed_fragments, hot_keys)]
            ),
            return_counts=True,
        )

    phrases = [random_sentence(rng, 12)[:27] for _ in range(8)]
    skewed_fragments = build_fragments(
        [
            rng.randbytes(30) + phrase.encode() + rng.randbytes(30)
            for phrase in phrases * 500
        ]
    )
    keys, counts = count_by_key(np.zeros(0, np.uint64))
    assert counts.max() > 100 > 10 > count_by_key(keys[counts >= 10])[1].max()
    assert len(build_fragments(["a" * 1_000_000])) < 50_000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    prefix = "x" * 60
    docs_df = documents(
        spark,
        [prefix + "é", prefix + "è!", prefix + "è!", prefix, None],
        [1, 2, 2, None, 3],
    )
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_df, "removed_spans", "kept_text", "bucket")
    )
    expected = [
        (1, prefix + "é", 0),
        (2, "!", 61),
        (2, "!", 61),
        (None, prefix, 0),
        (3, None, 0),
    ]
    actual_df = result_df.select("doc_id", "kept_text", "n_removed", "`a.b`", "start")
    assert_rows_equal(actual_df, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_pruning_periodic_fragments_preserves_byte_coverage(monkeypatch):
    rng, fragmenter = random.Random(2), Fragmenter(12)
    texts = [
        f"{'a' * rng.randint(13, 60)}{rng.choice('bcdefghijklmnop')}" * 3
        for _ in range(300)
    ]

    def get_coverage(partition: int) -> set:
        batches = fragmenter.cut(
            np.arange(len(texts)), *flatten_utf8(pa.array(texts)), partition, 5
        )
        return {
            (doc_id, text.tobytes(), origin + offset)
            for doc_id, origin, first, count, text in fragmenter.join(
                list(batches)
            ).tolist()
            for offset in range(first, first + count - 1 + fragmenter.window)
        }

    pruned_coverage = list(map(get_coverage, range(5)))
    monkeypatch.setattr(
        fragmenter, "_without_periodic_runs", lambda fragments: fragments
    )
    assert [
        len(get_coverage(partition) ^ pruned_coverage[partition])
        for partition in range(5)
    ] == [0] * 5
