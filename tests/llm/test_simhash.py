import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, rows
from tunetally.llm import jobs
from tunetally.llm.gray_index import GrayIndex, gray_code, gray_rank
from tunetally.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for doc_id in queue:
            for candidate_id in fingerprints.keys() - components.keys():
                if (
                    fingerprints[doc_id] ^ fingerprints[candidate_id]
                ).bit_count() <= max_distance:
                    components[candidate_id] = root
                    queue.append(candidate_id)
    return components


def clustered_codes(rng: random.Random, count: int) -> list[int]:
    """Generate chains of 64-bit codes a small Hamming distance apart, with about a third clustered around one code."""
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(codes) < count:
        base_code = codes[2] if rng.random() < 1 / 3 else rng.choice(codes)
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return codes


def test_adjacent_gray_codes_differ_by_one_bit():
    ranks = np.arange(2**63 - 50, 2**63 + 50, dtype=np.uint64)
    codes = gray_code(ranks)
    assert (gray_rank(codes) == ranks).all() and (
        np.bitwise_count(codes[1:] ^ codes[:-1]) == 1
    ).all()


@pytest.mark.parametrize("size", [1, 2, 5, 64, 700])
def test_gray_index_search_matches_brute_force(size):
    queries = np.array(clustered_codes(random.Random(size), 700), np.uint64)
    codes = gray_code(np.sort(gray_rank(queries[:size])))
    actual = [
        pair for batch in GrayIndex(codes).search(queries, 4) for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ codes) <= 4))
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO\vthree\fÉ\xa0x five\x1csix",
        "a b c d a b c d a",
        random_sentence(random.Random(0), 70_000),
    ]
    actual = rows(
        add_fingerprints(documents(spark, texts))
        .orderBy("doc_id")
        .select("fingerprint")
    )
    assert [value % 2**64 for (value,) in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("max_distance, tile_size", [(4, 16), (3, 4096), (0, 50)])
def test_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(tile_size)
    codes = dict(zip(rng.sample(range(-5000, 5000), 900), clustered_codes(rng, 900)))
    signed_codes = [
        (doc_id, code - (code >> 63 << 64)) for doc_id, code in codes.items()
    ]
    components_df = cluster_fingerprints(
        make_df(spark, signed_codes, "doc_id long, fingerprint long"),
        max_distance,
        tile_size,
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        reference_components(codes, max_distance).items(),
    )


def test_near_duplicates_job_matches_brute_force(spark, small_dir):
    codes = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, f"{codes[doc_id]:016x}", root)
        for doc_id, root in reference_components(codes, 4).items()
    ]
    assert_rows_equal(jobs.near_duplicates(spark, small_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = documents(
        spark,
        ["same text", "SAME  text", "same text", "same text", None, " "],
        [1, 2, 1, None, 3, 4],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "fingerprint", "component_id")
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "component_id"),
        [(doc_id, "extra") for doc_id in (1, 1, None, 3)],
    )
    assert near_duplicate_groups(documents(spark, [])).collect() == []
