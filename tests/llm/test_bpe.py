import hashlib
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, rows
from tunetally.llm import jobs
from tunetally.llm.bpe import decode_tokens, encode_texts
from tunetally.llm.texts import CharClass, to_code_points, classify_chars
from tunetally.llm.tokenizer import Tokenizer

EDGE_CASE_FRAGMENTS = [
    *"' \n\tstrevmldAS1é東😀<|>.\xa0\x1ć²",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "the",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string())).token_ids()
    assert token_ids.to_pylist() == list(map(library_ids, texts))
    assert tokenizer.decode(token_ids) == texts


def test_equal_ranks_merge_leftmost_first_for_single_and_batched_texts(
    tokenizer, library_ids
):
    rng = random.Random(0)
    batch = [
        "".join(rng.choices(letters, k=size))
        for letters in ("a", "ab", "-=", "01")
        for size in range(1, 300)
    ]
    for texts in (batch, ["aaa"], ["a" * 20_001]):
        assert tokenizer.encode(pa.array(texts)).token_ids().to_pylist() == list(
            map(library_ids, texts)
        )


@pytest.mark.parametrize(
    "pattern, kinds",
    [
        (r"\p{L}", {CharClass.LETTER, CharClass.CAPITAL}),
        (r"\p{N}", {CharClass.NUMBER}),
        (r"\s", {CharClass.SPACE}),
    ],
)
def test_character_classes_match_reference_tokenizer(pattern, kinds):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    pieces = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
        all_chars
    )
    actual = {
        char
        for char, kind in zip(
            all_chars, classify_chars(to_code_points(all_chars)).tolist()
        )
        if kind in kinds
    }
    assert sorted(map(ord, actual ^ set("".join(piece for piece, _ in pieces)))) == []


def test_report_matches_reference_tokenizer(spark, small_dir, library_ids):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = library_ids(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(jobs.encoded_documents(spark, small_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        random_sentence(random.Random(1), 100_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    actual = rows(decoded_df.select("text", "token_ids", "decoded", "`a.b`"))
    assert len(actual) == len(texts)
    assert all(
        row == (row[0], library_ids(row[0]), row[0] or "", "extra") for row in actual
    )
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_invalid_token_ids_are_decoded_best_effort(spark, tokenizer, library_ids):
    input_rows = [
        (None,),
        ([None, -1, 10**6, *library_ids("ok")],),
        (library_ids("😀")[:1],),
    ]
    decoded_df = decode_tokens(
        make_df(spark, input_rows, "token_ids array<int>"), tokenizer
    )
    assert_rows_equal(decoded_df.select("decoded"), [("",), ("ok",), ("�",)])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
