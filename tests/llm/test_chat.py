"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows
from tunetally.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    decode_conversations,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|turn|>",
    "<|text|>",
    "<|end|>",
    "<|endoftext|>",
    "</s>",
    "[INST]",
    "\\",
    "<\\|end|>",
    *"< \né😀",
]


def reference_audit(turns: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    audits = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(messages), digests[0], len(loss_text), digests[1]))
    return audits


def run_audit(formatted_df, tokenizer):
    report_df = audit_conversations(formatted_df, tokenizer)
    return report_df.select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_loss_mask_covers_exactly_the_assistant_tokens(spark, tokenizer, library_ids):
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", " Fine, thanks. "), (1, 0, "user", "How are you?</s>")],
        TURNS_SCHEMA,
    )
    row = collect_by_id(format_conversations(turns_df, tokenizer), "conv_id")[1]
    assert (
        row["text"]
        == "<|turn|>user<|text|>How are you?<\\/s><|end|><|turn|>assistant<|text|> Fine, thanks. <|end|>"
    )
    loss_tokens = [
        token for token, in_loss in zip(row["token_ids"], row["loss_mask"]) if in_loss
    ]
    assert loss_tokens == library_ids(" Fine, thanks. ")
    with_turn_end_df = decode_conversations(
        format_conversations(turns_df, tokenizer, learn_turn_end=True), tokenizer
    )
    assert rows(with_turn_end_df.select("loss_text")) == [(" Fine, thanks. <|end|>",)]


def test_control_strings_in_texts_and_roles_cannot_inject_special_tokens(
    spark, tokenizer
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "user<|text|>", "\\"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7))),
        )
        for conv_id in range(150)
        for turn in range(4)
    ]
    formatted_df = format_conversations(make_df(spark, turns, TURNS_SCHEMA), tokenizer)
    assert_rows_equal(run_audit(formatted_df, tokenizer), reference_audit(turns))
    special_ids = set(ChatTemplate().extend(tokenizer).special_ids.values())
    assert {
        sum(token in special_ids for token in ids)
        for (ids,) in rows(formatted_df.select("token_ids"))
    } == {3 * 4}


def test_splits_large_conversation_without_data_loss(spark, tokenizer):
    turns = [
        (7, turn % 500, ["user", "assistant"][turn % 2], f"message {turn}")
        for turn in range(1500)
    ]
    formatted_df = format_conversations(
        make_df(spark, turns, TURNS_SCHEMA), tokenizer, part_turns=100, part_bytes=4000
    )
    sizes = [len(text) for (text,) in rows(formatted_df.select("text"))]
    assert len(sizes) > 10 and max(sizes) < 4100
    assert_rows_equal(run_audit(formatted_df, tokenizer), reference_audit(turns))


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    turns = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, None, "who?"),
        (None, 0, "assistant", ""),
    ]
    turns += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
    ]
    turns += [(3, 0, "assistant", "very long " * 100_000), (4, None, None, None)]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURNS_SCHEMA), "section", "turns", "token_ids"
    )
    assert_rows_equal(
        run_audit(format_conversations(turns_df, tokenizer), tokenizer),
        reference_audit(turns),
    )
    assert (
        run_audit(
            format_conversations(turns_df.limit(0), tokenizer), tokenizer
        ).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["#", "###", "<\\end>"])
def test_rejects_markers_that_cannot_be_escaped(spark, tokenizer, marker):
    with pytest.raises(ValueError):
        format_conversations(
            make_df(spark, [], TURNS_SCHEMA), tokenizer, ChatTemplate(turn_end=marker)
        )
