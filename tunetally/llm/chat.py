"""Format conversations as training examples with loss masks.

Each conversation is rendered in full and encoded once, rather than encoded per turn and concatenated. Turn spans
and token spans are both sorted byte ranges of the rendered text, so binary search finds the tokens of each turn.
"""

import hashlib
import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from tunetally.llm.arrays import sizes_to_offsets, concat_ranges
from tunetally.llm.bpe import decode_tokens
from tunetally.llm.tasks import add_columns, map_batches, sanitize_utf8
from tunetally.llm.texts import to_list_array
from tunetally.llm.tokenizer import Tokenizer

_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, loss_tokens long"
)
_AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``. Each marker is one token.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each control string. Control strings are the markers, the tokenizer's special tokens, and the ``reserved``
    markers of other common chat formats. The escaping is reversible and prevents text from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def extend(self, tokenizer: Tokenizer) -> Tokenizer:
        """Return the tokenizer with the markers added as special tokens."""
        return tokenizer.with_special_tokens(
            [self.turn_start, self.text_start, self.turn_end]
        )

    def escape(self, text: Column, tokenizer: Tokenizer) -> Column:
        tokens = list(self.extend(tokenizer).special_ids)
        control_strings = [*tokens, *self.reserved]
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs at least two characters, and no backslash."
            )
        if any(
            other.startswith(token[i:])
            for token in tokens
            for other in tokens
            for i in range(1, len(token))
        ):
            raise ValueError(
                "No marker or special token may end the way that one begins."
            )
        escaped = replace(text, lit("\\"), lit("\\\\"))
        return regexp_replace(
            escaped, f"(?s)(?={'|'.join(map(re.escape, control_strings))})(.)", r"$1\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_turns: int = 4096,
    part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the rendered ``text``, its ``token_ids``, and a ``loss_mask`` that selects exactly
    the text tokens of turns in ``loss_roles``, plus their end markers if ``learn_turn_end`` is set.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are separate turns. A
    null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. Empty input produces empty output.

    Turns are never split, but a conversation too large for one row spans several, ordered by ``part``. A new part
    starts every ``part_turns`` turn numbers (in a separate task) and at the first turn past each multiple of
    ``part_bytes``. Concatenating the parts gives exactly the tokens of the full conversation.
    """
    chat_tokenizer = template.extend(tokenizer)
    role, text = (
        template.escape(coalesce(sanitize_utf8(name), lit("")), tokenizer)
        for name in ("role", "text")
    )
    escaped_turns = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        coalesce(col("role").isin(list(loss_roles)), lit(False)).alias("is_learned"),
    ).withColumn("section", floor(col("turn") / part_turns))
    opening_size = len((template.turn_start + template.text_start).encode())
    closing_size = len(template.turn_end.encode())
    turn_size = (
        octet_length("role").cast("long")
        + octet_length("text")
        + opening_size
        + closing_size
    )
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    byte_offset = (
        F.sum(turn_size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_size
    )
    parts = (
        escaped_turns.withColumn("piece", floor(byte_offset / part_bytes))
        .groupBy("conv_id", "section", "piece")
        .agg(
            sort_array(
                collect_list(struct("turn", "role", "text", "is_learned"))
            ).alias("turns")
        )
    )

    def render_turn(turn: Column) -> Column:
        markers = (
            lit(template.turn_start),
            lit(template.text_start),
            lit(template.turn_end),
        )
        return concat(markers[0], turn["role"], markers[1], turn["text"], markers[2])

    def get_turn_layout(turn: Column) -> Column:
        header_size = octet_length(turn["role"]) + opening_size
        body_size = octet_length(turn["text"])
        return struct(
            header_size.alias("head"),
            body_size.alias("body"),
            turn["is_learned"].alias("is_learned"),
        )

    def encode_and_mask(texts: pa.Array, layout: pa.ListArray):
        token_ids = chat_tokenizer.encode(texts).token_ids()
        token_starts = chat_tokenizer.byte_offsets(token_ids.values)
        header_sizes, body_sizes, is_loss_turn = (
            field.to_numpy(zero_copy_only=False) for field in layout.flatten().flatten()
        )
        starts = (
            sizes_to_offsets(header_sizes + body_sizes + closing_size)[:-1]
            + header_sizes
        )[is_loss_turn]
        ends = (
            starts + body_sizes[is_loss_turn] + (closing_size if learn_turn_end else 0)
        )
        start_indices = np.searchsorted(token_starts, starts)
        end_indices = np.searchsorted(token_starts, ends)
        mask = np.zeros(len(token_ids.values), bool)
        mask[concat_ranges(start_indices, end_indices - start_indices)] = True
        return token_ids, to_list_array(mask, token_ids.offsets.to_numpy())

    part = struct("section", "piece").alias("part")
    rendered = parts.select(
        "conv_id",
        part,
        array_join(transform("turns", render_turn), "").alias("text"),
        "turns",
    )
    schema = "token_ids array<int>, loss_mask array<boolean>"
    return add_columns(
        rendered,
        encode_and_mask,
        schema,
        col("text"),
        transform("turns", get_turn_layout),
    ).drop("turns")


def decode_conversations(
    formatted: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the token ids into ``text``, its parsed ``turns``, and the ``loss_text`` selected by the loss mask."""
    chat_tokenizer = template.extend(tokenizer)

    def parse_turn(turn: Column) -> Column:
        fields = split(
            substr(turn, lit(len(template.turn_start) + 1)),
            re.escape(template.text_start),
            2,
        )
        return struct(
            *(
                template.unescape(get(fields, i)).alias(name)
                for i, name in enumerate(["role", "text"])
            )
        )

    loss_token_ids = F.filter("token_ids", lambda _, index: get("loss_mask", index))
    decoded = decode_tokens(
        formatted.withColumn("loss_text", loss_token_ids),
        chat_tokenizer,
        "token_ids",
        "text",
    )
    decoded = decode_tokens(decoded, chat_tokenizer, "loss_text", "loss_text")
    turns = transform(
        array_remove(split("text", re.escape(template.turn_end)), ""), parse_turn
    )
    return decoded.withColumns(
        {"turns": turns, "loss_text": template.unescape(col("loss_text"))}
    )


def audit_conversations(
    formatted: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for each decoded conversation, for reconciliation with the source turns.

    ``turns_sha256`` covers each role and text followed by a newline, and ``loss_sha256`` covers all text selected
    by the loss mask. Hashing is sequential, so a conversation's parts are streamed one at a time.
    """

    def audit_conversation(conv_id: int | None, parts) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros(5, np.int64)
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts += part["counts"]
        n_turns, loss_chars, *other_counts = counts.tolist()
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            *other_counts,
        )

    def audit_partition(batches):
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = itertools.starmap(
            audit_conversation,
            itertools.groupby(parts, key=lambda part: part["conv_id"]),
        )
        while audit_batch := list(itertools.islice(audits, _AUDITS_PER_BATCH)):
            yield zip(*audit_batch)

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_tokens = size(array_remove("loss_mask", False))
    counts = array(
        size("turns"),
        length("loss_text"),
        length("text"),
        size("token_ids"),
        loss_tokens,
    )
    parts = decode_conversations(formatted, tokenizer, template).select(
        "conv_id",
        "part",
        array_join(lines, "").alias("transcript"),
        "loss_text",
        counts.alias("counts"),
    )
    return map_batches(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        audit_partition,
        _AUDIT_SCHEMA,
    )
