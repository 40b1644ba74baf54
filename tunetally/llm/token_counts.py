"""Incremental token counting that avoids re-encoding a whole document after each edit.

Each document stores a segment tree over its pre-tokens. A leaf covers a few consecutive pre-tokens, and every
node holds the character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes them with some context, and updates their ancestors. The tree is serialized to a binary column, so it can
be stored with the corpus and maintained across revisions.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, transform

from tunetally.llm.arrays import sizes_to_offsets
from tunetally.llm.tasks import add_columns, sanitize_utf8
from tunetally.llm.tokenizer import Tokenizer

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

# Target number of pre-tokens in a new leaf, and the maximum a leaf can grow to before it is split.
_LEAF_SIZE, _MAX_LEAF_SIZE = 8, 32
_CHARS, _TOKENS = 0, 1


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by ``apply_edits``.

    Each text is encoded in full; null and empty texts have 0 tokens. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Other columns pass through unless they share an output's name.
    """

    def build_trees(texts: pa.Array):
        trees = [
            TokenTree.over(_leaf_sums(prefix_sums))
            for prefix_sums in _prefix_sums(texts, tokenizer)
        ]
        return [tree.tokens for tree in trees], [tree.to_bytes() for tree in trees]

    return add_columns(
        docs, build_trees, "n_tokens long, token_tree binary", sanitize_utf8()
    )


def apply_edits(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update ``n_tokens`` and ``token_tree``.

    Edits are applied in order. Each replaces the zero-based character range ``[start, end)`` of the current text
    with ``replacement``. Out-of-range positions are clamped. An ``end`` that is null or at most ``start`` inserts,
    and a null ``replacement`` deletes. Null lists, null edits and edits without a ``start`` are ignored, and a null
    text is treated as empty. The tree is rebuilt if it is null or does not match the text length.

    The count always matches a full encoding of the new text. The added ``reencoded_chars`` column reports how many
    characters were re-encoded. Rows are processed independently, without a shuffle.
    """

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.ListArray):
        rows = zip(
            texts.fill_null("").to_pylist(), trees.to_pylist(), edits.to_pylist()
        )
        editors = [_DocumentEditor(*row, tokenizer.lookahead) for row in rows]
        # Advance all rows together so that their regions are encoded in one batch per step.
        pending = {
            coroutine: next(coroutine, None)
            for coroutine in (editor.steps() for editor in editors)
        }
        while pending := {
            coroutine: region
            for coroutine, region in pending.items()
            if region is not None
        }:
            encoded = _prefix_sums(pa.array(pending.values(), pa.string()), tokenizer)
            pending = {
                coroutine: coroutine.send(prefix_sums)
                for coroutine, prefix_sums in zip(pending, encoded)
            }
        return zip(
            *(
                (doc.text, doc.tree.tokens, doc.tree.to_bytes(), doc.reencoded_chars)
                for doc in editors
            )
        )

    schema = "text string, n_tokens long, token_tree binary, reencoded_chars long"
    edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["end"], edit["replacement"])
    ).cast(EDITS_TYPE)
    return add_columns(
        docs, edit_batch, schema, sanitize_utf8(), col("token_tree"), edits
    )


class TokenTree:
    """Segment tree of character and token counts. The root is node 1; ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        tree = cls(np.zeros((2 << max(len(leaves) - 1, 0).bit_length(), 2), "<i4"))
        tree._write(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def chars(self) -> int:
        return self._nodes.item(1, _CHARS)

    @property
    def tokens(self) -> int:
        return self._nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character ``position``, clamped to the text."""
        position = max(min(position, self.chars - 1), 0)
        node = 1
        start = 0
        num_leaves = len(self._nodes) // 2
        while node < num_leaves:
            node *= 2
            if position >= start + (left_chars := self._nodes.item(node, _CHARS)):
                node, start = node + 1, start + left_chars
        return node - num_leaves, start, start + self._nodes.item(node, _CHARS)

    def replace(self, first_leaf: int, last_leaf: int, prefix_sums: np.ndarray) -> None:
        """Replace the pre-tokens in an inclusive leaf range, rebuilding the tree if the new ones do not fit."""
        if len(prefix_sums) <= _MAX_LEAF_SIZE * (last_leaf + 1 - first_leaf):
            self._write(first_leaf, _leaf_sums(prefix_sums, last_leaf + 1 - first_leaf))
        else:
            old_leaves = self._nodes[len(self._nodes) // 2 :]
            leaves = np.concatenate(
                [
                    old_leaves[:first_leaf],
                    _leaf_sums(prefix_sums),
                    old_leaves[last_leaf + 1 :],
                ]
            )
            self._nodes = TokenTree.over(leaves[leaves[:, _CHARS] > 0])._nodes

    def _write(self, first_leaf: int, leaves: np.ndarray) -> None:
        nodes = self._nodes
        low = len(nodes) // 2 + first_leaf
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            np.add(
                nodes[2 * low : 2 * high : 2],
                nodes[2 * low + 1 : 2 * high : 2],
                out=nodes[low:high],
            )


class _DocumentEditor:
    """Applies edits to a single document and keeps its token tree in sync."""

    def __init__(
        self,
        text: str,
        tree_bytes: bytes | None,
        edits: list[dict | None] | None,
        lookahead: int,
    ) -> None:
        self.text, self.reencoded_chars = text, 0
        self.tree = TokenTree.from_bytes(tree_bytes) if tree_bytes else None
        self._edits = [
            edit for edit in edits or () if edit and edit["start"] is not None
        ]
        self._context = lookahead

    def steps(self) -> Generator[str | None, np.ndarray, None]:
        """Yield each region to encode and receive its prefix sums via ``send``. Yield None after the last edit."""
        if self.tree is None or self.tree.chars != len(self.text):
            self.tree = TokenTree.over(
                _leaf_sums((yield self._region(0, len(self.text))))
            )
        for edit in self._edits:
            start = min(max(edit["start"], 0), len(self.text))
            end = min(max(edit["end"] or 0, start), len(self.text))
            self.text = (
                self.text[:start] + (edit["replacement"] or "") + self.text[end:]
            )
            # Pre-tokenization uses lookahead but no lookbehind, so it can restart at any boundary far enough before
            # the edit, and it resynchronizes as soon as it reaches an existing boundary after the edit.
            first_leaf, region_start, _ = self.tree.leaf_at(start - self._context)
            while True:
                last_leaf, _, region_end = self.tree.leaf_at(end)
                size = region_end - region_start + len(self.text) - self.tree.chars
                prefix_sums = yield self._region(region_start, size + self._context)
                boundary = prefix_sums[:, _CHARS].searchsorted(size)
                if prefix_sums[boundary, _CHARS] == size:
                    break
                end = region_end + size
            self.tree.replace(first_leaf, last_leaf, prefix_sums[: boundary + 1])
        yield None

    def _region(self, start: int, size: int) -> str:
        region = self.text[start : start + size]
        self.reencoded_chars += len(region)
        return region


def _prefix_sums(texts: pa.Array, tokenizer: Tokenizer) -> list[np.ndarray]:
    """Return each text's cumulative character and token counts at every pre-token boundary, including both ends."""
    encoding = tokenizer.encode(texts)
    prefix_sums = np.column_stack(
        [
            sizes_to_offsets(encoding.piece_sizes),
            encoding.piece_tokens.offsets.to_numpy(),
        ]
    )
    text_offsets = encoding.first_pieces.tolist()
    return [
        prefix_sums[start : end + 1] - prefix_sums[start]
        for start, end in zip(text_offsets, text_offsets[1:])
    ]


def _leaf_sums(prefix_sums: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Split pre-tokens evenly into leaves and return their sums. By default, leaves hold up to ``_LEAF_SIZE``."""
    num_pieces = len(prefix_sums) - 1
    num_leaves = num_leaves or max(-(-num_pieces // _LEAF_SIZE), 1)
    boundary_sums = prefix_sums.take(
        np.arange(num_leaves + 1) * num_pieces // num_leaves, 0
    )
    return boundary_sums[1:] - boundary_sums[:-1]
