"""A byte-level BPE tokenizer vectorized over batches of texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunetally.llm.arrays import sizes_to_offsets, segment_sums
from tunetally.llm.merges import MergeRules
from tunetally.llm.texts import (
    CharClass,
    to_binary_array,
    to_code_points,
    flatten_utf8,
    classify_chars,
    to_list_array,
    is_char_start,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Encoding:
    """The pre-tokens and tokens of a batch of texts. BPE merges are applied to each pre-token (piece) separately."""

    first_pieces: np.ndarray
    """The index of each text's first pre-token, followed by the total number of pre-tokens."""
    piece_sizes: np.ndarray
    """The length of each pre-token in characters."""
    piece_tokens: pa.ListArray
    """The token ids of each pre-token."""

    def token_ids(self) -> pa.ListArray:
        """Return the token ids of each text."""
        return to_list_array(
            self.piece_tokens.values,
            self.piece_tokens.offsets.to_numpy()[self.first_pieces],
        )


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """A BPE vocabulary and merge rules. Its size depends only on the tokenizer file, so it ships in task closures."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: MergeRules
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a Hugging Face ``tokenizers`` JSON file, by default from the ``TOKENIZER_DIR`` directory."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        remapped = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        chars = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + n) for n, byte in enumerate(remapped)
        }
        code_point_to_byte = {ord(char): byte for byte, char in chars.items()}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in special_ids
                else token.translate(code_point_to_byte).encode("latin-1")
            )
            for token, token_id in (vocab | special_ids).items()
        }
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules],
            np.int64,
        )
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            np.array([vocab[chars[byte]] for byte in range(256)]),
            MergeRules(*merges.reshape(-1, 3).T),
            special_ids,
        )

    def with_special_tokens(self, tokens: Iterable[str]) -> Tokenizer:
        """Return a copy with ``tokens`` registered as special tokens. New ones get the next available ids."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.special_ids
        ]
        return replace(
            self,
            token_bytes=pa.concat_arrays(
                [self.token_bytes, pa.array(new_tokens, pa.large_binary())]
            ),
            special_ids=self.special_ids
            | {token: len(self.token_bytes) + n for n, token in enumerate(new_tokens)},
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of following characters that can affect a pre-token boundary."""
        return 2 + max(map(len, self.special_ids), default=0)

    def encode(self, texts: pa.Array) -> Encoding:
        """Encode a batch of texts, treating nulls as empty. BPE runs once per distinct pre-token in the batch."""
        data, _ = flatten_utf8(texts)
        offsets = sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        boundaries = self._borders(str(data, "utf-8"), offsets)
        byte_offsets = np.flatnonzero(np.append(is_char_start(data), True))
        pieces = to_binary_array(data, byte_offsets[boundaries]).dictionary_encode()
        tokens = to_list_array(*self.merges.apply(*self._symbols(pieces.dictionary)))
        return Encoding(
            np.searchsorted(boundaries, offsets),
            np.diff(boundaries),
            tokens.take(pieces.indices),
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode token ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = token_ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        data, offsets = flatten_utf8(
            self.token_bytes.take(pc.if_else(is_known, ids, None))
        )
        texts = to_binary_array(
            data,
            offsets[
                sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def byte_offsets(self, ids: pa.Array) -> np.ndarray:
        """Return each token's UTF-8 byte offset in the decoded text, followed by the total byte length."""
        return sizes_to_offsets(pc.binary_length(self.token_bytes).take(ids).to_numpy())

    def _symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BPE symbols and piece offsets: one id per byte, or a single id for a special token."""
        data, offsets = flatten_utf8(pieces)
        symbols = self.byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for token, token_id in self.special_ids.items():
            if (index := pieces.index(token.encode()).as_py()) >= 0:
                (
                    symbols[offsets[index]],
                    keep_mask[offsets[index] + 1 : offsets[index + 1]],
                ) = (token_id, False)
        return symbols[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))

    def _borders(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        r"""Return the character offsets of the pre-token boundaries in the concatenated texts.

        Special tokens are matched first. The rest is split according to the standard byte-level pattern,
        ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
        """
        special_spans = self._special_spans(joined_text, offsets)
        code_points = to_code_points(joined_text + "\0\0\0")
        is_end = np.zeros(len(code_points), bool)
        is_end[offsets] = is_end[special_spans] = True
        classes = classify_chars(code_points)
        classes[classes == CharClass.CAPITAL], classes[classes == CharClass.MARK] = (
            CharClass.LETTER,
            CharClass.SYMBOL,
        )

        # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next pre-token.
        is_space = classes == CharClass.SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_end[1:]
        is_boundary = is_end.copy()
        is_boundary[1:] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-1] |= is_last_space

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + distance] == ord(letter))
                    & ~is_end[matches + distance]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        tokens = sorted(
            (token for token in self.special_ids if token in joined_text),
            key=len,
            reverse=True,
        )
        pattern = re.compile("|".join(map(re.escape, tokens)))
        text_spans = zip(offsets, offsets[1:]) if tokens else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(joined_text, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )
