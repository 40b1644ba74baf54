"""Helpers for flattening text batches into byte or code point arrays and classifying their characters."""

import functools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunetally.llm.arrays import sizes_to_offsets


class CharClass:
    """Character classes, ordered to allow range checks such as ``char_class <= CharClass.CAPITAL`` for any letter."""

    LETTER = 0
    CAPITAL = 1
    MARK = 2
    NUMBER = 3
    SYMBOL = 4
    SPACE = 5


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def join_as_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of ``texts``, with a newline before, between and after them, and their offsets.

    Each text's offset range includes its trailing newline. Nulls are treated as empty strings.
    """
    strings = texts.fill_null("").to_pylist()
    return (
        to_code_points("\n".join(["", *strings, ""])),
        sizes_to_offsets([len(text) + 1 for text in strings]) + 1,
    )


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return (data & 0xC0) != 0x80


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def classify_chars(code_points: np.ndarray) -> np.ndarray:
    return _character_tables()[0].take(code_points)


def to_lowercase(code_points: np.ndarray) -> np.ndarray:
    return _character_tables()[1].take(code_points)


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lower-case form of every code point."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(is_char_start(data)), len(data))
    ).cast(pa.string())
    char_classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    is_letter = pc.utf8_is_alpha(characters)
    for char_class, mask in {
        CharClass.MARK: pc.match_substring_regex(characters, r"\pM"),
        CharClass.LETTER: is_letter,
        CharClass.CAPITAL: pc.and_(is_letter, pc.utf8_is_upper(characters)),
        CharClass.NUMBER: pc.utf8_is_numeric(characters),
        CharClass.SPACE: pc.match_substring_regex(characters, r"[\pZ\t-\r\x85]"),
    }.items():
        char_classes[mask.to_numpy(zero_copy_only=False)] = char_class
    return char_classes, to_code_points(
        str(flatten_utf8(pc.utf8_lower(characters))[0], "utf-8")
    )
