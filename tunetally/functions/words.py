"""Keyword matching."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    size,
    split,
)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Split text into lowercase words, defined as maximal runs of Unicode letters and digits.

    Word boundaries are found first, because lowercasing can add combining marks that would split a word.
    """
    return array_remove(
        split(lower(regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")), " "), ""
    )


def extract_post_words(text: Column, entities: Column) -> Column:
    """Extract the words from a post's text and all its URLs."""
    return words(concat_ws(" ", text, entities["urls"]["expanded_url"]))


def has_phrase(text_words: Column, phrase_words: Column) -> Column:
    """Check whether ``text_words`` contains all of ``phrase_words``. An empty phrase never matches."""
    return (size(phrase_words) > 0) & (
        size(array_except(phrase_words, text_words)) == 0
    )


def host_ends_with_phrase(url: Column, phrase: str) -> Column:
    """Whether a URL has the phrase as the end of its host, as ``open.tunewick.example/`` has ``tunewick example``.

    Such a URL has all words of the phrase, and this is far cheaper to tell than splitting it into words.
    """
    parts = re.findall("[a-z0-9]+", phrase.lower()) if phrase.isascii() else []
    return (
        url.contains(f".{'.'.join(parts)}/").eqNullSafe(True) if parts else lit(False)
    )
