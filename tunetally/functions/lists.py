"""Helpers for the artist credit and link arrays, which may be null or contain null entries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    lit,
    struct,
    transform,
)


def entry_count(entries: Column) -> Column:
    """Return the array size, including null entries, or 0 for a null array."""
    return coalesce(array_size(entries), lit(0))


def primary_artist(artists: Column) -> Column:
    """Return the first credited artist's name, or null if missing. Shares are attributed only to this artist."""
    return get(artists, 0)["name"]


def normalize_credits(artists: Column) -> Column:
    """Normalize credits for comparison: null arrays become empty and null entries become structs of nulls."""
    entries = transform(
        artists,
        lambda entry: struct(entry["id"].alias("id"), entry["name"].alias("name")),
    )
    return coalesce(entries, array())
