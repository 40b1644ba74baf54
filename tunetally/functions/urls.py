"""Column expressions for parsing URLs in posts."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lower, regexp_extract, when

# A URL on any host is a track link if it contains this marker. The id follows, up to the next "." or "?".
_TRACK_MARKER = "track/"
_TRACK_ID_PATTERN = _TRACK_MARKER + "([^.?]*)"

# Both patterns match only before the first "?" or "#".
_HOST_PATTERN = r"\A[^?#]*?://([^/:?#]*)"
_SECTION_PATTERN = r"\A[^?#]*?://[^/?#]*(?:/([^/?#]*))?"


def first_url(entities: Column) -> Column:
    """Return the URL of a post's first link entry, or null if it or any parent field is missing."""
    return get(entities["urls"], 0)["expanded_url"]


def is_track_link(url: Column) -> Column:
    """Check whether the URL has a track id, even an empty one."""
    return url.contains(_TRACK_MARKER)


def extract_track_id(url: Column) -> Column:
    """Extract the track id, which may be empty. Return null if the URL is not a track link."""
    return when(is_track_link(url), regexp_extract(url, _TRACK_ID_PATTERN, 1))


def url_host(url: Column) -> Column:
    """Return the lowercase host without its port, or an empty string if there is no host."""
    return lower(regexp_extract(url, _HOST_PATTERN, 1))


def url_section(url: Column) -> Column:
    """Return the first path segment, such as ``track`` or ``album``, or an empty string if there is none."""
    return regexp_extract(url, _SECTION_PATTERN, 1)
