"""Timestamp parsing, truncation and formatting.

Everything is computed from epoch seconds, so results are in UTC regardless of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    instr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The two accepted formats: "Fri Mar 01 21:20:00 +0200 2024" and "2024-03-01T19:20:00.900+00:00".
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_HOURS = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOURS}:[0-5]\d:[0-5]\d"
_FEED_TIMESTAMP_PATTERN = rf"\A(?:{_WEEKDAYS}) (?:{_MONTHS}) \d\d {_TIME_PATTERN} [+-]{_HOURS}[0-5]\d (?!0000)\d{{4}}\z"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]{_HOURS}:[0-5]\d)?\z"


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to whole epoch seconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(seconds=1)


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal, truncated to whole seconds."""
    return timestamp_seconds(lit(to_epoch_seconds(dt)))


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def ceil_to(number: Column, step: int) -> Column:
    """Round ``number`` up to a multiple of ``step``."""
    return number + pmod(-number, lit(step))


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``time``."""
    return floor(unix_seconds(time) / seconds)


def floor_time(time: Column | str, seconds: int = 1) -> Column:
    """Truncate ``time`` to the start of its period of the given length."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``time``, preserving fractional seconds."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def format_time_of_day(time: Column | str) -> Column:
    """Format ``time`` as a 24-hour UTC time of day, e.g. ``09:05:00``."""
    second_of_day = pmod(unix_seconds(time), lit(DAY))
    parts = (
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    hours, minutes, seconds = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def format_iso_timestamp(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601 in UTC with second precision, e.g. ``2021-07-04T09:05:00+00:00``."""
    return concat(
        utc_date(time).cast("string"), lit("T"), format_time_of_day(time), lit("+00:00")
    )


def parse_created_at(text: Column) -> Column:
    """Parse a post's timestamp string, truncating to whole seconds. Return null if it is invalid.

    Both formats have fixed field positions, so fields are extracted by position once the format is validated.
    Spark's pattern parser would accept other formats too, and raises on some slightly malformed inputs.
    """
    month = ((instr(lit(_MONTHS), text.substr(5, 3)) + 3) / 4).cast("int")
    feed_time = concat(
        text.substr(27, 4), lit("-"), month.cast("string"), lit("-"), text.substr(9, 11)
    )
    feed_seconds = _parse_as_utc(feed_time) - _parse_utc_offset(text.substr(21, 5))
    iso_seconds = _parse_as_utc(text.substr(1, 19)) - _parse_utc_offset(
        regexp_extract(text, r"[+-]\d\d:\d\d\z", 0)
    )
    epoch_seconds = when(text.rlike(_FEED_TIMESTAMP_PATTERN), feed_seconds).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), iso_seconds
    )
    return timestamp_seconds(epoch_seconds)


def _parse_as_utc(timestamp_str: Column) -> Column:
    since_epoch = timestamp_str.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return since_epoch.cast("long")


def _parse_utc_offset(offset: Column) -> Column:
    """Parse ``+HHMM``, ``+HH:MM`` or an empty string into seconds east of UTC."""
    seconds = (
        offset.substr(2, 2).try_cast("int") * HOUR
        + offset.substr(-2, 2).try_cast("int") * MINUTE
    )
    return (
        when(offset.isin("+0000", ""), 0)
        .when(offset.startswith("-"), -seconds)
        .otherwise(seconds)
    )
