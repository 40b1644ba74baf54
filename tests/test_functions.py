"""Tests for column expressions. The malformed URLs and timestamps are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tests.support import HOST, at, make_df, rows
from tunetally.functions.times import (
    to_epoch_seconds,
    floor_time,
    format_iso_timestamp,
    parse_created_at,
    utc_date,
)
from tunetally.functions.urls import extract_track_id, url_host, url_section
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.functions.words import words

EVENING = datetime(2024, 3, 1, 19, 20, tzinfo=UTC)


def apply(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(rows(df.select("value", column_fn(F.col("value")))))


def test_extracts_track_id(spark):
    expected = {
        f"{HOST}/track/AB?si=1": "AB",
        f"{HOST}/track/A?n=track/B": "A",
        f"{HOST}/track/A/track/B": "A/track/B",
        f"{HOST}/track/A/b#c\nd ": "A/b#c\nd ",
        f"{HOST}/soundtrack/Z.html": "Z",
        f"{HOST}/track/": "",
        f"{HOST}/track/?x": "",
        f"{HOST}/album/X": None,
        f"{HOST}/TRACK/A": None,
        "tunewick:track:A": None,
        "": None,
        None: None,
    }
    assert apply(spark, extract_track_id, expected) == expected


def test_extracts_url_host_and_section(spark):
    expected = {
        "HTTPS://Open.Example:8443/Album/x": ["open.example", "Album"],
        "http://host": ["host", ""],
        "http://host//x": ["host", ""],
        "http://host?next=/track/": ["host", ""],
        "http://host/a#b/c": ["host", "a"],
        "a://b://c/d": ["b", ""],
        "host/track?u=http://other/page": ["", ""],
        "": ["", ""],
    }
    assert (
        apply(spark, lambda url: array(url_host(url), url_section(url)), expected)
        == expected
    )


def test_parses_valid_timestamps(spark):
    texts = [
        "Fri Mar 01 19:20:00 +0000 2024",
        "Mon Mar 01 21:20:00 +0200 2024",
        "Fri Mar 01 18:50:00 -0030 2024",
        "Thu Feb 29 23:20:00 -2000 2024",
        "2024-03-01T19:20:00.9999999999+00:00",
        "2024-03-02T00:50:00+05:30",
        "2024-03-01T19:20:00Z",
        "2024-03-01 19:20:00",
    ]
    assert apply(spark, parse_created_at, texts) == dict.fromkeys(texts, EVENING)


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "Fri Ma 01 19:20:00 +0000 2024",
        "Fri MAR 01 19:20:00 +0000 2024",
        "Fry Mar 01 19:20:00 +0000 2024",
        "Fri Feb 30 19:20:00 +0000 2024",
        "Fri Mar 00 19:20:00 +0000 2024",
        "Fri Mar 01 24:00:00 +0000 2024",
        "Fri Mar 01 19:20:60 +0000 2024",
        "Fri Mar 01 19:20:00 +0060 2024",
        "Fri Mar 01 19:20:00 +0000 2024\n",
        " 2024-03-01T19:20:00Z",
        "2024-03-01t19:20:00z",
        "2024-03-01T19:20:00.",
        "2024-03-01T19:20:00+0200",
        "2024-13-01T19:20:00",
        "0000-01-01T00:00:00",
        "２０２４-03-01T19:20:00",
        "2024-03-01",
        "19:20:00",
        "",
        None,
    ]
    assert apply(spark, parse_created_at, texts) == dict.fromkeys(texts)


_ZONES = st.integers(-23 * 60 - 59, 23 * 60 + 59).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1001, 1, 1), datetime(9998, 1, 1), timezones=_ZONES),
        min_size=30,
        max_size=60,
    )
)
def test_both_timestamp_formats_normalize_to_iso_utc(spark, timestamps):
    expected = {
        text: timestamp.astimezone(UTC).replace(microsecond=0).isoformat()
        for timestamp in timestamps
        for text in (
            timestamp.isoformat(),
            timestamp.strftime("%a %b %d %H:%M:%S %z %Y"),
        )
    }
    assert (
        apply(spark, lambda col: format_iso_timestamp(parse_created_at(col)), expected)
        == expected
    )


def test_floors_pre_epoch_timestamps_in_utc(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 900_000, tzinfo=UTC)
    hour_start = timestamp.replace(minute=0, second=0, microsecond=0)
    assert apply(
        spark, lambda col: floor_time(col, 3600), [timestamp], "timestamp"
    ) == {timestamp: hour_start}
    assert apply(spark, utc_date, [timestamp], "timestamp") == {
        timestamp: date(1969, 12, 31)
    }
    assert (
        to_epoch_seconds(timestamp)
        == to_epoch_seconds(timestamp.replace(tzinfo=None))
        == -1
    )


def test_tokenizes_text_into_lowercase_words(spark):
    expected = {
        "#On_Repeat, l'été 2x!": ["on", "repeat", "l", "été", "2x"],
        "Бравутх🎧デエタ": ["бравутх", "デエタ"],
        "İstanbul": ["i̇stanbul"],
        " - ": [],
        None: None,
    }
    assert apply(spark, words, expected) == expected


def test_window_applies_lag_and_has_inclusive_bounds(spark):
    expected = {at(-3631): False, at(-3630): True, at(-30): True, at(-29): False}
    assert (
        apply(spark, lambda col: LAST_HOUR.holds(col, at(0.9)), expected, "timestamp")
        == expected
    )


def test_window_rejects_negative_duration():
    with pytest.raises(ValueError):
        TrailingWindow(minutes=-1)
