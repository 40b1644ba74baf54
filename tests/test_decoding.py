"""Tests for JSON decoding and validation. The malformed inputs are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_df, rows
from tunetally import schemas
from tunetally.operators.feed import decode_posts, encode_links
from tunetally.operators.shares import decode_links


def values(spark, texts):
    return make_df(spark, [(text,) for text in texts], "value string")


def test_decodes_valid_messages(spark):
    expected = {
        '{"created_at": "t", "expanded_url": "u"}': ("t", "u"),
        '{"created_at":"","expanded_url":"{u}"}': ("", "{u}"),
        '\n{"expanded_url": "a\\/\\u00e9\\"", "other": [{}], "created_at": "[t]"} ': (
            "[t]",
            'a/é"',
        ),
        '{"created_at": 12, "expanded_url": false}': ("12", "false"),
        '{"created_at": null, "Expanded_URL": "u", "error": "x"}': (None, None),
    }
    decoded_df = decode_links(values(spark, expected))
    assert_rows_equal(
        decoded_df, [(text, True, *fields) for text, fields in expected.items()]
    )


def test_malformed_messages_decode_to_null_fields(spark):
    valid_json = '{"created_at": "t", "expanded_url": "u"}'
    texts = [
        *(
            valid_json + suffix
            for suffix in (
                " x",
                "}",
                "]",
                ",",
                "," + valid_json,
                valid_json,
                "]}",
                '],"complete":true} junk',
                '],"x":[1',
            )
        ),
        valid_json + ',{}],"x":[1',
        valid_json[:-1],
        valid_json[:-1] + ",}",
        valid_json.replace('"', "'"),
        valid_json.replace('"u"', '"u\t"'),
        valid_json.replace('"u"', '["u"]'),
        valid_json.replace('"u"', "{}"),
        valid_json.replace('"u"', '{"a": 1, "a": 2}'),
        valid_json.replace('"u"', "NaN"),
        f"[{valid_json}]",
        "null",
        '"text"',
        "",
        None,
    ]
    assert_rows_equal(
        decode_links(values(spark, texts)),
        [(text, False, None, None) for text in texts],
    )


def test_classifies_feed_lines(spark):
    expected = {
        '{"id": 1, "text": "[live]", "entities": {"urls": [null, {"expanded_url": "{x}"}]}}': "post",
        '{"id": null, "user": {"id": 1}}': "notice",
        '{"delete": {"id": 1}}': "notice",
        " \t\r\n": "blank",
        "": "blank",
        "\f": "corrupt",
        '{"id":1}],"x":[1': "corrupt",
        '{"id": "1"}': "corrupt",
        '{"id": 99999999999999999999}': "corrupt",
        '{"id": 1, "entities": {"urls": 5}}': "corrupt",
        '{"id": 1, "entities": {"urls": ["u"]}}': "corrupt",
        '{"id": 1, "entities": {"urls": [null, {"expanded_url": []}]}}': "corrupt",
        '{"limit": {"missed": "many"}}': "corrupt",
    }
    assert (
        dict(rows(decode_posts(values(spark, expected)).select("value", "kind")))
        == expected
    )


def test_validation_matches_strict_parser_on_fuzzed_messages(spark):
    def is_readable(text: str) -> bool:
        try:
            fields = json.loads(text, parse_constant=int, object_pairs_hook=tuple)
        except ValueError:
            return False
        schema_fields = schemas.LINK_DOCUMENT.names
        return isinstance(fields, tuple) and not any(
            k in schema_fields and isinstance(v, list | tuple) for k, v in fields
        )

    rng, texts = random.Random(0), set()
    fragments = [
        *'{}[],:"\\ 01-.e\n',
        "null",
        "true",
        "{}",
        '"x":[',
        '],"x":[1',
        '],"documents":[',
        '],"complete":true}',
    ]
    while len(texts) < 20_000:
        text = '{"created_at": "t", "n": [1, {"a": null}], "expanded_url": "u"}'
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        texts.add(text)
    decoded_df = decode_links(values(spark, texts)).select("value", "readable")
    assert_rows_equal(decoded_df, [(text, is_readable(text)) for text in texts])


_FIELDS = st.none() | st.text() | st.text(st.characters(max_codepoint=127))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(_FIELDS, _FIELDS), min_size=30, max_size=60))
def test_links_round_trip_with_internal_and_external_encoders(spark, links):
    internal_df = encode_links(make_df(spark, links, schemas.LINK_DOCUMENT))
    external_df = values(
        spark,
        [
            json.dumps({"created_at": created_at, "expanded_url": url})
            for created_at, url in links
        ],
    )
    assert_rows_equal(
        decode_links(internal_df.union(external_df)).select(
            "created_at", "expanded_url"
        ),
        links * 2,
    )
