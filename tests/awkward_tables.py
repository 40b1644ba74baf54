"""Input tables covering the jobs' edge cases and boundary conditions.

All rows, including the malformed JSON, are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HOST, credits, entities, make_link_message
from tunetally.sources.tables import SCHEMAS

WINDOW_END = datetime(2024, 3, 1, 20, 20, tzinfo=UTC)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    "Zoë",
    'A, "B"/\\\n',
    "～",
    "\U0001f3a7",
]


def _timestamp_at(seconds: float) -> datetime:
    return WINDOW_END + timedelta(seconds=seconds)


def _track_catalog() -> list[tuple]:
    return [
        *(
            (f"N{index}", None, credits(name))
            for index, name in enumerate(EDGE_CASE_NAMES)
        ),
        ("", "the empty id", credits("Nameless")),
        ("duet", "", credits("Ada", "Bo", "Ada")),
        (
            "namesake",
            "",
            [{"id": "another Ada", "name": "Ada"}, {"id": None, "name": "Bo"}],
        ),
        ("null_first", "", [None, *credits("Bo", "Cy")]),
        ("null_name", "", credits(None, "Cy")),
        ("no_credits", "", []),
        ("null_credits", None, None),
    ]


def _link_messages() -> list[tuple]:
    events = [
        (f"N{index}", second, second + 1)
        for index in range(len(EDGE_CASE_NAMES))
        for second in range(-14, 0, 2)
    ]
    events += [("N1", second, second) for second in (-3601, -3600, 0, 1, 601, 1202)]
    events += [
        ("N2", -9000, -5370),
        ("N2", -9001, -5370.999),
        ("N3", -4801, -4770),
        ("N3", -4802, -4769.9),
    ]
    events += [
        ("N4", 400_000, -90_000),
        ("N4", 400_000, 9000),
        ("duet", -2, -2),
        ("namesake", -3, 30),
    ]
    events += [
        (track, -50, -50)
        for track in ("", "null_first", "null_name", "no_credits", "null_credits")
    ]
    events += [
        ("pending", 0, second) for second in (-3700.001, -3700, -100, -99.999, 50, 50)
    ]
    messages = [
        (arrival, make_link_message(track, _timestamp_at(created)))
        for track, created, arrival in events
    ]
    valid = make_link_message("N1", _timestamp_at(-77))
    malformed = [
        None,
        "",
        "null",
        "[]",
        "{}",
        valid[:-1],
        valid + " x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    mistyped = [
        json.dumps({**json.loads(valid), "created_at": value})
        for value in (5, True, None, {}, ["x"], "[x")
    ]
    messages += [
        (0, value)
        for value in [*malformed, *mistyped, f" {valid}\n", valid.replace("/", "\\/")]
    ]
    messages += [
        (0, make_link_message("N1", text))
        for text in ("1969-12-31T23:59:59.9Z", "2023-02-29 00:00:00", "2024-03-01")
    ]
    return [
        (-index, _timestamp_at(arrival), value)
        for index, (arrival, value) in enumerate(messages)
    ]


def _track_responses() -> list[tuple]:
    def make_body(artists) -> str:
        return json.dumps({"name": "title", "artists": artists})

    calls = [
        ("pending", -100, 200, make_body(credits("First"))),
        ("pending", -100, 200, make_body(credits("Second"))),
        ("pending", 50, 200, make_body([])),
        ("pending", 60, None, None),
        *(
            ("N1", 700 * step - 3000, 200, make_body(credits(name)))
            for step, name in enumerate(["A", "A", None, None, "A"])
        ),
        ("agreeing", 0, 200, make_body([None])),
        ("agreeing", 1, 200, make_body([{}])),
        ("listless", 0, 200, "{}"),
        ("listless", 1, 200, make_body([])),
        ("mistyped", 0, 200, make_body([{"id": "x", "name": {"first": "A"}}])),
        ("mistyped", 1, 200, make_body("A")),
        ("failing", 0, 503, make_body(credits("A"))),
    ]
    return [
        (-index, track, _timestamp_at(second), *response)
        for index, (track, second, *response) in enumerate(calls)
    ]


def _posts() -> list[tuple]:
    track_url = f"{HOST}/track/"
    contents = [
        ("now playing", "en", entities(f"{track_url}N{index}"))
        for index in range(len(EDGE_CASE_NAMES))
    ] * 3
    contents += [
        ("EXAMPLE_tuneWICK", "en", entities("mirror.test/soundtrack/N1.html")),
        ("tunewick2 example", "en", entities("https://mirror.test:81/track/N1")),
        (
            "[tunewick]",
            None,
            entities("HTTP://Mirror.test?next=http://x/track/N2", None, "example"),
        ),
        (
            None,
            "und",
            entities(f"{track_url}N2", f"{track_url}duet", f"{track_url}duet#top"),
        ),
        (
            "{tunewick example}",
            "en",
            {"urls": [None, {"expanded_url": f"{track_url}duet"}]},
        ),
        ("tunewick example", "EN", entities(f"{track_url}null_first")),
        ("tunewick example", "en", entities()),
        ("on repeat", "en", None),
    ]
    # Post 0 is its own parent, 1 and 2 form a cycle that 3 points into, and the parent of 4 is missing.
    parent_ids = {
        0: 0,
        1: 2,
        2: 1,
        3: 2,
        4: -1,
        5: 4,
        **{post_id: post_id - 1 for post_id in range(7, 30)},
    }
    posts = [
        (
            index,
            index % 4 or None,
            parent_ids.get(index),
            _timestamp_at(-index).isoformat(),
            *content,
        )
        for index, content in enumerate(contents)
    ]
    return posts + posts[::3]


def _feed_lines() -> list[tuple]:
    payloads = [
        {
            "id": post_id,
            "user": {"id": user_id},
            "parent_id": parent_id,
            "created_at": created_at,
            "text": text,
            "lang": lang,
        }
        | {"entities": links}
        for post_id, user_id, parent_id, created_at, text, lang, links in _posts()
    ]
    template = payloads[1]
    overrides = [{"lang": "de"}, {"id": None}, {"limit": {"missed": 2}}]
    overrides += [{"id": "1"}, {"id": 1.5}, {"text": {}}, {"user": 3}]
    payloads += [template | override for override in overrides]
    payloads += [
        {"limit": {"missed": 7}},
        {"limit": {}},
        {"limit": 7},
        template | {"entities": entities(["x"])},
    ]
    lines = [json.dumps(payload) for payload in payloads] + [
        "",
        " \t\r\n",
        " ",
        "7",
        json.dumps(template) + "}",
    ]
    return [
        (-index, _timestamp_at(index // 20), line) for index, line in enumerate(lines)
    ]


def _stored_shares() -> list[tuple]:
    tied_rows = [
        (_timestamp_at(second), name, 1)
        for name in EDGE_CASE_NAMES
        for second in range(-20, -12)
    ]
    boundary_rows = [
        (_timestamp_at(second), "Edge", 1)
        for second in (-86_401, -86_400, -7201, -7200, -3601, -3600, -600, 0, 1)
    ]
    return [
        *tied_rows,
        *boundary_rows,
        (_timestamp_at(-2), "Ada", 3),
        (_timestamp_at(-3), "Heavy", 40),
    ]


def _refresh_ticks() -> list[tuple]:
    return [
        (-index, _timestamp_at(second))
        for index, second in enumerate((29.9, 30, 30.5, 31, 59, 60, 400_030))
    ]


def _edge_case_rows() -> dict[str, list[tuple]]:
    return {
        "track_catalog": _track_catalog(),
        "link_messages": _link_messages(),
        "track_responses": _track_responses(),
        "posts": _posts(),
        "campaign_posts": _posts(),
        "account_labels": [
            (1, _timestamp_at(-90_000), True),
            (2, _timestamp_at(90_000), True),
            (3, _timestamp_at(0), None),
        ],
        "feed_lines": _feed_lines(),
        "stored_shares": _stored_shares(),
        "refresh_ticks": _refresh_ticks(),
        "feed_filters": [
            (
                "a/b=c",
                ["playing now", "NOW", "example playing", "playing qqq"],
                [None, "en"],
            ),
            ("only null", ["now"], [None]),
        ],
    }


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    for name, extra_rows in _edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True)) for row in extra_rows
        ]
        combined = pa.concat_tables(
            [pa.Table.from_pylist(records, table.schema), table]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
