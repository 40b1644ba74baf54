"""Shared CTEs and expressions for the jobs' SQL definitions. Timestamps are timezone-naive UTC."""

QUERY_DATE = "TIMESTAMP '2024-03-01 20:20:30'"
WINDOW_END = "TIMESTAMP '2024-03-01 20:20:00'"
IN_LAST_HOUR = f"created_at BETWEEN {WINDOW_END} - INTERVAL 1 HOUR AND {WINDOW_END}"
IN_TICK_WINDOW = (
    "created_at BETWEEN as_of - INTERVAL 3630 SECOND AND as_of - INTERVAL 30 SECOND"
)
HAS_KEYWORDS = "list_has_all(words, ['tunewick', 'example'])"


def rank_by(order_by: str = "total_count DESC, artist", per: str = "") -> str:
    """Build a ``row_number()`` expression aliased as ``rank``, optionally partitioned by ``per``."""
    return f"row_number() OVER ({per and 'PARTITION BY ' + per} ORDER BY {order_by})::INT AS rank"


def ticks_after(table: str, step_seconds: int) -> str:
    """Build a subquery of ``as_of`` ticks, ``step_seconds`` apart, over hours whose windows may contain the rows."""
    return f"""(
        SELECT DISTINCT unnest(range(hour, hour + INTERVAL 3 HOUR, INTERVAL {step_seconds} SECOND)) AS as_of
        FROM (SELECT DISTINCT date_trunc('hour', created_at) AS hour FROM {table}))"""


def words_of(text: str) -> str:
    return rf"[lower(word) FOR word IN regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+')]"


def track_id_of(url: str) -> str:
    return f"regexp_extract_all({url}, 'track/([^.?]*)', 1)[1]"


def _parse_timestamp(text: str) -> str:
    time_re = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return rf"""CASE
        WHEN regexp_full_match({text}, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] \d\d {time_re} [+-]\d{{4}} \d{{4}}')
            THEN try_strptime({text}[5:], '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]{time_re}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_strptime(
                {text}[:10] || {text}[12:19] || coalesce(regexp_extract_all({text}, '[+-]\d\d:\d\d$')[1], '+00'),
                '%Y-%m-%d%H:%M:%S%z') AT TIME ZONE 'UTC'
        END"""


def _validated_json(
    text: str, strings: str, numbers: str = "", objects: str = "", lists: str = ""
) -> str:
    """Build SQL that casts ``text`` to JSON if it is an object with the expected type at each path, else NULL."""
    allowed_types = {
        strings: "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'",
        numbers: "'BIGINT', 'UBIGINT'",
        objects: "'OBJECT'",
        lists: "'ARRAY'",
    }
    checks = [f"json_type({text}) = 'OBJECT'"]
    for paths, types in allowed_types.items():
        for path in paths.split():
            type_expr = f"json_type({text}, '$.{path}')"
            checks.append(
                f"list_has_all(['NULL', {types}], {type_expr if '*' in path else f'[{type_expr}]'})"
            )
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN {' AND '.join(checks)} THEN {text}::JSON END END"


_LINK_JSON = _validated_json("value", strings="created_at expanded_url")
_TRACK_JSON = _validated_json(
    "body",
    strings="name artists[*].id artists[*].name",
    objects="artists[*]",
    lists="artists",
)
_POST_JSON = _validated_json(
    "value",
    strings="created_at text lang entities.urls[*].expanded_url",
    numbers="id parent_id user.id limit.missed",
    objects="user entities limit entities.urls[*]",
    lists="entities.urls",
)
_POST_DERIVED_COLUMNS = f"""
    urls[1] AS expanded_url,
    coalesce(len(urls), 0)::INT AS url_count,
    {track_id_of("urls[1]")} AS track_id,
    {_parse_timestamp("time_text")} AS created_at,
    {words_of("concat_ws(' ', text, array_to_string(urls, ' '))")} AS words"""


def _read_posts(table: str) -> str:
    return f"""
    SELECT *, {_POST_DERIVED_COLUMNS}
    FROM (
        SELECT post_id, user_id, parent_id, created_at AS time_text, text, lang,
            [entry.expanded_url FOR entry IN entities.urls] AS urls
        FROM {table})"""


COMMON_CTES = rf"""
WITH RECURSIVE
store AS (SELECT created_at AT TIME ZONE 'UTC' AS created_at, artist, count FROM stored_shares),
tick_seconds AS (SELECT DISTINCT date_trunc('second', tick_at AT TIME ZONE 'UTC') AS as_of FROM refresh_ticks),
tracks AS (SELECT *, artists[1].name AS artist, true AS listed FROM track_catalog),
answers AS (
    SELECT response_id, track_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, doc ->> 'name' AS title,
        from_json(doc -> 'artists', '[{{"id": "VARCHAR", "name": "VARCHAR"}}]') AS artists,
        doc ->> '$.artists[0].name' AS artist
    FROM (SELECT *, {_TRACK_JSON} AS doc FROM track_responses) WHERE status = 200 AND doc IS NOT NULL),
latest_answers AS (
    FROM answers QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1),
links AS (
    SELECT *, {track_id_of("expanded_url")} AS track_id, {_parse_timestamp("time_text")} AS created_at
    FROM (
        SELECT message_id, appended_at AT TIME ZONE 'UTC' AS appended_at, doc IS NOT NULL AS readable,
            doc ->> 'created_at' AS time_text, doc ->> 'expanded_url' AS expanded_url
        FROM (SELECT *, {_LINK_JSON} AS doc FROM link_messages))),
link_shares AS (FROM links JOIN tracks USING (track_id) WHERE artist IS NOT NULL AND created_at IS NOT NULL),
timely_shares AS (FROM link_shares WHERE appended_at <= created_at + INTERVAL 3630 SECOND),
feed AS (
    SELECT *, {_POST_DERIVED_COLUMNS}
    FROM (
        SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, value, doc IS NOT NULL AS readable,
            (doc ->> 'id')::BIGINT AS post_id, (doc ->> '$.user.id')::BIGINT AS user_id,
            (doc ->> '$.limit.missed')::BIGINT AS missed,
            doc ->> 'created_at' AS time_text, doc ->> 'text' AS text, doc ->> 'lang' AS lang,
            [json_extract_string(entry, 'expanded_url') FOR entry IN json_extract(doc, '$.entities.urls[*]')] AS urls,
            CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'blank' WHEN doc IS NULL THEN 'corrupt'
                WHEN post_id IS NULL THEN 'notice' ELSE 'post' END AS kind
        FROM (SELECT *, {_POST_JSON} AS doc FROM feed_lines))),
archive AS ({_read_posts("posts")}),
campaign AS ({_read_posts("campaign_posts")}),
post_shares AS (FROM archive JOIN tracks USING (track_id) WHERE artist IS NOT NULL AND created_at IS NOT NULL),
account_posts AS (
    SELECT DISTINCT post_id, user_id, parent_id, artist, created_at FROM post_shares WHERE user_id IS NOT NULL)"""
