"""Parsing raw feed lines into posts, and converting posts into link messages."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    col,
    explode,
    get,
    length,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from tunetally import schemas
from tunetally.functions.lists import entry_count
from tunetally.functions.times import parse_created_at
from tunetally.functions.urls import first_url
from tunetally.functions.words import (
    has_phrase,
    extract_post_words,
    host_ends_with_phrase,
    words,
)
from tunetally.operators.decoding import with_columns_evaluated_once, decode_json
from tunetally.settings import LANGUAGES, PHRASES

POST = "post"
NOTICE = "notice"
BLANK = "blank"
CORRUPT = "corrupt"


def decode_posts(lines: DataFrame) -> DataFrame:
    """Parse each line's JSON ``value`` into columns and classify the line by ``kind``.

    A line is a blank keep-alive, a corrupt record, a source notice (which has no ID and may report a count of
    ``missed`` posts), or a post. The parsed fields are null for blank and corrupt lines.
    """
    document = col("document")
    kind = (
        when(document["id"].isNotNull(), POST)
        .when(document.isNotNull(), NOTICE)
        .when(col("value").rlike(r"\A[ \t\r\n]*\z"), BLANK)
        .otherwise(CORRUPT)
    )
    return decode_json(lines, "value", schemas.FEED_DOCUMENT).select(
        *lines.columns,
        kind.alias("kind"),
        document["id"].alias("post_id"),
        document["user"]["id"].alias("user_id"),
        *(
            document[name].alias(name)
            for name in ("parent_id", "created_at", "text", "lang", "entities")
        ),
        document["limit"]["missed"].alias("missed"),
    )


def describe_lines(decoded_lines: DataFrame) -> DataFrame:
    """Return one typed row per decoded line, with the main fields of a post or the raw text of a corrupt line."""
    post_fields = {
        "post_id": col("post_id"),
        "user_id": col("user_id"),
        "created_at": parse_created_at(col("created_at")),
        "text": col("text"),
        "lang": col("lang"),
        "url_count": entry_count(col("entities.urls")),
        "first_url": first_url(col("entities")),
    }
    return decoded_lines.select(
        "line_id",
        "kind",
        *(
            when(col("kind") == POST, value).alias(name)
            for name, value in post_fields.items()
        ),
        when(col("kind") == CORRUPT, col("value")).alias("corrupt_record"),
    )


def flag_keywords(posts: DataFrame, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Add a ``has_keywords`` flag, true if the text and URLs together contain every word of at least one phrase."""
    url = first_url(col("entities"))
    host_matches = reduce(
        operator.or_,
        (host_ends_with_phrase(url, phrase) for phrase in phrases),
        lit(False),
    )
    tokenized = posts.withColumn(
        "words", when(~host_matches, extract_post_words(col("text"), col("entities")))
    )
    phrase_matches = (
        has_phrase(col("words"), words(lit(phrase))) for phrase in phrases
    )
    has_keywords = reduce(operator.or_, phrase_matches, col("words").isNull())
    return with_columns_evaluated_once(tokenized, has_keywords=has_keywords).drop(
        "words"
    )


def filter_keywords(posts: DataFrame, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Keep posts that match a phrase, ignoring word order and case."""
    return flag_keywords(posts, phrases).filter("has_keywords").drop("has_keywords")


def is_in_language(languages: Sequence[str] | None) -> Column:
    """Check whether ``lang`` exactly matches one of the language codes. All posts pass if no codes are given."""
    return col("lang").isin(list(languages)) if languages else lit(True)


def filter_language(
    posts: DataFrame, languages: Sequence[str] | None = LANGUAGES
) -> DataFrame:
    """Keep posts in one of the given languages."""
    return posts.filter(is_in_language(languages))


def has_url() -> Column:
    """Check whether the post has a URL entry, even a null one."""
    return entry_count(col("entities.urls")) > 0


def filter_has_url(posts: DataFrame) -> DataFrame:
    """Keep posts that have a URL entry."""
    return posts.filter(has_url())


def select_posts(
    posts: DataFrame,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
) -> DataFrame:
    """Select posts to publish by language, URL and keywords. Cheap filters run first to reduce text matching."""
    return filter_keywords(filter_has_url(filter_language(posts, languages)), phrases)


def project_first_url(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project posts to links, selecting ``passthrough_cols``, the raw ``created_at`` string and the first URL."""
    return posts.select(
        *passthrough_cols,
        "created_at",
        first_url(col("entities")).alias("expanded_url"),
    )


def encode_links(links: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each link to a JSON ``value``, including both fields even if they are null."""
    message = to_json(
        struct(*schemas.LINK_DOCUMENT.names), {"ignoreNullFields": "false"}
    )
    return links.select(*passthrough_cols, message.alias("value"))


def route_posts(posts: DataFrame, topic_filters: DataFrame) -> DataFrame:
    """Return one link per (post, ``topic``) pair where the post matches the topic's phrases and languages.

    To avoid a cross join, an inverted index keys each phrase by its longest word, and a post joins only
    to topics indexed by one of its own words. If several phrases of a topic match, only the first match
    is kept, so deduplication needs no shuffle.
    """

    def build_index_entry(phrase: Column) -> Column:
        words_with_length = transform(
            words(phrase), lambda word: struct(length(word), word.alias("word"))
        )
        return struct(
            words(phrase).alias("words"),
            array_max(words_with_length)["word"].alias("word"),
        )

    keyed_filters = topic_filters.select(
        "topic", "languages", transform("phrases", build_index_entry).alias("phrases")
    )
    inverted_index = keyed_filters.withColumn(
        "word", explode(array_distinct("phrases.word"))
    )

    tokenized = with_columns_evaluated_once(
        filter_has_url(posts), words=extract_post_words(col("text"), col("entities"))
    )
    links = project_first_url(tokenized, "post_id", "lang", "words")
    candidates = links.withColumn("word", explode(array_distinct("words"))).join(
        inverted_index, "word"
    )

    language_matches = (entry_count(col("languages")) == 0) | array_contains(
        "languages", col("lang")
    )
    first_match = get(
        F.filter("phrases", lambda phrase: has_phrase(col("words"), phrase["words"])), 0
    )
    return (
        with_columns_evaluated_once(
            candidates.filter(language_matches),
            claimed=first_match["word"] == col("word"),
        )
        .filter("claimed")
        .select("topic", "post_id", "created_at", "expanded_url")
    )
