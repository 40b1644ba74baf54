"""Explicit schemas for all data the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ENTITIES_TYPE = record(urls=ArrayType(record(expanded_url=STRING)))
CREDITS_TYPE = ArrayType(record(id=STRING, name=STRING))

# JSON documents.
FEED_DOCUMENT = record(
    id=LONG,
    user=record(id=LONG),
    parent_id=LONG,
    created_at=STRING,
    text=STRING,
    lang=STRING,
    entities=ENTITIES_TYPE,
    limit=record(missed=LONG),
)
LINK_DOCUMENT = record(created_at=STRING, expanded_url=STRING)
TRACK_DOCUMENT = record(name=STRING, artists=CREDITS_TYPE)

# Tables.
FEED_LINES = record(line_id=LONG, received_at=TIMESTAMP, value=STRING)
FEED_FILTERS = record(
    topic=STRING, phrases=ArrayType(STRING), languages=ArrayType(STRING)
)
POSTS = record(
    post_id=LONG,
    user_id=LONG,
    parent_id=LONG,
    created_at=STRING,
    text=STRING,
    lang=STRING,
    entities=ENTITIES_TYPE,
)
LINK_MESSAGES = record(message_id=LONG, appended_at=TIMESTAMP, value=STRING)
TRACK_CATALOG = record(track_id=STRING, title=STRING, artists=CREDITS_TYPE)
TRACK_RESPONSES = record(
    response_id=LONG, track_id=STRING, fetched_at=TIMESTAMP, status=INT, body=STRING
)
SHARES = record(created_at=TIMESTAMP, artist=STRING, count=INT)
ACCOUNT_LABELS = record(user_id=LONG, labelled_at=TIMESTAMP, automated=BooleanType())
REFRESH_TICKS = record(tick_id=LONG, tick_at=TIMESTAMP)
