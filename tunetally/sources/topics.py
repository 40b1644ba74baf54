"""Sources and sinks for the feed and the topics between jobs: Kafka, JSON Lines folders, or Parquet captures."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tunetally import schemas
from tunetally.functions.times import to_epoch_seconds, time_literal
from tunetally.sources.folders import Folder
from tunetally.sources.tables import to_glob_pattern, get_batch_size_bytes

EARLIEST, LATEST = "earliest", "latest"

# Default maximum number of Kafka messages per micro-batch.
KAFKA_BATCH_LIMIT = 5_000_000

_KAFKA_SCHEME = "kafka://"

# Number of low bits of a Kafka message ID that hold the partition. The higher bits hold the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class Topic:
    """A Spark data source format with its read options and write options (None if read-only)."""

    source_format: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str] | None
    first_arrival: datetime | None = None

    def consumed_with(
        self,
        source_options: Mapping[str, str] | None = None,
        start: str | datetime = EARLIEST,
        batch_limit: int | None = None,
    ) -> "Topic":
        """Return a copy of the topic with a consumer's ``source_options``, starting position and batch size.

        ``start`` is ``EARLIEST``, an arrival time or, for Kafka only, ``LATEST``. A job with a checkpoint resumes
        from it instead. ``batch_limit`` counts messages for Kafka and files for a folder.
        """
        is_kafka = self.source_format == "kafka"
        options = dict(self.read_options)
        first_arrival = None
        if batch_limit is not None:
            if batch_limit < 1:
                raise ValueError("The batch limit must be at least 1.")
            options["maxOffsetsPerTrigger" if is_kafka else "maxFilesPerTrigger"] = str(
                batch_limit
            )
        if isinstance(start, datetime) and is_kafka:
            options["startingTimestamp"] = str(1000 * to_epoch_seconds(start))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        elif isinstance(start, datetime):
            first_arrival = start
        elif is_kafka:
            options["startingOffsets"] = start
        elif start != EARLIEST:
            raise ValueError(
                "A folder is read from its earliest message or from a time."
            )
        return replace(
            self,
            read_options=options | dict(source_options or {}),
            first_arrival=first_arrival,
        )


def folder_topic(path: str, **read_options: str) -> Topic:
    """Return a topic backed by a folder of text files with one message per line.

    Write to it from either a single stream or batch jobs, not both: once a stream has written there, Spark
    reads only the files committed by that stream.
    """
    return Topic("text", {"path": path, **read_options}, {"path": path})


def kafka_topic(servers: str, name: str, **read_options: str) -> Topic:
    """Return a topic backed by Kafka. Requires Spark's Kafka connector on the classpath."""
    connection = {"kafka.bootstrap.servers": servers}
    defaults = {
        "subscribe": name,
        "startingOffsets": EARLIEST,
        "maxOffsetsPerTrigger": str(KAFKA_BATCH_LIMIT),
    }
    return Topic(
        "kafka", connection | defaults | read_options, {**connection, "topic": name}
    )


def captured_topic(path: str, **read_options: str) -> Topic:
    """Return a read-only topic backed by a Parquet file or folder of messages with their IDs and arrival times."""
    return Topic("parquet", {"path": path, **read_options}, None)


def resolve_topic(address: str) -> Topic:
    """Resolve a ``kafka://host:port/name`` URI, a ``*.parquet`` capture or a folder path to a topic."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {address}")
        return kafka_topic(servers, name)
    return (
        captured_topic(address)
        if address.rstrip("/").endswith(".parquet")
        else folder_topic(address)
    )


def read_messages(
    spark: SparkSession, topic: Topic, streaming: bool = False
) -> DataFrame:
    """Read a topic's link messages: ``message_id`` (null for folder topics), ``appended_at`` and ``value``."""
    return _read_topic(spark, topic, schemas.LINK_MESSAGES, streaming)


def read_posts(spark: SparkSession, feed: Topic, streaming: bool = False) -> DataFrame:
    """Read the feed's raw lines: ``line_id`` (null for folder topics), ``received_at`` and ``value``."""
    return _read_topic(spark, feed, schemas.FEED_LINES, streaming)


def write_messages(messages: DataFrame, topic: Topic) -> None:
    """Append each ``value`` to the topic as a message without a key."""
    messages.select("value").write.mode("append").format(topic.source_format).options(
        **_get_write_options(topic)
    ).save()


def create_message_writer(messages: DataFrame, topic: Topic) -> DataStreamWriter:
    """Create the streaming equivalent of ``write_messages``: exactly-once for folders, at-least-once for Kafka."""
    return (
        messages.select("value")
        .writeStream.format(topic.source_format)
        .options(**_get_write_options(topic))
    )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Extract the message ID, arrival time and string value from Spark's Kafka source records."""
    message_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    parsed_df = records.select(message_id, "timestamp", col("value").cast("string"))
    return parsed_df.toDF(*schemas.LINK_MESSAGES.names)


def _get_write_options(topic: Topic) -> Mapping[str, str]:
    if topic.write_options is None:
        raise ValueError("A captured topic is read-only.")
    return topic.write_options


def _read_topic(
    spark: SparkSession, topic: Topic, schema: StructType, streaming: bool
) -> DataFrame:
    df = _load_source(spark, topic, schema, streaming)
    arrival_time = col(schema.names[1])
    return (
        df.filter(arrival_time >= time_literal(topic.first_arrival))
        if topic.first_arrival
        else df
    )


def _load_source(
    spark: SparkSession, topic: Topic, schema: StructType, streaming: bool
) -> DataFrame:
    reader = (spark.readStream if streaming else spark.read).format(topic.source_format)
    if topic.source_format == "kafka":
        return parse_kafka_records(reader.load(**topic.read_options)).toDF(
            *schema.names
        )
    if streaming and "maxFilesPerTrigger" not in topic.read_options:
        reader = reader.option("maxBytesPerTrigger", get_batch_size_bytes(spark))
    path = topic.read_options["path"]
    if topic.source_format == "text":
        if streaming:
            # The folder may not exist yet if the consumer starts before the producer.
            Folder(spark, path).create()
        lines_df = reader.load(**topic.read_options)
        arrival_time = col("_metadata.file_modification_time")
        return lines_df.select(lit(None).cast("long"), arrival_time, "value").toDF(
            *schema.names
        )
    return reader.schema(schema).load(
        **{**topic.read_options, "path": to_glob_pattern(path)}
    )
