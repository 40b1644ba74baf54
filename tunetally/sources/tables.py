"""Readers for the input tables, stored as ``<name>.parquet`` files or folders under one root folder."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from tunetally import schemas
from tunetally.functions.times import HOUR, period_index

SCHEMAS = {
    "feed_lines": schemas.FEED_LINES,
    "feed_filters": schemas.FEED_FILTERS,
    "posts": schemas.POSTS,
    "link_messages": schemas.LINK_MESSAGES,
    "track_catalog": schemas.TRACK_CATALOG,
    "track_responses": schemas.TRACK_RESPONSES,
    "stored_shares": schemas.SHARES,
    "refresh_ticks": schemas.REFRESH_TICKS,
    "campaign_posts": schemas.POSTS,
    "account_labels": schemas.ACCOUNT_LABELS,
}

# Input bytes per core in one micro-batch when processing a backlog of files.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def get_batch_size_bytes(spark: SparkSession) -> int:
    """Return the input size of one micro-batch for a stream that is processing a backlog."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def to_glob_pattern(path: str) -> str:
    """Return a glob that matches only ``path``. File streams accept a single file only in this form."""
    return re.sub(r"([^/]+)/*\Z", r"{\1}", str(path))


class Tables:
    """Reads the tables in ``folder`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a stream, in no particular order and without copying them."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", get_batch_size_bytes(self.spark)
        )
        return reader.parquet(to_glob_pattern(self.path(name)))

    def stored_hours(self, hours: Collection[int]) -> DataFrame:
        """Read the stored shares for the given epoch hours. The time range filter is pushed down to the scan."""
        first_hour = min(hours, default=0)
        last_hour = max(hours, default=0)
        start, end = (
            timestamp_seconds(lit(hour * HOUR)) for hour in (first_hour, last_hour + 1)
        )
        in_range_df = self.stored_shares.filter(col("created_at").between(start, end))
        return in_range_df.filter(period_index("created_at", HOUR).isin(list(hours)))

    @property
    def feed_lines(self) -> DataFrame:
        """The raw live feed, with one JSON string per row."""
        return self.read("feed_lines")

    @property
    def feed_filters(self) -> DataFrame:
        """The phrase and language filters for each topic."""
        return self.read("feed_filters")

    @property
    def posts(self) -> DataFrame:
        """The archive of decoded posts. Rows with the same ``post_id`` are duplicates."""
        return self.read("posts")

    @property
    def link_messages(self) -> DataFrame:
        """A capture of the topic that the ingest job reads."""
        return self.read("link_messages")

    @property
    def track_catalog(self) -> DataFrame:
        """Title and credits of each track."""
        return self.read("track_catalog")

    @property
    def track_responses(self) -> DataFrame:
        """The log of calls to the metadata service."""
        return self.read("track_responses")

    @property
    def stored_shares(self) -> DataFrame:
        """A copy of the share table."""
        return self.read("stored_shares")

    @property
    def refresh_ticks(self) -> DataFrame:
        """Refresh timer ticks from open dashboards."""
        return self.read("refresh_ticks")

    @property
    def campaign_posts(self) -> DataFrame:
        """An additional archive of posts with a high volume of automated promotion."""
        return self.read("campaign_posts")

    @property
    def account_labels(self) -> DataFrame:
        """Moderator labels for a subset of the accounts in ``campaign_posts``."""
        return self.read("account_labels")
