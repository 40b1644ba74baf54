"""Helpers for starting streaming queries and persisting state between micro-batches."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tunetally.session import STREAM_SETTINGS, configured, apply_default_settings
from tunetally.settings import BATCH_SECONDS
from tunetally.sources.folders import Folder, OwnedFolder
from tunetally.sources.keyed_table import create_empty_df
from tunetally.sources.versions import VersionStore
from tunetally.sources.workspace import short_lived_results

Trigger = Mapping[str, bool | str]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config at startup, so queries with their own overrides must start one at a time.
_query_start_lock = threading.Lock()


def every(seconds: int) -> Trigger:
    """Return a processing-time trigger that runs a batch at the given interval until the query is stopped."""
    return {"processingTime": f"{seconds} seconds"}


LIVE_TRIGGER = every(BATCH_SECONDS)

# Process all available data, then stop.
CATCH_UP_TRIGGER: Trigger = {"availableNow": True}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    emits_on_expiry: bool = False,
) -> StreamingQuery:
    """Start a streaming query that saves its progress under ``checkpoint``.

    Set ``emits_on_expiry`` if the query emits rows on state eviction, to run no-data batches as the watermark advances.
    State cannot be repartitioned later, so shuffle partitions default to one per core unless set in the session.
    """
    apply_default_settings(spark, STREAM_SETTINGS)
    with _query_start_lock, configured(spark, _query_settings(spark, emits_on_expiry)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch and its id. It must be idempotent; if it raises, the query fails."""

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            batch_handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return start(stream.sparkSession, writer, checkpoint, trigger)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def partition_and_sort_for_join(df: DataFrame, join_key: str) -> DataFrame:
    """Repartition and sort by ``join_key`` so that, once cached, the result needs no shuffle in per-batch joins."""
    num_partitions = int(
        _query_settings(df.sparkSession, emits_on_expiry=False)[_SHUFFLE_PARTITIONS_KEY]
    )
    return df.repartition(num_partitions, join_key).sortWithinPartitions(join_key)


def get_max_timestamps(df: DataFrame, *columns: str) -> list[Column]:
    """Return the maximum of each timestamp column as a literal, which is null if the column has no values."""
    max_micros = df.agg(*(F.max(unix_micros(column)) for column in columns)).first()
    return [timestamp_micros(lit(micros).cast("long")) for micros in max_micros]


def get_unique_batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across retries and unique across checkpoints."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


class BatchStateTable:
    """State persisted between micro-batches, stored alongside the query's checkpoint.

    Intended for jobs whose state for a single key can be very large: a regular table can be pre-aggregated and
    split across tasks, whereas a state store sends all of a key's rows to one task. A retried batch starts from
    the same state as its first attempt.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, schema: StructType
    ) -> None:
        self._root = Folder(spark, checkpoint) / "carried"
        self._schema = schema
        self._own: dict[int, OwnedFolder] = {}

    def load(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch_id == 0:
            return create_empty_df(self._root.spark, self._schema)
        return VersionStore(self._root / f"batch={batch_id - 1}").read(self._schema)

    def is_saved(self, batch_id: int) -> bool:
        """Return whether an earlier attempt at this batch already saved its state."""
        return VersionStore(self._root / f"batch={batch_id}").latest() is not None

    def save(self, df: DataFrame, batch_id: int) -> None:
        folder = self._root / f"batch={batch_id}"
        if not folder.exists():
            self._own[batch_id] = OwnedFolder(folder)
        VersionStore(folder).write(df.select(*self._schema.names))
        if expired_folder := self._own.pop(batch_id - 2, None):
            expired_folder.remove()


def _query_settings(
    spark: SparkSession, emits_on_expiry: bool
) -> dict[str, str | bool]:
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: num_partitions,
        "spark.sql.streaming.noDataMicroBatches.enabled": emits_on_expiry,
    }
