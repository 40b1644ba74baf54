"""Replay captured traffic through a streaming job in arrival order."""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunetally.sources.folders import Folder
from tunetally.sources.topics import Topic, captured_topic
from tunetally.sources.versions import VersionStore
from tunetally.streaming.queries import every

_ROWS_PER_CORE_AND_STEP = 250_000

# Sentinel in the year 10,007, later than any valid timestamp plus any timeout.
_FAR_FUTURE_EPOCH_SECONDS = 253_650_000_000


@dataclass(frozen=True)
class Capture:
    """Recorded rows and the name of their arrival timestamp column.

    A ``closed`` capture ends with a heartbeat row that has a far-future timestamp and nulls in all other columns.
    This row signals the end of input so that the job flushes its remaining state.
    """

    rows: DataFrame
    arrival: str
    closed: bool = False


class Replay:
    """Split captures into steps at shared arrival-time boundaries and deliver the steps in order.

    Boundaries are chosen to split the first capture into steps of roughly equal size, each small enough for the
    cluster to process as one micro-batch. The steps and the job's checkpoint are stored in ``folder``, which must
    be on a file system with atomic directory renames. A replay in the same folder resumes where the previous one
    stopped, using the previously staged rows.
    """

    def __init__(self, folder: str, *captures: Capture, min_steps: int = 2) -> None:
        self._spark = captures[0].rows.sparkSession
        self._captures = captures
        self.checkpoint = f"{folder}/checkpoint"

        def write_steps(root: Folder) -> None:
            boundaries = self._choose_cuts(captures[0], min_steps)
            for index, capture in enumerate(captures):
                self._in_steps(capture, boundaries).write.partitionBy("step").parquet(
                    (root / f"pending-{index}").path
                )

        self._root = _ensure_staged(Folder(self._spark, folder) / "replay", write_steps)
        self._pending = [
            self._root / f"pending-{index}" for index in range(len(captures))
        ]
        self._delivered = [
            (self._root / f"delivered-{index}").create()
            for index in range(len(captures))
        ]

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per capture. Spark archives processed files to keep file listings small."""
        options = {
            "recursiveFileLookup": True,
            "cleanSource": "archive",
            "sourceArchiveDir": f"{self._root.path}/done",
        }
        return [
            self._spark.readStream.schema(capture.rows.schema)
            .options(**options)
            .parquet(folder.path)
            for capture, folder in zip(self._captures, self._delivered)
        ]

    def topic(self) -> Topic:
        """Return a topic backed by the delivered steps of the first capture."""
        return captured_topic(self._delivered[0].path, recursiveFileLookup="true")

    def deliveries(self) -> Iterator[int]:
        """Deliver the next pending step on each iteration and yield its index."""
        for step in sorted(
            {
                step
                for pending_dir in self._pending
                for step in pending_dir.numbers("step")
            }
        ):
            for pending_dir, delivered_dir in zip(self._pending, self._delivered):
                if (step_dir := pending_dir / f"step={step}").exists():
                    step_dir.move_to(delivered_dir / f"step-{step}")
            yield step

    def run(self, start_job: Callable[..., StreamingQuery], *args, **kwargs) -> None:
        """Start a job with the streams followed by ``args``, and wait for it to process each delivered step."""
        deliveries = self.deliveries()
        next(deliveries, None)
        query = start_job(
            *self.streams(),
            *args,
            checkpoint=self.checkpoint,
            trigger=every(0),
            **kwargs,
        )
        try:
            for _ in itertools.chain([None], deliveries):
                query.processAllAvailable()
                if not query.isActive:
                    raise InterruptedError(
                        "The job was stopped before the end of the replay."
                    )
        finally:
            query.stop()

    def _choose_cuts(self, capture: Capture, min_steps: int) -> list[int]:
        rows_per_step = (
            _ROWS_PER_CORE_AND_STEP * self._spark.sparkContext.defaultParallelism
        )
        num_steps = max(2, min_steps, math.ceil(capture.rows.count() / rows_per_step))
        quantiles = percentile_approx(
            unix_micros(capture.arrival), [i / num_steps for i in range(1, num_steps)]
        )
        return sorted(set(capture.rows.agg(quantiles).first()[0] or [0]))

    def _in_steps(self, capture: Capture, boundaries: list[int]) -> DataFrame:
        """Assign each row to a step. Range partitioning by arrival time caps the file count at tasks plus steps."""
        df = capture.rows
        if capture.closed:
            heartbeat_df = self._spark.range(0, 1, 1, 1).select(
                timestamp_seconds(lit(_FAR_FUTURE_EPOCH_SECONDS))
            )
            df = df.unionByName(
                heartbeat_df.toDF(capture.arrival), allowMissingColumns=True
            )
        step_index = _find_step_index(
            unix_micros(capture.arrival), boundaries, 0, len(boundaries)
        )
        return _partition_by_arrival(df, capture.arrival).withColumn("step", step_index)


def create_backlog_topic(
    folder: str, messages: DataFrame, max_batch_size: int
) -> Topic:
    """Create a topic with all captured messages as its backlog, read in batches of at most ``max_batch_size``.

    The file source reads whole files, so the capture is split into segments of bounded size, once per ``folder``.
    """
    files_per_batch = math.ceil(max_batch_size / _ROWS_PER_CORE_AND_STEP)

    def write_segments(root: Folder) -> None:
        sorted_df = _partition_by_arrival(messages, "appended_at").sortWithinPartitions(
            "appended_at"
        )
        sorted_df.write.option(
            "maxRecordsPerFile", max_batch_size // files_per_batch
        ).parquet((root / "segments").path)

    segments_dir = (
        _ensure_staged(
            Folder(messages.sparkSession, folder) / "backlog", write_segments
        )
        / "segments"
    )
    return captured_topic(segments_dir.path).consumed_with(batch_limit=files_per_batch)


def _partition_by_arrival(df: DataFrame, arrival_col: str) -> DataFrame:
    """Range-partition by arrival time. The first column breaks ties to avoid skew when many rows share a timestamp."""
    return df.repartitionByRange(arrival_col, df.columns[0])


def _ensure_staged(place: Folder, stage_fn: Callable[[Folder], None]) -> Folder:
    """Return the latest fully staged folder, running ``stage_fn`` to populate one if none exists."""
    store = VersionStore(place)
    if store.latest() is None:
        with store.draft() as version:
            stage_fn(store.folder(version))
    return store.latest()


def _find_step_index(
    arrival: Column, boundaries: list[int], first: int, last: int
) -> Column:
    """Build a binary search expression for the step index in [first, last]. Boundaries are inclusive upper bounds."""
    if first == last:
        return lit(first)
    mid = (first + last) // 2
    left = _find_step_index(arrival, boundaries, first, mid)
    right = _find_step_index(arrival, boundaries, mid + 1, last)
    return when(arrival <= boundaries[mid], left).otherwise(right)
