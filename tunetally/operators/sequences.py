"""Skew-resistant operators for ordered data that avoid sending all rows of a key to one task.

A window partitioned only by key sorts that key's rows in a single task. These operators split the sequence into
chunks, process them independently, and combine the results using only one or two summary rows per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tunetally.functions.times import HOUR, period_index
from tunetally.operators.joins import skew_join
from tunetally.sources.workspace import materialize

Aggregate = Callable[[Column | str], Column]

_AS_OF_CHUNK_SECONDS = 10


def running_total(
    rows: DataFrame, value_col: str, keys: Sequence[str], chunk: Column, order: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value_col`` per key, ordered by ``chunk`` and then ``order``."""
    return _compute_running_aggregate(rows, F.sum, value_col, keys, chunk, order)


def nearest_event(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """As-of join ``events`` to ``rows`` on ``key``. Add an ``event`` struct with the latest event at or before
    the row's time, or the earliest at or after it if ``forward`` is set. Unmatched rows get null.

    Ties between events with the same timestamp are broken by their other columns. ``rows`` is read twice.
    """
    aggregate, direction = (F.min, -1) if forward else (F.max, 1)
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    event_structs = events.select(
        key,
        col(event_time).alias(row_time),
        struct(event_time, *payload_cols).alias("event"),
    )
    timeline = materialize(
        event_structs.unionByName(rows.select(key, row_time), allowMissingColumns=True)
        .groupBy(key, row_time)
        .agg(aggregate("event").alias("event"))
    )
    chunk = period_index(row_time, _AS_OF_CHUNK_SECONDS) * direction
    order = unix_micros(row_time) * direction
    filled = _compute_running_aggregate(
        timeline, aggregate, "event", [key], chunk, order
    )
    matches = filled.select(key, row_time, col("running").alias("event")).filter(
        col("event").isNotNull()
    )
    return skew_join(rows, matches, [key, row_time], "left")


def collapse_runs(
    rows: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    same: Sequence[str] = (),
    max_step_seconds: int | None = None,
    measures: Mapping[str, Aggregate] | None = None,
    chunk_seconds: int = HOUR,
) -> DataFrame:
    """Collapse each key's consecutive rows into one row per run (gaps and islands). A run continues while the
    ``same`` columns match and gaps are at most ``max_step_seconds``. Timestamps must be unique within a key.

    Returns the keys, the ``same`` columns, ``first``, ``last``, ``length``, ``next_first`` (the start of the
    key's next run) and each of the ``measures``, which map a column to ``F.sum``, ``F.min`` or ``F.max``.
    """
    measures = {"first": F.min, "last": F.max, "length": F.sum, **(measures or {})}

    def merge_runs(
        runs: DataFrame, partition_col: str, across_chunks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("first")
        continues_run = lag("last").over(window).isNotNull()
        for name in same:
            continues_run &= lag(name).over(window).eqNullSafe(col(name))
        if max_step_seconds is not None:
            continues_run &= (
                unix_seconds("first") - unix_seconds(lag("last").over(window))
                <= max_step_seconds
            )
        if across_chunks:
            continues_run &= lag("chunk").over(window) != col("chunk")
        flagged = runs.withColumns(
            {
                "starts": (~continues_run).cast("int"),
                "next_first": coalesce("next_first", lead("first").over(window)),
            }
        )
        return (
            flagged.withColumn("run", F.sum("starts").over(window))
            .groupBy(*keys, partition_col, "run", *same)
            .agg(
                max_by("next_first", "first").alias("next_first"),
                *(aggregate(name).alias(name) for name, aggregate in measures.items()),
            )
        )

    single_row_runs = rows.withColumns(
        {
            "first": col(time_col),
            "last": col(time_col),
            "length": lit(1),
            "next_first": lit(None).cast("timestamp"),
            "chunk": period_index(time_col, chunk_seconds),
        }
    )
    chunk_runs = merge_runs(single_row_runs, "chunk", across_chunks=False)
    # Only a chunk's first and last runs can cross its boundaries, so only those share a partition across chunks.
    is_interior = (col("run") > 1) & col("next_first").isNotNull()
    merged_runs = merge_runs(
        chunk_runs.withColumn("scope", when(is_interior, col("chunk"))),
        "scope",
        across_chunks=True,
    )
    return merged_runs.drop("scope", "run")


def _compute_running_aggregate(
    rows: DataFrame,
    aggregate: Aggregate,
    value_col: str,
    keys: Sequence[str],
    chunk: Column,
    order: Column,
) -> DataFrame:
    """Add a ``running`` aggregate per key, seeding each chunk with one row that aggregates all preceding chunks."""
    partition_cols = [*keys, "chunk"]
    chunked = rows.withColumns({"chunk": chunk, "is_seed": lit(False)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        chunked.groupBy(*partition_cols)
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *partition_cols,
            aggregate(value_col).over(preceding_window).alias(value_col),
            lit(True).alias("is_seed"),
        )
        .filter(col(value_col).isNotNull())
    )
    chunk_window = Window.partitionBy(*partition_cols).orderBy(desc("is_seed"), order)
    running = aggregate(value_col).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seeded = chunked.unionByName(seeds, allowMissingColumns=True).withColumn(
        "running", running
    )
    return seeded.filter(~col("is_seed")).select(*rows.columns, "running")
