"""Running NumPy code in Spark tasks, on Arrow batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunetally.llm.arrays import iter_slices
from tunetally.session import configured, apply_default_settings
from tunetally.sources.workspace import materialize, distribute_library

# A batch of text takes some dozen times its size while it is worked on, so Spark's default of 64 MB is too much.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_MATERIALIZE_CONF = {
    # Free the shuffle files behind stored rows at once, instead of at some later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # What a task combines before a shuffle can depend on the order of its input. Should a task that is run again
    # send something else, the two attempts must not be mixed.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": True,
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": True,
}

# Partial sums travel in slices of this many numbers, and a task adds up this many of one slice.
_SLICE_SIZE = 2**16
_FAN_IN = 128


def sanitize_utf8(column: str = "text") -> Column:
    """A text column in which bytes that are not UTF-8 have become replacement characters."""
    return make_valid_utf8(col(column).cast("string"))


def add_columns(
    rows: DataFrame, function: Callable[..., Iterable], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns of ``schema``, without a shuffle. Only the ``inputs`` are sent to Python.

    ``function`` takes one Arrow array for each input and returns one array or list for each new column.
    """
    _configure_session(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def as_struct(arrays: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
        columns = zip(
            function(*arrays) if isinstance(arrays, tuple) else function(arrays),
            fields,
            strict=True,
        )
        return pa.StructArray.from_arrays(
            [_to_arrow_array(column, field) for column, field in columns], fields=fields
        )

    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(as_struct, batches)
        _release_memory()

    run_task.__name__ = function.__name__
    result = arrow_udf(run_task, struct)(*inputs)
    return rows.withColumns({name: result[name] for name in struct.names})


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``function`` yields one array or list for each column of ``schema``."""
    _configure_session(rows.sparkSession)
    fields = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def as_batch(columns: Iterable) -> pa.RecordBatch:
        return pa.record_batch(
            [_to_arrow_array(*pair) for pair in zip(columns, fields, strict=True)],
            schema=fields,
        )

    def run_task(batches):
        yield from map(as_batch, function(batches))
        _release_memory()

    run_task.__name__ = function.__name__
    return rows.mapInArrow(run_task, schema)


def store(rows: DataFrame) -> DataFrame:
    """``materialize`` rows under ``spark.checkpoint.dir``, where they outlive any executor."""
    with configured(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def sum_over_texts(
    docs: DataFrame, add: Callable[[pa.Array, np.ndarray], None], zero: np.ndarray
) -> np.ndarray:
    """An array shaped like ``zero`` to which ``add(texts, total)`` has been applied for all batches of texts.

    The tasks' sums are added up in a tree and slice by slice, so the caller receives a single copy.
    """
    shape, dtype = zero.shape, zero.dtype
    schema = "slice int, task int, numbers binary"

    def partial_sum(batches):
        total = np.zeros(shape, dtype)
        for batch in batches:
            add(batch["text"], total)
        for number, part in enumerate(iter_slices(total.size, _SLICE_SIZE)):
            yield [number], [TaskContext.get().partitionId()], [
                total.ravel()[part].tobytes()
            ]

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(numbers.as_buffer(), dtype)
            for numbers in parts.sort_by("task")["numbers"]
        )
        return parts.slice(0, 1).set_column(2, "numbers", pa.array([total.tobytes()]))

    texts = docs.select(sanitize_utf8().alias("text"))
    # A task's sum has a fixed size, so tasks take several input splits each.
    tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        texts.rdd.getNumPartitions() // 4,
    )
    sums = map_batches(texts.coalesce(tasks), partial_sum, schema)
    while tasks > 1:
        sums = sums.withColumn("task", (col("task") / _FAN_IN).cast("int"))
        sums = sums.groupBy("slice", "task").applyInArrow(merge, schema)
        tasks = -(-tasks // _FAN_IN)
    numbers = b"".join(sums.toArrow().sort_by("slice")["numbers"].to_pylist())
    return np.frombuffer(numbers, dtype).reshape(shape) if numbers else zero


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _to_arrow_array(column, field: pa.Field) -> pa.Array:
    return (
        column.cast(field.type)
        if isinstance(column, pa.Array)
        else pa.array(column, field.type)
    )


def _release_memory() -> None:
    """Spark keeps Python workers for later tasks. Left alone, their allocators would hold on to each task's peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _configure_session(spark: SparkSession) -> None:
    """Ask for small batches, and send the library to the executors, which need not have it installed."""
    apply_default_settings(spark, _SMALL_BATCH_CONF)
    distribute_library(spark)
