"""Scratch space for intermediate results, on storage that survives executor loss."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tunetally.sources.folders import Folder, OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)

_contexts_with_library = weakref.WeakSet()
_library_lock = threading.Lock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunetally-"))
    return sc.getCheckpointDir()


def _create_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    return OwnedFolder(
        Folder(spark, _get_checkpoint_root(spark))
        / f"tunetally-{label}-{uuid.uuid4().hex}"
    )


def create_work_folder(spark: SparkSession, label: str) -> str:
    """The path of a new, empty folder under the cluster's ``spark.checkpoint.dir``."""
    return _create_owned_folder(spark, label).path


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with _library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            _create_owned_folder(spark, "library") / f"{package_dir.name}-sources.zip"
        )
        zip_path.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified_path())
        _contexts_with_library.add(spark.sparkContext)


def _materialize_to_parquet(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a work folder and read them back, in ``read_session`` or else their own session.

    The result is computed only once, survives executor loss, and has a known size that Spark uses to
    decide whether to broadcast it.
    """
    folder = _create_owned_folder(rows.sparkSession, "rows")
    if (temp_folders := _temp_folders.get()) is not None:
        temp_folders.append(folder)
    return _materialize_to_parquet(rows, folder.path, read_session)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote in the block, so long-running jobs do not accumulate them."""
    folders: list[OwnedFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


class IterationCheckpointer:
    """Checkpoints a job's state after each iteration, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def save(self, state_df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state, and compute the aggregate ``metrics`` over it in the same pass."""
        observation = Observation()
        observed_df = state_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        previous_folder, self._folder = self._folder, _create_owned_folder(
            state_df.sparkSession, "pass"
        )
        checkpointed_df = _materialize_to_parquet(observed_df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the ``with`` block. Lost cache blocks are recomputed from lineage."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
