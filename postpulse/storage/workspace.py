"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import is_local
from postpulse.storage.files import FolderAllocator

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="postpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def allocate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path like `allocate_folder`, and delete the folder on exit."""
    allocator = FolderAllocator(spark)
    try:
        yield allocator.new(f"{get_shared_folder(spark)}/{purpose}")
    finally:
        allocator.remove_all()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to Parquet and reload it, truncating lineage with accurate size statistics.

    A `checkpoint` inherits its size estimate from its query plan. In an iterative self-join,
    the number of digits in that estimate doubles with each iteration until planning stalls.
    """
    return _write_and_reload(rows, allocate_folder(rows.sparkSession, purpose))


class IterationStateTable:
    """Stores an iterative job's state like `materialize`, retaining only the latest iteration."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._prefix = f"{get_shared_folder(spark)}/{purpose}"
        self._own = FolderAllocator(spark)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state. Earlier states can no longer be read."""
        folder = self._own.new(self._prefix)
        state = _write_and_reload(rows, folder)
        self._own.remove_older_than(folder)
        return state


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
