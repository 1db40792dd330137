"""Intermediate results, written to the cluster's shared folder so that they survive executor loss.

This is the only module that deletes anything, and it only deletes folders that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.folders import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


class _ScratchFolder(Folder):
    """A uniquely named temporary folder that this process creates and can safely delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/ledgerloom-{uuid.uuid4().hex}"
        )
        self.make()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.conf.get("spark.master")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_location(spark: SparkSession, name: str) -> str:
    """Return an unused temporary path.

    It is deleted when the enclosing ``scratch_scope`` exits, or at Spark shutdown if there is none.
    """
    folder = _ScratchFolder(spark)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return f"{folder.location}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit.

    Use it around a job or micro-batch whose results are all written elsewhere.
    """
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back, using ``spark`` if given.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result.
    """
    spark = spark or df.sparkSession
    location = scratch_location(spark, "rows")
    df.write.option("maxRecordsPerFile", 0).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
