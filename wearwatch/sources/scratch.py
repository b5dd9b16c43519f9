"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wearwatch.sources.files import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let several tasks read a single file in parallel.
_ROW_GROUP_BYTES = 16 * 2**20


class _ScratchScope(threading.local):
    """Tracks the folders created in a thread's innermost `scratch_scope`. They are not serialized to executors."""

    made: list[OwnFolder] | None = None

    def __reduce__(self):
        return type(self), ()


_scope = _ScratchScope()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearwatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, or the application, exits."""
    folder = OwnFolder(spark, get_shared_folder(spark), prefix)
    if _scope.made is None:
        folder.remove_at_exit()
    else:
        _scope.made.append(folder)
    return folder.path


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in a new scratch folder, for writers that fail if the path exists."""
    return f"{create_scratch_folder(spark, prefix)}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[OwnFolder] = []
    outer_folders, _scope.made = _scope.made, created_folders
    try:
        yield
    finally:
        _scope.made = outer_folders
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, truncating lineage and allowing column pruning."""
    spark = df.sparkSession
    path = create_scratch_path(spark, "stage")
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)
