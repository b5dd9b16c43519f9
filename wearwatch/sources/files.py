"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for libraries that do not use Hadoop's defaults."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    return (
        parquet.ParquetFileReader.readFooter(
            spark._jsc.hadoopConfiguration(), hadoop_path
        )
        .getBlocks()
        .size()
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_line(spark: SparkSession, path: str, max_bytes: int) -> str | None:
    """Read only the first line of a possibly compressed text file. Returns None if the file is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    line = hadoop.io.Text()
    with closing(
        hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream)
    ) as reader:
        return (
            line.toString().removeprefix("\ufeff")
            if reader.readLine(line, max_bytes, max_bytes)
            else None
        )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or folder byte for byte. The target must not exist."""
    require_absent(spark, target)
    copy_args = (
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in the folder matches a glob. Cheaper than `children` for large folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if the path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder written by this run. The target must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    conflict_error = FileExistsError(
        f"{target} was written by another job in the meantime"
    )
    if exists(spark, target):
        raise conflict_error
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # If another job created the target folder concurrently, Hadoop moves the source into it and reports success.
    _, nested_path = _get_filesystem_and_path(
        spark, f"{target}/{source_path.getName()}"
    )
    if fs.isDirectory(target_path) and fs.exists(nested_path):
        fs.rename(nested_path, source_path)
        raise conflict_error


class OwnFolder:
    """A new, uniquely named folder. The library never deletes anything other than these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def rename(self, target: str) -> None:
        """Move the folder to its final path, which must not exist."""
        rename(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the folder immediately."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[OwnFolder]:
    """Yield a hidden staging folder that is renamed to `parent/name` only if the block succeeds.

    Readers never see partial output, provided renames are atomic, which streaming checkpoints also require.
    """
    staging = OwnFolder(spark, parent, "_draft")
    try:
        yield staging
        staging.rename(f"{parent}/{name}")
    except BaseException:
        staging.remove()
        raise


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
