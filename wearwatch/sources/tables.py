"""Parquet table I/O, including crash-safe snapshot and micro-batch tables."""

from __future__ import annotations

import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.sources import files

# How long superseded folders are retained, so that in-flight queries can finish reading them.
RETENTION = timedelta(hours=1)

_FOLDERS_PER_MERGE = 16
# About six hours of five-second batches. Folders of this size are not recompacted, and time filters skip them entirely.
_MAX_BATCHES_PER_FOLDER = 4_096
_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\d+)(?:-(\d+))?")


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table in a data folder. The table may be a file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table. `spread_by` is the key passed to `repartition_small_file`."""
    return repartition_small_file(spark.read.parquet(path), path, spread_by)


def repartition_small_file(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Repartition a single-file table by `key` if parsing it would otherwise leave most cores idle.

    Tables with many files or row groups already have enough input splits and are not shuffled.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if (
        key
        and files.is_file(spark, path)
        and 2 * files.count_row_groups(spark, path) < parallelism
    ):
        return rows.repartition(parallelism, *key)
    return rows


def write_table(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a new table and read it back. Fails if the path exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether a streaming file sink has written to the folder. If so, readers see only the sink's files."""
    return files.has_glob_match(spark, f"{path}/_spark_metadata", "[0-9]*")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as model scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the version numbers of the `version=N` subfolders in ascending order."""
    parsed_names = (name.partition("=") for name in files.children(spark, folder))
    return sorted(int(value) for key, _, value in parsed_names if key == "version")


class _SupersededFolders:
    """Cleanup queue for folders this writer created and later replaced. Each is deleted after `RETENTION`."""

    def __init__(self):
        self._waiting: deque[tuple[float, files.OwnFolder]] = deque()

    def add(self, folder: files.OwnFolder | None) -> None:
        now = time.monotonic()
        while self._waiting and now - self._waiting[0][0] > RETENTION.total_seconds():
            self._waiting.popleft()[1].remove()
        if folder:
            self._waiting.append((now, folder))


class SnapshotTable:
    """A versioned table that is overwritten in full. The highest `version=N` folder is the current snapshot.

    An overwrite may read from the table itself, and an interrupted overwrite has no effect. Only one
    writer may run at a time; it expires its own old snapshots and keeps those of earlier runs.
    If `schema` is given, a table that has never been written reads as empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._written: files.OwnFolder | None = None
        self._superseded = _SupersededFolders()

    def is_started(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self.version() is not None

    def version(self) -> int | None:
        """Return the current version, or None if the table has never been written."""
        return max(list_versions(self._spark, self.path), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or a given version that is still retained."""
        version = self.version() if version is None else version
        if version is not None:
            reader = (
                self._spark.read.schema(self._schema)
                if self._schema
                else self._spark.read
            )
            return reader.parquet(f"{self.path}/version={version}")
        if self._schema is None:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        return create_small_dataframe(self._spark, [], self._schema)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit `rows` as a new snapshot and read it back. Streams pass their batch ID as `version`."""
        if version is None:
            current_version = self.version()
            version = 0 if current_version is None else current_version + 1
        with files.publishing(self._spark, self.path, f"version={version}") as staging:
            rows.write.mode("append").parquet(staging.path)
        self._superseded.add(self._written)
        self._written = staging
        return self._spark.read.schema(rows.schema).parquet(staging.path)

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether this batch is already committed. A restarted stream can replay only its last batch."""
        version = self.version()
        if version is not None and version > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of the checkpoint; the two must be kept together"
            )
        return version == batch_id


class BatchTable:
    """An append-only table that commits each micro-batch exactly once, as a `batch=N` folder.

    Compaction is tiered: every 16 folders are merged into one `batch=FIRST-LAST`, then every 16 of those, and
    so on. Compacted data is sorted by `order` to enable data skipping on that column. If `merge` is given,
    rows are partial aggregates that it combines on read and during compaction, so they may arrive out of order
    or arbitrarily late. `widest` caps the number of batches per folder; use None if the table's merged size
    does not grow over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        widest: int | None = _MAX_BATCHES_PER_FOLDER,
    ):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._order = order
        self._merge = merge
        self._widest = widest
        self._written: dict[range, files.OwnFolder] = {}
        self._compactor = ThreadPoolExecutor(max_workers=1)
        self._superseded = _SupersededFolders()

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return files.has_glob_match(self._spark, self.path, "batch=*")

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return max((span.stop for span in self._spans()), default=0)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch, projected to the table schema. Returns False without evaluating it if already committed."""
        if files.exists(self._spark, f"{self.path}/batch={batch_id}"):
            return False
        if batch_id and batch_id % _FOLDERS_PER_MERGE == 0:
            self._compact_meanwhile(batch_id)
        self._write(rows, range(batch_id, batch_id + 1))
        return True

    def read(self) -> DataFrame:
        """Read all batches and apply `merge`."""
        return self._merge(self._read(self._spans()))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the most recently committed batch, given its ID."""
        return self._read([range(batch_id, batch_id + 1)])

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the unmerged rows of all batches before the current `batch_id`, even if it is being replayed."""
        return self._read([span for span in self._spans() if span.stop <= batch_id])

    def _spans(self) -> list[range]:
        """Return the batch ID range of each folder that has not been superseded by compaction."""
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch, files.children(self._spark, self.path)
            ),
        )
        stored_spans = (
            range(int(match[1]), int(match[2] or match[1]) + 1) for match in matches
        )
        active_spans: list[range] = []
        for span in sorted(stored_spans, key=lambda span: (span.start, -span.stop)):
            if not active_spans or span.start >= active_spans[-1].stop:
                active_spans.append(span)
        return active_spans

    def _compact_meanwhile(self, end: int) -> None:
        """Compact in the background to avoid blocking triggers. On failure, the existing folders stay in use."""
        self._compactor.submit(self._compact, end).add_done_callback(Future.result)

    def _compact(self, end: int) -> None:
        """Compact the largest aligned range of batches before `end`. These can no longer be replayed."""
        num_batches = 1
        while end % (num_batches * _FOLDERS_PER_MERGE) == 0 and num_batches < min(
            end, self._widest or end
        ):
            num_batches *= _FOLDERS_PER_MERGE
        target_span = range(end - num_batches, end)
        source_spans = [span for span in self._spans() if span.start in target_span]
        if len(source_spans) > 1:
            self._write(
                self._merge(self._read(source_spans)).orderBy(self._order), target_span
            )
            for span in source_spans:
                self._superseded.add(self._written.pop(span, None))

    def _write(self, rows: DataFrame, span: range) -> None:
        with files.publishing(
            self._spark, self.path, _batch_folder_name(span)
        ) as staging:
            rows.select(*StructType.fromDDL(self._schema).names).write.mode(
                "append"
            ).parquet(staging.path)
        self._written[span] = staging

    def _read(self, spans: list[range]) -> DataFrame:
        if not spans:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{_batch_folder_name(span)}" for span in spans)
        )


def _batch_folder_name(span: range) -> str:
    return f"batch={span[0]}" if len(span) == 1 else f"batch={span[0]}-{span[-1]}"
