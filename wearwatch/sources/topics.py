"""Message topics backed by Kafka or Parquet files.

Both backends read and write `MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.ordered import OrderedRows, row_count
from wearwatch.schema import ARRIVAL_ORDER, MESSAGE_SCHEMA, POSITION
from wearwatch.sources import files
from wearwatch.sources.scratch import create_scratch_folder, create_scratch_path
from wearwatch.sources.tables import (
    SnapshotTable,
    is_stream_output,
    repartition_small_file,
)

KAFKA_FORMAT = "kafka"

_BATCH_BYTES_PER_CORE = 512 * 2**20
_MIN_BATCHES = 2
# JSON payloads use about twice as much storage with Spark's default codec.
_COMPRESSION = "zstd"

# Adds a `payload` column. An encoder may join in wide columns first, which keeps them out of the sort.
Encoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka` package.

    A new stream starts at the latest offsets and does not fail on data loss.
    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or `kafka.linger.ms`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def starting_at(
        self, starting_offsets: str, spark: SparkSession, checkpoint: str
    ) -> KafkaTopic:
        """Return a copy whose new streams start at 'earliest', 'latest' or offsets given as JSON."""
        return replace(
            self, options={**self.options, "startingOffsets": starting_offsets}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker."""
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive."""
        return self._load(spark.readStream.option("startingOffsets", "latest"))

    def send_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch with at-least-once delivery. Kafka assigns new partitions and offsets."""
        self._send(messages)

    def publish(
        self, df: DataFrame, key: Column, encode: Encoder, order_by: list[str]
    ) -> None:
        """Send one message per row, partitioned by `key` and sorted by `order_by`.

        Kafka guarantees ordering only per producer, so a single task sends all messages for a key. Rows are
        encoded before the shuffle, so that task only has to send them.
        """
        encoded_df = encode(df).select(*order_by, key.alias("msg_key"), "payload")
        self._send(encoded_df.repartition("msg_key").sortWithinPartitions(*order_by))

    def _load(self, reader) -> DataFrame:
        settings = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }
        records = (
            reader.format(KAFKA_FORMAT).options(**{**settings, **self.options}).load()
        )
        return records.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("record_ts"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
        )

    def _send(self, messages: DataFrame) -> None:
        settings = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format(KAFKA_FORMAT).options(**{**settings, **self.options}).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class StoredTopic:
    """A topic backed by a Parquet file or folder, used as an archive or a landing zone.

    A new stream reads all existing data in its first batch; see `in_batches` and `Replay` for
    large archives. Only one stream may write to a folder.
    """

    path: str
    partitions: int = 64
    options: Mapping[str, str] = field(default_factory=dict)
    # Streams skip messages with a `record_ts` at or before this time, in epoch microseconds.
    skip_until: int | None = None

    def starting_at(
        self, starting_offsets: str, spark: SparkSession, checkpoint: str
    ) -> StoredTopic:
        """Return a copy whose new streams start at 'earliest' or 'latest'.

        The cutoff for 'latest' is persisted with the checkpoint, so a restart does not skip additional messages.
        """
        if starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"a stored topic can start at 'earliest' or 'latest', not at {starting_offsets!r}"
            )
        if starting_offsets == "earliest":
            return replace(self, skip_until=None)
        cutoff_table = SnapshotTable(
            spark, f"{checkpoint}/start-{zlib.crc32(self.path.encode()):08x}"
        )
        if not cutoff_table.is_started():
            files.make_folder(spark, self.path)
            cutoff_table.replace(
                self.read(spark).agg(
                    F.unix_micros(F.max("record_ts")).alias("skip_until")
                )
            )
        return replace(self, skip_until=cutoff_table.read().first()["skip_until"])

    def in_batches(self, spark: SparkSession) -> StoredTopic:
        """Return a copy that splits the backlog into micro-batches, so a stream checkpoints incrementally.

        Use only if the files were written in arrival order, or if the job does not depend on that order.
        """
        size_bytes = files.total_bytes(spark, self.path)
        max_bytes_per_trigger = math.ceil(
            size_bytes / _batch_count(spark, size_bytes)
        ) or _batch_bytes(spark)
        return replace(
            self,
            options={"maxBytesPerTrigger": str(max_bytes_per_trigger), **self.options},
        )

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Read all stored messages, including any `extra_columns` given as 'name type' DDL strings."""
        messages = spark.read.schema(
            ", ".join([MESSAGE_SCHEMA, *extra_columns])
        ).parquet(self.path, recursiveFileLookup=True)
        return repartition_small_file(messages, self.path, POSITION)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing files and from files added later."""
        source = (
            _single_file_glob(self.path)
            if files.is_file(spark, self.path)
            else self.path
        )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        messages = reader.parquet(source, recursiveFileLookup=True)
        if self.skip_until is not None:
            messages = messages.filter(
                F.col("record_ts") > F.timestamp_micros(F.lit(self.skip_until))
            )
        return repartition_small_file(messages, self.path, POSITION)

    def is_started(self) -> bool:
        """Return whether a stream has written to the topic."""
        return files.has_glob_match(SparkSession.active(), self.path, "batch=*")

    def send_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch exactly once, preserving envelopes. Extra columns are kept, like message headers."""
        if not files.exists(messages.sparkSession, f"{self.path}/batch={batch_id}"):
            with files.publishing(
                messages.sparkSession, self.path, f"batch={batch_id}"
            ) as staging:
                messages.write.mode("append").parquet(
                    staging.path, compression=_COMPRESSION
                )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages and their envelopes unchanged, for example to mirror another topic."""
        messages.write.mode("append").parquet(self.path, compression=_COMPRESSION)

    def publish(
        self, df: DataFrame, key: Column, encode: Encoder, order_by: list[str]
    ) -> None:
        """Append one message per row, partitioned by `key` with offsets assigned in `order_by` order.

        Offsets define the order, so even a single key's messages can be numbered and written in parallel.
        """
        spark = df.sparkSession
        if is_stream_output(spark, self.path):
            raise ValueError(
                f"a file sink writes to {self.path}, so its readers would not see these messages"
            )
        files.make_folder(spark, self.path)
        end_offsets = (
            self.read(spark)
            .filter(F.col("partition_id").between(0, self.partitions - 1))
            .groupBy(F.col("partition_id").alias("destination"))
            .agg((F.max("msg_offset") + 1).alias("next_offset"))
        )
        routed_df = df.withColumn(
            "destination", F.pmod(F.xxhash64(key), F.lit(self.partitions))
        )
        numbered_df = (
            OrderedRows.of(routed_df, ["destination"], order_by)
            .look_back(ahead=row_count())
            .rows
        )
        # Safe to broadcast: at most one row per topic partition.
        with_offsets_df = numbered_df.join(
            F.broadcast(end_offsets), "destination", "left"
        )
        messages = encode(with_offsets_df).select(
            F.col("destination").alias("partition_id"),
            (F.coalesce("next_offset", F.lit(0)) + F.col("ahead")).alias("msg_offset"),
            F.current_timestamp().alias("record_ts"),
            key.alias("msg_key"),
            "payload",
        )
        self.deliver(messages)


Topic = KafkaTopic | StoredTopic


class Replay:
    """Replays an archive into a new `topic` in bounded batches, range-partitioning it once by arrival order."""

    def __init__(self, spark: SparkSession, archive: StoredTopic):
        self._spark = spark
        self._staged = create_scratch_path(spark, "sorted")
        self.topic = StoredTopic(create_scratch_folder(spark, "replay"))
        num_batches = _batch_count(spark, files.total_bytes(spark, archive.path))
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        archive.read(spark).repartitionByRange(
            num_partitions, *ARRIVAL_ORDER
        ).write.parquet(self._staged)
        part_files = (
            name
            for name in files.children(spark, self._staged)
            if name.startswith("part-")
        )
        self._slices: list[list[str]] = [[] for _ in range(num_batches)]
        for name in part_files:
            self._slices[
                int(name.split("-")[1]) * num_batches // num_partitions
            ].append(name)

    def advance(self) -> bool:
        """Move the next batch of files into the topic. Returns False if no batches remain."""
        if not self._slices:
            return False
        for name in self._slices.pop(0):
            files.rename(
                self._spark, f"{self._staged}/{name}", f"{self.topic.path}/{name}"
            )
        return True


def open_topic(uri: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name` or a path, with an optional `?option=value` query."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parsed_uri = urlsplit(location)
    if parsed_uri.scheme != "kafka":
        return StoredTopic(location, options=options)
    if not parsed_uri.netloc or not parsed_uri.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(parsed_uri.netloc, parsed_uri.path.strip("/"), options)


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _batch_count(spark: SparkSession, size_bytes: int) -> int:
    return max(_MIN_BATCHES, math.ceil(size_bytes / _batch_bytes(spark)))


def _single_file_glob(path: str) -> str:
    """Return a glob matching exactly one file. File stream sources accept a folder or glob, but not a file path."""
    folder, separator, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path).rpartition("/")
    return f"{folder}{separator}{{{name}}}"
