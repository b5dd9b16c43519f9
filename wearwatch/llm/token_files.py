"""Read and write a corpus as compact binary files of token ids, sorted by document id.

Token ids are replaced by their frequency rank in the corpus and encoded with `varbyte`, so the most
frequent tokens take one byte. Directory layout:

    ranks/              Parquet: rank, token_id, occurrences
    shards/<start>.svb  frames; <start> is the number of tokens in all earlier shards
    index/              Parquet, written last: shard, start, n_documents, n_tokens, n_bytes

Each frame is little-endian and self-contained. It consists of a header, document ids (int64),
id validity flags (one byte each), per-document token counts (int64), control bytes and data bytes.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames, tokens, varbyte
from wearwatch.operators.rows import task_count
from wearwatch.sources import files
from wearwatch.sources.scratch import scratch_scope

# Magic bytes, global token offset, document count, data size in bytes.
_HEADER_FORMAT = "<8sQQQ"
_MAGIC = b"SVBRANK1"

_INDEX_SCHEMA = (
    "shard string, start long, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    eos_id: int,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, write shards to a new directory and return its index.

    Null text is treated as empty and produces only `eos_id`. Every row is written, including duplicates.
    Rows with the same id are ordered by text hash, and null ids sort last. A document is never split
    across shards. Empty input produces a directory with no shards. Executors write the shards
    through pyarrow, so `output_dir` must be on a filesystem that pyarrow supports.
    """
    spark = docs.sparkSession
    files.require_absent(spark, output_dir)
    files.make_folder(spark, f"{output_dir}/shards")
    shards_uri = files.qualify_uri(spark, f"{output_dir}/shards")
    encoder = tokens.broadcast_encoder(spark, tokenizer_path)
    id_limit = max(encoder.value.id_limit, eos_id + 1)
    id_dtype = np.min_scalar_type(id_limit - 1)
    with scratch_scope():
        encoded = frames.materialize_to_storage(
            _encode_in_order(docs, encoder, eos_id, id_limit, id_dtype)
        )
        partition_offsets, frequencies = _compute_offsets_and_frequencies(
            encoded.filter(F.col("occurrences").isNotNull()), id_limit
        )
        rank_to_id = np.argsort(-frequencies, kind="stable")
        ranks = pa.table(
            {
                "rank": np.arange(id_limit),
                "token_id": rank_to_id,
                "occurrences": frequencies[rank_to_id],
            }
        )
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{output_dir}/ranks")
        id_to_rank = np.argsort(rank_to_id).astype(tokens.ID_TYPE)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _shards(
                _iter_frames(batches, partition_offsets, id_to_rank, id_dtype),
                shard_bytes,
            ):
                yield _write_shard(shard, shards_uri)

        documents = encoded.filter(F.col("ids").isNotNull()).drop("occurrences")
        documents.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{output_dir}/index"
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (packed uint32)."""
    if not files.has_glob_match(spark, f"{input_dir}/index", "part-*"):
        raise FileNotFoundError(
            f"{input_dir} has no index, so it was not written to the end"
        )
    ranks = spark.read.parquet(f"{input_dir}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype(tokens.ID_TYPE)

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                reader = pa.BufferReader(content.as_buffer())
                while reader.tell() < reader.size():
                    yield _read_frame(reader, rank_to_id)

    shards = (
        spark.read.format("binaryFile").load(f"{input_dir}/shards").select("content")
    )
    return shards.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


@dataclass(frozen=True)
class _Frame:
    start: int
    end: int
    n_documents: int
    content: bytes


def _encode_in_order(
    docs: DataFrame, encoder: Broadcast, eos_id: int, id_limit: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenize documents, returning their `ids` and `start` offsets within each partition (`part`).

    Each partition ends with a summary row containing its token total and token frequencies.
    """
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    # `origin` is only a tiebreaker, so that a large group of identical rows can span multiple partitions.
    keyed_docs = frames.select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        task_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    frequencies_type = pa.list_(pa.int64())
    column_names = ["part", "start", "doc_id", "ids", "occurrences"]

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        frequencies = np.zeros(id_limit, np.int64)
        for batch in arrays.split_batches_by_size(batches, "text", tokens.BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"], eos_id)
            frequencies += np.bincount(ids, minlength=id_limit)
            packed_ids = arrays.to_binary(ids.astype(id_dtype), offsets)
            n_rows = len(batch)
            columns = [
                np.full(n_rows, partition_id),
                start + offsets[:-1],
                batch["doc_id"],
                packed_ids,
                pa.nulls(n_rows, frequencies_type),
            ]
            yield pa.record_batch(columns, column_names)
            start += len(ids)
        yield pa.record_batch(
            [
                [partition_id],
                [start],
                pa.nulls(1, pa.int64()),
                pa.nulls(1, pa.binary()),
                [frequencies],
            ],
            column_names,
        )

    schema = "part long, start long, doc_id long, ids binary, occurrences array<long>"
    return sorted_docs.select("doc_id", "text").mapInArrow(encode_partition, schema)


def _compute_offsets_and_frequencies(
    partition_summaries: DataFrame, id_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return global partition offsets and token frequencies, collecting one count per partition and per token id."""
    partition_sizes = (
        partition_summaries.select("part", "start").toArrow().sort_by("part")
    )
    tokens_per_partition = np.zeros(
        max(partition_sizes["part"].to_pylist(), default=0) + 1, np.int64
    )
    tokens_per_partition[partition_sizes["part"].to_numpy()] = partition_sizes[
        "start"
    ].to_numpy()

    def sum_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = (
                batch["occurrences"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), id_limit)
                .sum(axis=0)
            )
            yield pa.record_batch(
                [np.flatnonzero(sums), sums[sums > 0]], ["token_id", "count"]
            )

    partial_counts = partition_summaries.select("occurrences").mapInArrow(
        sum_frequencies, "token_id long, count long"
    )
    counts = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(id_limit, np.int64)
    frequencies[counts["token_id"].to_numpy()] = counts["count"].to_numpy()
    return arrays.lengths_to_offsets(tokens_per_partition), frequencies


def _iter_frames(
    batches: Iterable[pa.RecordBatch],
    partition_offsets: np.ndarray,
    id_to_rank: np.ndarray,
    id_dtype: np.dtype,
) -> Iterator[_Frame]:
    for batch in arrays.split_batches_by_size(batches, "ids", tokens.BATCH_BYTES // 4):
        ids, offsets = arrays.from_binary(batch["ids"], id_dtype)
        global_offsets = (
            partition_offsets[batch["part"].to_numpy()] + batch["start"].to_numpy()
        )
        run_offsets = arrays.find_run_offsets(global_offsets - offsets[:-1])
        for start, end in zip(run_offsets[:-1], run_offsets[1:]):
            ranks = id_to_rank.take(ids[offsets[start] : offsets[end]])
            control, data = varbyte.encode(ranks)
            doc_ids = batch["doc_id"][start:end]
            sections = [
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    global_offsets[start],
                    end - start,
                    len(data),
                ),
                pc.fill_null(doc_ids, 0).to_numpy().astype("<i8"),
                doc_ids.is_valid().to_numpy(False),
                np.diff(offsets[start : end + 1]).astype("<i8"),
                control,
                data,
            ]
            yield _Frame(
                int(global_offsets[start]),
                int(global_offsets[start]) + len(ranks),
                int(end - start),
                b"".join(sections),
            )


def _shards(
    ordered_frames: Iterable[_Frame], shard_bytes: int
) -> Iterator[list[_Frame]]:
    """Group contiguous frames into shards of up to `shard_bytes`. An oversized frame gets its own shard."""
    shard, n_bytes = [], 0
    for frame in ordered_frames:
        if shard and (
            frame.start != shard[-1].end or n_bytes + len(frame.content) > shard_bytes
        ):
            yield shard
            shard, n_bytes = [], 0
        shard.append(frame)
        n_bytes += len(frame.content)
    if shard:
        yield shard


def _write_shard(shard: list[_Frame], shards_uri: str) -> pa.RecordBatch:
    """Write a shard via a temp file and rename. Task retries produce identical shards, so existing ones are skipped."""
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    filename = f"{shard[0].start:020d}.svb"
    if fs.get_file_info(f"{shards_dir}/{filename}").type == FileType.NotFound:
        temp_path = f"{shards_dir}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for frame in shard:
                stream.write(frame.content)
        fs.move(temp_path, f"{shards_dir}/{filename}")
    index_entry = {
        "shard": filename,
        "start": shard[0].start,
        "n_documents": sum(frame.n_documents for frame in shard),
        "n_tokens": shard[-1].end - shard[0].start,
        "n_bytes": sum(len(frame.content) for frame in shard),
    }
    return pa.RecordBatch.from_pylist([index_entry])


def _read_frame(reader: pa.BufferReader, rank_to_id: np.ndarray) -> pa.RecordBatch:
    def read_array(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            reader.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    magic, start, n_documents, data_bytes = struct.unpack(
        _HEADER_FORMAT, reader.read(struct.calcsize(_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("not a frame of token ids")
    doc_ids = read_array("<i8", n_documents)
    has_id = read_array("?", n_documents)
    lengths = read_array("<i8", n_documents)
    offsets = arrays.lengths_to_offsets(lengths)
    n_tokens = int(offsets[-1])
    ranks = varbyte.decode(
        read_array("u1", varbyte.control_size(n_tokens)),
        read_array("u1", data_bytes),
        n_tokens,
    )
    ids = arrays.to_binary(rank_to_id.take(ranks), offsets)
    columns = [pa.array(doc_ids, mask=~has_id), start + offsets[:-1], lengths, ids]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
