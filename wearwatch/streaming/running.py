"""Shared streaming utilities: triggers, starting or resuming queries, and idempotent batch processing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearwatch.functions.times import format_interval
from wearwatch.models.scoring import SCORING_INTERVAL
from wearwatch.sources import files
from wearwatch.sources.scratch import scratch_scope
from wearwatch.sources.tables import BatchTable, SnapshotTable, is_stream_output
from wearwatch.sources.topics import StoredTopic

Trigger = Mapping[str, str | bool]

LIVE: Trigger = {"processingTime": format_interval(SCORING_INTERVAL)}
# Process all available data and stop. The next run with the same checkpoint resumes from there.
CATCH_UP: Trigger = {"availableNow": True}


def start_parquet_append(
    stream_df: DataFrame, path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a Parquet table; Spark's file sink log provides exactly-once semantics."""
    if _is_new_checkpoint(stream_df.sparkSession, checkpoint) and is_stream_output(
        stream_df.sparkSession, path
    ):
        raise _output_conflict_error(path, checkpoint)
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        checkpoint,
        trigger,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    sink: BatchTable | SnapshotTable | StoredTopic | None,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch`, which writes to `sink`. The last batch is replayed after a crash."""
    if (
        sink
        and _is_new_checkpoint(stream_df.sparkSession, checkpoint)
        and sink.is_started()
    ):
        raise _output_conflict_error(sink.path, checkpoint)

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_with_cleanup),
        checkpoint,
        trigger,
    )


def start_batch_merge(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: BatchTable,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Append each batch's partial aggregates to a table that merges them.

    There is no streaming state or watermark, so late data is never dropped.
    """
    return start_foreach_batch(
        stream_df,
        lambda batch_df, batch_id: table.append(aggregate(batch_df), batch_id),
        table,
        checkpoint,
        trigger,
    )


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch without storing it, since Spark commits state only when the rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    return not files.has_glob_match(spark, f"{checkpoint}/offsets", "[0-9]*")


def _output_conflict_error(path: str, checkpoint: str) -> FileExistsError:
    """Build the error for an output written under a different checkpoint.

    Sinks identify batches by ID, so one populated by another stream would silently skip new batches.
    """
    return FileExistsError(f"{path} was not written under the checkpoint {checkpoint}")
