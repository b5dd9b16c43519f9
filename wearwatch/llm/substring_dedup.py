"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A single suffix array cannot span a cluster, and sharding by document would miss duplicates across shards. Texts
are therefore split into `segments` and partitioned by anchor, so identical windows always land in the same shard.
Each shard's suffixes are sorted by `induced_sort`; adjacent suffixes with a long common prefix mark duplicates.

Segments are counted by hash before any text is shuffled. Duplicate segments are sent to a shard only once, and
anchors with a single distinct segment need no comparison. A skewed anchor that is too large for one shard has
its segments split again with longer n-grams, which spreads them over more anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames, induced_sort, segments
from wearwatch.llm.spill import create_memmap_array, spill_batches

_BATCH_BYTES = 2 * 2**20
_SUFFIXES_PER_BATCH = 2**18
# Sorting needs about 25 bytes of disk per input byte, so only a fraction of the shards should run concurrently.
# At the upper limit, shards get larger instead of adding tasks; sorting larger shards needs no extra memory.
_FEWEST_SHARDS_PER_CORE = 4
_MOST_SHARDS_PER_CORE = 64

_SEGMENT_COLUMNS = ("start", "length", "end", "copies", "anchor", "digest")
_DOC_FIELD = "doc struct<id: long, hash: long>"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a `window`-byte substring that also occurs elsewhere, in any document.

    Texts are compared as UTF-8 bytes, null is treated as empty, and windows never cross document boundaries.
    Duplicates are detected on the original input and all occurrences are removed, including overlapping ones.
    Each row is a separate document regardless of id, so duplicate rows match each other. Empty input produces no rows.
    """

    window: int = 200
    gram: int = 64
    shard_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not segments.MIN_GRAM_SIZE <= self.gram <= self.window:
            raise ValueError(
                f"gram must be at least {segments.MIN_GRAM_SIZE} and at most the window"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` (start, end) and `kept` bytes.

        `kept` is binary because a span boundary may fall inside a multi-byte character.
        """
        texts = frames.select_id_and_text(docs).select(
            frames.row_key().alias("doc"), F.col("text").cast("binary").alias("content")
        )
        spans = frames.materialize_to_storage(
            _merge_spans(
                self._repeats(texts.withColumn("piece", F.lit(0).cast("long")))
            )
        )
        texts_with_spans = texts.join(spans, "doc", "left").withColumn(
            "spans", F.coalesce("spans", F.array())
        )
        kept_bytes = F.arrow_udf(_remove_spans, "binary")(
            "content", "spans.start", "spans.end"
        )
        return texts_with_spans.select(
            F.col("doc.id").alias("doc_id"),
            F.length("content").cast("long").alias("n_bytes"),
            "spans",
            kept_bytes.alias("kept"),
        )

    def _repeats(self, pieces: DataFrame) -> DataFrame:
        """Find duplicate spans (`doc`, `start`, `end`), given `content` starting at offset `piece` of each `doc`."""
        all_segments = frames.materialize_to_storage(self._segments(pieces))
        repeated_anchors = (
            all_segments.groupBy("anchor")
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        candidates = frames.materialize_to_storage(
            all_segments.join(
                frames.materialize_to_storage(repeated_anchors.select("anchor")),
                "anchor",
                "semi",
            )
        )
        first_occurrence = F.min(F.struct("doc", "piece", "start", "length")).alias(
            "place"
        )
        distinct_segments = candidates.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), first_occurrence
        )
        distinct_segments = frames.materialize_to_storage(
            distinct_segments.select("anchor", "digest", "copies", "place.*")
        )
        duplicate_segments = distinct_segments.filter(F.col("copies") > 1)
        duplicate_spans = candidates.join(
            duplicate_segments, ["anchor", "digest"], "semi"
        ).select("doc", "start", "end")

        anchor_stats = distinct_segments.groupBy("anchor").agg(
            F.count("*").alias("segments"), F.sum("length").alias("anchor_bytes")
        )
        anchor_stats = frames.materialize_to_storage(
            anchor_stats.filter(F.col("segments") > 1)
        )
        segments_to_compare = frames.materialize_to_storage(
            _extract_segment_content(
                distinct_segments.join(anchor_stats, "anchor"), pieces
            )
        )
        is_skewed = (F.col("anchor_bytes") > self.shard_bytes) & F.lit(
            self.gram < self.window
        )
        spans = duplicate_spans.unionByName(
            self._sorted_out(segments_to_compare.filter(~is_skewed))
        )
        if segments_to_compare.filter(is_skewed).isEmpty():
            return spans
        finer_deduplicator = replace(
            self, gram=self.window - (self.window - self.gram) // 4
        )
        return spans.unionByName(
            finer_deduplicator._repeats(
                segments_to_compare.filter(is_skewed).select("doc", "piece", "content")
            )
        )

    def _segments(self, pieces: DataFrame) -> DataFrame:
        def segment_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches_by_size(batches, "content", _BATCH_BYTES):
                segment_data = segments.split_into_segments(
                    batch["content"], self.window, self.gram
                )
                piece_offsets = batch["piece"].to_numpy()[segment_data["row"]]
                segment_data.update(
                    start=segment_data["start"] + piece_offsets,
                    end=segment_data["end"] + piece_offsets,
                )
                columns = {name: segment_data[name] for name in _SEGMENT_COLUMNS}
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(segment_data["row"]),
                        "piece": piece_offsets,
                        **columns,
                    }
                )

        return pieces.mapInArrow(
            segment_batches,
            f"{_DOC_FIELD}, piece long, "
            + ", ".join(f"`{name}` long" for name in _SEGMENT_COLUMNS),
        )

    def _sorted_out(self, segments_to_compare: DataFrame) -> DataFrame:
        n_shards = frames.parts(
            frames.total(segments_to_compare, "length"), self.shard_bytes
        )
        n_cores = segments_to_compare.sparkSession.sparkContext.defaultParallelism
        n_shards = min(
            max(n_shards, _FEWEST_SHARDS_PER_CORE * n_cores),
            _MOST_SHARDS_PER_CORE * n_cores,
        )
        sharded = segments_to_compare.repartition(n_shards, "anchor").select(
            "doc", "piece", "content"
        )
        return sharded.mapInArrow(
            self._shard_repeats, f"{_DOC_FIELD}, start long, `end` long"
        )

    def _shard_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate a shard's segments on disk, sort the suffixes and yield each segment's duplicate spans."""
        shard = spill_batches(
            arrays.split_batches_by_size(batches, "content", _BATCH_BYTES)
        )
        batch_offsets = arrays.lengths_to_offsets(
            [len(arrays.from_binary(batch["content"])[0]) for batch in shard]
        )
        text = induced_sort.DiskText(int(batch_offsets[-1]), 256)
        is_window_start = create_memmap_array(batch_offsets[-1], bool)
        for batch, batch_start, batch_end in zip(
            shard, batch_offsets, batch_offsets[1:]
        ):
            text.symbols[batch_start:batch_end], offsets = arrays.from_binary(
                batch["content"]
            )
            is_window_start[
                arrays.concat_ranges(
                    batch_start + offsets[:-1], np.diff(offsets) - self.window + 1
                )
            ] = True

        is_duplicate = _mark_duplicate_windows(text, is_window_start, self.window)
        for batch, batch_start, batch_end in zip(
            shard, batch_offsets, batch_offsets[1:]
        ):
            offsets = arrays.from_binary(batch["content"])[1]
            starts, stops = (
                np.flatnonzero(
                    np.diff(is_duplicate[batch_start:batch_end], prepend=False)
                )
                .reshape(-1, 2)
                .T
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            shift = batch["piece"].to_numpy()[rows] - offsets[rows]
            spans = [
                batch["doc"].take(rows),
                starts + shift,
                stops + shift + self.window - 1,
            ]
            yield pa.record_batch(spans, ["doc", "start", "end"])


def _extract_segment_content(
    selected_segments: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Extract each selected segment's bytes from its parent piece and return it as a new piece."""

    def add_content(segment: Column) -> Column:
        content = F.col("content").substr(
            (segment["start"] - F.col("piece") + 1).cast("int"),
            segment["length"].cast("int"),
        )
        return segment.withField("content", content)

    segment_list = F.collect_list(
        F.struct("anchor", "anchor_bytes", "start", "length")
    ).alias("wanted")
    joined = pieces.join(
        frames.materialize_to_storage(
            selected_segments.groupBy("doc", "piece").agg(segment_list)
        ),
        ["doc", "piece"],
    )
    return (
        joined.select("doc", F.inline(F.transform("wanted", add_content)))
        .withColumnRenamed("start", "piece")
        .distinct()
    )


def _mark_duplicate_windows(
    text: induced_sort.DiskText, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of window starts whose suffix shares a `window`-byte prefix with that of another window."""
    suffix_array, lcp = induced_sort.build_suffix_array(text, window)
    is_duplicate = create_memmap_array(text.size, bool)
    last_run_id = 0
    positions = np.empty(0, np.int64)
    run_ids = np.empty(0, np.int64)
    for block in induced_sort.block_slices(text.size, _SUFFIXES_PER_BATCH):
        block_run_ids = last_run_id + np.cumsum(lcp[block] < window)
        window_indices = np.flatnonzero(is_window_start.take(suffix_array[block]))
        positions = np.append(positions[-1:], suffix_array[block][window_indices])
        run_ids = np.append(run_ids[-1:], block_run_ids[window_indices])
        match_indices = np.flatnonzero(run_ids[1:] == run_ids[:-1])
        is_duplicate[positions[match_indices]] = is_duplicate[
            positions[match_indices + 1]
        ] = True
        last_run_id = block_run_ids[-1]
    return is_duplicate


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per document."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.distinct().withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    runs = flagged_spans.withColumn("run", F.sum("opens").over(window_spec)).groupBy(
        "doc", "run"
    )
    merged_spans = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_spans.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept_bytes = (
        b"".join(
            content[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, None])
        )
        for content, span_starts, span_ends in zip(
            contents.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
    )
    return pa.array(kept_bytes, pa.binary())
