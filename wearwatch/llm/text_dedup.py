"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

1. Convert texts to word hashes, stored in chunks of a few megabytes.
2. Compute each shingle's document frequency across the corpus. Counts are pre-aggregated per chunk and
   shuffled as packed arrays, so even a shingle in every document costs only one entry per chunk.
3. Compute document signatures with consistent weighted sampling and split them into LSH bands.
4. Compare the candidates in each LSH bucket by exact weighted Jaccard similarity, one tile at a time.
5. Cluster the matching pairs using connected components.

A shingle's weight is its count times 1 + log(N / df) / log(N + 1). This inverse document frequency is bounded
between 1 and 2. With an unbounded IDF, copies of a page would become less similar as their number grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames, tiles, words
from wearwatch.llm.components import connected_components, local_connected_components
from wearwatch.llm.spill import spill_batches
from wearwatch.llm.weighted_sampling import (
    ShingleBags,
    ConsistentSampler,
    weighted_jaccard,
)

_CHUNKS_PER_TASK = 2**32
_SHINGLES_PER_RANGE = 2**20
_SHINGLE_BYTES_AT_ONCE = 12 * 2**20
_WORDS_PER_BLOCK = 400_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose weighted Jaccard similarity is at least `threshold`.

    There are no false positives. With the default bands, the false negative rate is 1 in 20,000 for a pair
    exactly at the threshold and far lower for more similar pairs. Words are lowercased before comparison.
    A text shorter than a shingle counts as one shingle, so null, empty and blank texts all match each other.

    Rows that share a `doc_id` are treated as one document, which matches anything that any of its texts
    matches. Rows with a null id are excluded from matching and retained. Empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    block_size: int = 1024
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (its cluster's minimum id) and `kept` (whether it has that id)."""
        ids = docs.select(F.col("doc_id").cast("long"))
        joined = ids.join(
            frames.broadcast_if_small(self._duplicates(docs)),
            F.col("doc_id") == F.col("node"),
            "left",
        )
        class_id = F.coalesce("component", "doc_id").alias("class_id")
        return joined.select(
            "doc_id", class_id, F.col("component").isNull().alias("kept")
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per cluster, choosing the minimum id and breaking ties by the row's JSON."""
        rows = frames.wrap_row_in_struct(docs, node=F.col("doc_id").cast("long"))
        canonical_rows = rows.join(
            frames.broadcast_if_small(self._duplicates(docs)), "node", "anti"
        )
        duplicate_ids = frames.broadcast_if_small(
            rows.groupBy("node").count().filter(F.col("count") > 1).dropna()
        )
        if duplicate_ids.isEmpty():
            return canonical_rows.select("row.*")
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = (
            canonical_rows.join(duplicate_ids, "node", "semi")
            .groupBy("node")
            .agg(min_row)
        )
        return (
            canonical_rows.join(duplicate_ids, "node", "anti")
            .unionByName(deduplicated)
            .select("row.*")
        )

    def _duplicates(self, docs: DataFrame) -> DataFrame:
        """Return each `node` that is not its cluster's minimum id, with that minimum id as `component`."""
        chunks = frames.materialize_to_storage(
            _build_word_chunks(frames.select_id_and_text(docs).dropna())
        )
        n_docs, n_words = chunks.agg(
            F.count("*"), F.zeroifnull(F.sum("n_words"))
        ).first()
        frequencies = frames.materialize_to_storage(
            self._shared_shingles(chunks, frames.parts(n_words, _SHINGLES_PER_RANGE))
        )
        signatures = frames.materialize_to_storage(
            self._signed(chunks, frequencies, n_docs).withColumn(
                "digest", F.unhex(F.md5("words"))
            )
        )

        first_value_aggs = [
            F.first(name).alias(name) for name in ("n_words", "words", "idf", "buckets")
        ]
        distinct_docs = frames.materialize_to_storage(
            signatures.groupBy("digest").agg(
                F.min("doc_id").alias("node"), *first_value_aggs
            )
        )
        exact_match_edges = signatures.join(
            distinct_docs.select("digest", "node"), "digest"
        ).select("doc_id", "node")
        members = self._bucket_members(distinct_docs)
        block_members = members.withColumn(
            "block", tiles.assign_block("digest", F.col("blocks"))
        )
        components = connected_components(
            self._links(
                tiles.assign_diagonal_tiles(block_members), distinct_docs
            ).union(exact_match_edges)
        )

        multi_block_members = members.filter(F.col("blocks") > 1)
        if multi_block_members.isEmpty():
            return components
        return connected_components(
            self._links(
                self._open_tiles(multi_block_members, components), distinct_docs
            ).union(components)
        )

    def _bags(self, column: pa.Array | pa.ChunkedArray) -> ShingleBags:
        return ShingleBags.of(*arrays.from_binary(column, "<u4"), self.shingle_words)

    def _shared_shingles(self, chunks: DataFrame, n_ranges: int) -> DataFrame:
        """Return each chunk's packed `shingles` that occur in multiple documents, with their document `counts`."""
        range_width = np.uint64((2**64 - 1) // n_ranges)

        def count_shingles_per_chunk(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, offsets in arrays.iter_complete_groups(batches, "chunk"):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    chunk_shingles = self._bags(table["words"][start:end]).shingles
                    run_offsets = arrays.find_run_offsets(chunk_shingles)
                    shingles = chunk_shingles[run_offsets[:-1]]
                    counts = np.diff(run_offsets).astype("<i4")
                    range_offsets = arrays.find_run_offsets(shingles // range_width)
                    yield pa.record_batch(
                        {
                            "hash_range": (
                                shingles[range_offsets[:-1]] // range_width
                            ).view(np.int64),
                            "chunk": pa.repeat(
                                table["chunk"][start], len(range_offsets) - 1
                            ),
                            "shingles": arrays.to_binary(shingles, range_offsets),
                            "counts": arrays.to_binary(counts, range_offsets),
                        }
                    )

        schema = "chunk long, shingles binary, counts binary"
        partial_counts = chunks.select("chunk", "words").mapInArrow(
            count_shingles_per_chunk, f"hash_range long, {schema}"
        )
        return partial_counts.groupBy("hash_range").applyInArrow(
            _sum_shingle_counts, schema
        )

    def _signed(
        self, chunks: DataFrame, frequencies: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return candidate documents with their shingle `idf` values and LSH `buckets`, one per band.

        The fraction of a document's weight in shared shingles is an upper bound on its similarity to any
        other document, so documents whose bound is below the threshold are pruned.
        """
        sampler = ConsistentSampler(self.bands * self.samples_per_band, self.seed)

        def compute_signatures(docs: pa.Table, shared_shingles: pa.Table) -> pa.Table:
            bags = self._bags(docs["words"])
            run_offsets = arrays.find_run_offsets(bags.shingles)
            doc_frequency = np.ones(len(run_offsets) - 1)
            shared_indices = np.searchsorted(
                bags.shingles[run_offsets[:-1]],
                arrays.from_binary(shared_shingles["shingles"], np.uint64)[0],
            )
            doc_frequency[shared_indices] = arrays.from_binary(
                shared_shingles["counts"], "<i8"
            )[0]
            doc_frequency = np.repeat(doc_frequency, np.diff(run_offsets))
            idf = (1 + np.log(n_docs / doc_frequency) / np.log(n_docs + 1)).astype(
                "<f4"
            )
            weights = bags.counts * idf
            upper_bound = np.bincount(
                bags.texts, weights * (doc_frequency > 1)
            ) / np.bincount(bags.texts, weights)
            is_candidate = upper_bound >= self.threshold - _ROUNDING_TOLERANCE

            entry_indices = bags.by_text()
            entry_indices = entry_indices[is_candidate[bags.texts[entry_indices]]]
            offsets = arrays.lengths_to_offsets(np.bincount(bags.texts)[is_candidate])
            indices_per_doc = (
                entry_indices[start:end]
                for start, end in zip(offsets[:-1], offsets[1:])
            )
            samples = np.array(
                [
                    sampler.sample(bags.shingles[indices], weights[indices])
                    for indices in indices_per_doc
                ],
                np.uint64,
            )
            candidates = docs.select(["doc_id", "n_words", "words"]).filter(
                pa.array(is_candidate)
            )
            candidates = candidates.append_column(
                "idf", arrays.to_binary(idf[entry_indices], offsets)
            )
            return candidates.append_column(
                "buckets", arrays.to_lists(self._band_keys(samples))
            )

        cogrouped = chunks.groupBy("chunk").cogroup(frequencies.groupBy("chunk"))
        return cogrouped.applyInArrow(
            compute_signatures,
            "doc_id long, n_words long, words binary, idf binary, buckets array<long>",
        )

    def _band_keys(self, samples: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for sample in samples.reshape(-1, self.samples_per_band, self.bands).swapaxes(
            0, 1
        ):
            keys = arrays.splitmix64(arrays.splitmix64(keys) + sample)
        return keys.view(np.int64)

    def _bucket_members(self, distinct_docs: DataFrame) -> DataFrame:
        """Return members and `blocks` counts of non-singleton buckets, deduplicating buckets by membership."""
        load = F.greatest("n_words", F.lit(_WORDS_PER_BLOCK // self.block_size)).alias(
            "load"
        )
        members = distinct_docs.select(
            "digest", "node", load, F.explode("buckets").alias("bucket")
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.min("node").alias("first_node"),
            F.bit_xor(F.xxhash64("digest")).alias("membership"),
            _block_count(F.sum("load")).alias("blocks"),
        )
        grouped_by_membership = bucket_stats.filter(F.col("size") > 1).groupBy(
            "first_node", "membership", "blocks"
        )
        distinct_buckets = grouped_by_membership.agg(
            F.min("bucket").alias("bucket")
        ).select("bucket", "blocks")
        return members.join(frames.broadcast_if_small(distinct_buckets), "bucket")

    def _open_tiles(
        self, multi_block_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the tiles of multi-block buckets that could still produce new edges.

        Members of a bucket's largest component need not be compared with each other. Each band assigns blocks
        differently, so within-block comparisons connect a large cluster of near-duplicates in linear time.
        """
        labelled = multi_block_members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        component_loads = labelled.groupBy("bucket", "component").agg(
            F.sum("load").alias("load")
        )
        block_plans = component_loads.groupBy("bucket").agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            _block_count(F.max("load")).alias("inner"),
            _block_count(F.sum("load") - F.max("load")).alias("outer"),
        )
        members_with_plan = labelled.join(
            frames.broadcast_if_small(block_plans.filter(F.col("outer") > 0)), "bucket"
        )
        inner_blocks = F.col("inner")
        outer_blocks = F.col("outer")
        in_largest_component = F.col("component") == F.col("largest")
        block = F.when(
            in_largest_component,
            outer_blocks + tiles.assign_block("digest", inner_blocks),
        ).otherwise(tiles.assign_block("digest", outer_blocks))
        return tiles.assign_cross_block_tiles(
            members_with_plan.withColumn("block", block),
            F.when(in_largest_component, outer_blocks).otherwise(
                outer_blocks + inner_blocks
            ),
        )

    def _links(self, members: DataFrame, distinct_docs: DataFrame) -> DataFrame:
        """Verify the candidate pairs in each tile and return the edges of a spanning forest of its matches."""

        def verify_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, tile_slices in tiles.read_tiles(batches):
                nodes = table["node"].to_numpy()
                roots = np.arange(len(nodes))
                for left, right in tile_slices:
                    rows = slice(left.start, right.stop)
                    relative_slices = (
                        slice(side.start - rows.start, side.stop - rows.start)
                        for side in (left, right)
                    )
                    roots[rows] = rows.start + self._tile_roots(
                        table["words"][rows], table["idf"][rows], *relative_slices
                    )
                edges = pa.record_batch([nodes, nodes[roots]], ["node", "root"])
                yield edges.filter(pa.array(nodes != nodes[roots]))

        enriched_members = members.join(
            distinct_docs.select("digest", "words", "idf"), "digest"
        )
        return tiles.partition_by_tile(enriched_members, "words", "idf").mapInArrow(
            verify_candidates, "node long, root long"
        )

    def _tile_roots(
        self,
        texts: pa.ChunkedArray,
        packed_idf: pa.ChunkedArray,
        left: slice,
        right: slice,
    ) -> np.ndarray:
        bags = self._bags(texts)
        idf = np.empty(len(bags.shingles))
        idf[bags.by_text()] = arrays.from_binary(packed_idf, "<f4")[0]
        is_match = (
            weighted_jaccard(bags, idf, left, right)
            >= self.threshold - _ROUNDING_TOLERANCE
        )
        return local_connected_components(
            len(texts), *tiles.find_matching_pairs(is_match, left, right)
        )


def _sum_shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for one hash range and yield each chunk's shared shingles with their totals.

    Only distinct shingles are held in memory, regardless of how many chunks contain each one.
    """
    table = pa.Table.from_batches(spill_batches(batches))
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(table["shingles"]).to_numpy()
    )
    parts = [
        table[start:end]
        for start, end in arrays.iter_row_slices(byte_offsets, _SHINGLE_BYTES_AT_ONCE)
    ]
    distinct_shingles = np.empty(0, np.uint64)
    totals = np.empty(0)
    for part in parts:
        shingles = np.append(
            distinct_shingles, arrays.from_binary(part["shingles"], np.uint64)[0]
        )
        distinct_shingles, inverse_indices = np.unique(shingles, return_inverse=True)
        totals = np.bincount(
            inverse_indices,
            np.append(totals, arrays.from_binary(part["counts"], "<i4")[0]),
        )
    for part in parts:
        shingles, offsets = arrays.from_binary(part["shingles"], np.uint64)
        counts = totals[np.searchsorted(distinct_shingles, shingles)].astype("<i8")
        shared_indices = np.flatnonzero(counts > 1)
        shared_offsets = np.searchsorted(shared_indices, offsets)
        columns = [
            part["chunk"],
            arrays.to_binary(shingles[shared_indices], shared_offsets),
            arrays.to_binary(counts[shared_indices], shared_offsets),
        ]
        yield from pa.table(columns, ["chunk", "shingles", "counts"]).filter(
            pa.array(np.diff(shared_offsets) > 0)
        ).to_batches()


def _block_count(load: Column) -> Column:
    return F.ceil(load / _WORDS_PER_BLOCK)


def _build_word_chunks(docs: DataFrame) -> DataFrame:
    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() * _CHUNKS_PER_TASK
        for chunk_id, batch in enumerate(
            arrays.split_batches_by_size(batches, "text", words.BATCH_BYTES),
            first_chunk_id,
        ):
            tokenized = words.TokenizedTexts.of(batch["text"])
            packed_hashes = arrays.to_binary(tokenized.hashes(), tokenized.offsets)
            columns = [
                np.full(len(batch), chunk_id),
                batch["doc_id"],
                np.diff(tokenized.offsets),
                packed_hashes,
            ]
            yield pa.record_batch(columns, ["chunk", "doc_id", "n_words", "words"])

    return docs.mapInArrow(
        hash_words, "chunk long, doc_id long, n_words long, words binary"
    )
