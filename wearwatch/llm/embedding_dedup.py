"""Embedding deduplication using random-hyperplane LSH, exact cosine similarity and connected components.

Two vectors at angle theta lie on the same side of a random hyperplane with probability 1 - theta/pi
(Charikar, 2002). Each hash table's key is a sequence of these sign bits. Key length grows with the corpus
to keep random collisions per vector constant, and the number of tables is chosen to meet the target
false-negative rate. Only keys are shuffled at first; vectors are then sent only to buckets with more
than one member.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import arrays, frames, tiles
from wearwatch.llm.components import connected_components, local_connected_components
from wearwatch.llm.vectors import (
    Vectors,
    split_by_dimension,
    rows_by_dimension,
    vector_digest,
)

_MAX_BITS = 44
_SPARE_BITS = 5
_MAX_PAIRS_PER_BATCH = 2**20


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (number of directly linked vectors), `component_id`
    (smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`). There are
    no false positives. A pair exactly at the threshold is missed with probability `miss_rate`, more similar
    pairs far less often, and identical vectors never.

    Only vectors of the same dimension are linked, and invalid vectors are never linked. See `Vectors` for
    the validity rules and the handling of null and duplicate ids. Empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = Vectors.of(embeddings_df)
    distinct_df = vectors.usable.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = frames.materialize_to_storage(
        distinct_df.withColumn("digest", vector_digest()), "snappy"
    )
    lsh_by_dimension = {
        dimension: HyperplaneLSH.tuned(
            dimension, num_vectors, threshold, miss_rate, seed
        )
        for dimension, num_vectors in vectors.counts.items()
    }
    members_df = _assign_to_tiles(distinct_df, lsh_by_dimension, block_size).join(
        distinct_df, "node"
    )
    matches_df = frames.materialize_to_storage(
        _verify_candidate_pairs(
            tiles.partition_by_tile(members_df, "copies", "vector"),
            lsh_by_dimension,
            threshold,
        )
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(matches_df.select("node", "root"))
    nodes_df = distinct_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    digests_df = vectors.rows.select("vec_id", vector_digest().alias("digest"))
    result_df = digests_df.join(nodes_df, "digest", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    )
    return result_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))


@dataclass(frozen=True)
class HyperplaneLSH:
    """Random-hyperplane LSH tables. Every task derives the same hyperplanes from the seed."""

    dimension: int
    bits: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> HyperplaneLSH:
        """Choose the key length for `num_vectors`, and enough tables to meet `miss_rate` at `threshold`."""
        bits = min(num_vectors.bit_length() + _SPARE_BITS, _MAX_BITS)
        collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            dimension,
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_probability)),
            seed,
        )

    def buckets(self, points: np.ndarray, table_index: int) -> np.ndarray:
        """Return each point's bucket key: the table index in the high bits and the signs in the low bits."""
        return (points @ self._planes[table_index] > 0) @ (
            1 << np.arange(self.bits)
        ) | table_index << _MAX_BITS

    def meet_first(
        self,
        points: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs colliding in `buckets` that did not collide in any earlier table."""
        is_first_collision = np.ones(len(left), bool)
        pending_pairs = np.arange(len(left))
        keys = np.zeros(len(points), np.int64)
        for table_index in range(self.tables):
            pending_pairs = pending_pairs[
                is_first_collision[pending_pairs]
                & (buckets[pending_pairs] >> _MAX_BITS > table_index)
            ]
            if not len(pending_pairs):
                break
            needs_hash = np.zeros(len(points), bool)
            needs_hash[left[pending_pairs]] = needs_hash[right[pending_pairs]] = True
            keys[needs_hash] = self.buckets(points[needs_hash], table_index)
            is_first_collision[pending_pairs] = (
                keys[left[pending_pairs]] != keys[right[pending_pairs]]
            )
        return is_first_collision

    @cached_property
    def _planes(self) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (self.tables, self.dimension, self.bits)
        )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of vectors scaled by powers of two, which prevents overflow and preserves cosine similarity."""
    points = arrays.to_matrix(column)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _assign_to_tiles(
    distinct_df: DataFrame,
    lsh_by_dimension: Mapping[int, HyperplaneLSH],
    block_size: int,
) -> DataFrame:
    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in split_by_dimension(batches):
            points, lsh = (
                _to_scaled_matrix(batch["vector"]),
                lsh_by_dimension[dimension],
            )
            buckets = np.column_stack(
                [lsh.buckets(points, table_index) for table_index in range(lsh.tables)]
            )
            yield pa.record_batch(
                [batch["node"], arrays.to_lists(buckets)], ["node", "buckets"]
            )

    hashed_df = frames.materialize_to_storage(
        distinct_df.select("node", "vector").mapInArrow(
            hash_vectors, "node long, buckets array<long>"
        )
    )
    members_df = hashed_df.select("node", F.explode("buckets").alias("bucket"))
    candidate_buckets_df = (
        members_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    num_blocks = F.ceil(F.col("count") / block_size)
    members_df = members_df.join(
        frames.broadcast_if_small(candidate_buckets_df), "bucket"
    ).withColumn("block", tiles.assign_block("node", num_blocks))
    return tiles.assign_cross_block_tiles(members_df, num_blocks)


def _verify_candidate_pairs(
    members_df: DataFrame,
    lsh_by_dimension: Mapping[int, HyperplaneLSH],
    threshold: float,
) -> DataFrame:
    """Verify candidate pairs and return each matched `node` with a partial `links` count and a local `root`.

    A pair is counted only in the first table where it collides, so the partial counts sum to the exact total.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, table, tile_slices in _split_tiles_by_dimension(batches):
            points = _to_scaled_matrix(table["vector"])
            lsh = lsh_by_dimension[dimension]
            nodes, copies, buckets = (
                table[name].to_numpy() for name in ("node", "copies", "bucket")
            )
            for left, right in _iter_similar_pairs(points, tile_slices, threshold):
                is_first_collision = lsh.meet_first(points, left, right, buckets[left])
                left = left[is_first_collision]
                right = right[is_first_collision]
                link_counts = np.bincount(
                    left, copies[right], len(nodes)
                ) + np.bincount(right, copies[left], len(nodes))
                roots = nodes[local_connected_components(len(nodes), left, right)]
                result_batch = pa.record_batch(
                    [nodes, link_counts.astype(np.int64), roots],
                    ["node", "links", "root"],
                )
                yield result_batch.filter(pa.array(link_counts > 0))

    return members_df.mapInArrow(verify_batches, "node long, links long, root long")


def _split_tiles_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table, list[tuple[slice, slice]]]]:
    """Split tiles by vector dimension, since vectors of different dimensions can collide in the same bucket."""
    for table, tile_slices in tiles.read_tiles(batches):
        bounds = [
            (left.start, left.stop, right.start, right.stop)
            for left, right in tile_slices
        ]
        for dimension, row_indices in rows_by_dimension(table["vector"]):
            dimension_bounds = np.searchsorted(row_indices, bounds).tolist()
            non_empty_slices = [
                (slice(a, b), slice(c, d))
                for a, b, c, d in dimension_bounds
                if a < b and c < d
            ]
            yield dimension, table.take(row_indices), non_empty_slices


def _iter_similar_pairs(
    points: np.ndarray, tile_slices: list[tuple[slice, slice]], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs within tiles whose cosine similarity is at least `threshold`."""
    norms = np.linalg.norm(points, axis=1)
    buffered_pairs, num_buffered = [], 0
    for tile_number, (left, right) in enumerate(tile_slices, start=1):
        similarities = (
            points[left] @ points[right].T / (norms[left, None] * norms[right])
        )
        buffered_pairs.append(
            tiles.find_matching_pairs(similarities >= threshold, left, right)
        )
        num_buffered += len(buffered_pairs[-1][0])
        if num_buffered >= _MAX_PAIRS_PER_BATCH or tile_number == len(tile_slices):
            yield tuple(map(np.concatenate, zip(*buffered_pairs)))
            buffered_pairs, num_buffered = [], 0
