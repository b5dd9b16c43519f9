"""Approximate nearest neighbour search by Euclidean distance over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample and held in an in-memory graph. Each vector is assigned to its
nearest posting list, and replicated to others if it lies near a boundary. A query traverses the graph and probes
the lists within a distance ratio of its nearest centroid. The ratio is calibrated against brute-force search,
because unclustered data needs far more probes than clustered data. Lists are concatenated and split into
equal-sized shards, so a skewed list spans several shards, all of which are searched.

Each vector dimension has its own centroids, lists and ratio, and serves only queries of that dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.llm import arrays, centroids, frames
from wearwatch.llm.vectors import Vectors, split_by_dimension, vector_digest
from wearwatch.sources.tables import create_small_dataframe

_QUERIES_PER_BLOCK = 20_000
_PAIRS_PER_BATCH = 2**14
_RELATIVE_ERROR = 1e-10

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_HEADER_SCHEMA = "centroids array<array<double>>, dimension int, count long, shard_size long, seed long"


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index over a table's usable vectors. See `Vectors` for validation and id handling."""

    vectors: Vectors
    graphs: Broadcast
    postings: DataFrame
    list_offsets: np.ndarray
    shard_size: int
    seed: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        list_size: int = 128,
        replicas: int = 4,
        closure: float = 1.05,
        sample_size: int = 131_072,
        max_lists: int = 8_192,
        shard_size: int = 8_192,
        seed: int = 0,
    ) -> PostingIndex:
        """Build an index with one centroid per `list_size` vectors, fitted on at most `sample_size` vectors.

        Once `max_lists` is reached, lists grow longer and no vector is dropped. Both limits are split across dimensions
        in proportion to their vector counts, rounded up. See `centroids.assign_to_centroids` for replication.
        """
        spark = embeddings.sparkSession
        vectors = Vectors.of(embeddings)
        total = sum(vectors.counts.values())
        sample_sizes = {
            dimension: frames.parts(sample_size * count, total)
            for dimension, count in vectors.counts.items()
        }
        samples = vectors.samples(sample_sizes, seed)
        local_graphs = {}
        for dimension, count in vectors.counts.items():
            sample = (
                samples[dimension][1]
                if dimension in samples
                else np.zeros((1, dimension))
            )
            n_lists = min(
                frames.parts(count, list_size),
                frames.parts(max_lists * count, total),
                len(sample),
            )
            local_graphs[dimension] = centroids.CentroidGraph.of(
                centroids.fit_balanced_centroids(sample, n_lists, seed)
            )
        graphs, (first_list_ids, n_lists) = frames.shared(
            spark, local_graphs
        ), _assign_list_ids(local_graphs)

        def assign_to_lists(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dimension, batch in split_by_dimension(batches):
                points = arrays.to_matrix(batch["vector"])
                rows, list_ids = centroids.assign_to_centroids(
                    points, graphs.value[dimension].centroids, replicas, closure
                )
                list_ids += first_list_ids[dimension]
                yield batch.append_column(
                    "lists",
                    pa.ListArray.from_arrays(arrays.find_run_offsets(rows), list_ids),
                )

        schema = vectors.usable.withColumn(
            "lists", F.lit(None).cast("array<long>")
        ).schema
        assignments = frames.materialize_to_storage(
            vectors.usable.mapInArrow(assign_to_lists, schema), "snappy"
        )
        postings = assignments.select(
            "vec_id", "vector", F.explode("lists").alias("list")
        )
        return cls(
            vectors,
            graphs,
            postings,
            _list_offsets(postings, n_lists),
            shard_size,
            seed,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The header is written last, so a partial write cannot be loaded."""
        self.vectors.rows.write.parquet(f"{path}/vectors")
        self.postings.write.parquet(f"{path}/postings")
        graphs = self.graphs.value
        counts = self.vectors.counts
        spaces = [
            (graphs[dimension].centroids.tolist(), dimension, count)
            for dimension, count in counts.items()
        ]
        header = [
            (*space, self.shard_size, self.seed) for space in spaces or [([], 0, 0)]
        ]
        create_small_dataframe(
            self.postings.sparkSession, header, _HEADER_SCHEMA
        ).coalesce(1).write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostingIndex:
        """Load a saved index, which any Spark application can search without refitting or reindexing."""
        header = spark.read.parquet(f"{path}/header").collect()
        counts = {}
        local_graphs = {}
        for centroid_vectors, dimension, count, *_ in header:
            if count:
                counts[dimension], local_graphs[dimension] = (
                    count,
                    centroids.CentroidGraph.of(np.array(centroid_vectors)),
                )
        vectors = Vectors(spark.read.parquet(f"{path}/vectors"), counts)
        postings = spark.read.parquet(f"{path}/postings")
        list_offsets = _list_offsets(postings, _assign_list_ids(local_graphs)[1])
        return cls(
            vectors,
            frames.shared(spark, local_graphs),
            postings,
            list_offsets,
            header[0].shard_size,
            header[0].seed,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        ratio: float | Mapping[int, float] | None = None,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Queries have the schema of `vectors.usable` and never match their own id. The score is the exact distance
        in double precision, with ties broken by the smaller id. A query with fewer than `k` candidates of its
        dimension returns them all, and an empty index returns no rows. `ratio` is a single value or a mapping
        by dimension, and defaults to `calibrated_ratio`.
        """
        ratio = self.calibrated_ratio(k) if ratio is None else ratio
        ratios = (
            ratio
            if isinstance(ratio, Mapping)
            else dict.fromkeys(self.vectors.counts, ratio)
        )
        return self._contenders(k)._search(queries, k, ratios)

    def exact_sample(self, k: int = 10, n_queries: int = 256) -> DataFrame:
        """Compute ground-truth neighbours by brute force for up to `n_queries` sampled queries per dimension."""
        return self._exact(self._sampled_queries(n_queries), k)

    def calibrated_ratio(
        self, k: int = 10, target_recall: float = 0.97, n_queries: int = 256
    ) -> dict[int, float]:
        """Return the smallest ratio per dimension that reaches `target_recall` on the `exact_sample` queries."""
        samples = self._sampled_queries(n_queries)
        ground_truth = frames.broadcast_if_small(
            self._exact(samples, k).select("query_id", "vec_id")
        )
        neighbour_postings = (
            self.postings.join(ground_truth, "vec_id")
            .select("query_id", "vec_id", "list")
            .toArrow()
        )
        graphs = self.graphs.value
        calibrated = dict.fromkeys(self.vectors.counts, 1.0)
        first_list_ids, _ = _assign_list_ids(graphs)
        for dimension, (query_ids, query_vectors) in samples.items():
            postings = neighbour_postings.filter(
                np.isin(neighbour_postings["query_id"].to_numpy(), query_ids)
            )
            if not len(postings):
                continue
            sq_distances = np.vstack(
                [
                    block
                    for _, block in centroids.squared_distances(
                        query_vectors, graphs[dimension].centroids
                    )
                ]
            )
            distances = np.sqrt(np.maximum(sq_distances, np.finfo(np.float32).tiny))
            ratios = dict(
                zip(query_ids, distances / distances.min(axis=1, keepdims=True))
            )
            list_ids = postings["list"].to_numpy() - first_list_ids[dimension]
            required_ratios = [
                ratios[query_id][list_id]
                for query_id, list_id in zip(postings["query_id"].to_numpy(), list_ids)
            ]
            neighbours = postings.append_column(
                "ratio", pa.array(required_ratios)
            ).group_by(["query_id", "vec_id"])
            min_ratios = neighbours.aggregate([("ratio", "min")])["ratio_min"]
            calibrated[dimension] = float(
                np.quantile(min_ratios, target_recall, method="higher")
            ) * (1 + _RELATIVE_ERROR)
        return calibrated

    def _sampled_queries(
        self, n_queries: int
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return self.vectors.samples(
            dict.fromkeys(self.vectors.counts, n_queries), self.seed + 1
        )

    def _contenders(self, k: int) -> PostingIndex:
        """Return the index pruned of duplicate vectors that cannot be in any query's top `k`.

        Identical vectors tie, so only their k + 1 smallest ids are needed (one may be the query's own). Further
        duplicates therefore add no search cost. Spark applies the limit in each task before the shuffle.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("digest").orderBy("beaten_from")
        )
        digests = self.vectors.usable.select(
            vector_digest().alias("digest"), F.col("vec_id").alias("beaten_from")
        )
        cutoffs = frames.broadcast_if_small(
            digests.withColumn("place", duplicate_rank).filter(F.col("place") == k + 2)
        )
        if cutoffs.isEmpty():
            return self
        is_excess_duplicate = (vector_digest() == F.col("digest")) & (
            F.col("vec_id") >= F.col("beaten_from")
        )
        postings = self.postings.join(cutoffs, is_excess_duplicate, "anti")
        return replace(
            self,
            postings=postings,
            list_offsets=_list_offsets(postings, len(self.list_offsets) - 1),
        )

    def _search(
        self, queries: DataFrame, k: int, ratios: Mapping[int, float]
    ) -> DataFrame:
        probes = frames.materialize_to_storage(
            self._probes(queries, k, ratios), "snappy"
        )
        # Shuffle only the probed shards, replicating each once per block of queries that probe it.
        block_counts = frames.broadcast_if_small(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
            )
        )
        probes = probes.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        shards = (
            self._shards()
            .join(block_counts, "shard")
            .withColumn("block", block_ids)
            .drop("blocks")
        )

        def scan_shard(probe_table: pa.Table, posting_table: pa.Table) -> pa.Table:
            probes_by_dim = dict(split_by_dimension([probe_table]))
            postings_by_dim = dict(split_by_dimension([posting_table]))
            return _top_k_pairs(
                [
                    scan_lists(probes_by_dim[dim], postings_by_dim[dim])
                    for dim in probes_by_dim.keys() & postings_by_dim
                ],
                k,
            )

        def scan_lists(probe_table: pa.Table, posting_table: pa.Table) -> pa.Table:
            query_ids = probe_table["vec_id"].to_numpy()
            query_vectors = arrays.to_matrix(probe_table["vector"])
            ids = posting_table["vec_id"].to_numpy()
            candidates = arrays.to_matrix(posting_table["vector"])
            probed_lists = probe_table["lists"].combine_chunks()
            list_ids = posting_table["list"].to_numpy()
            probe_rows = probed_lists.value_parent_indices().to_numpy()
            probed_list_ids = probed_lists.flatten().to_numpy()
            results = []
            for list_id in np.unique(list_ids):
                query_rows = probe_rows[probed_list_ids == list_id]
                in_list = list_ids == list_id
                results += _find_nearest_neighbours(
                    query_ids[query_rows],
                    query_vectors[query_rows],
                    ids[in_list],
                    candidates[in_list],
                    k,
                )
                if sum(map(len, results)) > 4 * k * len(query_ids):
                    results = [_top_k_pairs(results, k)]
            return _top_k_pairs(results, k)

        grouped = [
            frames.repartition_by_keys(df, "shard", "block").groupBy("shard", "block")
            for df in (probes, shards)
        ]
        return _rank_pairs(
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(scan_shard, _PAIRS_SCHEMA)
            .distinct(),
            k,
        )

    def _exact(
        self, samples: Mapping[int, tuple[np.ndarray, np.ndarray]], k: int
    ) -> DataFrame:
        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _top_k_pairs([], k)
            for dimension, batch in split_by_dimension(batches):
                if dimension in samples:
                    ids = batch["vec_id"].to_numpy()
                    candidates = arrays.to_matrix(batch["vector"])
                    top_k = _top_k_pairs(
                        [
                            top_k,
                            *_find_nearest_neighbours(
                                *samples[dimension], ids, candidates, k
                            ),
                        ],
                        k,
                    )
            yield from top_k.to_batches()

        return _rank_pairs(
            self.vectors.usable.mapInArrow(scan_partition, _PAIRS_SCHEMA), k
        )

    def _shards(self) -> DataFrame:
        extents = zip(
            range(len(self.list_offsets)),
            self.list_offsets.tolist(),
            np.diff(self.list_offsets).tolist(),
        )
        # Safe to broadcast: one row per list, so at most `max_lists` rows.
        layout = F.broadcast(
            create_small_dataframe(
                self.postings.sparkSession, extents, "list long, first long, size long"
            )
        )
        position = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
        shard = F.floor(position / self.shard_size).alias("shard")
        return self.postings.join(layout, "list").select(
            shard, "list", "vec_id", "vector"
        )

    def _probes(
        self, queries: DataFrame, k: int, ratios: Mapping[int, float]
    ) -> DataFrame:
        """Return one row per query and target `shard`, with the `lists` to probe in that shard."""
        graphs = self.graphs
        has_enough_candidates = np.diff(self.list_offsets) > k
        first_list_ids, _ = _assign_list_ids(graphs.value)
        first_shards = self.list_offsets[:-1] // self.shard_size
        shard_counts = (self.list_offsets[1:] - 1) // self.shard_size - first_shards + 1

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dimension, batch in split_by_dimension(batches):
                if dimension not in first_list_ids:
                    continue
                graph = graphs.value[dimension]
                first_list_id = first_list_ids[dimension]
                for row, query in enumerate(arrays.to_matrix(batch["vector"])):
                    list_ids = first_list_id + np.sort(
                        graph.lists_near(
                            query,
                            ratios[dimension],
                            has_enough_candidates[first_list_id:],
                        )
                    )
                    shards = arrays.concat_ranges(
                        first_shards[list_ids], shard_counts[list_ids]
                    )
                    shard_offsets = arrays.find_run_offsets(shards)
                    probed_lists = pa.ListArray.from_arrays(
                        shard_offsets.astype("i4"),
                        np.repeat(list_ids, shard_counts[list_ids]),
                    )
                    query_copies = batch.take(np.full(len(probed_lists), row))
                    yield query_copies.append_column(
                        "shard", pa.array(shards[shard_offsets[:-1]])
                    ).append_column("lists", probed_lists)

        queries = queries.select("vec_id", "vector")
        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, shard long, lists array<long>"
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of true neighbours found by a search of the same queries, or None if there are none."""
    hits = ground_truth.join(
        results.withColumn("hit", F.lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(F.avg(F.zeroifnull("hit"))).first()[0]


def _assign_list_ids(
    graphs: Mapping[int, centroids.CentroidGraph],
) -> tuple[dict[int, int], int]:
    """Number the lists by ascending dimension, returning each dimension's first list id and the total list count."""
    first_list_ids, n_lists = {}, 0
    for dimension in sorted(graphs):
        first_list_ids[dimension] = n_lists
        n_lists += len(graphs[dimension].centroids)
    return first_list_ids, n_lists


def _list_offsets(postings: DataFrame, n_lists: int) -> np.ndarray:
    """Return the start offset of each list in the concatenated postings, followed by the total length."""
    list_counts = postings.groupBy("list").count().toArrow()
    sizes = np.bincount(
        list_counts["list"].to_numpy(), list_counts["count"].to_numpy(), n_lists
    )
    return arrays.lengths_to_offsets(sizes.astype(np.int64))


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> list[pa.Table]:
    """Find each query's `k` nearest candidates, prefiltering by matrix product with a tolerance for rounding error."""
    if not len(query_vectors) or not len(candidates):
        return []
    results, kth = [], min(k, len(candidates) - 1)
    tolerance = _RELATIVE_ERROR * (
        np.square(query_vectors).sum(axis=1) + np.square(candidates).sum(axis=1).max()
    )
    for query_rows, sq_distances in centroids.squared_distances(
        query_vectors, candidates
    ):
        cutoff = np.partition(sq_distances, kth, axis=1)[:, kth] + tolerance[query_rows]
        rows, columns = np.nonzero(
            (sq_distances <= cutoff[:, None]) & (query_ids[query_rows, None] != ids)
        )
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            scores[pairs] = np.sqrt(
                np.square(
                    query_vectors[query_rows][rows[pairs]] - candidates[columns[pairs]]
                ).sum(axis=1)
            )
        results.append(
            _top_k_pairs(
                [_build_pairs_table(query_ids[query_rows][rows], ids[columns], scores)],
                k,
            )
        )
    return results


def _build_pairs_table(
    query_ids: Iterable[int], ids: Iterable[int], scores: Iterable[float]
) -> pa.Table:
    columns = [
        pa.array(query_ids, pa.int64()),
        pa.array(ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _top_k_pairs(pair_tables: list[pa.Table], k: int) -> pa.Table:
    """Deduplicate the pairs and keep the `k` nearest for each query."""
    query_ids, ids, scores = (
        column.to_numpy()
        for column in pa.concat_tables(
            [_build_pairs_table([], [], []), *pair_tables]
        ).columns
    )
    order = np.lexsort((ids, scores, query_ids))
    order = order[arrays.find_run_offsets(query_ids[order], ids[order])[:-1]]
    offsets = arrays.find_run_offsets(query_ids[order])
    order = order[arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return _build_pairs_table(query_ids[order], ids[order], scores[order])


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
