"""Tests that the vector index achieves high recall and exact distances while probing few posting lists."""

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_embeddings_df,
    make_edge_case_vectors,
    add_conflicting_columns,
)
from wearwatch.llm import queries, vector_search
from wearwatch.llm.centroids import (
    CentroidGraph,
    assign_to_centroids,
    fit_balanced_centroids,
)
from wearwatch.llm.vector_search import PostingIndex, recall
from wearwatch.sources.scratch import scratch_scope


def generate_clustered_points(n_points, seed=0):
    rng = np.random.default_rng(seed)
    return 6 * rng.standard_normal((30, 8))[
        rng.integers(30, size=n_points)
    ] + rng.standard_normal((n_points, 8))


def find_exact_neighbours(points, query_id, k=10):
    distances = np.linalg.norm(points - points[query_id], axis=1)
    return [
        vec_id
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def measure_recall(results_df, points, query_ids):
    """Assert that each query has ten results sorted by exact distance, then return recall@10."""
    rows = collect_sorted_rows(results_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [
            np.linalg.norm(points[query_id] - points[vec_id])
            for query_id, _, vec_id, _ in rows
        ],
        1e-12,
    )
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    return len(
        {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in rows
            if vec_id in find_exact_neighbours(points, query_id)
        }
    ) / len(rows)


def test_posting_lists_stay_balanced_on_skewed_data():
    points = np.random.default_rng(0).standard_normal((6_000, 8))
    points[:2_000] = 3 + points[:2_000] / 100
    _, list_ids = assign_to_centroids(
        points, fit_balanced_centroids(points, 60, 0), replicas=1, closure=1
    )
    assert np.bincount(list_ids).max() < 200


def test_only_points_near_a_boundary_are_replicated():
    centroids = np.array([[0.0, 0.0], [10.0, 0.0], [10.0, 0.1]])
    row_indices, list_ids = assign_to_centroids(
        np.array([[1.0, 0.0], [4.9, 0.0]]), centroids, replicas=3, closure=1.1
    )
    assert list(zip(row_indices, list_ids)) == [(0, 0), (1, 0), (1, 1)]


def test_graph_search_selects_posting_lists_within_distance_ratio():
    points = generate_clustered_points(6_000)
    graph = CentroidGraph.of(fit_balanced_centroids(points, 600, 0))
    n_expected = 0
    n_hits = 0
    for query in points[:100]:
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected_lists = set(np.flatnonzero(distances <= 1.5 * distances.min()))
        probed_lists = set(graph.lists_near(query, 1.5, np.ones(600, bool)))
        assert len(probed_lists) < 60
        n_expected = n_expected + len(expected_lists)
        n_hits = n_hits + len(expected_lists & probed_lists)
    assert n_hits >= 0.99 * n_expected


def test_recall_with_small_sample_skewed_lists_and_batched_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 25)
    points = generate_clustered_points(1_200)
    points[::3] = points[0]
    index = PostingIndex.build(
        make_embeddings_df(spark, enumerate(points.tolist())),
        list_size=20,
        sample_size=500,
        shard_size=150,
    )
    assert (
        index.postings.select("vec_id").distinct().count()
        == 1_200
        < index.postings.count()
    )
    results_df = index.search(index.vectors.usable.filter("vec_id % 20 = 0"))
    assert measure_recall(results_df, points, range(0, 1_200, 20)) >= 0.9
    assert collect_sorted_rows(results_df.filter("query_id = 0"), "vec_id") == [
        (vec_id,) for vec_id in range(3, 33, 3)
    ]

    ground_truth_df = index.exact_sample(n_queries=20)
    query_ids = sorted(
        {query_id for (query_id,) in collect_sorted_rows(ground_truth_df, "query_id")}
    )
    assert measure_recall(ground_truth_df, points, query_ids) == 1
    assert recall(
        ground_truth_df.filter("rank <= 7"), ground_truth_df
    ) == pytest.approx(0.7)


def test_search_stays_exact_when_duplicate_vectors_are_pruned_to_lowest_ids(spark):
    points = generate_clustered_points(600)
    points[::3] = points[0]
    index = PostingIndex.build(
        make_embeddings_df(spark, enumerate(points.tolist())),
        max_lists=1,
        shard_size=50,
    )
    assert (
        index.list_offsets[-1] == 600
        and index._contenders(10).list_offsets[-1] == 400 + 11
    )
    results = collect_sorted_rows(
        index.search(index.vectors.usable), "query_id", "rank", "vec_id"
    )
    assert results == [
        (query_id, rank, vec_id)
        for query_id in range(600)
        for rank, vec_id in enumerate(find_exact_neighbours(points, query_id), 1)
    ]


def test_saved_index_loads_after_scratch_table_cleanup(spark, tmp_path):
    def run_sample_queries(index):
        return collect_sorted_rows(
            index.search(index.vectors.usable.filter("vec_id % 20 = 0"), ratio=1.2)
        )

    with scratch_scope():
        original_index = PostingIndex.build(
            make_embeddings_df(
                spark, enumerate(generate_clustered_points(300).tolist())
            ),
            list_size=20,
        )
        original_index.save(str(tmp_path))
        expected = run_sample_queries(original_index)
    assert (
        len(expected) == 150
        and run_sample_queries(PostingIndex.load(spark, str(tmp_path))) == expected
    )


def test_mixed_dimension_vectors_are_indexed_saved_and_searched(spark, tmp_path):
    points_by_id_offset = {
        0: generate_clustered_points(300),
        1_000: generate_clustered_points(120, 1)[:, :3],
        2_000: np.hstack([generate_clustered_points(15, 2)] * 2),
    }
    rows = [
        row
        for id_offset, points in points_by_id_offset.items()
        for row in enumerate(points.tolist(), id_offset)
    ]
    PostingIndex.build(
        make_embeddings_df(spark, rows), list_size=20, shard_size=100
    ).save(str(tmp_path))
    index = PostingIndex.load(spark, str(tmp_path))
    results_df = index.search(
        make_embeddings_df(spark, [*rows, (3_000, [1.0])]).withColumnRenamed(
            "embedding", "vector"
        )
    )
    assert results_df.count() == 10 * len(rows)
    for id_offset, points in points_by_id_offset.items():
        group_df = results_df.filter(
            results_df.query_id.between(id_offset, id_offset + 999)
        )
        group_df = group_df.withColumns(
            {name: group_df[name] - id_offset for name in ("query_id", "vec_id")}
        )
        assert measure_recall(group_df, points, range(len(points))) >= 0.9


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    index = PostingIndex.build(
        add_conflicting_columns(make_embeddings_df(spark, make_edge_case_vectors())),
        list_size=1,
    )
    results = collect_sorted_rows(index.search(index.vectors.usable, ratio=1))
    assert [row for row in results if row[0] == 3] == [
        (3, 1, 1, 5.0),
        (3, 2, 2, 5.0),
        (3, 3, 4, 97**0.5),
    ]
    assert [
        (query_id, vec_id) for query_id, _, vec_id, _ in results if query_id < 3
    ] == [(1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 4)]
    assert len(results) == 12


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = PostingIndex.build(make_embeddings_df(spark, rows))
    assert index.search(index.vectors.usable).isEmpty()


def test_nearest_vectors_query_meets_recall_target(spark, sample_data):
    vec_ids, points = zip(
        *collect_sorted_rows(
            queries.read_embeddings(spark, sample_data), "vec_id", "embedding"
        )
    )
    assert (
        measure_recall(
            queries.nearest_vectors(spark, sample_data),
            np.array(points),
            vec_ids[::100],
        )
        >= 0.9
    )
