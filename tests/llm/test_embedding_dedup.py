"""Test near-duplicate matches and connected components against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_embeddings_df,
    make_edge_case_vectors,
    compute_expected_components,
    add_conflicting_columns,
)
from wearwatch.llm import frames, queries
from wearwatch.llm.components import connected_components, local_connected_components
from wearwatch.llm.embedding_dedup import HyperplaneLSH, find_near_duplicate_vectors
from wearwatch.sources.tables import create_small_dataframe


def brute_force_vector_duplicates(ids, vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    components = compute_expected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    return sorted(
        (vec_id, n_matches - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_matches in zip(ids, adjacency.sum(axis=1))
    )


def rotate_to_cosines(vectors, cosines, rng):
    """Return unit vectors with exactly the given cosine similarities to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def generate_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 24))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((n, 99) for n in range(50, 100)),
        *(rng.choices(range(100, 200), k=2) for _ in range(60)),
    ]
    expected = compute_expected_components(range(200), edges)
    assert local_connected_components(200, *np.array(edges).T).tolist() == list(
        expected.values()
    )
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize(
    ("block_size", "broadcast_bytes"), [(1024, frames.BROADCAST_BYTES), (12, -1)]
)
def test_borderline_pairs_chains_clusters_and_duplicates_match_brute_force(
    spark, monkeypatch, block_size, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(2)
    base = generate_unit_vectors(rng, 60)
    chain = [base[40:41]]
    for _ in range(8):
        chain.append(rotate_to_cosines(chain[-1], 0.96, rng))
    cluster = rotate_to_cosines(np.repeat(base[41:42], 50, axis=0), 0.975, rng)
    near_threshold = rotate_to_cosines(
        base[:40], np.repeat([[0.95 + 1e-9], [0.95 - 1e-9]], 20, axis=0), rng
    )
    vectors = np.vstack(
        [base, *chain, cluster, np.repeat(cluster[:3], 7, axis=0), 5 * near_threshold]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, zip(ids, vectors.tolist())), block_size=block_size
    )
    assert collect_sorted_rows(result_df) == brute_force_vector_duplicates(ids, vectors)


@pytest.mark.parametrize("count", [1_000, 10**7])
def test_lsh_false_negative_rate_at_threshold_matches_target(count):
    rng = np.random.default_rng(3)
    lsh = HyperplaneLSH.tuned(24, count, 0.95, 0.02, 0)
    vectors = generate_unit_vectors(rng, 5_000)
    neighbours = rotate_to_cosines(vectors, 0.95, rng)
    collisions = sum(
        lsh.buckets(vectors, table) == lsh.buckets(neighbours, table)
        for table in range(lsh.tables)
    )
    assert 0.01 < np.mean(collisions == 0) < 0.03


def test_invalid_vectors_have_no_matches(spark):
    extreme_magnitude_rows = [(5, [3e300, 4e300]), (6, [3e-310, 4e-310])]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(
            make_embeddings_df(spark, make_edge_case_vectors() + extreme_magnitude_rows)
        )
    )
    singletons = [(n, 0, n, True) for n in (4, *range(10, 17))]
    assert collect_sorted_rows(result_df) == sorted(
        [(n, 4, 1, n == 1) for n in (1, 2, 3, 5, 6)] + singletons
    )


def test_matches_vectors_of_the_same_dimension(spark):
    rng = np.random.default_rng(4)
    rows = []
    expected = []
    for first_id, (dimension, count) in enumerate([(24, 30), (3, 12), (2, 12)]):
        base = rng.standard_normal((count, dimension))
        vectors = np.vstack(
            [base, base[:2], base[:6] + rng.standard_normal((6, dimension)) / 50]
        )
        ids = list(range(first_id, 3 * len(vectors), 3))
        rows += zip(ids, vectors.tolist())
        expected += brute_force_vector_duplicates(ids, vectors)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), block_size=3)
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_embedding_duplicates_query_matches_brute_force(spark, small_data):
    ids, vectors = zip(
        *collect_sorted_rows(
            queries.read_embeddings(spark, small_data), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, small_data)
    ) == brute_force_vector_duplicates(ids, np.array(vectors))
