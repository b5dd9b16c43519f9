"""In-memory part of the vector index: balanced clustering, posting list assignment and the centroid graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 6
_MAX_CELLS_PER_BATCH = 2**20
_NUM_NEIGHBOURS = 24
_BEAM_WIDTH = 16
_REDUNDANCY_THRESHOLD = 0.25


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, squared distances to all targets), batching points to bound the matrix product size."""
    squared_norms = np.einsum("ij,ij->i", targets, targets)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(len(targets), 1))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        yield slice(start, start + batch_size), np.einsum("ij,ij->i", batch, batch)[
            :, None
        ] - 2 * batch @ targets.T + squared_norms


def fit_balanced_centroids(
    sample: np.ndarray, num_centroids: int, seed: int
) -> np.ndarray:
    """Recursively bisect the sample into `num_centroids` equal-sized clusters and return their distinct means."""
    rng = np.random.default_rng(seed)

    def bisect_cluster(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
        if num_clusters == 1:
            return [points.mean(axis=0)]
        split_index = len(points) * (num_clusters // 2) // num_clusters
        direction = rng.standard_normal(points.shape[1])
        for _ in range(_BISECTION_STEPS):
            left, right = np.split(
                points[np.argsort(points @ direction, kind="stable")], [split_index]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        return bisect_cluster(left, num_clusters // 2) + bisect_cluster(
            right, num_clusters - num_clusters // 2
        )

    centroids = np.array(bisect_cluster(sample, num_centroids))
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray, replicas: int, closure: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to its nearest centroid, or to up to `replicas` centroids if it is near a boundary.

    Returns parallel arrays of point and centroid indices. An additional centroid qualifies if it is at most
    `closure` times as far as the nearest. It is skipped if it is much closer to an already selected centroid
    than to the point, because queries then tend to probe both posting lists.
    """
    nearest, distances = _find_nearest_centroids(points, centroids, 2 * replicas)
    is_selected = distances <= closure * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        is_selected[:, rank] &= is_selected[:, :rank].sum(axis=1) < replicas
        for prior_rank in range(rank):
            rows = np.flatnonzero(is_selected[:, rank] & is_selected[:, prior_rank])
            centroid_distances = np.linalg.norm(
                centroids[nearest[rows, rank]] - centroids[nearest[rows, prior_rank]],
                axis=1,
            )
            is_selected[rows, rank] = (
                centroid_distances >= _REDUNDANCY_THRESHOLD * distances[rows, rank]
            )
    return np.nonzero(is_selected)[0], nearest[is_selected]


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph over centroids, with long-range links that keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph from centroids in bisection order, where power-of-two strides cross every split."""
        num_centroids = len(centroids)
        long_range_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(
            centroids,
            np.hstack(
                [
                    _find_nearest_centroids(centroids, centroids, _NUM_NEIGHBOURS + 1)[
                        0
                    ],
                    long_range_links,
                ]
            ),
        )

    def lists_near(
        self, query: np.ndarray, distance_ratio: float, is_large_enough: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the posting lists whose centroids are within the search radius.

        The radius is `distance_ratio` times the distance to the nearest centroid, extended if necessary to
        reach the nearest list flagged in `is_large_enough`. The beam search expands every centroid within
        that radius, as well as the closest few found so far.
        """
        is_visited = np.zeros(len(self.centroids), bool)
        visited = np.empty(0, np.int64)
        distances = np.empty(0)
        is_open = np.empty(0, bool)
        frontier, radius = np.zeros(1, np.int64), np.inf
        while len(frontier):
            is_visited[frontier] = True
            visited = np.append(visited, frontier)
            is_open = np.append(is_open, np.ones(len(frontier), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)
            )
            radius = max(
                distance_ratio * distances.min(),
                distances.min(where=is_large_enough[visited], initial=np.inf),
            )
            beam_cutoff = (
                np.partition(distances, _BEAM_WIDTH)[_BEAM_WIDTH]
                if len(distances) > _BEAM_WIDTH
                else np.inf
            )
            should_expand = is_open & (distances <= max(radius, beam_cutoff))
            is_open &= ~should_expand
            neighbours = self.links[visited[should_expand]].ravel()
            frontier = np.unique(neighbours[~is_visited[neighbours]])
        return visited[distances <= radius]


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest centroids, closest first."""
    k = min(k, len(centroids))
    nearest = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    for rows, sq_distances in squared_distances(points, centroids):
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        nearest[rows] = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(sq_distances, top_k, 1), axis=1), 1
        )
        distances[rows] = np.sqrt(
            np.maximum(np.take_along_axis(sq_distances, nearest[rows], 1), 0)
        )
    return nearest, distances
