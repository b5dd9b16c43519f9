"""Approximate nearest-neighbour search for the log lines most similar to each machine's latest reading.

A brute-force search would cost O(machines * lines). Instead, lines are clustered into k-means cells of a
fixed average size, and cells are grouped into regions. Each query probes the cell centroids in its nearest
regions and then the lines in its nearest cells, so the number of candidate lines does not grow with the log.
The index depends only on the log, and each machine's result is independent of other machines. The search can
miss a true neighbour, but distances and ranks among the returned neighbours are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import last_by_arrival
from wearwatch.functions.sensors import (
    has_null_sensors,
    to_sensor_matrix,
    standardise_sensors,
)
from wearwatch.operators.profile import sensor_statistics
from wearwatch.operators.rows import with_pushdown_barrier, task_count
from wearwatch.schema import HOURS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

LINES_PER_CELL = 128
CELLS_SEARCHED = 8
# Skewed cells and regions are split into tiles of roughly this shape: (candidates, queries).
TILE_SHAPE = (50_000, 5_000)

_SAMPLE_PER_CENTRE = 32
_KMEANS_STEPS = 4
_CELLS_PER_REGION_LIMIT = 2**32
_DISTANCES_PER_BLOCK = 2**21
_SCHEMA = (
    f"mid string, neighbour_rank int, line_no bigint, {HOURS} double, distance double"
)


def get_latest_complete_readings(readings: DataFrame) -> DataFrame:
    """Return each machine's latest reading that has no null sensors."""
    complete = with_pushdown_barrier(readings, "sensors", F.col("sensors")).filter(
        ~has_null_sensors()
    )
    return complete.groupBy("mid").agg(last_by_arrival("sensors").alias("sensors"))


def find_similar_lines(
    machines: DataFrame,
    lines: DataFrame,
    num_neighbours: int = 5,
    num_probes: int = CELLS_SEARCHED,
    tile: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Find the approximate nearest complete lines per `mid` by Euclidean distance over standardised `sensors`."""
    lines = materialize(lines.select("line_no", HOURS, "sensors"))
    statistics = sensor_statistics(lines)
    if not statistics.count.any():
        return create_small_dataframe(lines.sparkSession, [], _SCHEMA)
    standardised = standardise_sensors("sensors", statistics.mean, statistics.std)
    standardised_dfs = (
        df.withColumn("sensors", standardised)
        for df in (machines.select("mid", "sensors"), lines)
    )
    # Probing at least `num_neighbours` non-empty cells guarantees enough candidates.
    queries, indexed_lines = assign_cells(
        *standardised_dfs, max(num_probes, num_neighbours), tile
    )
    nearest = _find_nearest_in_groups(
        "cell", queries, indexed_lines, ("mid", "line_no"), num_neighbours, tile
    )
    return nearest.select(
        "mid", F.col("rank").alias("neighbour_rank"), "line_no", HOURS, "distance"
    )


def assign_cells(
    machines: DataFrame,
    lines: DataFrame,
    num_probes: int = CELLS_SEARCHED,
    tile: tuple[int, int] = TILE_SHAPE,
) -> tuple[DataFrame, DataFrame]:
    """Return the machines with one row per probed `cell`, and the lines with their assigned `cell`.

    The number of regions matches the number of cells per region, so both grow with the square root of the line count.
    """
    line_count = lines.count()
    num_regions = math.ceil(math.sqrt(line_count / LINES_PER_CELL))
    sample_key = F.shiftrightunsigned(F.xxhash64("line_no"), 11) / 2**53
    keyed_lines = lines.select("sensors", sample_key.alias("lot"))

    def sample_points(num_centroids: float) -> DataFrame:
        sampled = keyed_lines.filter(
            F.col("lot") * line_count < _SAMPLE_PER_CENTRE * num_centroids
        )
        return sampled.groupBy("sensors").agg(F.min("lot").alias("lot"))

    def fit_cell_centroids(region_sample: pa.Table) -> pa.Table:
        centroids = _k_means(
            region_sample, math.ceil(len(region_sample) / _SAMPLE_PER_CENTRE)
        )
        region_id = region_sample["region"][0].as_py()
        cell_ids = region_id * _CELLS_PER_REGION_LIMIT + np.arange(len(centroids))
        return pa.table(
            {
                "region": np.full(len(cell_ids), region_id),
                "cell": cell_ids,
                "sensors": list(centroids),
            }
        )

    region_centroids = _k_means(sample_points(num_regions).toArrow(), num_regions)
    by_region = _assign_regions(
        sample_points(max(num_regions, line_count / LINES_PER_CELL)),
        region_centroids,
        1,
    ).groupBy("region")
    cells = materialize(
        by_region.applyInArrow(
            fit_cell_centroids, "region long, cell long, sensors array<double>"
        )
    )

    def assign_nearest_cells(
        df: DataFrame, id_col: str, candidates: DataFrame, k: int
    ) -> DataFrame:
        queries = materialize(_assign_regions(df, region_centroids, k))
        nearest = _find_nearest_in_groups(
            "region", queries, candidates, (id_col, "cell"), k, tile
        )
        return materialize(nearest.select(*df.columns, "cell"))

    indexed_lines = assign_nearest_cells(lines, "line_no", cells, 1)
    non_empty_cells = cells.join(
        indexed_lines.select("cell").distinct(), "cell", "left_semi"
    )
    return (
        assign_nearest_cells(machines, "mid", non_empty_cells, num_probes),
        indexed_lines,
    )


def _k_means(sample: pa.Table, k: int) -> np.ndarray:
    """Return up to `k` centroids of non-empty clusters. Initialisation uses `lot`, so row order has no effect."""
    points = to_sensor_matrix(sample.sort_by("lot")["sensors"])
    centroids = points[:k]
    for _ in range(_KMEANS_STEPS):
        _, labels, sizes = np.unique(
            _nearest_indices(points, centroids, 1).ravel(),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.column_stack(
            [np.bincount(labels, values) / sizes for values in points.T]
        )
    return centroids[np.unique(_nearest_indices(points, centroids, 1))]


def _assign_regions(df: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def nearest_regions(batch: pa.Array) -> pa.Array:
        indices = _nearest_indices(to_sensor_matrix(batch), centroids, k)
        return pa.ListArray.from_arrays(
            np.arange(0, indices.size + 1, indices.shape[1], dtype=np.int32),
            indices.ravel(),
        )

    return df.withColumn("region", F.explode(nearest_regions("sensors")))


def _find_nearest_in_groups(
    group_col: str,
    queries: DataFrame,
    candidates: DataFrame,
    id_cols: tuple[str, str],
    k: int,
    tile: tuple[int, int],
) -> DataFrame:
    """Return each query's `k` nearest candidates across its groups, with their `distance` and `rank`."""
    query_id_col, candidate_id_col = id_cols
    query_cols = queries.drop(group_col).columns
    candidate_cols = candidates.drop(group_col, "sensors").columns

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by(candidate_id_col)
        query_points = to_sensor_matrix(query_table["sensors"])
        candidate_points = to_sensor_matrix(candidate_table["sensors"])
        nearest = _nearest_indices(query_points, candidate_points, k)
        left = np.repeat(np.arange(len(query_points)), nearest.shape[1])
        right = nearest.ravel()
        columns = [
            *query_table.select(query_cols).take(left).columns,
            *candidate_table.select(candidate_cols).take(right).columns,
        ]
        return pa.table(
            [
                *columns,
                np.linalg.norm(candidate_points[right] - query_points[left], axis=1),
            ],
            [*query_cols, *candidate_cols, "distance"],
        )

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    bucket_counts = materialize(
        count_buckets(candidates, tile[0], "candidate_part").join(
            count_buckets(queries, tile[1], "asker_part"), group_col
        )
    )
    tile_keys = (group_col, "candidate_part", "asker_part")

    def group_by_tile(df: DataFrame, id_col: str, salt_col: str, other_salt_col: str):
        """Salt each row by its ID, replicate it across the other side's salt values, and group by tile."""
        return (
            df.join(bucket_counts, group_col)
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(task_count(df), *tile_keys)
            .groupBy(*tile_keys)
        )

    query_tiles = group_by_tile(queries, query_id_col, "asker_part", "candidate_part")
    tiles = query_tiles.cogroup(
        group_by_tile(candidates, candidate_id_col, "candidate_part", "asker_part")
    )
    schema = f"{queries.select(query_cols).schema.toDDL()}, {candidates.select(candidate_cols).schema.toDDL()}, distance double"
    rank = F.row_number().over(
        Window.partitionBy(query_id_col).orderBy("distance", candidate_id_col)
    )
    return (
        tiles.applyInArrow(search_tile, schema)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _nearest_indices(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of each point's `k` nearest targets, or of all targets if there are fewer."""
    if len(targets) <= k:
        return np.tile(np.arange(len(targets)), (len(points), 1))
    nearest = np.empty((len(points), k), dtype=np.int64)
    half_sq_norms = np.square(targets).sum(axis=1) / 2
    block_size = max(1, _DISTANCES_PER_BLOCK // len(targets))
    for start in range(0, len(points), block_size):
        distance_scores = half_sq_norms - points[start : start + block_size] @ targets.T
        nearest[start : start + block_size] = np.argpartition(
            distance_scores, k - 1, axis=1
        )[:, :k]
    return nearest
