"""Unsupervised analysis of the sensors in complete lines: correlation, PCA and clustering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.sensors import to_sensor_matrix, standardise_sensors
from wearwatch.models.training import SEED
from wearwatch.operators.profile import sensor_statistics
from wearwatch.schema import SENSORS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe


def pairwise_correlation(lines: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair; null if either sensor is constant."""
    varying_sensors, matrix = correlation_matrix(lines)
    correlations = {
        (varying_sensors[a], varying_sensors[b]): matrix[a, b]
        for a, b in combinations(range(len(varying_sensors)), 2)
    }
    rows = ((*pair, correlations.get(pair)) for pair in combinations(SENSORS, 2))
    return create_small_dataframe(
        lines.sparkSession, rows, "sensor_a string, sensor_b string, correlation double"
    )


def principal_components(lines: DataFrame, num_components: int = 5) -> DataFrame:
    """Compute PCA loadings, signed so that each component's largest-magnitude loading is positive.

    Uses the correlation matrix, so the result is scale-invariant. Constant sensors are excluded.
    """
    varying_sensors, matrix = correlation_matrix(lines)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    rows = []
    for component, index in enumerate(
        np.argsort(-eigenvalues)[:num_components], start=1
    ):
        loadings, eigenvalue = eigenvectors[:, index], max(eigenvalues[index], 0.0)
        loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
        rows += [
            (component, *loading, eigenvalue, eigenvalue / len(varying_sensors))
            for loading in zip(varying_sensors, loadings)
        ]
    schema = "component int, sensor string, loading double, eigenvalue double, explained_share double"
    return create_small_dataframe(lines.sparkSession, rows, schema)


def cluster_operating_modes(lines: DataFrame, num_modes: int = 4) -> DataFrame:
    """Return each line's k-means cluster, numbered by descending size, and its distance to the centroid."""
    materialized = materialize(lines.select("line_no", "sensors"))
    statistics = sensor_statistics(materialized)
    if not statistics.std.any():
        return materialized.select(
            "line_no", F.lit(1).alias("mode_id"), F.lit(0.0).alias("distance")
        )
    points = materialized.select(
        "line_no",
        standardise_sensors("sensors", statistics.mean, statistics.std).alias("point"),
    )
    points = materialize(points).withColumn("features", array_to_vector("point"))
    # One initialisation step per mode finds a centroid for each, even when an outlier dominates the distances.
    assigned = (
        KMeans(k=num_modes, seed=SEED, initSteps=num_modes, maxIter=100, tol=1e-2)
        .fit(points)
        .transform(points)
    )
    clusters = assigned.groupBy("prediction").agg(
        -F.count("*"),
        F.min("line_no"),
        vector_to_array(Summarizer.mean(F.col("features"))),
    )
    clusters_by_size = sorted(clusters.collect(), key=lambda cluster: cluster[1:3])
    centroids = create_small_dataframe(
        lines.sparkSession,
        [
            (label, mode_id, centroid)
            for mode_id, (label, *_, centroid) in enumerate(clusters_by_size, start=1)
        ],
        "prediction int, mode_id int, centre array<double>",
    )
    squared_diffs = F.zip_with(
        "point", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "prediction").select(
        "line_no", "mode_id", distance.alias("distance")
    )


def correlation_matrix(lines: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the non-constant sensors and their correlation matrix, computed in a single pass.

    Values are shifted by the first row before their products are summed. This avoids catastrophic
    cancellation and gives constant sensors a variance of exactly zero.
    """
    first_row = lines.select("sensors").first()
    if first_row is None:
        return [], np.empty((0, 0))
    origin = np.array(first_row["sensors"])

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(origin) + 1, len(origin) + 1))
        for batch in batches:
            # The leading column of ones also yields the row count and the per-sensor sums.
            augmented = np.column_stack(
                [np.ones(len(batch)), to_sensor_matrix(batch["sensors"]) - origin]
            )
            products += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(products.size), products.ravel()], names=["cell", "product"]
        )

    partial_sums = lines.select("sensors").mapInArrow(
        sum_products, "cell bigint, product double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    products = totals["product"].to_numpy().reshape(len(origin) + 1, -1)
    count, sums = products[0, 0], products[0, 1:]
    scatter = products[1:, 1:] - np.outer(sums, sums) / count
    varying_indices = np.flatnonzero(scatter.diagonal() > 0)
    norms = np.sqrt(scatter.diagonal()[varying_indices])
    matrix = scatter[np.ix_(varying_indices, varying_indices)] / np.outer(norms, norms)
    return [SENSORS[index] for index in varying_indices], matrix.clip(-1, 1)
