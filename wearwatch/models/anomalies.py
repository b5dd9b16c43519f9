"""Anomaly detection against a healthy-machine baseline, to flag possible faults the forests were not trained on."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.health import WARNING_HOURS
from wearwatch.functions.sensors import to_sensor_matrix
from wearwatch.models.structure import correlation_matrix
from wearwatch.operators.ordered import with_row_number
from wearwatch.operators.profile import sensor_statistics
from wearwatch.schema import HOURS, SENSORS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import SnapshotTable, create_small_dataframe

# Added to the diagonal of the correlation matrix so that nearly collinear sensors cannot dominate.
RIDGE = 0.01
# Percentile of healthy scores used as the anomaly threshold.
THRESHOLD_PERCENTILE = 99

_READINGS_PER_BLOCK = 2_048
_SCHEMA = "positions array<int>, mean array<double>, std array<double>, precision array<double>, score_limit double"


@dataclass(frozen=True)
class HealthyPattern:
    """Means, standard deviations and inverse correlation matrix of the sensors that vary on healthy machines."""

    positions: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    precision: np.ndarray
    limit: float | None = None

    @classmethod
    def fit(cls, complete_lines: DataFrame) -> HealthyPattern:
        """Fit on the complete lines in the normal health band. The threshold is an exact percentile of their scores."""
        healthy_lines = materialize(
            complete_lines.filter(F.col(HOURS) >= WARNING_HOURS).select(
                "line_no", "sensors"
            )
        )
        statistics, (varying_sensors, correlations) = sensor_statistics(
            healthy_lines
        ), correlation_matrix(healthy_lines)
        positions = np.array([SENSORS.index(name) for name in varying_sensors], int)
        precision = np.linalg.inv(correlations + RIDGE * np.eye(len(varying_sensors)))
        baseline = cls(
            positions, statistics.mean[positions], statistics.std[positions], precision
        )
        if not varying_sensors:
            return baseline
        scores = baseline.assess(healthy_lines).select("anomaly_score", "line_no")
        ranked = with_row_number(scores, scores.columns, "rank")
        threshold_rank = -(-THRESHOLD_PERCENTILE * int(statistics.count[0]) // 100)
        return replace(
            baseline,
            limit=ranked.filter(F.col("rank") == threshold_rank).first()[
                "anomaly_score"
            ],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the baseline to `path`, overwriting any existing one."""
        arrays = (
            values.ravel().tolist()
            for values in (self.positions, self.mean, self.std, self.precision)
        )
        SnapshotTable(spark, path).replace(
            create_small_dataframe(spark, [(*arrays, self.limit)], _SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HealthyPattern:
        """Load the latest baseline saved at `path`."""
        positions, mean, std, precision, threshold = (
            SnapshotTable(spark, path).read().first()
        )
        precision_matrix = np.reshape(precision, (len(positions), len(positions)))
        return cls(
            np.array(positions, int),
            np.array(mean),
            np.array(std),
            precision_matrix,
            threshold,
        )

    def assess(self, df: DataFrame) -> DataFrame:
        """Replace `sensors` with `sensors_used`, `anomaly_score`, `score_limit` and `unusual`. Supports streaming.

        The score is the squared Mahalanobis distance over a reading's non-missing sensors, divided by their count.
        """
        positions = self.positions
        mean = self.mean
        std = self.std
        precision = self.precision

        @F.arrow_udf("sensors_used int, squared_distance double")
        def compute_distances(batch: pa.Array) -> pa.Array:
            z_scores = (to_sensor_matrix(batch)[:, positions] - mean) / std
            blocks = np.split(
                z_scores, range(_READINGS_PER_BLOCK, len(z_scores), _READINGS_PER_BLOCK)
            )
            distances = np.concatenate(
                [_squared_mahalanobis_distances(block, precision) for block in blocks]
            )
            sensors_used = (~np.isnan(z_scores)).sum(axis=1, dtype=np.int32)
            return pa.StructArray.from_arrays(
                [sensors_used, distances], ["sensors_used", "squared_distance"]
            )

        score = F.try_divide("measured.squared_distance", "measured.sensors_used")
        threshold = F.lit(self.limit).cast("double")
        return df.withColumn("measured", compute_distances("sensors")).select(
            *df.drop("sensors").columns,
            "measured.sensors_used",
            score.alias("anomaly_score"),
            threshold.alias("score_limit"),
            (score > threshold).eqNullSafe(True).alias("unusual"),
        )


def _squared_mahalanobis_distances(
    z_scores: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Compute squared distances. Imputing missing sensors' conditional means (a small solve) is equivalent to omitting them."""
    is_missing = np.isnan(z_scores)
    imputed = np.where(is_missing, 0.0, z_scores)
    missing_counts = is_missing.sum(axis=1)
    for count in np.unique(missing_counts[missing_counts > 0]):
        rows = np.flatnonzero(missing_counts == count)
        columns = np.nonzero(is_missing[rows])[1].reshape(-1, count)
        cross_terms = np.take_along_axis(imputed[rows] @ precision, columns, axis=1)
        missing_precision = precision[columns[:, :, None], columns[:, None, :]]
        imputed[rows[:, None], columns] = -np.linalg.solve(
            missing_precision, cross_terms[:, :, None]
        )[:, :, 0]
    return np.einsum("ij,ij->i", imputed @ precision, imputed)
