"""Train the four models with MLlib. Each is a pipeline of an assembler, a scaler and a predictor."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.sensors import expand_sensor_columns
from wearwatch.operators.ordered import RangeBoundaries
from wearwatch.schema import FAILURE, HOURS, SENSORS

# Hyperparameters for the tree models.
SEED = 42
FOREST_TREES = 50
FOREST_DEPTH = 12
BOOSTING = {
    "maxIter": 20,
    "stepSize": 0.1,
    "maxDepth": 5,
    "maxBins": 32,
    "subsamplingRate": 1.0,
    "lossType": "squared",
}

# Every partition shuffles split statistics for every active node, so small partitions cost more than they save.
_FEWEST_LINES_PER_PARTITION = 7_000
_MOST_LINES_PER_PARTITION = 250_000
_MIN_PARTITIONS = 3
_SMALL_PARTITIONS = 32
_CONCURRENT_FITS = 4

# A full forest's statistics reach gigabytes per partition, so larger logs use a few range partitions (bands) instead.
_MIN_BANDS = 4
_SAMPLES_PER_BAND = 512

# Above this limit, RUL bands would be narrower than a node's RUL range, so partition by guide tree leaf instead.
_MAX_RUL_BANDS = 6
_GUIDE_LINES = 30_000
_GUIDE_DEPTH = 8

# A checkpoint writes every line's node ID for every tree. A full forest on 50 sensors takes about 20 passes and needs
# no checkpoint; rigs with many more sensors take more passes and do need their lineage truncated.
_PASSES_PER_CHECKPOINT = 25

_RAW = "raw_features"
_SCALED = "features"
_VARYING = "varying_features"
_LEAF = "guide_leaf"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Item = TypeVar("Item")
Result = TypeVar("Result")


class TrainingSet:
    """Context manager that scales and caches complete lines once for any number of fits.

    Sensors are divided by their standard deviation in the training data, without centring. MLlib draws bootstrap
    weights per partition, so partitioning and sort order are derived from the data alone: cluster size, executor
    loss and input row order do not affect the models. If the training set is empty, every model is None.

    `forests` is the number of deep regression forests that the caller fits concurrently. Together they saturate
    the cluster, so each can use proportionally larger partitions and shuffle less data.
    """

    def __init__(
        self, lines: DataFrame, names: Sequence[str] = SENSORS, forests: int = 1
    ):
        self.size = lines.count()
        target_parallelism = min(
            _SMALL_PARTITIONS, self.size // _FEWEST_LINES_PER_PARTITION
        )
        num_partitions = max(
            _MIN_PARTITIONS,
            target_parallelism,
            math.ceil(self.size / _MOST_LINES_PER_PARTITION),
        )
        num_bands = max(
            _MIN_BANDS,
            math.ceil(self.size / (max(1, forests) * _MOST_LINES_PER_PARTITION)),
        )
        self._assembler = VectorAssembler(inputCols=list(names), outputCol=_RAW)
        self._dealt = self._assemble(
            lines.repartition(num_partitions, "line_no").sortWithinPartitions("line_no")
        )
        self._assembled = self._dealt
        if num_bands > _MAX_RUL_BANDS:
            self._assembled = self._assemble(
                _range_partition(
                    _with_guide_leaf(lines, self.size), self.size, num_bands, _LEAF
                )
            )
            self._dealt = self._assembled
        elif num_partitions > _MIN_BANDS:
            self._assembled = self._assemble(
                _range_partition(lines, self.size, num_bands)
            )
        self._scaler = None

    def __enter__(self) -> TrainingSet:
        if self.size:
            scaler = StandardScaler(
                inputCol=_RAW, outputCol=_SCALED, withStd=True, withMean=False
            )
            self._scaler = scaler.fit(self._assembled.persist())
        return self

    def __exit__(self, *_) -> None:
        self._assembled.unpersist()

    def linear(self) -> PipelineModel | None:
        """Fit an ordinary least squares regression for RUL.

        Constant sensors are excluded: they would make the normal equations singular, and MLlib
        would fall back from the exact solver to an iterative one. The others are centred, which
        changes only the intercept, because a large mean would otherwise cause loss of precision.
        """
        if not self.size:
            return None
        centring_scaler = self._scaler.copy({self._scaler.withMean: True})
        varying_indices = np.flatnonzero(self._scaler.std.toArray()).tolist()
        slicer = VectorSlicer(
            inputCol=_SCALED, outputCol=_VARYING, indices=varying_indices or [0]
        )
        regression = LinearRegression(
            featuresCol=_VARYING,
            labelCol=HOURS,
            solver="normal",
            tol=1e-15,
            maxIter=5_000,
        )
        return self._fit(regression, self._assembled, [centring_scaler, slicer])

    def forest(
        self, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH
    ) -> PipelineModel | None:
        """Fit the random forest regressor for RUL, which is the model used in serving."""
        forest = RandomForestRegressor(
            labelCol=HOURS,
            numTrees=num_trees,
            maxDepth=max_depth,
            seed=SEED,
            cacheNodeIds=True,
        )
        return self._fit(
            forest.setCheckpointInterval(_PASSES_PER_CHECKPOINT), self._assembled
        )

    def boosted(self) -> PipelineModel | None:
        """Fit gradient-boosted trees for RUL.

        These trees have few nodes, so small partitions are cheap. They reuse the forests' range partitions only
        when there are many, which avoids a second full shuffle of a large log.
        """
        return self._fit(
            GBTRegressor(labelCol=HOURS, seed=SEED, **BOOSTING), self._dealt
        )

    def classifier(
        self, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH
    ) -> PipelineModel | None:
        """Fit the random forest classifier for imminent failure, without class weights."""
        forest = RandomForestClassifier(
            labelCol=FAILURE, numTrees=num_trees, maxDepth=max_depth, seed=SEED
        )
        return self._fit(forest, self._assembled)

    def _assemble(self, partitioned: DataFrame) -> DataFrame:
        labelled = partitioned.select(
            "sensors",
            HOURS,
            F.col(FAILURE).alias(FAILURE, metadata=_BINARY_LABEL_METADATA),
        )
        return self._assembler.transform(
            expand_sensor_columns(labelled, self._assembler.getInputCols())
        ).select(_RAW, HOURS, FAILURE)

    def _fit(
        self,
        estimator: Estimator,
        lines: DataFrame,
        stages: list[Transformer] | None = None,
    ) -> PipelineModel | None:
        if not self.size:
            return None
        stages = stages or [self._scaler]
        return PipelineModel(
            [
                self._assembler,
                *stages,
                estimator.fit(PipelineModel(stages).transform(lines)),
            ]
        )


def _range_partition(
    lines: DataFrame, line_count: int, num_bands: int, *leading_cols: str
) -> DataFrame:
    """Range-partition and sort lines by `leading_cols` and then RUL, into bands of roughly equal size.

    Most forest nodes are deep and cover a narrow RUL range. They receive lines from only a few bands,
    and the empty statistics shuffled by the other bands compress to almost nothing.
    Boundaries come from a hash-based sample, and `line_no` breaks ties so a frequent label can span bands.
    """
    sort_cols = [*leading_cols, HOURS, "line_no"]
    sampled_bounds = RangeBoundaries.of(
        _sample_by_digest(lines, line_count, num_bands * _SAMPLES_PER_BAND).select(
            *sort_cols
        )
    )
    step = len(sampled_bounds) // num_bands + 1
    with_band = RangeBoundaries(
        sampled_bounds.points[step::step], sampled_bounds.schema
    ).place(lines, "band", operator.le)
    return with_band.repartitionById(num_bands, "band").sortWithinPartitions(*sort_cols)


def _with_guide_leaf(lines: DataFrame, line_count: int) -> DataFrame:
    """Add each line's leaf index, numbered from left to right, in a small guide tree.

    A forest's trees split the feature space much as the guide tree does, so each of their nodes overlaps only a few
    of its branches, even with noisy labels. The guide tree is used only for partitioning. It is fitted on a
    fixed-size sample in a single partition, so its floating-point sums are deterministic.
    """
    vectors = lines.withColumn(_RAW, array_to_vector("sensors"))
    sample = (
        _sample_by_digest(vectors, line_count, _GUIDE_LINES)
        .repartition(1)
        .sortWithinPartitions("line_no")
    )
    guide_tree = DecisionTreeRegressor(
        featuresCol=_RAW,
        labelCol=HOURS,
        leafCol=_LEAF,
        maxDepth=_GUIDE_DEPTH,
        seed=SEED,
    )
    return guide_tree.fit(sample).transform(vectors).select(*lines.columns, _LEAF)


def _sample_by_digest(lines: DataFrame, line_count: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to about `sample_size` lines by hashing `line_no`."""
    return lines.filter(
        F.xxhash64("line_no") % math.ceil(line_count / sample_size) == 0
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool, since a single fit leaves the cluster idle between its many short jobs."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def linear_coefficients(model: PipelineModel | None) -> list[tuple[str, float | None]]:
    """Return the coefficient of each scaled, uncentred sensor (0 if constant), followed by the intercept."""
    if model is None:
        return [(term, None) for term in (*SENSORS, "intercept")]
    _, scaler, slicer, regression = model.stages
    weights = np.zeros(len(SENSORS))
    sensor_std = scaler.std.toArray()
    weights[slicer.getIndices()] = regression.coefficients.toArray()
    scaled_means = np.divide(
        scaler.mean.toArray(),
        sensor_std,
        out=np.zeros_like(sensor_std),
        where=sensor_std != 0,
    )
    return [
        *zip(SENSORS, weights.tolist()),
        ("intercept", regression.intercept - weights @ scaled_means),
    ]


def ranked_importances(model: PipelineModel | None) -> list[tuple[str, float, int]]:
    """Return each sensor with its impurity-based feature importance and rank, breaking ties by name."""
    importances = (
        model.stages[-1].featureImportances.toArray()
        if model
        else np.zeros(len(SENSORS))
    )
    ranked = sorted(
        zip(SENSORS, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )
    return [
        (sensor, importance, rank)
        for rank, (sensor, importance) in enumerate(ranked, start=1)
    ]
