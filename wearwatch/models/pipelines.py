"""Apply and save fitted MLlib pipelines, and export their trees for the model store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.sensors import expand_sensor_columns
from wearwatch.models.forests import (
    FAILURE_FOREST,
    OUTPUT_COLUMNS,
    RUL_FOREST,
    SavedForests,
)
from wearwatch.models.store import IDENTITY_SCALING, fold_scaling
from wearwatch.models.training import run_concurrently
from wearwatch.schema import SENSORS
from wearwatch.sources import files
from wearwatch.sources.tables import list_versions


def apply_pipeline(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Add only `output_col`: a regressor's prediction, or a classifier's probability of class 1.

    Prediction column names are read from the model, so externally fitted pipelines can be chained too.
    The output is null if `model` is None, e.g. when the training set was empty.
    """
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    predictor = model.stages[-1]
    if predictor.hasParam("probabilityCol"):
        output = F.zeroifnull(
            F.get(vector_to_array(F.col(predictor.getProbabilityCol())), 1)
        )
    else:
        output = F.col(predictor.getPredictionCol())
    wide_df = expand_sensor_columns(
        df.select(F.struct(*df.columns).alias("row"), "sensors"), sensors
    )
    return model.transform(wide_df).select("row.*", output.alias(output_col))


@dataclass(frozen=True)
class TrainedForests:
    """The RUL and failure pipelines used for serving, each with its own sensor order and scaling."""

    rul: PipelineModel
    failure: PipelineModel

    def predict(self, df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
        """Add `rul_pred` and `failure_prob`. The `sensors` array must not contain nulls."""
        with_rul = apply_pipeline(self.rul, df, OUTPUT_COLUMNS[RUL_FOREST], sensors)
        return apply_pipeline(
            self.failure, with_rul, OUTPUT_COLUMNS[FAILURE_FOREST], sensors
        )

    def save(self, spark: SparkSession, folder: str) -> str:
        """Atomically replace both pipelines in `folder` and return the new version's path."""
        version = max(list_versions(spark, folder), default=-1) + 1
        models = {RUL_FOREST: self.rul, FAILURE_FOREST: self.failure}
        with files.publishing(spark, folder, f"version={version}") as staged:
            run_concurrently(
                spark,
                lambda name: models[name].write().save(f"{staged.path}/{name}"),
                models,
            )
        return staged.path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainedForests:
        """Load the latest version of both pipelines from `folder`."""
        latest_path = f"{folder}/version={_get_latest_version(spark, folder)}"
        return cls.from_paths(
            spark, f"{latest_path}/{RUL_FOREST}", f"{latest_path}/{FAILURE_FOREST}"
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, rul_path: str, failure_path: str
    ) -> TrainedForests:
        """Load any saved regression and classification pipelines that take the sensor columns as input."""
        return cls(
            *run_concurrently(spark, PipelineModel.load, [rul_path, failure_path])
        )


def load_for_scoring(spark: SparkSession, folder: str) -> SavedForests:
    """Load the latest `TrainingSet` forests from `folder` for stream scoring, with their scaling folded in.

    An MLlib pipeline traverses node objects row by row, which is slow for forests that exceed the
    CPU cache. As flat arrays, the forests are broadcast once and score readings in batches.
    """
    forests = TrainedForests.load(spark, folder)
    version = _get_latest_version(spark, folder)
    trees = {
        name: load_saved_trees(spark, model, f"{folder}/version={version}/{name}")
        .toArrow()["nodes"]
        .combine_chunks()
        for name, model in {
            RUL_FOREST: forests.rul,
            FAILURE_FOREST: forests.failure,
        }.items()
    }
    return SavedForests(spark, version, IDENTITY_SCALING, trees, in_order=True)


def load_saved_trees(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """Load the `TrainingSet` forest saved at `path` as one (`forest`, `nodes`) row per tree.

    The pipeline's scaling is folded into the thresholds, so the trees take unscaled sensor values.
    """
    _, scaler, predictor = model.stages
    nodes = spark.read.parquet(f"{path}/stages/2_{predictor.uid}/data").select(
        "treeID", "nodeData.*"
    )
    if isinstance(predictor, RandomForestClassificationModel):
        healthy_count, failure_count = (
            F.zeroifnull(F.get("impurityStats", label)) for label in (0, 1)
        )
        forest_name = FAILURE_FOREST
        node_value = F.zeroifnull(
            F.try_divide(failure_count, healthy_count + failure_count)
        )
    else:
        forest_name = RUL_FOREST
        node_value = F.col("prediction")
    node = F.struct(
        F.col("split.featureIndex").alias("sensor_pos"),
        F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        F.col("leftChild").alias("left_pos"),
        F.col("rightChild").alias("right_pos"),
        node_value.alias("node_value"),
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))[
        "node"
    ]
    trees = (
        nodes.groupBy("treeID")
        .agg(sorted_nodes.alias("nodes"))
        .orderBy("treeID")
        .withColumn("forest", F.lit(forest_name))
    )
    # MLlib scales by multiplying by the reciprocal.
    return fold_scaling(
        trees, scaler.std.toArray(), lambda value, divisor: value * (1 / divisor)
    )


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no pipelines have been saved in {folder}")
    return versions[-1]
