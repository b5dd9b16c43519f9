"""Inference with saved forests on Arrow batches of readings inside Spark tasks.

A forest can have 400,000 nodes, which is too many for a generated SQL expression, and a join per level
would shuffle every reading once per tree. Broadcasting the forest as flat arrays avoids any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.sensors import to_sensor_matrix

# The two forests in a model version and their output columns.
RUL_FOREST, FAILURE_FOREST = "rul", "failure"
OUTPUT_COLUMNS = {RUL_FOREST: "rul_pred", FAILURE_FOREST: "failure_prob"}

# Readings traverse the trees in blocks of this size, which keeps their node indices in the CPU cache.
_READINGS_PER_BLOCK = 512


class SavedForests:
    """The feature scaling and both forests of one model version, ready for scoring.

    With `in_order`, tree outputs are summed sequentially to match MLlib's floating-point rounding.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        sensor_std: np.ndarray,
        trees: Mapping[str, pa.ListArray],
        in_order: bool = False,
    ):
        self.version = version
        self.sensor_std = sensor_std
        self._in_order = in_order
        self._forests = spark.sparkContext.broadcast(
            {name: _flatten_trees(nodes) for name, nodes in trees.items()}
        )

    def release(self) -> None:
        """Unpersist the broadcast forests on the executors. Spark resends them if a plan still needs them."""
        self._forests.unpersist()

    def predictions(self, sensors: Column | str, *forest_names: str) -> Column:
        """Return a struct of the `OUTPUT_COLUMNS` of the named forests (default: both). `sensors` must have no nulls."""
        broadcast_forests = self._forests
        sensor_std = self.sensor_std
        names = forest_names or tuple(OUTPUT_COLUMNS)
        fields = [OUTPUT_COLUMNS[name] for name in names]
        in_order = self._in_order

        @F.arrow_udf(", ".join(f"{field} double" for field in fields))
        def predict_batch(batch: pa.Array) -> pa.Array:
            values = to_sensor_matrix(batch)
            with np.errstate(over="ignore"):
                features = np.divide(
                    values, sensor_std, out=np.zeros_like(values), where=sensor_std != 0
                )
            outputs = [
                _predict_forest(broadcast_forests.value[name], features, in_order)
                for name in names
            ]
            return pa.StructArray.from_arrays(outputs, fields)

        return predict_batch(sensors)

    def rul(self, sensors: Column | str) -> Column:
        """Predict the remaining useful life in hours."""
        return self.predictions(sensors, RUL_FOREST)[OUTPUT_COLUMNS[RUL_FOREST]]

    def failure_prob(self, sensors: Column | str) -> Column:
        """Predict the probability of failure."""
        return self.predictions(sensors, FAILURE_FOREST)[OUTPUT_COLUMNS[FAILURE_FOREST]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `rul_pred` and `failure_prob` columns. `sensors` must have no nulls."""
        return df.withColumn("predicted", self.predictions("sensors")).select(
            *df.columns, "predicted.*"
        )


def _flatten_trees(trees: pa.ListArray) -> dict[str, np.ndarray]:
    """Flatten all trees into shared node arrays. A leaf is its own child, so further traversal steps are no-ops."""
    nodes = trees.flatten()
    tree_sizes = trees.value_lengths().to_numpy().astype(np.int64)
    roots = np.cumsum(tree_sizes) - tree_sizes
    sensor_pos = nodes.field("sensor_pos").to_numpy().astype(np.int64)
    is_leaf = sensor_pos == -1
    child_offsets = np.stack(
        [nodes.field("right_pos").to_numpy(), nodes.field("left_pos").to_numpy()]
    )
    children = np.where(
        is_leaf, np.arange(len(nodes)), child_offsets + np.repeat(roots, tree_sizes)
    ).T
    return {
        "roots": roots,
        "sensor_pos": np.where(is_leaf, 0, sensor_pos),
        "threshold": nodes.field("threshold").to_numpy(),
        "children": children.ravel(),
        "node_value": nodes.field("node_value").to_numpy(),
        "depth": _max_tree_depth(roots, children, is_leaf),
    }


def _max_tree_depth(
    roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray
) -> int:
    level = roots
    for depth in range(len(is_leaf)):
        level = np.unique(children[level[~is_leaf[level]]])
        if not len(level):
            return depth
    raise ValueError("a saved tree has a path that never reaches a leaf")


def _predict_forest(
    forest: dict[str, np.ndarray], features: np.ndarray, in_order: bool
) -> np.ndarray:
    """Return the mean leaf value across all trees for each row of `features`."""
    predictions = np.empty(len(features))
    for start in range(0, len(features), _READINGS_PER_BLOCK):
        block = features[start : start + _READINGS_PER_BLOCK]
        row_offsets = np.arange(len(block))[:, None] * block.shape[1]
        nodes = np.tile(forest["roots"], (len(block), 1))
        for _ in range(forest["depth"]):
            goes_left = block.take(
                row_offsets + forest["sensor_pos"].take(nodes)
            ) <= forest["threshold"].take(nodes)
            nodes = forest["children"].take(2 * nodes + goes_left)
        leaf_values = forest["node_value"].take(nodes)
        sums = (
            leaf_values.cumsum(axis=1)[:, -1] if in_order else leaf_values.sum(axis=1)
        )
        predictions[start : start + len(block)] = sums / leaf_values.shape[1]
    return predictions
