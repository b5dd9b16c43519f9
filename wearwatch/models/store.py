"""File-based store of the model versions used for scoring.

The store has two append-only tables. `model_versions` has one row per version, with its activation
time and each sensor's scaling divisor. `model_trees` has one row per tree, with its nodes in an array
whose first element is the root. A reading goes left if its scaled sensor value is at most the node's
threshold; a leaf has `sensor_pos` -1. A table stored as a single file is never modified: new rows are
appended to the sibling folder `<table>.parquet.added`.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.numbers import is_finite
from wearwatch.functions.sensors import sensor_literal_array
from wearwatch.models.forests import FAILURE_FOREST, OUTPUT_COLUMNS, SavedForests
from wearwatch.schema import SENSORS
from wearwatch.sources import files
from wearwatch.sources.tables import table_path

VERSIONS_SCHEMA = "model_version bigint, saved_at timestamp, sensor_std array<double>"
TREES_SCHEMA = (
    "tree_id bigint, model_version bigint, forest string, "
    "nodes array<struct<sensor_pos: int, threshold: double, left_pos: int, right_pos: int, node_value: double>>"
)

IDENTITY_SCALING = np.ones(len(SENSORS))

# Maximum number of nodes broadcast at once, about 200 MB. Two full forests of 50 trees
# and depth 12 have 820,000.
MAX_NODES = 5_000_000

_ADDED = ".added"

ModelValidator = Callable[[SavedForests], None]


@dataclass(frozen=True)
class ModelVersion:
    """A row of `model_versions`; `saved_at` is in microseconds since the epoch."""

    number: int
    saved_at: int
    sensor_std: tuple[float, ...]


class ModelStore:
    """Reads and publishes model versions. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        self._versions_path = table_path(folder, "model_versions")
        self._trees_path = table_path(folder, "model_trees")

    def versions(self) -> list[ModelVersion]:
        """List the currently published versions in ascending version order."""
        rows = (
            self._version_rows()
            .select("model_version", F.unix_micros("saved_at"), "sensor_std")
            .collect()
        )
        return [
            ModelVersion(number, saved_at, tuple(sensor_std))
            for number, saved_at, sensor_std in sorted(rows)
        ]

    def load(self, version: ModelVersion) -> SavedForests:
        """Load a version's forests and broadcast them to the executors."""
        return self._load(version.number, np.array(version.sensor_std))

    def newest(self) -> SavedForests:
        """Load the forests of the highest version."""
        versions = self.versions()
        if not versions:
            raise LookupError(f"no model version has been published in {self.folder}")
        return self.load(versions[-1])

    def in_groups(self) -> Iterator[list[SavedForests]]:
        """Yield all versions, oldest first, in batches of at most `MAX_NODES` nodes, releasing each before the next."""
        node_counts = dict(
            self._tree_rows()
            .groupBy("model_version")
            .agg(F.sum(F.size("nodes")))
            .collect()
        )
        batches, remaining_capacity = [[]], MAX_NODES
        for version in self.versions():
            if batches[-1] and node_counts.get(version.number, 0) > remaining_capacity:
                batches = [*batches, []]
                remaining_capacity = MAX_NODES
            batches[-1].append(version)
            remaining_capacity -= node_counts.get(version.number, 0)
        for batch in batches:
            loaded = [self.load(version) for version in batch]
            yield loaded
            for models in loaded:
                models.release()

    def publish(
        self,
        sensor_std: np.ndarray,
        trees: DataFrame,
        validator: ModelValidator | None = None,
    ) -> int:
        """Publish (`forest`, `nodes`) rows as a new version and return its number.

        `validator` runs on the forests as read back from the store. The version row is written last,
        so scorers never see a partially written version or one for which `validator` raised an error.
        Version numbers on trees left by an interrupted attempt are not reused.
        """
        versions_folder, trees_folder = map(
            self._appendable, (self._versions_path, self._trees_path)
        )
        max_version, max_tree_id = (
            self._tree_rows().agg(F.max("model_version"), F.max("tree_id")).first()
        )
        version_number = (max_version or 0) + 1
        version = F.lit(version_number).cast("bigint").alias("model_version")
        tree_id = F.monotonically_increasing_id() + (max_tree_id or 0) + 1
        single_partition_df = trees.repartition(1).select(
            tree_id.alias("tree_id"), version, "forest", "nodes"
        )
        single_partition_df.write.mode("append").parquet(trees_folder)
        if validator:
            validator(self._load(version_number, sensor_std))
        self._spark.range(1, numPartitions=1).select(
            version,
            F.current_timestamp().alias("saved_at"),
            sensor_literal_array(sensor_std).alias("sensor_std"),
        ).write.mode("append").parquet(versions_folder)
        return version_number

    def replace_rul_forest(
        self,
        base: SavedForests,
        trees: DataFrame,
        validator: ModelValidator | None = None,
    ) -> int:
        """Publish RUL trees that need no scaling, together with the failure forest of `base`.

        Both forests in a version share one scaling, so the scaling of `base` is folded into its failure trees.
        """
        failure_trees = self._trees_of(base.version).filter(
            F.col("forest") == FAILURE_FOREST
        )
        return self.publish(
            IDENTITY_SCALING,
            trees.union(fold_scaling(failure_trees, base.sensor_std, operator.truediv)),
            validator,
        )

    def copy_to(self, folder: str) -> ModelStore:
        """Copy the store to `folder` and return the copy, so a promotion can be tested without changing the original."""
        for path in (*self._parts(self._trees_path), *self._parts(self._versions_path)):
            files.copy(self._spark, path, f"{folder}/{path.rpartition('/')[2]}")
        return ModelStore(self._spark, folder)

    def _load(self, version_number: int, sensor_std: np.ndarray) -> SavedForests:
        trees = self._trees_of(version_number)
        node_count = trees.agg(F.zeroifnull(F.sum(F.size("nodes")))).first()[0]
        if node_count > MAX_NODES:
            raise ValueError(
                f"model version {version_number} has {node_count} nodes; at most {MAX_NODES} can be served"
            )
        table = trees.toArrow().sort_by("tree_id")
        forests = {
            name: table.filter(pc.field("forest") == name)["nodes"].combine_chunks()
            for name in OUTPUT_COLUMNS
        }
        if not all(map(len, forests.values())):
            raise ValueError(
                f"model version {version_number} lacks one of the forests {list(OUTPUT_COLUMNS)}"
            )
        return SavedForests(self._spark, version_number, sensor_std, forests)

    def _parts(self, table: str) -> list[str]:
        return (
            [table, table + _ADDED]
            if files.exists(self._spark, table + _ADDED)
            else [table]
        )

    def _appendable(self, table: str) -> str:
        folder = table + _ADDED if files.is_file(self._spark, table) else table
        files.make_folder(self._spark, folder)
        return folder

    def _version_rows(self) -> DataFrame:
        return self._spark.read.schema(VERSIONS_SCHEMA).parquet(
            *self._parts(self._versions_path)
        )

    def _tree_rows(self) -> DataFrame:
        return self._spark.read.schema(TREES_SCHEMA).parquet(
            *self._parts(self._trees_path)
        )

    def _trees_of(self, version: int) -> DataFrame:
        return self._tree_rows().filter(F.col("model_version") == version)


def fold_scaling(
    trees: DataFrame, sensor_std: np.ndarray, scale: Callable[[Column, Column], Column]
) -> DataFrame:
    """Rewrite thresholds so the trees split unscaled sensor values exactly as they did `scale(value, divisor)`.

    Sensors are quantised, so readings can equal a threshold and floating-point rounding matters. The new
    threshold is the largest double near `threshold * divisor` that previously took the left branch.
    """

    def unscale_threshold(node: Column) -> Column:
        divisor = F.get(sensor_literal_array(sensor_std), node["sensor_pos"])
        threshold = node["threshold"]
        estimate = threshold * divisor
        candidates = F.transform(
            F.sequence(F.lit(-8), F.lit(8)),
            lambda offset: estimate + estimate * 2.0**-53 * offset,
        )
        unscaled = (
            F.when((node["sensor_pos"] == -1) | ~is_finite(threshold), threshold)
            # A sensor with divisor 0 always scales to 0, so its nodes always take the same branch.
            .when(
                divisor == 0, F.when(threshold >= 0, np.inf).otherwise(-np.inf)
            ).otherwise(
                F.array_max(
                    F.filter(
                        candidates, lambda value: scale(value, divisor) <= threshold
                    )
                )
            )
        )
        return node.withField("threshold", unscaled)

    return trees.select(
        "forest", F.transform("nodes", unscale_threshold).alias("nodes")
    )
