"""Connected components: distributed for graphs of any size, and in memory for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import frames


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest reachable node as its `component`.

    The smallest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never add edges and
    shorten paths geometrically. Both use min aggregations and joins, so no task has to collect all
    neighbours of a high-degree node.
    """
    endpoint_cols = edges_df.columns
    links_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    links_df = frames.materialize_to_storage(
        links_df.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(links_df):
        links_df = frames.materialize_to_storage(_small_star(_large_star(links_df)))
    return links_df.withColumnRenamed("parent", "component")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(num_nodes)` via the (left, right) edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _compute_min_parents(links_df: DataFrame) -> DataFrame:
    """Compute the minimum parent of each node.

    The result is materialized because Spark only splits a skewed join partition if no aggregation
    shares that shuffle.
    """
    return frames.materialize_to_storage(
        links_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's own minimum parent, if it has one."""
    joined_df = links_df.join(
        _compute_min_parents(links_df).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    child_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = links_df.join(_compute_min_parents(links_df), "node")
    return joined_df.select(
        child_node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("links")
    )
    return (
        degrees_df.filter((F.col("has_parent") == 1) & (F.col("links") > 1)).count()
        == 0
    )
