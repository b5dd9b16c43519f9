"""Exact and approximate quantiles of sensor values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.sensors import sensor_name, explode_non_null_sensors
from wearwatch.operators.ordered import OrderedRows, total

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# At this KLL sketch size, 99% of estimates are within 0.04% of the true rank.
_SKETCH_SIZE = 8_192
_SKETCHES_PER_MERGE = 512


def rank_values(values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each group's distinct `sensor_value`s with cumulative (`at_or_below`) and total (`value_count`) counts.

    Spark's exact `percentile` holds all of a group's values in one task's memory. Counting each
    distinct value first and accumulating the counts in chunks avoids that limit.
    """
    counts = values.groupBy(*group_keys, "sensor_value").agg(
        F.count("*").alias("copies")
    )
    ordered = OrderedRows.of(counts, group_keys, ["sensor_value"])
    ranked = ordered.look_back(below=total(F.col("copies"))).with_key_total(
        "copies", "value_count"
    )
    return ranked.select(
        *group_keys,
        "sensor_value",
        (F.col("below") + F.col("copies")).alias("at_or_below"),
        "value_count",
    )


def value_at_rank(rank: Column, column: str = "sensor_value") -> Column:
    """Build an aggregate that selects `column` at the 1-based `rank` from the output of `rank_values`."""
    return F.min(F.when(F.col("at_or_below") >= rank, F.col(column)))


def sketch_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate each sensor's percentiles in one pass with KLL sketches. Every estimate is an observed value.

    Sketches are merged in two stages so that no task receives a sketch from every input partition.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    sketches = (
        explode_non_null_sensors(
            readings,
            F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("part"),
        )
        .groupBy("sensor_pos", "part")
        .agg(F.kll_sketch_agg_double("sensor_value", _SKETCH_SIZE).alias("sketch"))
        .groupBy("sensor_pos")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    estimates = F.arrays_zip(
        F.lit(list(percentiles)),
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    with_counts = sketches.withColumn(
        "value_count", F.kll_sketch_get_n_double("sketch")
    )
    exploded = with_counts.select(
        "sensor_pos", "value_count", F.inline(estimates).alias("pct", "estimate")
    )
    return exploded.select(sensor_name(), "pct", "value_count", "estimate")
