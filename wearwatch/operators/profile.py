"""Per-sensor statistics. All sensors are processed in one pass and aggregated before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import pearson_corr, sample_std, has_multiple_values
from wearwatch.functions.numbers import parse_number
from wearwatch.functions.sensors import (
    sensor_array,
    explode_sensors,
    sensor_name,
    explode_non_null_sensors,
)
from wearwatch.operators.quantiles import rank_values, value_at_rank
from wearwatch.schema import HOURS, SENSORS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

# Sensors with skewness above this threshold are flagged as strongly right-skewed.
SKEW_THRESHOLD = 1.0


@dataclass(frozen=True)
class SensorStatistics:
    """Arrays with one entry per sensor. A sensor with no values has zero `mean` and `std` and an unbounded range."""

    count: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sensor_statistics(df: DataFrame) -> SensorStatistics:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each sensor."""
    value = F.col("sensor_value")
    aggregates = (
        F.count(value),
        F.avg(value),
        F.zeroifnull(sample_std(value)),
        F.min(value),
        F.max(value),
    )
    stats_by_position = {
        position: row
        for position, *row in explode_non_null_sensors(df)
        .groupBy("sensor_pos")
        .agg(*aggregates)
        .collect()
    }
    sensor_stats = (
        stats_by_position.get(position, (0, 0.0, 0.0, -np.inf, np.inf))
        for position in range(len(SENSORS))
    )
    return SensorStatistics(*map(np.array, zip(*sensor_stats)))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, numeric and unparseable counts and summary statistics for the raw sensor and RUL columns."""
    names = (*SENSORS, "rul")
    raw_values = explode_sensors(
        raw.select(F.concat(sensor_array(), F.array("rul")).alias("sensors"))
    )
    parsed_values = raw_values.select(
        "sensor_pos",
        F.isnull("sensor_value").alias("is_null"),
        parse_number(F.col("sensor_value")).alias("number"),
    )
    profile = _aggregate_per_sensor(
        parsed_values,
        F.count_if("is_null").alias("null_cells"),
        F.count("number").alias("number_cells"),
        (F.count_if(~F.col("is_null")) - F.count("number")).alias("bad_cells"),
        F.count_distinct("number").alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean_value"),
        sample_std("number").alias("std_value"),
        width=len(names),
    )
    return profile.select(
        sensor_name(names=names).alias("column_name"), *profile.columns[1:]
    )


def skewness(
    lines: DataFrame, threshold: float = SKEW_THRESHOLD, names: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute each sensor's population skewness (null if constant) and flag those above `threshold`."""
    value = F.col("sensor_value")
    skew_stats = _aggregate_per_sensor(
        explode_sensors(lines),
        F.count(value).alias("value_count"),
        F.when(has_multiple_values(value), F.skewness(value)).alias("skew"),
        width=len(names),
    )
    is_skewed = F.coalesce(F.col("skew") > threshold, F.lit(False))
    return skew_stats.select(
        sensor_name(names=names), "value_count", "skew", is_skewed.alias("skewed")
    )


def target_correlation(
    complete_lines: DataFrame, target: str = HOURS, names: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute each sensor's Pearson correlation with `target` over complete lines."""
    correlations = _aggregate_per_sensor(
        explode_sensors(complete_lines, target),
        F.count("sensor_value").alias("line_count"),
        pearson_corr("sensor_value", target).alias("correlation"),
        width=len(names),
    )
    return correlations.select(sensor_name(names=names), "line_count", "correlation")


def wear_profile(lines: DataFrame) -> DataFrame:
    """Compute each sensor's mean, exact median and standard deviation, grouped by whole days of RUL.

    `lines` must have a `run` column.
    """
    labelled = lines.filter(F.col(HOURS).isNotNull())
    binned = materialize(
        labelled.select(F.floor(F.col(HOURS) / 24).alias("days_left"), "run", "sensors")
    )
    values = explode_non_null_sensors(binned, "days_left", "run")
    group_keys = ["sensor_pos", "days_left"]
    moments = values.groupBy(*group_keys).agg(
        F.count("*").alias("value_count"),
        F.count_distinct("run").alias("runs"),
        F.avg("sensor_value").alias("mean_value"),
        sample_std("sensor_value").alias("std_value"),
    )
    median_rank = (F.col("value_count") + 1) / 2
    median = (
        value_at_rank(F.floor(median_rank)) / 2 + value_at_rank(F.ceil(median_rank)) / 2
    )
    medians = (
        rank_values(values, group_keys)
        .groupBy(*group_keys)
        .agg(median.alias("median_value"))
    )
    return moments.join(medians, group_keys).select(
        sensor_name(),
        "days_left",
        "value_count",
        "runs",
        "mean_value",
        "median_value",
        "std_value",
    )


def _aggregate_per_sensor(
    values: DataFrame, *aggregates: Column, width: int = len(SENSORS)
) -> DataFrame:
    """Aggregate by `sensor_pos`. Positions with no input still get a row, with counts of 0."""
    positions = create_small_dataframe(
        values.sparkSession, zip(range(width)), "sensor_pos int"
    )
    aggregated = values.groupBy("sensor_pos").agg(*aggregates)
    count_columns = [name for name, dtype in aggregated.dtypes if dtype == "bigint"]
    return positions.join(aggregated, "sensor_pos", "left").fillna(0, count_columns)
