"""Helpers for the `sensors` column, an `array<double>` holding all of a row's channels in wire order.

A single array keeps query plans small, lets an expression be written once for all channels, and
is passed to NumPy as one buffer. Stored tables and reports have one column per sensor instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.schema import SENSORS


def sensor_array(prefix: str = "") -> Column:
    """Pack the sensor columns into an array. Use a `prefix` such as "body." to select struct fields."""
    return F.expr(f"array({', '.join(prefix + name for name in SENSORS)})")


def expand_sensor_columns(df: DataFrame, names: Sequence[str] = SENSORS) -> DataFrame:
    """Replace `sensors` with one named column per sensor, preserving column order."""
    sensor_exprs = [
        f"sensors[{position}] AS {name}" for position, name in enumerate(names)
    ]
    columns = [f"`{name}`" for name in df.columns]
    sensors_index = df.columns.index("sensors")
    return df.selectExpr(
        *columns[:sensors_index], *sensor_exprs, *columns[sensors_index + 1 :]
    )


def explode_sensors(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode `sensors` into one row per sensor, as `sensor_pos` and `sensor_value`, including nulls.

    The array is never empty. The outer variant only stops Spark from recomputing it for an emptiness check.
    """
    return df.select(
        *keep_cols, F.posexplode_outer("sensors").alias("sensor_pos", "sensor_value")
    )


def explode_non_null_sensors(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Apply `explode_sensors` and drop rows with a null sensor value."""
    return explode_sensors(df, *keep_cols).filter(F.col("sensor_value").isNotNull())


def sensor_name(
    position: Column | str = "sensor_pos", names: Sequence[str] = SENSORS
) -> Column:
    """Look up the sensor name for an array position, aliased as `sensor`."""
    return F.get(F.split(F.lit(",".join(names)), ","), position).alias("sensor")


def sensor_literal_array(values: Iterable[float]) -> Column:
    """Build an array literal with one value per sensor."""
    return F.lit(np.array(list(values), dtype=np.float64))


def has_null_sensors(sensors: Column | str = "sensors") -> Column:
    """Return whether any sensor is null. Values are finite, so searching for infinity yields null only in that case."""
    return F.isnull(F.array_contains(sensors, np.inf))


def fill_missing(sensors: str, values: float | Iterable[float] = 0.0) -> Column:
    """Fill null sensors with a single value or with per-sensor values."""
    fill_values = sensor_literal_array(np.broadcast_to(values, len(SENSORS)))
    filled = F.zip_with(
        sensors, fill_values, lambda value, fill_value: F.coalesce(value, fill_value)
    )
    return F.when(has_null_sensors(sensors), filled).otherwise(F.col(sensors))


def scale_sensors(sensors: Column | str, divisors: Iterable[float]) -> Column:
    """Divide each sensor by its divisor, without centring. Returns 0 where the divisor is 0."""
    return F.zip_with(
        sensors,
        sensor_literal_array(divisors),
        lambda x, divisor: F.when(divisor != 0, x / divisor).otherwise(0.0),
    )


def standardise_sensors(
    sensors: Column | str, means: Iterable[float], stddevs: Iterable[float]
) -> Column:
    """Convert each sensor to a z-score. Returns 0 for sensors with zero variance."""
    return scale_sensors(
        F.zip_with(
            sensors, sensor_literal_array(means), lambda value, mean: value - mean
        ),
        stddevs,
    )


def to_sensor_matrix(sensors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow batch of the column to a (rows, sensors) matrix, with NaN for null. Runs on executors."""
    if isinstance(sensors, pa.ChunkedArray):
        sensors = sensors.combine_chunks()
    return sensors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(SENSORS))
