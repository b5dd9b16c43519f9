"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.rows import task_count
from wearwatch.session import settings_changed
from wearwatch.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 8
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size: each batch is held off-heap and in the Python worker, and neither releases that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def materialize_to_storage(rows: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialize rows to shared storage so they survive executor loss, and clean up upstream shuffle files."""
    with settings_changed(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, compression)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its estimated size is at most `BROADCAST_BYTES`.

    Larger tables fall back to a shuffle join, where Spark splits skewed keys. The result is the same either way.
    """
    materialized_df = materialize_to_storage(rows)
    variable_width_cols = [
        name
        for name, dtype in materialized_df.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(materialized_df.columns))
    if variable_width_cols:
        row_bytes += 2 * F.octet_length(F.to_json(F.struct(*variable_width_cols)))
    return (
        F.broadcast(materialized_df)
        if total(materialized_df, row_bytes) <= BROADCAST_BYTES
        else materialized_df
    )


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size via cloudpickle, so workers do not need its code installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def total(rows: DataFrame, value: Column | str) -> int | float:
    """Return the sum of a column, or 0 if there are no rows."""
    return rows.agg(F.sum(value)).first()[0] or 0


def parts(total_size: float, part_size: float) -> int:
    """Return the number of parts of `part_size` needed to hold `total_size`, with a minimum of one."""
    return max(1, math.ceil(total_size / part_size))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so Spark does not coalesce small but compute-heavy partitions."""
    return rows.repartition(task_count(rows), *keys)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls as empty strings, dropping other columns to avoid conflicts."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def wrap_row_in_struct(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a `row` struct and add `columns` alongside it, avoiding name collisions."""
    return docs_df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def row_key() -> Column:
    """Build a document key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"),
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52
