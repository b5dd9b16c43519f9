"""General-purpose DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUES_PER_SUBRANGE = 4_096
_TASKS_PER_CORE = 2


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It cannot do that for a generator's output, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def explode_range(df: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive. Empty ranges yield no rows.

    Ranges are first split into subranges and repartitioned, so a very large range is neither held
    in memory nor processed by a single task.
    """
    subrange_starts = F.explode(F.sequence(start, end, F.lit(_VALUES_PER_SUBRANGE)))
    subranges = df.filter(start <= end).withColumn(name, subrange_starts)
    repartitioned = subranges.repartition(task_count(df), *subranges.columns)
    return repartitioned.withColumn(
        name,
        F.explode(
            F.sequence(name, F.least(F.col(name) + (_VALUES_PER_SUBRANGE - 1), end))
        ),
    )


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, without a shuffle.

    Use this when every partition sends a large partial result, such as a sketch or its top rows, to
    a single task. That task's work then scales with cluster size rather than table size.
    """
    return df.coalesce(_TASKS_PER_CORE * task_count(df))


def task_count(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy stage that must not be coalesced despite its small input."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
