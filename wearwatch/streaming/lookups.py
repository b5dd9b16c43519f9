"""Predicates that prune a job's stored history to the rows relevant to a batch, enabling Parquet data skipping."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.times import timestamp_literal, to_micros

_MAX_IN_LIST_SIZE = 500


def matches_batch_timestamps(batch_df: DataFrame) -> Column:
    """Build a predicate that matches every row whose `ts_text` appears in the batch.

    A live batch has few distinct values, so they fit in an IN list. If a backlog has too many, all rows match.
    """
    timestamps = (
        batch_df.select("ts_text")
        .distinct()
        .limit(_MAX_IN_LIST_SIZE + 1)
        .toArrow()["ts_text"]
        .to_pylist()
    )
    return (
        F.col("ts_text").isin(timestamps)
        if len(timestamps) <= _MAX_IN_LIST_SIZE
        else F.lit(True)
    )


def in_batch_time_range(
    batch_df: DataFrame, margin: timedelta, *group_cols: str
) -> Column:
    """Build a predicate that matches rows whose `record_ts` is within `margin` of the batch's time range.

    With `group_cols`, a range is computed per group and a row may match any of them.
    """
    arrival_micros = F.unix_micros("record_ts")
    in_range = F.lit(False)
    for *_, start, end in (
        batch_df.groupBy(*group_cols)
        .agg(F.min(arrival_micros), F.max(arrival_micros))
        .dropna()
        .collect()
    ):
        in_range |= F.col("record_ts").between(
            timestamp_literal(start - to_micros(margin)),
            timestamp_literal(end + to_micros(margin)),
        )
    return in_range
