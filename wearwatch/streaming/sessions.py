"""Sessionize each machine's sensor stream by inactivity gap.

Spark's session windows emit a session only after it closes and cannot update it afterwards. Instead, each batch
stores its partial sessions, and those within the session gap are merged on read. Open sessions are therefore
visible, and a late reading can still extend a session or merge two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.times import HOUR, to_micros, micros_between, period_number
from wearwatch.operators.messages import decode_machine_readings
from wearwatch.sources.tables import BatchTable
from wearwatch.streaming.running import LIVE, Trigger, start_batch_merge

SESSION_GAP = HOUR

_SCHEMA = "mid string, started_at timestamp, ended_at timestamp, readings bigint, min_seq_id bigint, max_seq_id bigint"


def feed_sessions(readings: DataFrame) -> DataFrame:
    """Group each machine's readings into sessions whose consecutive arrivals are at most `SESSION_GAP` apart."""
    partial_sessions = readings.select(
        "mid",
        F.col("record_ts").alias("started_at"),
        F.col("record_ts").alias("ended_at"),
        F.lit(1).alias("readings"),
        F.col("seq_id").alias("min_seq_id"),
        F.col("seq_id").alias("max_seq_id"),
    )
    return _merge_sessions(partial_sessions)


def start_sessions(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Maintain the sessions table, tolerating out-of-order messages."""
    readings = decode_machine_readings(messages, with_sensors=False).select(
        "mid", "record_ts", "seq_id"
    )
    return start_batch_merge(
        readings,
        feed_sessions,
        _table(messages.sparkSession, output),
        checkpoint,
        trigger,
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions, both open and closed."""
    return _table(spark, output).read()


def _table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, output, _SCHEMA, "started_at", _merge_sessions)


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each machine's partial sessions that are at most `SESSION_GAP` apart.

    Rows starting in the same time bucket of length `SESSION_GAP` always share a session. They are pre-aggregated,
    so the window processes at most one row per bucket regardless of the machine's message volume.
    """
    machine_window = Window.partitionBy("mid").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        _merge(pieces, period_number("started_at", SESSION_GAP))
        .withColumn(
            "after_silence",
            micros_between(previous_end, "started_at") > to_micros(SESSION_GAP),
        )
        .withColumn("session", F.count_if("after_silence").over(machine_window))
    )
    return _merge(buckets, F.col("session"))


def _merge(pieces: DataFrame, group_key: Column) -> DataFrame:
    return (
        pieces.groupBy("mid", group_key.alias("group"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.min("min_seq_id").alias("min_seq_id"),
            F.max("max_seq_id").alias("max_seq_id"),
        )
        .drop("group")
    )
