"""Windowed aggregations of the sensor and prediction streams.

Counts, sums, minima and maxima are mergeable, so each batch stores only its partial aggregates. Open windows can
be read at any time, and data from a partition that lags by days is still assigned to the correct windows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.health import CRITICAL_HOURS
from wearwatch.functions.numbers import nan_to_null
from wearwatch.functions.sensors import sensor_name, explode_non_null_sensors
from wearwatch.functions.times import HOUR, to_micros, micros_between, period_start
from wearwatch.operators.delivery import LATENESS_THRESHOLD
from wearwatch.operators.messages import (
    ACCEPTED,
    decode_predictions,
    inspect_readings,
    decode_machine_readings,
)
from wearwatch.sources.tables import BatchTable
from wearwatch.streaming.running import (
    LIVE,
    Trigger,
    start_parquet_append,
    start_batch_merge,
)

_SLIDE = timedelta(minutes=15)

_HOURLY_STATS_SCHEMA = (
    "mid string, window_start timestamp, sensor_pos int, "
    "value_count bigint, min_value double, max_value double, value_sum double"
)
_PRESENCE_SCHEMA = "window_start timestamp, mid string, messages bigint, min_rul double"


def start_sensor_hours(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> list[StreamingQuery]:
    """Aggregate timely readings by machine and event-time hour; append the rest to `untimely`.

    Each reading's event time is compared with its own arrival time, so one machine's clock skew cannot affect others.
    """
    timely = decode_machine_readings(messages).filter(_is_timely())
    value = F.col("sensor_value")
    partial_stats = explode_non_null_sensors(
        timely, "mid", period_start("event_time", HOUR).alias("window_start")
    ).withColumns(
        {
            "value_count": F.lit(1),
            "min_value": value,
            "max_value": value,
            "value_sum": value,
        }
    )
    is_untimely = (F.col("outcome") == ACCEPTED) & (F.col("mid") != "") & ~_is_timely()
    untimely = (
        inspect_readings(messages, with_sensors=False)
        .filter(is_untimely)
        .drop("outcome")
    )
    return [
        start_batch_merge(
            partial_stats,
            _merge_hourly_stats,
            _hourly_stats_table(messages.sparkSession, output),
            f"{checkpoint}/hours",
            trigger,
        ),
        start_parquet_append(
            untimely, f"{output}/untimely", f"{checkpoint}/untimely", trigger
        ),
    ]


def read_sensor_hours(spark: SparkSession, output: str) -> DataFrame:
    """Return the count, minimum, maximum and mean for each machine, hour and sensor with a non-null value."""
    mean = (F.col("value_sum") / F.col("value_count")).alias("mean_value")
    hourly_stats = _hourly_stats_table(spark, output).read()
    return hourly_stats.select(
        "mid",
        "window_start",
        sensor_name(),
        "value_count",
        "min_value",
        "max_value",
        mean,
    )


def start_sliding_health(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Track each machine's message count and minimum RUL per 15-minute bucket. Sliding windows are built on read."""
    presence = decode_predictions(messages).select(
        period_start("record_ts", _SLIDE).alias("window_start"),
        "mid",
        F.lit(1).alias("messages"),
        nan_to_null(F.col("rul")).alias("min_rul"),
    )
    return start_batch_merge(
        presence,
        _merge_presence,
        _presence_table(messages.sparkSession, output),
        checkpoint,
        trigger,
    )


def read_sliding_health(spark: SparkSession, output: str) -> DataFrame:
    """Return fleet health over one-hour windows that slide every 15 minutes.

    Each row has the minimum RUL and the counts of messages, machines and machines critical at any point in the window.
    """
    window_starts = F.array(
        *(
            F.timestamp_micros(F.unix_micros("window_start") - to_micros(n * _SLIDE))
            for n in range(HOUR // _SLIDE)
        )
    )
    return (
        _merge_presence(
            _presence_table(spark, output)
            .read()
            .withColumn("window_start", F.explode(window_starts))
        )
        .groupBy("window_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("machines"),
            F.count_if(F.col("min_rul") < CRITICAL_HOURS).alias("critical_machines"),
            F.min("min_rul").alias("min_rul"),
        )
    )


def _merge(
    parts: DataFrame, *keys: str, **aggregates: Callable[[str], Column]
) -> DataFrame:
    return parts.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )


def _merge_hourly_stats(parts: DataFrame) -> DataFrame:
    keys = ("mid", "window_start", "sensor_pos")
    return _merge(
        parts,
        *keys,
        value_count=F.sum,
        min_value=F.min,
        max_value=F.max,
        value_sum=F.sum,
    )


def _merge_presence(parts: DataFrame) -> DataFrame:
    return _merge(parts, "window_start", "mid", messages=F.sum, min_rul=F.min)


def _hourly_stats_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{output}/hours",
        _HOURLY_STATS_SCHEMA,
        "window_start",
        _merge_hourly_stats,
    )


def _presence_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, output, _PRESENCE_SCHEMA, "window_start", _merge_presence)


def _is_timely() -> Column:
    return F.isnotnull("event_time") & (
        F.abs(micros_between("event_time", "record_ts"))
        <= to_micros(LATENESS_THRESHOLD)
    )
