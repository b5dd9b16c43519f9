"""Detect sensor faults (stuck values, spikes and outages), as distinct from machine failures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import first_by_arrival
from wearwatch.functions.sensors import (
    has_null_sensors,
    explode_sensors,
    to_sensor_matrix,
    sensor_name,
    explode_non_null_sensors,
)
from wearwatch.operators.ordered import CHUNK, IS_LOOKBACK, OrderedRows
from wearwatch.schema import ARRIVAL_ORDER, SENSORS

# Compute baselines in blocks of this many readings so the working set fits in the CPU cache.
_READINGS_PER_BLOCK = 64

_SPIKE_SCHEMA = "mid string, event_time timestamp, sensor_pos int, sensor_value double, baseline_mean double, z_score double"


def find_outages(readings: DataFrame) -> DataFrame:
    """Report the null count, last non-null arrival and outage status for each machine and sensor with nulls.

    Readings are pre-aggregated by null mask before being exploded into one row per sensor.
    """
    all_false_mask = F.array_repeat(F.lit(False), len(SENSORS))
    null_mask = F.when(has_null_sensors(), F.transform("sensors", F.isnull)).otherwise(
        all_false_mask
    )
    mask_counts = readings.groupBy("mid", null_mask.alias("sensors")).agg(
        F.count("*").alias("readings"),
        F.max(F.struct(*ARRIVAL_ORDER)).alias("last_arrival"),
    )
    is_missing = F.col("sensor_value")
    missing_count = F.sum(F.when(is_missing, F.col("readings")))
    report = (
        explode_sensors(mask_counts, "mid", "readings", "last_arrival")
        .groupBy("mid", sensor_name())
        .agg(
            F.sum("readings").alias("readings"),
            missing_count.alias("missing_count"),
            (missing_count / F.sum("readings")).alias("missing_share"),
            F.max(F.when(~is_missing, F.col("last_arrival.record_ts"))).alias(
                "last_value_at"
            ),
            F.max_by(is_missing, "last_arrival").alias("still_missing"),
        )
    )
    return report.filter(F.col("missing_count") > 0)


def find_stuck_spans(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find spans where a sensor reports the same value for at least `min_readings` consecutive readings."""
    chunk_spans = _find_constant_spans(_build_timelines(readings))
    at_boundary = F.col("opens_chunk") | F.col("closes_chunk")
    # Only spans at a chunk boundary can merge into a longer span: at most two per chunk for each sensor.
    candidates = chunk_spans.filter(
        at_boundary | (F.col("readings") >= min_readings)
    ).withColumn("inner_piece", F.when(~at_boundary, F.col("started_at")))
    span_window = Window.partitionBy("mid", "sensor_pos", "inner_piece").orderBy(
        "started_at"
    )
    is_continuation = F.col("opens_chunk") & F.lag("closes_chunk").over(span_window)
    is_continuation &= F.lag(CHUNK).over(span_window) == F.col(CHUNK) - 1
    is_continuation &= F.lag("sensor_value").over(span_window) == F.col("sensor_value")
    spans = (
        candidates.withColumn("opens_span", ~is_continuation.eqNullSafe(True))
        .withColumn("span", F.count_if("opens_span").over(span_window))
        .groupBy("mid", "sensor_pos", "inner_piece", "span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.min("sensor_value").alias("sensor_value"),
        )
    )
    return spans.filter(F.col("readings") >= min_readings).select(
        "mid", sensor_name(), "started_at", "ended_at", "readings", "sensor_value"
    )


def detect_spikes(
    readings: DataFrame,
    lookback: int = 30,
    min_values: int = 10,
    threshold: float = 5.0,
) -> DataFrame:
    """Return sensor values more than `threshold` standard deviations from their per-machine rolling mean.

    A sensor needs at least `min_values` non-null values, not all equal, in the preceding `lookback` readings.
    """

    def detect_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros((lookback, len(SENSORS)))
        for batch in batches:
            values = to_sensor_matrix(batch["sensors"])
            buffer = np.vstack([buffer[-lookback:], values])
            history_lengths = np.where(
                batch[IS_LOOKBACK].to_numpy(zero_copy_only=False),
                0,
                batch["step"].to_numpy(),
            )
            means, stddevs = _rolling_baselines(
                buffer, history_lengths, lookback, min_values
            )
            with np.errstate(all="ignore"):
                z_scores = (values - means) / stddevs
            spike_idx = np.nonzero(np.abs(z_scores) > threshold)
            rows = batch.select(["mid", "event_time"]).take(spike_idx[0])
            yield pa.record_batch(
                [
                    *rows.columns,
                    spike_idx[1].astype(np.int32),
                    values[spike_idx],
                    means[spike_idx],
                    z_scores[spike_idx],
                ],
                names=[
                    "mid",
                    "event_time",
                    "sensor_pos",
                    "sensor_value",
                    "baseline_mean",
                    "z_score",
                ],
            )

    timelines = _build_timelines(readings)
    spikes = timelines.in_sequence(timelines.with_lead_in(lookback)).mapInArrow(
        detect_in_partition, _SPIKE_SCHEMA
    )
    return spikes.select(
        "mid", "event_time", sensor_name(), "sensor_value", "baseline_mean", "z_score"
    )


def _build_timelines(readings: DataFrame) -> OrderedRows:
    """Order each machine's readings by event time, dropping duplicates that would look like stuck sensors."""
    timestamped = readings.filter(F.col("event_time").isNotNull())
    deduplicated = timestamped.groupBy("mid", "event_time").agg(
        first_by_arrival("sensors").alias("sensors")
    )
    return OrderedRows.of(deduplicated, ["mid"], ["event_time"])


def _find_constant_spans(timelines: OrderedRows) -> DataFrame:
    """Find constant-value spans within each chunk, keeping single-reading spans only at chunk boundaries."""
    window_columns = {
        "step": F.row_number().over(timelines.window),
        "before": F.lag("sensors").over(timelines.window),
        "after": F.lead("sensors").over(timelines.window),
    }
    value = F.col("sensor_value")
    readings = timelines.gather(timelines.chunked).withColumns(window_columns)
    exploded = explode_non_null_sensors(
        readings, CHUNK, "mid", "event_time", *window_columns
    ).select(
        CHUNK,
        "mid",
        "sensor_pos",
        "step",
        "event_time",
        value,
        (~value.eqNullSafe(F.get("before", "sensor_pos"))).alias("opens"),
        (~value.eqNullSafe(F.get("after", "sensor_pos"))).alias("closes"),
        F.isnull("before").alias("opens_chunk"),
        F.isnull("after").alias("closes_chunk"),
    )
    endpoints = exploded.filter(
        (F.col("opens") != F.col("closes"))
        | F.col("opens_chunk")
        | F.col("closes_chunk")
    )
    current = F.struct("step", "event_time", "opens_chunk")
    window = Window.partitionBy(CHUNK, "mid", "sensor_pos").orderBy("step")
    paired = endpoints.withColumn(
        "first", F.when(F.col("opens"), current).otherwise(F.lag(current).over(window))
    )
    return paired.filter("closes").select(
        CHUNK,
        "mid",
        "sensor_pos",
        value,
        F.col("first.event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        (F.col("step") - F.col("first.step") + 1).alias("readings"),
        "first.opens_chunk",
        "closes_chunk",
    )


def _rolling_baselines(
    buffer: np.ndarray, history_lengths: np.ndarray, lookback: int, min_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and standard deviation over the window preceding each reading.

    `buffer` holds `lookback` earlier rows followed by the readings. Only the last `history_lengths[i]` rows
    before reading `i` belong to the same machine. The standard deviation is NaN if there is no valid baseline.
    """
    windows = np.lib.stride_tricks.sliding_window_view(
        buffer[:-1], lookback, axis=0
    ).transpose(2, 0, 1)
    lags = np.arange(lookback, 0, -1)[:, None, None]
    means = np.empty(windows.shape[1:])
    stddevs = np.empty(windows.shape[1:])
    for start in range(0, len(history_lengths), _READINGS_PER_BLOCK):
        block = slice(start, start + _READINGS_PER_BLOCK)
        values = np.where(
            lags <= history_lengths[block, None], windows[:, block], np.nan
        )
        not_nan = ~np.isnan(values)
        count = not_nan.sum(axis=0)
        with np.errstate(all="ignore"):
            means[block] = np.where(not_nan, values, 0).sum(axis=0) / count
            variance = np.square(np.where(not_nan, values - means[block], 0)).sum(
                axis=0
            ) / (count - 1)
        has_baseline = (count >= min_values) & (
            np.fmin.reduce(values) < np.fmax.reduce(values)
        )
        stddevs[block] = np.where(has_baseline, np.sqrt(variance), np.nan)
    return means, stddevs
