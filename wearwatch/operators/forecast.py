"""Trend forecasting and smoothing for noisy remaining useful life (RUL) predictions."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.functions.aggregates import last_by_arrival, has_multiple_values
from wearwatch.functions.health import CRITICAL_HOURS, health_band
from wearwatch.functions.numbers import is_finite
from wearwatch.functions.times import HOUR, hours_between, period_number
from wearwatch.operators.ordered import CHUNK, OrderedRows
from wearwatch.schema import ARRIVAL_ORDER, POSITION
from wearwatch.sources.scratch import materialize


def forecast_decline(
    predictions: DataFrame, lookback: timedelta = 72 * HOUR, min_points: int = 5
) -> DataFrame:
    """Fit a linear trend to each machine's recent predictions and estimate the hours until it becomes critical.

    Points are joined to their machine's latest event time on both machine and period to limit skew. Event times
    have second precision and are deduplicated, so each join key has at most one row per second of `lookback`.
    """
    valid_predictions = predictions.where(
        F.col("event_time").isNotNull() & is_finite(F.col("rul"))
    )
    points = materialize(
        valid_predictions.groupBy("mid", "event_time").agg(
            last_by_arrival("rul").alias("rul")
        )
    )
    latest_period = period_number("latest_time", lookback)
    latest_times = (
        points.groupBy("mid")
        .agg(F.max("event_time").alias("latest_time"))
        .withColumn("period", F.explode(F.array(latest_period - 1, latest_period)))
    )
    trends = (
        points.withColumn("period", period_number("event_time", lookback))
        .join(latest_times, ["mid", "period"])
        .withColumn("hour", hours_between("latest_time", "event_time"))
        .where(F.col("hour") >= -(lookback / HOUR))
        .groupBy("mid", "latest_time")
        .agg(
            F.count("*").alias("points"),
            F.when(has_multiple_values("rul"), F.regr_slope("rul", "hour"))
            .otherwise(0.0)
            .alias("slope"),
            F.when(has_multiple_values("rul"), F.regr_intercept("rul", "hour"))
            .otherwise(F.min("rul"))
            .alias("fitted_rul"),
        )
    )
    margin = F.col("fitted_rul") - CRITICAL_HOURS
    slope = F.col("slope")
    hours_to_critical = F.when(margin < 0, 0.0).when(slope < 0, margin / -slope)
    return trends.where(F.col("points") >= min_points).withColumn(
        "hours_to_critical", hours_to_critical
    )


def smooth_predictions(predictions: DataFrame, inverse_alpha: float = 5.0) -> DataFrame:
    """Exponentially smooth each machine's finite predictions, in arrival order.

    The smoothing factor is `1 / inverse_alpha`. Changing a chunk's initial level shifts its final level
    by the same difference, decayed once per row. Chunk tails are therefore smoothed independently first,
    then folded to get each chunk's correct initial level, so that all chunks can be smoothed in parallel.
    """
    finite_predictions = predictions.where(is_finite(F.col("rul"))).select(
        "mid", *ARRIVAL_ORDER, "rul"
    )
    series = OrderedRows.of(finite_predictions, ["mid"], ARRIVAL_ORDER)
    smoothed_tails = _smooth_chunks(
        series, series.tails.withColumn("start", F.col("rul")), inverse_alpha
    )
    tail_summaries = smoothed_tails.groupBy(CHUNK, "mid").agg(
        F.min_by("rul", "step").alias("first"),
        F.max_by("smoothed", "step").alias("end"),
        F.pow(F.lit(1 - 1 / inverse_alpha), F.count("*")).alias("decay"),
    )

    def propagate_level(level: Column, tail: Column) -> Column:
        return tail["end"] + F.zeroifnull(
            tail["decay"] * level - tail["decay"] * tail["first"]
        )

    # The decay underflows to 0 after a few thousand rows, so the fold can ignore everything before such a tail.
    chain_window = Window.partitionBy("mid", "fresh_starts").orderBy(CHUNK)
    tail_chains = tail_summaries.withColumn(
        "fresh_starts", F.count_if(F.col("decay") == 0).over(series.tails_so_far)
    )
    tail_chains = tail_chains.withColumn(
        "tails", F.collect_list(F.struct("first", "end", "decay")).over(chain_window)
    )
    seeded = series.carry(
        series.chunked,
        tail_chains,
        F.aggregate("tails", F.lit(None).cast("double"), propagate_level),
    )
    smoothed = _smooth_chunks(
        series,
        seeded.withColumn("start", F.coalesce("carried", "rul")).drop("carried"),
        inverse_alpha,
    )
    return smoothed.select(
        *POSITION,
        "mid",
        "rul",
        "smoothed",
        health_band(F.col("smoothed")).alias("smoothed_status"),
    )


def _smooth_chunks(
    series: OrderedRows, df: DataFrame, inverse_alpha: float
) -> DataFrame:
    """Add `smoothed`, the exponential moving average of RUL per machine and chunk, initialized from `start`."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = 0.0
        for batch in filter(len, batches):
            step, start, rul = (
                batch[name].to_numpy() for name in ("step", "start", "rul")
            )
            # Seed each machine's segment by prepending `start`, or the level carried over from the previous batch.
            segment_starts = np.union1d(0, np.flatnonzero(step == 0))
            values = np.insert(
                rul,
                segment_starts,
                np.where(step[segment_starts] == 0, start[segment_starts], level),
            )
            is_seed = np.insert(np.zeros(len(rul), bool), segment_starts, True)
            ewma = (
                pd.Series(values)
                .groupby(np.cumsum(is_seed))
                .ewm(alpha=1 / inverse_alpha, adjust=False)
                .mean()
            )
            level = ewma.iloc[-1]
            yield batch.append_column("smoothed", pa.array(ewma.to_numpy()[~is_seed]))

    sorted_df = series.in_sequence(df)
    return sorted_df.mapInArrow(
        smooth_batches, StructType([*sorted_df.schema]).add("smoothed", "double")
    )
