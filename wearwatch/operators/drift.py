"""Detect data drift between live readings and the training baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.sensors import (
    sensor_literal_array,
    sensor_name,
    explode_non_null_sensors,
)
from wearwatch.functions.times import utc_week_start
from wearwatch.operators.profile import SensorStatistics
from wearwatch.operators.quantiles import rank_values, value_at_rank
from wearwatch.schema import POSITION
from wearwatch.sources.scratch import materialize

BINS = 10
DRIFT_THRESHOLD = 0.2


def weekly_drift(
    baseline: DataFrame, readings: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute each sensor's population stability index (PSI) per arrival week, binned by baseline deciles."""
    ranks = [F.ceil(F.col("value_count") * decile / BINS) for decile in range(1, BINS)]
    deciles = materialize(
        rank_values(explode_non_null_sensors(baseline), ["sensor_pos"])
        .groupBy("sensor_pos")
        .agg(
            F.array(*map(value_at_rank, ranks)).alias("cuts"),
            _bin_proportions(
                [value_at_rank(rank, "at_or_below") for rank in ranks],
                F.max("value_count"),
            ).alias("expected"),
        )
    )
    cumulative_counts = [
        F.count_if(F.col("sensor_value") <= F.col("cuts")[index])
        for index in range(BINS - 1)
    ]
    # The deciles table has one row per sensor, so it is small enough to broadcast.
    weekly_bins = (
        explode_non_null_sensors(
            readings, utc_week_start("record_ts").alias("week_start")
        )
        .join(F.broadcast(deciles.drop("expected")), "sensor_pos")
        .groupBy("sensor_pos", "week_start")
        .agg(
            F.count("*").alias("value_count"),
            _bin_proportions(cumulative_counts, F.count("*")).alias("observed"),
        )
        .join(F.broadcast(deciles.drop("cuts")), "sensor_pos")
    )
    psi_terms = F.zip_with(
        "observed",
        "expected",
        lambda observed, expected: (observed - expected) * F.ln(observed / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    report = weekly_bins.select(
        sensor_name(), "week_start", "value_count", psi.alias("psi")
    )
    return report.withColumn("drifted", F.col("psi") > threshold)


def find_out_of_range_values(
    readings: DataFrame, baseline: SensorStatistics
) -> DataFrame:
    """Return sensor values outside the baseline range, where models must extrapolate. Supports streaming input."""
    limits = {
        "low_limit": F.get(sensor_literal_array(baseline.low), "sensor_pos"),
        "high_limit": F.get(sensor_literal_array(baseline.high), "sensor_pos"),
    }
    values = explode_non_null_sensors(readings, *POSITION, "mid").withColumns(limits)
    out_of_range = values.filter(
        ~F.col("sensor_value").between(F.col("low_limit"), F.col("high_limit"))
    )
    return out_of_range.select(*POSITION, sensor_name(), "mid", "sensor_value", *limits)


def _bin_proportions(cumulative_counts: list[Column], total_count: Column) -> Column:
    """Convert cumulative counts to bin proportions, adding a pseudocount of 0.5 per bin to avoid zeros."""
    edges = [F.lit(0), *cumulative_counts, total_count]
    return F.array(
        *(
            (upper - lower + 0.5) / (total_count + BINS / 2)
            for lower, upper in zip(edges, edges[1:])
        )
    )
