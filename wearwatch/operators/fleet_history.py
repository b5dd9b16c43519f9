"""Reconstruct fleet health over time from stored predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import last_by_arrival
from wearwatch.functions.health import HEALTH_BANDS
from wearwatch.functions.numbers import nan_to_null
from wearwatch.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    utc_date,
    utc_week_start,
)
from wearwatch.operators.ordered import OrderedRows, previous, total
from wearwatch.schema import ARRIVAL_ORDER
from wearwatch.sources.scratch import materialize


def band_episodes(predictions: DataFrame) -> DataFrame:
    """Group each machine's consecutive predictions in the same band into episodes. Each ends when the next starts."""
    starts_episode = ~F.col("status").eqNullSafe(F.col("previous_status"))
    messages = (
        OrderedRows.of(
            predictions.select("mid", *ARRIVAL_ORDER, "status", "rul"),
            ["mid"],
            ARRIVAL_ORDER,
        )
        .look_back(previous_status=previous(F.col("status")))
        .look_back(opened=total(starts_episode.cast("bigint")))
        .rows
    )
    # Emit each band transition twice: as a member of the new episode and as the end marker of the previous one.
    member_flags = F.when(
        starts_episode & (F.col("opened") > 0), F.lit([True, False])
    ).otherwise(F.lit([True]))
    is_member = F.col("member")
    return (
        messages.withColumn("member", F.explode(member_flags))
        .groupBy(
            "mid",
            (F.col("opened") + (starts_episode & is_member).cast("bigint")).alias(
                "episode_no"
            ),
        )
        .agg(
            F.max(F.when(is_member, F.col("status"))).alias("status"),
            F.max(F.when(is_member & starts_episode, F.col("previous_status"))).alias(
                "previous_status"
            ),
            F.min("record_ts").alias("started_at"),
            F.max(F.when(~is_member, F.col("record_ts"))).alias("ended_at"),
            F.count_if(is_member).alias("messages"),
            F.min(F.when(is_member, nan_to_null(F.col("rul")))).alias("min_rul"),
        )
    )


def weekly_hours_in_band(predictions: DataFrame) -> DataFrame:
    """Compute the hours each machine spent in each health band per week. Weeks start on Monday.

    A band applies from its first prediction's arrival until the next transition, or the fleet's latest prediction.
    """
    materialized = materialize(
        predictions.select("mid", *ARRIVAL_ORDER, "status", "rul")
    )
    episode_end = F.coalesce("ended_at", materialized.agg(F.max("record_ts")).scalar())
    week_starts = F.sequence(
        F.unix_date(utc_week_start("started_at")),
        F.unix_date(utc_date("until")),
        F.lit(7),
    )
    week_start = F.col("monday").cast("bigint")
    overlap_start = F.greatest(F.unix_micros("started_at"), week_start * to_micros(DAY))
    overlap_end = F.least(F.unix_micros("until"), (week_start + 7) * to_micros(DAY))
    durations = (
        F.zeroifnull(
            F.sum(F.when(F.col("status") == band, overlap_end - overlap_start))
        )
        for band in HEALTH_BANDS
    )
    return (
        band_episodes(materialized)
        .withColumn("until", episode_end)
        .withColumn("monday", F.explode(week_starts))
        .filter(overlap_start < overlap_end)
        .groupBy("mid", F.date_from_unix_date("monday").alias("week_start"))
        .agg(
            *(
                (duration / to_micros(HOUR)).alias(f"{band}_hours")
                for band, duration in zip(HEALTH_BANDS, durations)
            )
        )
    )


def daily_health(predictions: DataFrame) -> DataFrame:
    """Return end-of-day machine counts by band and the number of machines reporting, including days with no data.

    Counts are running sums of band transitions, so machines need no rows for days they do not report.
    Each window partition has at most one row per calendar day.
    """
    end_of_day_statuses = (
        predictions.groupBy("mid", utc_date("record_ts").alias("day"))
        .agg(last_by_arrival("status").alias("status"))
        .withColumn(
            "before", F.lag("status").over(Window.partitionBy("mid").orderBy("day"))
        )
    )
    daily_deltas = end_of_day_statuses.groupBy("day").agg(
        F.count("*").alias("reporting"),
        *(
            (
                F.count_if(F.col("status") == band)
                - F.count_if(F.col("before") == band)
            ).alias(band)
            for band in HEALTH_BANDS
        ),
    )
    day_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        "day",
        "reporting",
        F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day").alias(
            "holds_until"
        ),
        *(F.sum(band).over(day_window).alias(band) for band in HEALTH_BANDS),
    )
    return running_totals.withColumn(
        "snapshot_day", F.explode(F.sequence("day", "holds_until"))
    ).select(
        "snapshot_day",
        sum(map(F.col, HEALTH_BANDS)).alias("total"),
        *HEALTH_BANDS,
        F.when(F.col("snapshot_day") == F.col("day"), F.col("reporting"))
        .otherwise(0)
        .alias("reporting"),
    )


def label_band_crosstab(predictions: DataFrame) -> DataFrame:
    """Cross-tabulate classifier label and RUL band, with message, all-time machine and current machine counts."""
    group_keys = ("original_status", "status")
    machine_stats = materialize(
        predictions.groupBy("mid", *group_keys).agg(
            F.count("*").alias("messages"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("last_arrival"),
        )
    )
    all_time = machine_stats.select(*group_keys, "messages")
    current = (
        machine_stats.groupBy("mid")
        .agg(F.max_by(F.struct(*group_keys), "last_arrival").alias("pair"))
        .select("pair.*")
    )
    counts = (
        all_time.unionByName(current, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.count("messages").alias("machines"),
            F.count_if(F.isnull("messages")).alias("current_machines"),
        )
    )
    share = F.col("messages") / machine_stats.agg(F.sum("messages")).scalar()
    return counts.select(
        *group_keys, "messages", share.alias("share"), "machines", "current_machines"
    )


def find_silent_machines(
    readings: DataFrame, predictions: DataFrame, now: Column, max_age: timedelta = DAY
) -> DataFrame:
    """Return machines with no prediction within `max_age`, and whether their readings stopped or were not scored."""
    reading_events = readings.select("mid", F.col("record_ts").alias("reading_at"))
    prediction_events = predictions.select(
        "mid", "status", F.struct(*ARRIVAL_ORDER).alias("arrival")
    )
    machines = (
        reading_events.unionByName(prediction_events, allowMissingColumns=True)
        .groupBy("mid")
        .agg(
            F.max("reading_at").alias("last_reading_at"),
            F.max("arrival.record_ts").alias("last_prediction_at"),
            F.max_by("status", "arrival").alias("status"),
        )
    )

    def is_recent(timestamp_column: str) -> Column:
        return F.coalesce(
            micros_between(timestamp_column, now) <= to_micros(max_age), F.lit(False)
        )

    cause = F.when(is_recent("last_reading_at"), "not_scored").otherwise("no_readings")
    return machines.filter(~is_recent("last_prediction_at")).withColumn("cause", cause)
