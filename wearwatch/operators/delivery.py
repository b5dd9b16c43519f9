"""Message delivery metrics: rejects, sequence gaps, arrival delays and partition load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.times import MILLISECOND, millis_between, utc_date
from wearwatch.operators.messages import ACCEPTED, inspect_predictions, inspect_readings
from wearwatch.operators.ordered import OrderedRows, highest, previous
from wearwatch.operators.rows import coalesce_partitions
from wearwatch.schema import POSITION

# A reading is on time if its event time and arrival time differ by at most this much, in either direction.
LATENESS_THRESHOLD = timedelta(minutes=10)

# A sketch retains 2^14 hashes: exact up to that many machines, with a standard error under 1% above that.
_SKETCH_BITS = 14
# The relative rank error of each daily delay percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def reject_report(
    sensor_messages: DataFrame, prediction_messages: DataFrame
) -> DataFrame:
    """Count messages by topic, arrival day and outcome, with each count's share of the topic's daily total."""
    columns = (utc_date("record_ts").alias("arrival_day"), "outcome")
    sensors = inspect_readings(sensor_messages, with_sensors=False).select(
        F.lit("sensors").alias("topic"), *columns
    )
    predictions = inspect_predictions(prediction_messages).select(
        F.lit("predictions").alias("topic"), *columns
    )
    counts = (
        sensors.union(predictions)
        .groupBy("topic", "arrival_day", "outcome")
        .agg(F.count("*").alias("messages"))
    )
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "arrival_day"))
    return counts.withColumn("share", F.col("messages") / daily_total)


def find_sequence_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers between each machine's minimum and maximum `seq_id`."""
    seq_ids = (
        readings.filter(F.col("seq_id").isNotNull()).select("mid", "seq_id").distinct()
    )
    with_previous = (
        OrderedRows.of(seq_ids, ["mid"], ["seq_id"])
        .look_back(before=previous(F.col("seq_id")))
        .rows
    )
    first_missing = F.col("before") + 1
    return with_previous.filter(first_missing < F.col("seq_id")).select(
        "mid",
        first_missing.alias("first_missing"),
        (F.col("seq_id") - 1).alias("last_missing"),
        F.try_subtract("seq_id", first_missing).alias("missing_count"),
    )


def partition_report(sensor_messages: DataFrame) -> DataFrame:
    """Report load, missing offsets, distinct machines and out-of-order readings for each partition."""
    has_machine_id = (F.col("outcome") == ACCEPTED) & (F.col("mid") != "")
    messages = inspect_readings(sensor_messages, with_sensors=False).select(
        *POSITION,
        F.when(has_machine_id, F.col("mid")).alias("mid"),
        "event_time",
        F.length("payload").alias("bytes"),
    )
    ordered = OrderedRows.of(messages, ["partition_id", "mid"], ["msg_offset"])
    partition_stats = (
        ordered.look_back(newest=highest(F.col("event_time")))
        .rows.groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.zeroifnull(F.sum("bytes")).alias("payload_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_distinct("mid").alias("machines"),
            F.count_if(
                F.isnotnull("mid") & (F.col("event_time") < F.col("newest"))
            ).alias("out_of_order"),
        )
    )
    return partition_stats.select(
        "partition_id",
        "messages",
        (F.col("messages") / ordered.size).alias("share"),
        "payload_bytes",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") - (F.col("messages") - 1)).alias(
            "lost_offsets"
        ),
        "machines",
        "out_of_order",
    )


def estimate_active_machines(readings: DataFrame) -> DataFrame:
    """Estimate distinct machines per arrival day and over a trailing 7-day window, using daily sketches.

    Theta sketches depend only on the set of machines, not on the order or number of their readings.
    """
    daily_sketches = (
        coalesce_partitions(readings)
        .groupBy(utc_date("record_ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.theta_sketch_agg("mid", _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("arrival_day")
    rolling_counts = (
        daily_sketches.withColumn(
            "arrival_day", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("arrival_day")
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
                "machines"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "machines_7d"
            ),
        )
    )
    return rolling_counts.filter(F.col("readings").isNotNull()).withColumn(
        "machines_7d", F.greatest("machines", "machines_7d")
    )


def arrival_delays(
    readings: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute exact counts of late and early readings and approximate delay percentiles per arrival day."""
    percentiles = (50, 95, 99)
    threshold_ms = lateness_threshold // MILLISECOND
    delay = F.col("delay")
    timestamped = coalesce_partitions(readings).filter(F.col("event_time").isNotNull())
    delays = timestamped.select(
        utc_date("record_ts").alias("arrival_day"),
        millis_between("event_time", "record_ts").alias("delay"),
    )
    estimates = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return delays.groupBy("arrival_day").agg(
        F.count("*").alias("readings"),
        F.count_if(delay > threshold_ms).alias("late_readings"),
        F.count_if(delay < -threshold_ms).alias("early_readings"),
        *(
            estimates[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )
