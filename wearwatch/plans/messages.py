"""Decoding, backfill and delivery quality queries for the sensor and prediction topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.sensors import expand_sensor_columns
from wearwatch.jobs.messages import backfill, store_predictions, store_readings
from wearwatch.operators import delivery
from wearwatch.operators.messages import (
    ACCEPTED,
    decode_readings,
    inspect_readings,
    decode_machine_readings,
    decode_raw_readings,
)
from wearwatch.operators.replay import request_outcomes
from wearwatch.plans import inputs
from wearwatch.schema import ENVELOPE
from wearwatch.sources.scratch import create_scratch_folder, create_scratch_path
from wearwatch.sources.topics import StoredTopic


def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sensor messages into a stored table of typed readings, quarantining invalid messages."""
    readings, _ = store_readings(
        inputs.sensor_messages(spark, data_dir), create_scratch_path(spark, "readings")
    )
    return readings


def quarantined_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid sensor message's envelope, rejection reason and payload size to trace its producer."""
    inspected = inspect_readings(
        inputs.sensor_messages(spark, data_dir), with_sensors=False
    )
    payload_size = F.zeroifnull(F.length("payload")).cast("bigint")
    return inspected.filter(F.col("outcome") != ACCEPTED).select(
        *ENVELOPE, "outcome", payload_size.alias("payload_bytes")
    )


def decode_prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid prediction messages into a stored table with their health bands."""
    return store_predictions(
        inputs.prediction_messages(spark, data_dir),
        create_scratch_path(spark, "predictions"),
    )


def backfill_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested log ranges as sensor messages and read them back."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    topic = StoredTopic(f"{scratch_dir}/topic")
    backfill(
        inputs.load_raw_log(spark, data_dir),
        inputs.load_replay_requests(spark, data_dir),
        topic,
        f"{scratch_dir}/rejected",
    )
    return expand_sensor_columns(decode_raw_readings(topic.read(spark)))


def replay_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each replay request, reporting how many log lines it would publish or why it would publish none."""
    return request_outcomes(
        inputs.load_raw_log(spark, data_dir),
        inputs.load_replay_requests(spark, data_dir),
    )


def message_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages rejected by the scorer and the monitor, by topic, day and reason."""
    return delivery.reject_report(
        inputs.sensor_messages(spark, data_dir),
        inputs.prediction_messages(spark, data_dir),
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sequence numbers of each machine's valid readings."""
    return delivery.find_sequence_gaps(
        decode_machine_readings(
            inputs.sensor_messages(spark, data_dir), with_sensors=False
        )
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, missing offsets, machine distribution and out-of-order readings per sensor topic partition."""
    return delivery.partition_report(inputs.sensor_messages(spark, data_dir))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active machines per day and over the trailing week."""
    return delivery.estimate_active_machines(
        decode_machine_readings(
            inputs.sensor_messages(spark, data_dir), with_sensors=False
        )
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay percentiles to help set the allowed lateness for streaming jobs."""
    return delivery.arrival_delays(
        decode_readings(inputs.sensor_messages(spark, data_dir), with_sensors=False)
    )
