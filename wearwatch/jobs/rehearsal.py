"""End-to-end dry run of the pipeline on stored data, without reading or writing any topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.models.scoring import Models, score
from wearwatch.operators.fleet import fleet_state, rank_by_urgency
from wearwatch.operators.history import parse_raw_log
from wearwatch.operators.messages import (
    decode_predictions,
    decode_readings,
    encode_predictions,
    reading_payload,
)
from wearwatch.operators.replay import join_requested_lines


def simulate_backfill(
    raw_df: DataFrame, requests: DataFrame, models: Models
) -> DataFrame:
    """Return the maintenance queue that replaying the requests would produce.

    Readings and predictions use the same JSON serialisation as in production. Arrival order is by request
    and then by line, so the request ID and line number serve as each message's partition and offset.
    """
    sensor_messages = join_requested_lines(parse_raw_log(raw_df), requests).select(
        F.col("request_id").alias("partition_id"),
        F.col("seq_id").alias("msg_offset"),
        F.timestamp_micros(F.lit(0)).alias("record_ts"),
        reading_payload(),
    )
    prediction_messages = encode_predictions(
        score(decode_readings(sensor_messages), models)
    )
    return rank_by_urgency(fleet_state(decode_predictions(prediction_messages))).select(
        "mid",
        "queue_rank",
        "rul",
        "status",
        F.col("original_status").alias("status_label"),
        F.col("last_arrival.msg_offset").alias("seq_id"),
        "messages",
    )
