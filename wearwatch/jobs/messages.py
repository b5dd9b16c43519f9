"""Batch jobs on stored messages: decoding, scoring, loading and backfilling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.sensors import expand_sensor_columns
from wearwatch.models.scoring import Models, score
from wearwatch.operators.fleet import get_latest_by_event_time
from wearwatch.operators.history import parse_raw_log
from wearwatch.operators.messages import (
    ACCEPTED,
    decode_predictions,
    decode_readings,
    inspect_readings,
    machine_key,
    reading_payload,
)
from wearwatch.operators.replay import get_rejected_requests, join_requested_lines
from wearwatch.schema import ENVELOPE, POSITION
from wearwatch.sources.tables import SnapshotTable, write_table
from wearwatch.sources.topics import Topic

log = logging.getLogger(__name__)


def store_readings(messages: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split sensor messages into two new tables in a single pass, and return both as stored.

    `output/table=readings` contains the typed readings. `output/table=quarantine` contains all other
    messages with their topic position, payload and rejection reason.
    """
    is_valid = F.col("outcome") == ACCEPTED
    inspected_df = inspect_readings(messages)
    quarantine_cols = {
        name: F.when(~is_valid, F.col(name))
        for name in ("outcome", "msg_key", "payload")
    }
    output_df = expand_sensor_columns(
        inspected_df.withColumns(
            {
                **quarantine_cols,
                "table": F.when(is_valid, "readings").otherwise("quarantine"),
            }
        )
    )
    stored_df = write_table(output_df, output, partition_by=["table"])
    readings, quarantine = (
        stored_df.filter(F.col("table") == name) for name in ("readings", "quarantine")
    )
    return readings.drop("table", *quarantine_cols), quarantine.select(
        *ENVELOPE, *quarantine_cols
    )


def store_predictions(messages: DataFrame, output: str) -> DataFrame:
    """Write the accepted prediction messages, with their health band, as a new table."""
    return write_table(decode_predictions(messages), output)


def store_scores(messages: DataFrame, models: Models, output: str) -> DataFrame:
    """Score all valid readings in the sensor messages and write the predictions as a new table."""
    readings = decode_readings(messages).select(*POSITION, "mid", "ts_text", "sensors")
    return write_table(score(readings, models).drop("model_version"), output)


def upsert_latest_predictions(messages: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of prediction messages, keeping the latest record per machine by event time.

    Batches may arrive out of order, overlap or be replayed. An interrupted write leaves the table unchanged.
    """
    table = SnapshotTable(messages.sparkSession, output)
    predictions = decode_predictions(messages)
    if table.is_started():
        predictions = predictions.unionByName(table.read())
    return table.replace(get_latest_by_event_time(predictions))


def backfill(
    raw_df: DataFrame, requests: DataFrame, topic: Topic, report_path: str
) -> None:
    """Publish the requested log ranges as sensor messages, ordered by `seq_id` within each machine.

    Only line numbers are matched and sorted; sensor values are joined in at encoding time.
    Rejected requests are written to `report_path`.
    """
    rejected_count = (
        SnapshotTable(raw_df.sparkSession, report_path)
        .replace(get_rejected_requests(requests))
        .count()
    )
    if rejected_count:
        log.warning(
            "skipped %d unknown or invalid request(s); see %s",
            rejected_count,
            report_path,
        )
    lines = parse_raw_log(raw_df).withColumnRenamed("line_no", "seq_id")

    def encode(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark estimates an array as one element, so it would broadcast a large log.
        return df.join(lines.hint("merge"), "seq_id").select("*", reading_payload())

    topic.publish(
        join_requested_lines(raw_df.select("line_no"), requests),
        machine_key(),
        encode,
        ["seq_id", "request_id"],
    )
