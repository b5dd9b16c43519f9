"""Measure scorer latency by matching readings to their predictions.

A stream-stream join would pair every duplicate of a reading with every duplicate of its prediction,
and would not emit unmatched readings while the streams are idle. Instead, each message is stored once,
and each micro-batch is merged into a single timeline with the few stored messages it could match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.times import to_micros, micros_between, millis_between
from wearwatch.operators.messages import decode_predictions, decode_readings
from wearwatch.operators.ordered import OrderedRows, last_non_null
from wearwatch.schema import ENVELOPE, ENVELOPE_SCHEMA, POSITION
from wearwatch.sources.tables import BatchTable
from wearwatch.streaming.lookups import in_batch_time_range, matches_batch_timestamps
from wearwatch.streaming.running import LIVE, Trigger, start_foreach_batch

RESPONSE_TIMEOUT = timedelta(minutes=10)

_READING_KEY = ["mid", "ts_text"]
_EVENTS_SCHEMA = f"{ENVELOPE_SCHEMA}, mid string, ts_text string, is_reading boolean"
_RESPONSES_SCHEMA = f"{ENVELOPE_SCHEMA}, mid string, answered_at timestamp"


def union_events(readings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union readings and predictions, with an `is_reading` flag to distinguish them."""
    columns = (*ENVELOPE, "mid", "ts_text")
    responses = predictions.filter(F.isnotnull("ts_text")).select(
        *columns, F.lit(False).alias("is_reading")
    )
    return readings.select(*columns, F.lit(True).alias("is_reading")).union(responses)


def with_response_times(
    events: DataFrame, within: timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Return the readings with `answered_at`, the arrival time of the first matching prediction.

    A prediction matches if it has the same machine and timestamp and arrives at most `within` after the reading.
    """
    # In descending time order, with predictions first on ties, the last non-null value is the next response.
    with_sort_key = events.withColumn("countdown", -F.unix_micros("record_ts"))
    timeline = OrderedRows.of(
        with_sort_key, _READING_KEY, ["countdown", "is_reading", *POSITION]
    )
    matched = timeline.look_back(
        next_answer=last_non_null(F.when(~F.col("is_reading"), F.col("record_ts")))
    ).rows
    response_ts = F.when(
        micros_between("record_ts", "next_answer") <= to_micros(within),
        F.col("next_answer"),
    )
    return matched.filter("is_reading").select(
        *events.columns, response_ts.alias("answered_at")
    )


def start_latency(
    sensor_messages: DataFrame,
    prediction_messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
    within: timedelta = RESPONSE_TIMEOUT,
) -> StreamingQuery:
    """Track each reading's response time, tolerating unbounded lag in either stream or any partition.

    A reading is written on arrival, matched or not, and again if a later batch contains a related event.
    The earliest response takes precedence.
    """
    events_table = BatchTable(
        sensor_messages.sparkSession, f"{output}/events", _EVENTS_SCHEMA, "ts_text"
    )
    responses_table = _responses_table(sensor_messages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_df, batch_id)
        new_events = events_table.read_batch(batch_id)
        is_candidate = matches_batch_timestamps(new_events) & in_batch_time_range(
            new_events, within, "is_reading"
        )
        candidates = events_table.read_before(batch_id).filter(is_candidate)
        related_events = candidates.join(
            new_events.select(*_READING_KEY).distinct(), _READING_KEY, "left_semi"
        )
        responses_table.append(
            with_response_times(new_events.unionByName(related_events), within),
            batch_id,
        )

    events = union_events(
        decode_readings(sensor_messages, with_sensors=False),
        decode_predictions(prediction_messages),
    )
    return start_foreach_batch(events, process_batch, events_table, checkpoint, trigger)


def read_latencies(spark: SparkSession, output: str) -> DataFrame:
    """Return each reading's response timestamp and latency; both are null if it timed out or is still pending."""
    latency = millis_between("record_ts", "answered_at").alias("latency_ms")
    return (
        _responses_table(spark, output)
        .read()
        .select(*POSITION, "mid", "record_ts", "answered_at", latency)
    )


def _responses_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{output}/answers",
        _RESPONSES_SCHEMA,
        "record_ts",
        _get_earliest_responses,
    )


def _get_earliest_responses(answers: DataFrame) -> DataFrame:
    return answers.groupBy(*ENVELOPE, "mid").agg(
        F.min("answered_at").alias("answered_at")
    )
