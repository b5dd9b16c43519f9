"""Raise critical alerts from the prediction stream. Late messages take effect when they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearwatch.operators.alerts import (
    ALERT_SCHEMA,
    ALERT_STATE_SCHEMA,
    latest_states,
    track_alerts,
)
from wearwatch.operators.messages import decode_predictions
from wearwatch.schema import ENVELOPE
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import BatchTable
from wearwatch.streaming.running import LIVE, Trigger, start_foreach_batch


def start_alerts(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Start a stream that appends an alert whenever a machine transitions from normal to critical.

    State is stored in a table because a per-key stateful operator would have to sort a hot key's entire
    backlog in one task. Each micro-batch sorts and writes state only for the machines it contains, starting
    from the state of earlier batches, so replaying it after a crash produces the same alerts.
    """
    spark = messages.sparkSession
    alert_table = _alert_table(spark, output)
    state_table = BatchTable(
        spark, f"{output}/state", ALERT_STATE_SCHEMA, "mid", latest_states, widest=None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.next_batch() not in (batch_id, batch_id + 1):
            raise RuntimeError(
                f"{state_table.path} is out of step with the checkpoint; the two must be kept together"
            )
        predictions = materialize(batch_df.select("mid", *ENVELOPE, "rul", "status"))
        previous_states = latest_states(
            state_table.read_before(batch_id).join(
                predictions.select("mid").distinct(), "mid", "semi"
            )
        )
        new_alerts, updated_states = track_alerts(predictions, previous_states)
        alert_table.append(new_alerts, batch_id)
        state_table.append(updated_states, batch_id)

    return start_foreach_batch(
        decode_predictions(messages), process_batch, state_table, checkpoint, trigger
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts raised so far, numbered from 1 per machine."""
    return _alert_table(spark, output).read()


def _alert_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/alerts", ALERT_SCHEMA, "record_ts")
