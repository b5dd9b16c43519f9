"""Repair a monitor's tables after scorer outages. Safe to run concurrently with the monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import first_by_arrival
from wearwatch.functions.times import parse_timestamp
from wearwatch.models.scoring import Models, as_predictions, score
from wearwatch.operators.fleet import fleet_state
from wearwatch.operators.messages import decode_readings, decode_machine_readings
from wearwatch.schema import ARRIVAL_ORDER, ENVELOPE, POSITION
from wearwatch.streaming.monitor import REPAIRED, FleetTables, order_repairs_first

_READING_KEYS = ["mid", "ts_text"]


def find_unscored_messages(sensor_messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first message for each (`mid`, `ts_text`) key that is missing from the history.

    Sensor values are not decoded, and both sides are deduplicated before the anti join.
    """
    grouped_readings = decode_machine_readings(
        sensor_messages, with_sensors=False
    ).groupBy(*_READING_KEYS)
    first_positions = grouped_readings.agg(
        first_by_arrival(F.struct(*POSITION)).alias("first")
    )
    unscored_positions = first_positions.join(
        history.select(*_READING_KEYS).distinct(), _READING_KEYS, "left_anti"
    ).select("first.*")
    return sensor_messages.join(unscored_positions, list(POSITION), "left_semi")


def repair_missing_predictions(
    tables: FleetTables, sensor_messages: DataFrame, models: Models
) -> None:
    """Score readings that have no prediction, append them to the history and update the fleet table.

    Idempotent: repaired readings are skipped, so rerunning a completed or interrupted repair adds no duplicates.
    """
    scored_df = score(
        decode_readings(find_unscored_messages(sensor_messages, tables.entries())),
        models,
    )
    entries = as_predictions(scored_df).withColumn(
        "event_time", parse_timestamp(F.col("ts_text"))
    )
    tables.repairs.append(entries, tables.repairs.next_batch())
    tables.repaired_fleet.replace(
        fleet_state(
            order_repairs_first(tables.entries().filter(F.col("origin") == REPAIRED))
        )
    )


def get_history_with_current_flag(tables: FleetTables) -> DataFrame:
    """Return the history, with `is_current` marking the source entry of each machine's state in the fleet table."""
    entry_struct = F.struct(
        "origin", *ENVELOPE, "mid", "ts_text", "rul", "original_status", "status"
    )
    entries = order_repairs_first(tables.entries().withColumn("entry", entry_struct))
    current_df = tables.machines().select(
        "last_arrival.*", F.lit(True).alias("is_current")
    )
    return (
        entries.join(current_df, list(ARRIVAL_ORDER), "left")
        .select("entry.*", "is_current")
        .fillna(False)
    )
