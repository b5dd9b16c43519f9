"""Maintain fleet state and serve the fleet views from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.models.scoring import Models, as_predictions, score
from wearwatch.operators import fleet
from wearwatch.operators.messages import (
    ACCEPTED,
    decode_predictions,
    decode_readings,
    inspect_predictions,
)
from wearwatch.schema import ENVELOPE_SCHEMA
from wearwatch.sources.tables import BatchTable, SnapshotTable
from wearwatch.streaming.running import (
    LIVE,
    Trigger,
    advance_state,
    start_foreach_batch,
)

RECEIVED, REPAIRED = "received", "repaired"

_HISTORY_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, mid string, ts_text string, event_time timestamp, "
    "rul double, original_status string, status string"
)
_TOTALS_SCHEMA = (
    "received bigint, accepted bigint, rejected bigint, last_update timestamp"
)


class FleetTables:
    """A monitor's output tables: `fleet` has one row per machine and `history` has every accepted prediction.

    `jobs.repair` writes to `repairs` and `repaired_fleet`, so each table has a single writer. The views use all four.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.fleet = BatchTable(
            spark,
            f"{output}/fleet",
            fleet.FLEET_SCHEMA,
            "mid",
            fleet.merge_states,
            widest=None,
        )
        self.history = BatchTable(
            spark, f"{output}/history", _HISTORY_SCHEMA, "record_ts"
        )
        self.repairs = BatchTable(
            spark, f"{output}/repairs", _HISTORY_SCHEMA, "record_ts"
        )
        self.repaired_fleet = SnapshotTable(
            spark, f"{output}/repaired_fleet", fleet.FLEET_SCHEMA
        )

    def upsert(self, predictions: DataFrame, batch_id: int) -> None:
        """Idempotently upsert predictions into the fleet table, writing only the machines in the batch."""
        self.fleet.append(fleet.fleet_state(predictions), batch_id)

    def record(self, predictions: DataFrame, batch_id: int) -> None:
        """Append a batch to the history, then upsert the stored rows into the fleet table."""
        self.history.append(predictions, batch_id)
        self.upsert(self.history.read_batch(batch_id), batch_id)

    def entries(self) -> DataFrame:
        """Return the full history with an `origin` column of 'received' or 'repaired'."""
        received = self.history.read()
        repaired = self.repairs.read()
        return received.withColumn("origin", F.lit(RECEIVED)).union(
            repaired.withColumn("origin", F.lit(REPAIRED))
        )

    def machines(self) -> DataFrame:
        """Return each machine's current state, including repaired entries."""
        if not self.repaired_fleet.is_started():
            return self.fleet.read()
        return fleet.merge_states(self.fleet.read().union(self.repaired_fleet.read()))

    def summary(self) -> DataFrame:
        """Return total and per-band machine counts, the message count and the latest message time."""
        return fleet.summary(self.machines())

    def distribution(self) -> DataFrame:
        """Return the count and share of machines in each health band."""
        return fleet.distribution(self.machines())

    def queue(self) -> DataFrame:
        """Return all machines, most urgent first. Ranking uses scratch space, so poll inside a `scratch_scope`."""
        return fleet.queue(self.machines())

    def trends(self) -> DataFrame:
        """Return recent RUL time series, each with its machine's current health band."""
        machines = self.machines()
        recent = fleet.prune_to_recent_history(
            order_repairs_first(self.entries()), machines
        )
        return fleet.with_current_status(fleet.trend_series(recent), machines)


def order_repairs_first(entries: DataFrame) -> DataFrame:
    """Adjust `partition_id` so repaired entries sort before received entries with the same arrival time.

    A repaired entry inherits its reading's partition and offset from another topic, so its partition ID is
    shifted below all real ones.
    """
    shift = F.when(F.col("origin") == REPAIRED, 2**62).otherwise(0)
    return entries.withColumn("partition_id", F.col("partition_id") - shift)


def start_monitor(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Update the fleet and history tables from the prediction topic. Invalid messages are skipped."""
    tables = FleetTables(messages.sparkSession, output)
    return start_foreach_batch(
        decode_predictions(messages), tables.record, tables.fleet, checkpoint, trigger
    )


def start_scoring_monitor(
    messages: DataFrame,
    models: Models,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Update the fleet table directly from the sensor topic, without an intermediate prediction topic."""
    tables = FleetTables(messages.sparkSession, output)

    def score_and_upsert(readings: DataFrame, batch_id: int) -> None:
        tables.upsert(as_predictions(score(readings, models)), batch_id)

    return start_foreach_batch(
        decode_readings(messages), score_and_upsert, tables.fleet, checkpoint, trigger
    )


def start_ingest_totals(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Count received, accepted and rejected prediction messages, and store the totals after every batch."""
    table = SnapshotTable(messages.sparkSession, output)
    is_accepted = F.col("outcome") == ACCEPTED
    totals = inspect_predictions(messages).agg(
        F.count("*").alias("received"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
        F.max(F.when(is_accepted, F.col("record_ts"))).alias("last_update"),
    )

    def write_totals(batch_df: DataFrame, batch_id: int) -> None:
        if table.includes_batch(batch_id):
            advance_state(batch_df)
        else:
            table.replace(batch_df, batch_id)

    return start_foreach_batch(
        totals, write_totals, table, checkpoint, trigger, "complete"
    )


def read_ingest_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the totals as a single row. Counts are zero before the first batch."""
    counts = (
        F.zeroifnull(F.max(name)).alias(name)
        for name in ("received", "accepted", "rejected")
    )
    return (
        SnapshotTable(spark, output, _TOTALS_SCHEMA)
        .read()
        .agg(*counts, F.max("last_update").alias("last_update"))
    )
