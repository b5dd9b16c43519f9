"""Deduplicate the sensor stream, removing duplicates caused by retries and stalled producers.

A reading is a duplicate if the same key arrived at most `memory` earlier, even if that occurrence was itself
a duplicate. Spark's built-in deduplication would re-emit a stalled producer's reading once a day and drop
late data from lagging partitions. Instead, seen keys are stored and each batch is checked against them.

If a lagging partition delivers a reading after a copy with an arrival time up to `memory` later was processed,
that copy has already been emitted, so the late reading is treated as the duplicate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.times import DAY, to_micros, micros_between, period_number
from wearwatch.operators.messages import decode_readings
from wearwatch.schema import ARRIVAL_ORDER, ENVELOPE_SCHEMA, POSITION
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import BatchTable
from wearwatch.streaming.lookups import in_batch_time_range, matches_batch_timestamps
from wearwatch.streaming.running import LIVE, Trigger, start_foreach_batch

# Columns that identify a reading; sensor values and partition are not compared.
DEDUP_KEY = ("mid", "ts_text", "seq_id")

_SCHEMA = f"{ENVELOPE_SCHEMA}, mid string, ts_text string, event_time timestamp, seq_id bigint, sensors array<double>"
_SEEN_KEYS_SCHEMA = "mid string, ts_text string, seq_id bigint, record_ts timestamp"


def find_first_occurrences(
    readings: DataFrame, seen_keys: DataFrame, memory: timedelta = DAY
) -> DataFrame:
    """Return the partition and offset of each reading that duplicates neither an earlier one nor `seen_keys`.

    Within a time bucket of length `memory`, only the first occurrence can be new, and that depends only
    on the adjacent buckets. Any number of duplicates can therefore be pre-aggregated before the shuffle.
    """
    is_seen = F.isnull("msg_offset")
    buckets = (
        readings.unionByName(seen_keys, allowMissingColumns=True)
        .groupBy(*DEDUP_KEY, period_number("record_ts", memory).alias("period"))
        .agg(
            F.min(F.when(~is_seen, F.struct(*ARRIVAL_ORDER))).alias("first"),
            F.min(F.when(is_seen, F.col("record_ts"))).alias("first_known"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    key_window = Window.partitionBy(*DEDUP_KEY).orderBy("period")
    gap_from_previous = micros_between(
        F.lag("last_seen").over(key_window), "first.record_ts"
    )
    gap_to_next_seen = micros_between(
        "first.record_ts", F.lead("first_known").over(key_window)
    )
    flagged = buckets.withColumn(
        "is_repeat", F.least(gap_from_previous, gap_to_next_seen) <= to_micros(memory)
    )
    first_occurrences = flagged.filter(
        F.isnull("first_known") & ~F.col("is_repeat").eqNullSafe(True)
    )
    return first_occurrences.select(*(f"first.{name}" for name in POSITION))


def start_dropping_repeats(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
    memory: timedelta = DAY,
) -> StreamingQuery:
    """Append deduplicated readings, including their sensor values, to `output/readings`."""
    readings_table = _readings_table(messages.sparkSession, output)
    seen_keys_table = BatchTable(
        messages.sparkSession, f"{output}/sightings", _SEEN_KEYS_SCHEMA, "ts_text"
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = materialize(batch_df)
        seen_keys = seen_keys_table.read_before(batch_id).filter(
            matches_batch_timestamps(readings) & in_batch_time_range(readings, memory)
        )
        readings_table.append(
            readings.join(
                find_first_occurrences(readings, seen_keys, memory),
                list(POSITION),
                "left_semi",
            ),
            batch_id,
        )
        seen_keys_table.append(readings, batch_id)

    return start_foreach_batch(
        decode_readings(messages),
        deduplicate_batch,
        readings_table,
        checkpoint,
        trigger,
    )


def read_distinct_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated readings written so far, ready for `score`."""
    return _readings_table(spark, output).read()


def _readings_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/readings", _SCHEMA, "record_ts")
