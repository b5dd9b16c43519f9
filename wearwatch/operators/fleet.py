"""Compute the current state of each machine and the maintenance views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.health import HEALTH_BANDS, severity
from wearwatch.functions.times import timestamp_literal, format_utc_time
from wearwatch.operators.messages import decode_predictions
from wearwatch.operators.ordered import with_row_number
from wearwatch.operators.rows import coalesce_partitions
from wearwatch.schema import ARRIVAL_ORDER
from wearwatch.sources.scratch import materialize

_ARRIVAL_TYPE = "struct<record_ts: timestamp, partition_id: bigint, msg_offset: bigint>"
FLEET_SCHEMA = (
    "mid string, rul double, status string, original_status string, ts_text string, "
    f"first_arrival {_ARRIVAL_TYPE}, last_arrival {_ARRIVAL_TYPE}, messages bigint, broken_messages bigint"
)
_LATEST_COLUMNS = ("rul", "status", "original_status", "ts_text")

# Default view sizes: recent predictions retained, predictions and machines in the trend chart,
# minimum predictions required to draw the chart, and machines per queue page.
RECENT_PREDICTIONS = 1_000
TREND_PREDICTIONS = 100
TREND_MACHINES = 10
TREND_MIN_PREDICTIONS = 5
PAGE_SIZE = 25

_LOOKBACK_GROWTH_FACTOR = 8


def fleet_state(predictions: DataFrame) -> DataFrame:
    """Return one row per machine from its latest prediction by arrival order, even if that prediction is stale."""
    arrival = F.struct(*ARRIVAL_ORDER)
    states = predictions.select(
        "mid",
        *_LATEST_COLUMNS,
        arrival.alias("first_arrival"),
        arrival.alias("last_arrival"),
        F.lit(1).cast("bigint").alias("messages"),
        (F.col("original_status") == "broken").cast("bigint").alias("broken_messages"),
    )
    return merge_states(states)


def merge_states(states: DataFrame) -> DataFrame:
    """Merge the fleet states of disjoint batches. The result is independent of batch order."""
    merged = states.groupBy("mid").agg(
        F.max_by(F.struct(*_LATEST_COLUMNS), "last_arrival").alias("latest"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("messages").alias("messages"),
        F.sum("broken_messages").alias("broken_messages"),
    )
    return merged.select(
        "mid",
        "latest.*",
        "first_arrival",
        "last_arrival",
        "messages",
        "broken_messages",
    )


def get_latest_by_event_time(predictions: DataFrame) -> DataFrame:
    """Return each machine's latest prediction by event time, so late data cannot overwrite newer data.

    The result has the same columns as the input, and replaying the same predictions is idempotent.
    """
    value_columns = [name for name in predictions.columns if name != "mid"]
    latest = F.max_by(F.struct(*value_columns), F.struct("event_time", *ARRIVAL_ORDER))
    timestamped = predictions.filter(F.col("event_time").isNotNull())
    return (
        timestamped.groupBy("mid").agg(latest.alias("newest")).select("mid", "newest.*")
    )


def summary(fleet: DataFrame) -> DataFrame:
    """Summarize the fleet: total and per-band machine counts, message count and latest arrival time."""
    return fleet.agg(
        F.count("*").alias("total"),
        *(F.count_if(F.col("status") == band).alias(band) for band in HEALTH_BANDS),
        F.zeroifnull(F.sum("messages")).alias("messages"),
        F.coalesce(
            format_utc_time(F.max("last_arrival.record_ts")), F.lit("Never")
        ).alias("last_update"),
    )


def distribution(fleet: DataFrame) -> DataFrame:
    """Return the count and share of machines in each non-empty health band."""
    counts = fleet.groupBy("status").agg(F.count("*").alias("machines"))
    all_bands_window = Window.partitionBy()
    return counts.select(
        "status",
        severity(F.col("status")).alias("severity"),
        "machines",
        (F.col("machines") / F.sum("machines").over(all_bands_window)).alias("share"),
        F.bool_and(F.col("status") == "normal")
        .over(all_bands_window)
        .alias("all_normal"),
    )


def rank_by_urgency(fleet: DataFrame) -> DataFrame:
    """Round RUL to two decimals and add `queue_rank` by ascending RUL, breaking ties by first arrival.

    The health band is assigned before rounding, so 49.999 hours displays as 50 but remains critical.
    """
    return with_row_number(
        fleet.withColumn("rul", F.bround("rul", 2)),
        ["rul", "first_arrival"],
        "queue_rank",
    )


def queue(fleet: DataFrame) -> DataFrame:
    """Return the maintenance queue formatted for display."""
    return rank_by_urgency(
        fleet.select("mid", "rul", "status", "ts_text", "first_arrival")
    ).select(
        "mid",
        "queue_rank",
        F.concat(F.lit("Machine "), "mid").alias("machine_name"),
        "rul",
        "status",
        F.when(F.col("ts_text") != "", F.col("ts_text"))
        .otherwise("Unknown")
        .alias("last_update"),
    )


def get_queue_page(
    queue_df: DataFrame,
    sort_by: str = "queue_rank",
    descending: bool = False,
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page (1-based) of the queue sorted by `sort_by`, breaking ties by `queue_rank`."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    sort_keys = (F.desc(sort_by) if descending else F.asc(sort_by), "queue_rank")
    offset = (page - 1) * size
    page_df = queue_df.orderBy(*sort_keys).offset(offset).limit(size)
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint") + offset
    return page_df.select(position.alias("sort_pos"), "*")


def get_recent_predictions(
    predictions: DataFrame, size: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Return the fleet's latest `size` predictions by arrival order; `recency` is 1 for the most recent."""
    newest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    recent = coalesce_partitions(predictions).orderBy(*newest_first).limit(size)
    return recent.withColumn(
        "recency", F.row_number().over(Window.orderBy(*newest_first))
    )


def decode_recent_predictions(messages: DataFrame, size: int) -> DataFrame:
    """Decode a superset of the latest `size` accepted predictions, skipping older messages where possible.

    An arrival-time filter is pushed down to the scan, and the lookback grows until it covers enough accepted predictions.
    """
    arrival_micros = F.unix_micros("record_ts")
    earliest, latest, count = messages.agg(
        F.min(arrival_micros), F.max(arrival_micros), F.count("*")
    ).first()
    lookback = (
        1 + _LOOKBACK_GROWTH_FACTOR * size * (latest - earliest) // count
        if count
        else 0
    )
    while count and latest - lookback > earliest:
        recent = materialize(
            decode_predictions(
                messages.filter(
                    F.col("record_ts") >= timestamp_literal(latest - lookback)
                )
            )
        )
        if recent.count() >= size:
            return recent
        lookback *= _LOOKBACK_GROWTH_FACTOR
    return decode_predictions(messages)


def trend_series(
    predictions: DataFrame,
    size: int = TREND_PREDICTIONS,
    max_machines: int = TREND_MACHINES,
    min_predictions: int = TREND_MIN_PREDICTIONS,
) -> DataFrame:
    """Return RUL series for the first `max_machines` machines to appear in the latest `size` predictions.

    The result is empty until at least `min_predictions` are available in total. A machine's last
    point is also its latest prediction overall, so it determines the series' `current_status`.
    """
    machine_window = Window.partitionBy("mid")
    points = get_recent_predictions(predictions, size).select(
        "mid",
        "record_ts",
        "rul",
        F.count("*").over(Window.partitionBy()).alias("available"),
        F.max("recency").over(machine_window).alias("first_seen"),
        F.min_by("status", "recency").over(machine_window).alias("current_status"),
        F.row_number()
        .over(machine_window.orderBy(F.desc("recency")))
        .alias("point_no"),
    )
    series = points.withColumn(
        "series_no", F.dense_rank().over(Window.orderBy(F.desc("first_seen")))
    )
    visible_series = series.filter(
        (F.col("available") >= min_predictions) & (F.col("series_no") <= max_machines)
    )
    return visible_series.select(
        "series_no", "point_no", "mid", "record_ts", "rul", "current_status"
    )


def prune_to_recent_history(
    history: DataFrame, fleet: DataFrame, size: int = TREND_PREDICTIONS
) -> DataFrame:
    """Filter the history to a superset of its latest `size` predictions, so the scan can skip old files.

    If `size` machines last reported at or after the cutoff, at least that many predictions pass the filter.
    """
    last_arrivals = fleet.select(F.unix_micros("last_arrival.record_ts").alias("at"))
    cutoff = last_arrivals.orderBy(F.desc("at")).offset(size - 1).first()
    return (
        history.filter(F.col("record_ts") >= timestamp_literal(cutoff["at"]))
        if cutoff
        else history
    )


def with_current_status(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """Set `current_status` from the fleet table, defaulting to normal for unmatched machines."""
    joined = df.join(
        fleet.select("mid", F.col("status").alias("listed_status")), "mid", "left"
    )
    other_columns = [name for name in df.columns if name != "current_status"]
    return joined.select(
        *other_columns,
        F.coalesce("listed_status", F.lit("normal")).alias("current_status"),
    )
