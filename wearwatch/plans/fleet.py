"""Fleet health queries over the stored prediction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.health import WARNING_HOURS
from wearwatch.functions.times import timestamp_literal
from wearwatch.jobs.archive import PredictionArchive
from wearwatch.jobs.messages import upsert_latest_predictions
from wearwatch.jobs.repair import (
    get_history_with_current_flag,
    repair_missing_predictions,
)
from wearwatch.operators import fleet, fleet_history, forecast
from wearwatch.operators.alerts import explain_alerts, resolution_times, track_alerts
from wearwatch.operators.messages import decode_predictions, decode_machine_readings
from wearwatch.operators.profile import sensor_statistics
from wearwatch.plans import inputs
from wearwatch.schema import HOURS
from wearwatch.sources.scratch import create_scratch_folder, create_scratch_path
from wearwatch.sources.tables import write_table
from wearwatch.streaming.monitor import FleetTables


def maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by remaining useful life (RUL) to prioritize maintenance."""
    return fleet.queue(fleet.fleet_state(inputs.predictions(spark, data_dir)))


def maintenance_queue_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the maintenance queue, sorted by last update descending."""
    return fleet.get_queue_page(
        maintenance_queue(spark, data_dir),
        sort_by="last_update",
        descending=True,
        page=2,
    )


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machine counts by current health band, the total message count and the last update time."""
    return fleet.summary(fleet.fleet_state(inputs.predictions(spark, data_dir)))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of machines in each current health band."""
    return fleet.distribution(fleet.fleet_state(inputs.predictions(spark, data_dir)))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 predictions across the fleet."""
    predictions = fleet.decode_recent_predictions(
        inputs.prediction_messages(spark, data_dir), fleet.RECENT_PREDICTIONS
    )
    return fleet.get_recent_predictions(predictions).select(
        "recency", "record_ts", "mid", "rul"
    )


def rul_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent RUL time series for up to ten machines, each with its current health band."""
    predictions = fleet.decode_recent_predictions(
        inputs.prediction_messages(spark, data_dir), fleet.TREND_PREDICTIONS
    )
    return fleet.trend_series(predictions)


def merge_fleet_state_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each machine's latest prediction by event time in two batches, newer batch first.

    Loading recent messages first makes the table usable sooner; the older batch then only fills gaps.
    """
    table_path = create_scratch_folder(spark, "fleet")
    for batch in _split_out_of_order(inputs.prediction_messages(spark, data_dir)):
        merged = upsert_latest_predictions(batch, table_path)
    return merged.select(
        "mid", "event_time", "record_ts", "rul", "status", "original_status"
    )


def compact_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive predictions in two batches, keeping the last week in full and older data as daily per-machine rollups."""
    archive = PredictionArchive(spark, create_scratch_folder(spark, "archive"))
    for batch_id, batch in enumerate(
        _split_out_of_order(inputs.prediction_messages(spark, data_dir))
    ):
        archive.add(decode_predictions(batch), batch_id)
    return archive.overview()


def repair_missed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing predictions and return the history with each machine's current record flagged."""
    tables = FleetTables(spark, create_scratch_folder(spark, "monitor"))
    tables.record(inputs.predictions(spark, data_dir), batch_id=0)
    repair_missing_predictions(
        tables,
        inputs.sensor_messages(spark, data_dir),
        inputs.load_latest_models(spark, data_dir),
    )
    return get_history_with_current_flag(tables)


def status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate failure classifier labels against RUL health bands."""
    return fleet_history.label_band_crosstab(inputs.predictions(spark, data_dir))


def health_band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each machine's health band history as a table of time intervals."""
    episodes = fleet_history.band_episodes(inputs.predictions(spark, data_dir))
    return write_table(episodes, create_scratch_path(spark, "episodes"))


def weekly_time_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's weekly hours in the critical, warning and normal bands."""
    return fleet_history.weekly_hours_in_band(inputs.predictions(spark, data_dir))


def daily_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of machine counts by health band."""
    return fleet_history.daily_health(inputs.predictions(spark, data_dir))


def silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose health status is missing or lags the latest message on either topic by over a day."""
    sensor_messages = inputs.sensor_messages(spark, data_dir)
    prediction_messages = inputs.prediction_messages(spark, data_dir)
    as_of = F.timestamp_micros(
        F.lit(
            sensor_messages.union(prediction_messages)
            .agg(F.unix_micros(F.max("record_ts")))
            .first()[0]
            or 0
        )
    )
    return fleet_history.find_silent_machines(
        decode_machine_readings(sensor_messages, with_sensors=False),
        decode_predictions(prediction_messages),
        as_of,
    )


def rul_decline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's three-day RUL decline rate and forecast when it will become critical."""
    return forecast.forecast_decline(inputs.predictions(spark, data_dir))


def smoothed_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each machine's predictions to reduce flapping between health bands."""
    return forecast.smooth_predictions(inputs.predictions(spark, data_dir))


def explain_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sensors that deviated most from the healthy baseline just before each critical alert."""
    healthy_stats = sensor_statistics(
        inputs.load_complete_lines(spark, data_dir).filter(
            F.col(HOURS) >= WARNING_HOURS
        )
    )
    alerts, _ = track_alerts(inputs.predictions(spark, data_dir))
    return explain_alerts(
        alerts, inputs.sensor_messages(spark, data_dir), healthy_stats
    )


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each critical alert until the machine returned to normal."""
    return resolution_times(inputs.predictions(spark, data_dir))


def _split_out_of_order(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    arrival_micros = F.unix_micros("record_ts")
    midpoint = messages.agg(
        F.zeroifnull(F.min(arrival_micros) / 2 + F.max(arrival_micros) / 2).cast(
            "bigint"
        )
    ).first()[0]
    is_later = F.col("record_ts") >= timestamp_literal(midpoint)
    return messages.filter(is_later), messages.filter(~is_later)
