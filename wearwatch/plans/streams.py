"""Run the streaming jobs over the archived topics until all available data is processed.

Each job reads an archive in bounded micro-batches. Archive files are unordered, so messages are
first sorted by arrival for jobs that depend on earlier records.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.jobs.messages import backfill
from wearwatch.jobs.training import refresh_forests, train_forests
from wearwatch.models.anomalies import HealthyPattern
from wearwatch.models.pipelines import load_for_scoring
from wearwatch.models.scoring import Models, LatestModels
from wearwatch.models.store import ModelStore
from wearwatch.operators.history import parse_raw_log
from wearwatch.operators.messages import decode_raw_predictions
from wearwatch.operators.profile import sensor_statistics
from wearwatch.plans import inputs
from wearwatch.schema import POSITION
from wearwatch.sources.scratch import create_scratch_folder
from wearwatch.sources.topics import Replay, StoredTopic
from wearwatch.streaming import (
    alerts,
    latency,
    monitor,
    repeats,
    scorer,
    sessions,
    windows,
)
from wearwatch.streaming.running import CATCH_UP, await_queries
from wearwatch.streaming.service import FleetService

RETRAIN_AT = datetime(2024, 3, 25, tzinfo=timezone.utc)

_FAST_TRIGGER = {"processingTime": "250 milliseconds"}
_LAST_SEEN_EXPR = "last_arrival.record_ts AS last_seen"


def score_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sensor stream with the latest saved models and return the published predictions."""
    return _published_predictions(
        spark, data_dir, inputs.load_latest_models(spark, data_dir)
    ).drop(*POSITION)


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both forests on the raw log, save and reload them, then score the sensor stream."""
    model_dir = create_scratch_folder(spark, "pipelines")
    train_forests(inputs.load_raw_log(spark, data_dir), model_dir)
    return _published_predictions(spark, data_dir, load_for_scoring(spark, model_dir))


def score_stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with the model version that was active at its arrival time."""
    output, checkpoint = _locations(spark)
    store = ModelStore(spark, data_dir)
    await_queries(
        scorer.start_versioned_scorer(
            _read_sensor_stream(spark, data_dir), store, output, checkpoint, CATCH_UP
        )
    )
    return scorer.read_versioned_predictions(spark, output).drop("record_ts")


def audit_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of each reading's machine, sequence number, partition and arrival time."""
    output, checkpoint = _locations(spark)
    await_queries(
        scorer.start_audit(
            _read_sensor_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return scorer.read_audit(spark, output)


def stream_out_of_range_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live sensor values outside the historical range, where predictions are less reliable."""
    output, checkpoint = _locations(spark)
    baseline = sensor_statistics(parse_raw_log(inputs.load_raw_log(spark, data_dir)))
    await_queries(
        scorer.start_range_check(
            _read_sensor_stream(spark, data_dir), baseline, output, checkpoint, CATCH_UP
        )
    )
    return scorer.read_out_of_range(spark, output)


def detect_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live reading's distance from the multivariate healthy baseline and flag anomalies."""
    output, checkpoint = _locations(spark)
    baseline_dir = create_scratch_folder(spark, "pattern")
    HealthyPattern.fit(inputs.load_complete_lines(spark, data_dir)).save(
        spark, baseline_dir
    )
    baseline = HealthyPattern.load(spark, baseline_dir)
    await_queries(
        scorer.start_anomaly_check(
            _read_sensor_stream(spark, data_dir), baseline, output, checkpoint, CATCH_UP
        )
    )
    return scorer.read_anomalies(spark, output)


def monitor_fleet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the prediction stream and return the fleet state table."""
    output, checkpoint = _locations(spark)
    await_queries(
        monitor.start_monitor(
            _read_prediction_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return _read_fleet_status(
        spark,
        output,
        "first_arrival.record_ts AS first_seen",
        _LAST_SEEN_EXPR,
        "messages",
    )


def sensor_stream_to_fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sensor stream and update the fleet state table in a single job."""
    output, checkpoint = _locations(spark)
    models = inputs.load_latest_models(spark, data_dir)
    await_queries(
        monitor.start_scoring_monitor(
            _read_sensor_stream(spark, data_dir), models, output, checkpoint, CATCH_UP
        )
    )
    return _read_fleet_status(
        spark,
        output,
        _LAST_SEEN_EXPR,
        "messages AS readings",
        "broken_messages AS broken_readings",
    )


def run_on_live_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill, audit, scorer and monitor as one service, using file-backed topics instead of a broker.

    The service starts from the latest offsets, then processes both archives and the backfill once they are published.
    Returns each machine's input and output message counts and its health status.
    """
    sensor_topic, backfill_topic, scored_topic, external_topic = _create_scratch_topics(
        spark, "sent", "backfilled", "scored", "received"
    )
    service = FleetService(
        [sensor_topic, backfill_topic],
        scored_topic,
        *_locations(spark),
        [external_topic],
    ).starting_at("latest", spark)
    sensor_topic.deliver(inputs.sensor_messages(spark, data_dir))
    external_topic.deliver(inputs.prediction_messages(spark, data_dir))
    rejected_dir = create_scratch_folder(spark, "rejected")
    backfill(
        inputs.load_raw_log(spark, data_dir),
        inputs.load_replay_requests(spark, data_dir),
        backfill_topic,
        rejected_dir,
    )
    service.run(spark, LatestModels(ModelStore(spark, data_dir)), CATCH_UP)
    return service.machine_report(spark)


def retrain_while_serving(
    spark: SparkSession, data_dir: str, retrain_at: datetime = RETRAIN_AT
) -> DataFrame:
    """Retrain both forests without stopping the service and return each prediction with its model version.

    Messages that arrived before `retrain_at` are delivered first, and the rest after the new version is published.
    """
    store = ModelStore(spark, data_dir).copy_to(create_scratch_folder(spark, "models"))
    sensor_topic, scored_topic = _create_scratch_topics(spark, "sent", "scored")
    service = FleetService([sensor_topic], scored_topic, *_locations(spark))
    with service.running(spark, LatestModels(store), _FAST_TRIGGER) as queries:

        def publish_and_process(condition: Column) -> None:
            sensor_topic.deliver(
                inputs.sensor_messages(spark, data_dir).filter(condition)
            )
            for query in queries:
                query.processAllAvailable()

        publish_and_process(F.col("record_ts") < F.lit(retrain_at))
        refresh_forests(inputs.load_raw_log(spark, data_dir), store)
        publish_and_process(F.col("record_ts") >= F.lit(retrain_at))
    last_arrivals = (
        monitor.FleetTables(spark, service.output).machines().select("last_arrival.*")
    )
    predictions = decode_raw_predictions(
        scored_topic.read(spark, "model_version bigint"), "model_version"
    )
    return predictions.join(last_arrivals, list(POSITION), "left").select(
        *POSITION,
        "mid",
        "model_version",
        "status_label",
        "rul_pred",
        F.isnotnull("record_ts").alias("is_current"),
    )


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of received, accepted and rejected prediction messages."""
    output, checkpoint = _locations(spark)
    await_queries(
        monitor.start_ingest_totals(
            _read_prediction_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return monitor.read_ingest_totals(spark, output)


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a machine becomes critical after having been normal."""
    output = _run_in_arrival_order(
        spark, alerts.start_alerts, inputs.prediction_topic(data_dir)
    )
    return alerts.read_alerts(spark, output)


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly event-time statistics per machine and sensor, quarantining readings outside the time bounds."""
    output, checkpoint = _locations(spark)
    await_queries(
        *windows.start_sensor_hours(
            _read_sensor_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return windows.read_sensor_hours(spark, output)


def stream_sliding_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting and critical machines in one-hour windows that slide every 15 minutes."""
    output, checkpoint = _locations(spark)
    await_queries(
        windows.start_sliding_health(
            _read_prediction_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return windows.read_sliding_health(spark, output)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings, starting a new session after a gap of more than one hour."""
    output, checkpoint = _locations(spark)
    await_queries(
        sessions.start_sessions(
            _read_sensor_stream(spark, data_dir), output, checkpoint, CATCH_UP
        )
    )
    return sessions.read_sessions(spark, output)


def stream_drop_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings within a 24-hour window."""
    output = _run_in_arrival_order(
        spark, repeats.start_dropping_repeats, inputs.sensor_topic(data_dir)
    )
    return repeats.read_distinct_readings(spark, output).drop("event_time", "sensors")


def stream_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each reading's scoring latency and identify readings with no matching prediction."""
    archives = inputs.sensor_topic(data_dir), inputs.prediction_topic(data_dir)
    return latency.read_latencies(
        spark, _run_in_arrival_order(spark, latency.start_latency, *archives)
    )


def _read_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.sensor_topic(data_dir).in_batches(spark).read_stream(spark)


def _read_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prediction_topic(data_dir).in_batches(spark).read_stream(spark)


def _run_in_arrival_order(
    spark: SparkSession, start: Callable[..., StreamingQuery], *archives: StoredTopic
) -> str:
    """Replay the archives through a streaming job in arrival order, batch by batch, and return its output path."""
    output, checkpoint = _locations(spark)
    replays = [Replay(spark, archive) for archive in archives]
    while sum(replay.advance() for replay in replays):
        await_queries(
            start(
                *(replay.topic.read_stream(spark) for replay in replays),
                output,
                checkpoint,
                CATCH_UP,
            )
        )
    return output


def _create_scratch_topics(spark: SparkSession, *names: str) -> list[StoredTopic]:
    return [
        StoredTopic(create_scratch_folder(spark, name)).in_batches(spark)
        for name in names
    ]


def _locations(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def _published_predictions(
    spark: SparkSession, data_dir: str, models: Models
) -> DataFrame:
    output, checkpoint = _locations(spark)
    topic = StoredTopic(output)
    await_queries(
        scorer.start_scorer(
            _read_sensor_stream(spark, data_dir), models, topic, checkpoint, CATCH_UP
        )
    )
    return decode_raw_predictions(topic.read(spark))


def _read_fleet_status(spark: SparkSession, output: str, *more: str) -> DataFrame:
    machines = monitor.FleetTables(spark, output).machines()
    return machines.selectExpr(
        "mid", "rul", "status", "original_status", "ts_text", *more
    )
