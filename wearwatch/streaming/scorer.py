"""Stateless streaming jobs that score the sensor stream and run audit, range and anomaly checks on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.models.anomalies import HealthyPattern
from wearwatch.models.scoring import Models, PointInTimeModels, score
from wearwatch.models.store import ModelStore
from wearwatch.operators.drift import find_out_of_range_values
from wearwatch.operators.messages import (
    audit_trail,
    decode_readings,
    encode_predictions,
    machine_key,
    prediction_payload,
)
from wearwatch.operators.profile import SensorStatistics
from wearwatch.schema import ARRIVAL_ORDER, ENVELOPE_SCHEMA, POSITION
from wearwatch.sources import files
from wearwatch.sources.tables import BatchTable
from wearwatch.sources.topics import StoredTopic, Topic
from wearwatch.streaming.running import (
    LIVE,
    Trigger,
    start_parquet_append,
    start_foreach_batch,
)

_VERSIONED_SCHEMA = f"{ENVELOPE_SCHEMA}, mid string, ts_text string, model_version bigint, status_label string, rul_pred double"
_AUDIT_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, msg_key string, readable boolean, mid string, seq_id bigint"
)
_OUT_OF_RANGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, sensor string, mid string, "
    "sensor_value double, low_limit double, high_limit double"
)
_ANOMALY_SCHEMA = (
    "partition_id bigint, msg_offset bigint, mid string, "
    "sensors_used int, anomaly_score double, score_limit double, unusual boolean"
)


def start_scorer(
    messages: DataFrame,
    models: Models,
    prediction_topic: Topic,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Publish one prediction message per reading: exactly once to a stored topic, at least once to Kafka.

    Malformed messages are skipped. With `LatestModels`, each batch uses the latest version at processing time.
    """

    def score_and_publish(readings: DataFrame, batch_id: int) -> None:
        prediction_topic.send_batch(
            encode_predictions(score(readings, models)), batch_id
        )

    sink = prediction_topic if isinstance(prediction_topic, StoredTopic) else None
    if sink:
        files.make_folder(messages.sparkSession, sink.path)
    return start_foreach_batch(
        decode_readings(messages), score_and_publish, sink, checkpoint, trigger
    )


def start_versioned_scorer(
    messages: DataFrame,
    model_store: ModelStore,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
    prediction_topic: Topic | None = None,
) -> StreamingQuery:
    """Append predictions to a table, loading new model versions without a restart.

    The version is selected by a reading's arrival time rather than processing time, so catching up after
    downtime gives the same results. With `prediction_topic`, predictions are also published at least once.
    """
    table = _versioned_table(messages.sparkSession, output)
    point_in_time_models = PointInTimeModels(model_store)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_dfs = [
            score(decode_readings(version_df), models).withColumn(
                "model_version", F.lit(models.version).cast("bigint")
            )
            for version_df, models in point_in_time_models.divide(batch_df)
        ]
        if scored_dfs:
            table.append(reduce(DataFrame.union, scored_dfs), batch_id)
        if scored_dfs and prediction_topic:
            prediction_topic.publish(
                table.read_batch(batch_id),
                machine_key(),
                _with_payload,
                list(ARRIVAL_ORDER),
            )

    return start_foreach_batch(messages, score_batch, table, checkpoint, trigger)


def read_versioned_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by `start_versioned_scorer`."""
    return _versioned_table(spark, output).read()


def start_audit(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Append an audit row for every sensor message to a Parquet table."""
    return start_parquet_append(audit_trail(messages), output, checkpoint, trigger)


def read_audit(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit rows written by `start_audit`."""
    return spark.read.schema(_AUDIT_SCHEMA).parquet(output)


def start_range_check(
    messages: DataFrame,
    baseline: SensorStatistics,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Append every sensor value outside the baseline's range to a Parquet table."""
    return start_parquet_append(
        find_out_of_range_values(decode_readings(messages), baseline),
        output,
        checkpoint,
        trigger,
    )


def read_out_of_range(spark: SparkSession, output: str) -> DataFrame:
    """Read the out-of-range values written by `start_range_check`."""
    return spark.read.schema(_OUT_OF_RANGE_SCHEMA).parquet(output)


def start_anomaly_check(
    messages: DataFrame,
    baseline: HealthyPattern,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Append each reading's anomaly score (distance from the healthy baseline) and flag to a Parquet table."""
    anomaly_scores = baseline.assess(
        decode_readings(messages).select(*POSITION, "mid", "sensors")
    )
    return start_parquet_append(anomaly_scores, output, checkpoint, trigger)


def read_anomalies(spark: SparkSession, output: str) -> DataFrame:
    """Read the anomaly scores written by `start_anomaly_check`."""
    return spark.read.schema(_ANOMALY_SCHEMA).parquet(output)


def _versioned_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, output, _VERSIONED_SCHEMA, "record_ts")


def _with_payload(scored: DataFrame) -> DataFrame:
    return scored.select("*", prediction_payload())
