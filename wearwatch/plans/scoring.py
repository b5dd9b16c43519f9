"""Batch scoring of stored readings and evaluation of saved models against the log."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.times import period_start
from wearwatch.jobs.messages import store_scores
from wearwatch.jobs.rehearsal import simulate_backfill
from wearwatch.models import evaluation
from wearwatch.models.scoring import (
    SCORING_INTERVAL,
    compare_imputation,
    join_outputs,
    score,
    version_shift,
)
from wearwatch.models.store import ModelStore
from wearwatch.operators.messages import decode_readings
from wearwatch.operators.profile import sensor_statistics
from wearwatch.operators.sampling import split
from wearwatch.plans import inputs
from wearwatch.sources.scratch import materialize, create_scratch_path
from wearwatch.sources.tables import create_small_dataframe

_SHIFT_SCHEMA = (
    "old_status string, new_status string, readings bigint, machines bigint, "
    "mean_abs_change double, label_changes bigint"
)


def score_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored readings with the latest models, for example after an outage or a model update."""
    messages = inputs.sensor_messages(spark, data_dir)
    models = inputs.load_latest_models(spark, data_dir)
    return store_scores(messages, models, create_scratch_path(spark, "scores"))


def join_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join status and remaining useful life (RUL) predictions on scoring interval, machine and timestamp."""
    join_keys = ["batch_start", "mid", "ts_text"]
    readings = decode_readings(inputs.sensor_messages(spark, data_dir))
    batched = readings.withColumn(
        "batch_start", period_start("record_ts", SCORING_INTERVAL)
    ).select(*join_keys, "sensors")
    scored = materialize(score(batched, inputs.load_latest_models(spark, data_dir)))
    return join_outputs(
        scored.select(*join_keys, "status_label"),
        scored.select(*join_keys, "rul_pred"),
        join_keys,
    )


def replay_to_maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and score the requested log ranges, and return the resulting maintenance queue."""
    requests = inputs.load_replay_requests(spark, data_dir)
    return simulate_backfill(
        inputs.load_raw_log(spark, data_dir),
        requests,
        inputs.load_latest_models(spark, data_dir),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the health bands assigned to live readings by the previous and latest model versions."""
    store = ModelStore(spark, data_dir)
    versions = store.versions()
    if len(versions) < 2:
        return create_small_dataframe(spark, [], _SHIFT_SCHEMA)
    return version_shift(
        decode_readings(inputs.sensor_messages(spark, data_dir)),
        *map(store.load, versions[-2:]),
    )


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions when missing sensor values are imputed with zero versus historical means."""
    means = sensor_statistics(inputs.load_complete_lines(spark, data_dir)).mean
    readings = decode_readings(inputs.sensor_messages(spark, data_dir))
    return compare_imputation(
        readings, inputs.load_latest_models(spark, data_dir), means
    )


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted values for the first five lines of the test set."""
    _, test_df = split(inputs.load_complete_lines(spark, data_dir))
    return evaluation.preview(test_df, inputs.load_latest_models(spark, data_dir))


def backtest_rul_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved RUL model's error on the log, overall and by actual health band."""
    return _evaluate_all_versions(spark, data_dir, evaluation.rul_errors)


def backtest_failure_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved failure classifier's confusion matrix, accuracy and ranking quality on the log."""
    return _evaluate_all_versions(spark, data_dir, evaluation.failure_metrics)


def failure_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved classifier's calibration by comparing predicted probabilities with observed failure rates."""
    return _evaluate_all_versions(spark, data_dir, evaluation.calibration)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detected failures and false alarms for alert thresholds from 10 to 150 hours of predicted RUL."""
    return evaluation.threshold_sweep(
        inputs.load_complete_lines(spark, data_dir),
        inputs.load_latest_models(spark, data_dir),
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from the latest models' first warning to failure for each run in the log."""
    lines = inputs.load_complete_lines_with_runs(spark, data_dir)
    return evaluation.lead_times(lines, inputs.load_latest_models(spark, data_dir))


def _evaluate_all_versions(
    spark: SparkSession, data_dir: str, measure: Callable[..., DataFrame]
) -> DataFrame:
    """Evaluate all model versions, scanning the log once per group of versions that fits in a broadcast."""
    lines = inputs.load_complete_lines(spark, data_dir)
    model_groups = ModelStore(spark, data_dir).in_groups()
    return reduce(
        DataFrame.union, (materialize(measure(lines, group)) for group in model_groups)
    )
