"""Data preparation and run-level reports for the run-to-failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.sensors import scale_sensors, expand_sensor_columns
from wearwatch.jobs.history import export_prepared
from wearwatch.operators import runs
from wearwatch.operators.history import to_training_table
from wearwatch.operators.profile import sensor_statistics
from wearwatch.operators.sampling import sample_lines
from wearwatch.plans import inputs
from wearwatch.schema import FAILURE, HOURS
from wearwatch.sources.scratch import materialize, create_scratch_path
from wearwatch.sources.tables import write_table


def prepare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all log lines to CSV with cleaned numeric values, run IDs and failure labels."""
    return export_prepared(
        inputs.load_raw_log(spark, data_dir), create_scratch_path(spark, "prepared")
    )


def run_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log lines where a new machine run starts."""
    return runs.find_run_boundaries(inputs.load_lines(spark, data_dir))


def history_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's lines, resets and runs, and the rows in the training and test sets."""
    return runs.row_counts(inputs.load_lines(spark, data_dir))


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's remaining useful life (RUL) by log position for the degradation chart."""
    return runs.rul_curves(inputs.load_lines(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's row count, time span, and initial and final RUL."""
    return runs.summary(inputs.load_lines(spark, data_dir))


def rul_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose RUL label is inconsistent with elapsed time, for review before training."""
    return runs.find_label_mismatches(inputs.load_lines(spark, data_dir))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table of sensor features and labels."""
    return write_table(
        to_training_table(inputs.load_lines(spark, data_dir)),
        create_scratch_path(spark, "training"),
    )


def cap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 100,000 complete lines for cheaper experiments."""
    labels = inputs.load_complete_lines(spark, data_dir).select(
        "line_no", HOURS, FAILURE
    )
    return sample_lines(labels).select("line_no", "pick_rank", HOURS, FAILURE)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete lines to 80/20 train/test splits, both per line and grouped by run."""
    return runs.assign_splits(inputs.load_lines(spark, data_dir))


def scale_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features from complete lines by dividing each sensor by its standard deviation."""
    lines = materialize(
        inputs.load_complete_lines(spark, data_dir).select("line_no", "sensors")
    )
    return expand_sensor_columns(
        lines.withColumn(
            "sensors", scale_sensors("sensors", sensor_statistics(lines).std)
        )
    )
