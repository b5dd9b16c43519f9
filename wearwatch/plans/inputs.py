"""Loaders for query input tables, each stored as `<name>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.forests import SavedForests
from wearwatch.models.store import ModelStore
from wearwatch.operators import history
from wearwatch.operators.messages import decode_predictions
from wearwatch.sources.tables import read_table, table_path
from wearwatch.sources.topics import StoredTopic


def load_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run-to-failure log with its values as unparsed strings."""
    return read_table(
        spark, table_path(data_dir, "sensor_history"), spread_by=["line_no"]
    )


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log lines, cleaned and labelled."""
    return history.clean_lines(load_raw_log(spark, data_dir))


def load_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned log lines that have no missing numeric values."""
    return history.filter_complete_lines(load_lines(spark, data_dir))


def load_complete_lines_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete lines with run IDs assigned over the full log before filtering."""
    return history.filter_complete_lines(history.with_runs(load_lines(spark, data_dir)))


def load_replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests to replay ranges of the log."""
    return read_table(spark, table_path(data_dir, "replay_requests"))


def sensor_topic(data_dir: str) -> StoredTopic:
    """Return the archived sensor topic."""
    return StoredTopic(table_path(data_dir, "sensor_messages"))


def prediction_topic(data_dir: str) -> StoredTopic:
    """Return the archived prediction topic."""
    return StoredTopic(table_path(data_dir, "prediction_messages"))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sensor messages without decoding them."""
    return sensor_topic(data_dir).read(spark)


def prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all prediction messages without decoding them."""
    return prediction_topic(data_dir).read(spark)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the valid prediction messages."""
    return decode_predictions(prediction_messages(spark, data_dir))


def load_latest_models(spark: SparkSession, data_dir: str) -> SavedForests:
    """Load the models with the highest version number."""
    return ModelStore(spark, data_dir).newest()
