"""Profiling and fault detection queries for historical and live sensor data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models import neighbours, structure
from wearwatch.operators import profile, sensor_faults
from wearwatch.operators.drift import weekly_drift
from wearwatch.operators.history import parse_raw_log, with_runs
from wearwatch.operators.messages import decode_readings, decode_machine_readings
from wearwatch.operators.quantiles import sketch_quantiles
from wearwatch.plans import inputs


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, unparseable values and summary statistics for each numeric column of the raw log."""
    return profile.profile_columns(inputs.load_raw_log(spark, data_dir))


def sensor_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's skewness in the log and flag right-skewed sensors."""
    return profile.skewness(inputs.load_lines(spark, data_dir))


def sensor_rul_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's correlation with remaining useful life (RUL)."""
    return profile.target_correlation(inputs.load_complete_lines(spark, data_dir))


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant sensors."""
    return structure.pairwise_correlation(inputs.load_complete_lines(spark, data_dir))


def sensor_wear_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's distribution by days to failure, across all runs."""
    return profile.wear_profile(with_runs(inputs.load_lines(spark, data_dir)))


def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components and each sensor's loadings."""
    return structure.principal_components(inputs.load_complete_lines(spark, data_dir))


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete lines into four operating modes using only sensor features."""
    return structure.cluster_operating_modes(
        inputs.load_complete_lines(spark, data_dir)
    )


def similar_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five log lines similar to each machine's latest complete reading, with their RUL labels."""
    latest_readings = neighbours.get_latest_complete_readings(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir))
    )
    return neighbours.find_similar_lines(
        latest_readings, inputs.load_complete_lines(spark, data_dir)
    )


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each sensor's live distribution from its historical baseline."""
    readings = decode_readings(inputs.sensor_messages(spark, data_dir))
    return weekly_drift(parse_raw_log(inputs.load_raw_log(spark, data_dir)), readings)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each sensor's live values."""
    return sketch_quantiles(decode_readings(inputs.sensor_messages(spark, data_dir)))


def stuck_sensor_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans where a sensor was stuck at one value for at least eight consecutive readings."""
    return sensor_faults.find_stuck_spans(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir))
    )


def rolling_sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor spikes using a rolling z-score over each machine's previous 30 readings."""
    return sensor_faults.detect_spikes(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir))
    )


def sensor_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values by machine and sensor; scoring imputes these with zero."""
    return sensor_faults.find_outages(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir))
    )
