"""Model training and validation plans for the sensor log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.health import predicts_failure
from wearwatch.jobs.training import retrain_and_promote, train_and_publish, tune_forest
from wearwatch.models.store import ModelStore
from wearwatch.models.training import (
    TrainingSet,
    run_concurrently,
    linear_coefficients,
    ranked_importances,
)
from wearwatch.models.validation import cross_validate, predict_holdout
from wearwatch.operators.sampling import split
from wearwatch.plans import inputs
from wearwatch.schema import FAILURE, HOURS
from wearwatch.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_path,
)
from wearwatch.sources.tables import create_small_dataframe


def train_and_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw log, publish the random forests and return each model's holdout score."""
    return train_and_publish(
        inputs.load_raw_log(spark, data_dir), create_scratch_folder(spark, "models")
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the RUL forest and promote it in a copy of the model store if it beats the production model."""
    store = ModelStore(spark, data_dir).copy_to(create_scratch_folder(spark, "models"))
    return retrain_and_promote(inputs.load_raw_log(spark, data_dir), store)


def tune_rul_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six RUL forest sizes on holdout runs and save the best model."""
    return tune_forest(
        inputs.load_raw_log(spark, data_dir), create_scratch_path(spark, "tuning")
    )


def cross_validate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for each complete line, from models not trained on its machine."""
    return cross_validate(inputs.load_complete_lines_with_runs(spark, data_dir))


def linear_rul_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaled sensor's coefficient from a least-squares fit of RUL on all complete lines."""
    with TrainingSet(
        materialize(inputs.load_complete_lines(spark, data_dir))
    ) as training:
        return create_small_dataframe(
            spark,
            linear_coefficients(training.linear()),
            "term string, coefficient double",
        )


def linear_rul_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL on the holdout set with linear regression."""
    return _predict_holdout_hours(spark, data_dir, TrainingSet.linear)


def forest_rul_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL on the holdout set with a random forest."""
    return _predict_holdout_hours(spark, data_dir, TrainingSet.forest)


def boosted_rul_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL on the holdout set with gradient-boosted trees."""
    return _predict_holdout_hours(spark, data_dir, TrainingSet.boosted)


def failure_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of failure within 24 hours on the holdout set."""
    predictions = predict_holdout(
        inputs.load_complete_lines(spark, data_dir),
        TrainingSet.classifier,
        "failure_prob",
    )
    predicted_label = predicts_failure(F.col("failure_prob")).cast("double")
    return predictions.select(
        "line_no", FAILURE, "failure_prob", predicted_label.alias("predicted_failure")
    )


def forest_sensor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked feature importances for the RUL forest and the failure classifier."""
    train_df, _ = split(inputs.load_complete_lines(spark, data_dir))
    with TrainingSet(materialize(train_df)) as training:
        trainers = {"forest": training.forest, "classifier": training.classifier}
        rankings = run_concurrently(
            spark, lambda fit: ranked_importances(fit()), trainers.values()
        )
    rows = [
        (name, *entry) for name, ranking in zip(trainers, rankings) for entry in ranking
    ]
    return create_small_dataframe(
        spark,
        rows,
        "model string, sensor string, importance double, importance_rank int",
    )


def _predict_holdout_hours(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    predictions = predict_holdout(
        inputs.load_complete_lines(spark, data_dir), fit, "predicted_hours"
    )
    return predictions.select("line_no", HOURS, "predicted_hours")
