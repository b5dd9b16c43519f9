"""Training jobs that fit and save models from the raw log."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.models.evaluation import accuracy, r_squared, rmse
from wearwatch.models.forests import (
    FAILURE_FOREST,
    OUTPUT_COLUMNS,
    RUL_FOREST,
    SavedForests,
)
from wearwatch.models.pipelines import TrainedForests, apply_pipeline, load_saved_trees
from wearwatch.models.store import IDENTITY_SCALING, ModelStore
from wearwatch.models.training import (
    FOREST_DEPTH,
    FOREST_TREES,
    TrainingSet,
    run_concurrently,
)
from wearwatch.models.validation import best_trial, try_forests
from wearwatch.operators import profile
from wearwatch.operators.history import clean_lines, filter_complete_lines, with_runs
from wearwatch.operators.sampling import split
from wearwatch.schema import SENSORS
from wearwatch.sources import files
from wearwatch.sources.scratch import materialize, create_scratch_path
from wearwatch.sources.tables import SnapshotTable, create_small_dataframe

log = logging.getLogger(__name__)

# Model name -> (fit function, hold-out metric), most expensive model first.
_MODELS = {
    "forest": (TrainingSet.forest, "r2"),
    "boosted": (TrainingSet.boosted, "r2"),
    "classifier": (TrainingSet.classifier, "accuracy"),
    "linear": (TrainingSet.linear, "r2"),
}
_METRICS = {"r2": r_squared, "accuracy": accuracy}
_SERVED_MODELS = ("forest", "classifier")

# Allow for floating-point error: saved and fitted forests sum their trees in different orders.
_TOLERANCE = 1e-9


def train_and_publish(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Profile the log, train and evaluate all four models, and publish the two forests.

    Adds a new version to the model store at `output_path`. The forests are also saved as MLlib pipelines
    in `output_path/pipelines`, and the sensor profile and the returned scores in `output_path/reports`.
    """
    spark = raw_df.sparkSession
    cleaned_df = materialize(clean_lines(raw_df))
    complete_df = filter_complete_lines(cleaned_df)
    SnapshotTable(spark, f"{output_path}/reports/skewness").replace(
        profile.skewness(cleaned_df)
    )
    SnapshotTable(spark, f"{output_path}/reports/correlation").replace(
        profile.target_correlation(complete_df)
    )

    train_df, test_df = split(complete_df)
    with TrainingSet(train_df) as training_set:

        def fit_and_evaluate(name: str) -> tuple[PipelineModel | None, float | None]:
            fit, metric = _MODELS[name]
            model = fit(training_set)
            return (
                model,
                apply_pipeline(model, test_df, "predicted")
                .agg(_METRICS[metric]("predicted"))
                .first()[0],
            )

        results = dict(zip(_MODELS, run_concurrently(spark, fit_and_evaluate, _MODELS)))

    saved_names = _SERVED_MODELS if training_set.size else ()
    if saved_names:
        _publish(
            TrainedForests(*(results[name][0] for name in saved_names)),
            output_path,
            test_df,
        )
    else:
        log.warning("the log has no complete lines to train on; nothing was published")
    row_counts = (training_set.size, test_df.count())
    rows = [
        (name, _MODELS[name][1], score, *row_counts, name in saved_names)
        for name, (_, score) in results.items()
    ]
    schema = "model string, metric string, score double, train_rows bigint, test_rows bigint, saved boolean"
    return SnapshotTable(spark, f"{output_path}/reports/scores").replace(
        create_small_dataframe(spark, rows, schema)
    )


def train_forests(raw_df: DataFrame, output_path: str) -> None:
    """Fit only the two forests on the training split and save them as MLlib pipelines."""
    forests = fit_forests(
        materialize(split(filter_complete_lines(clean_lines(raw_df)))[0])
    )
    if not forests:
        raise ValueError("the log has no complete lines to train on")
    forests.save(raw_df.sparkSession, output_path)


def refresh_forests(raw_df: DataFrame, store: ModelStore) -> None:
    """Fit and publish only the two forests. Keep the deployed ones if there is no training data."""
    train_df, test_df = split(materialize(filter_complete_lines(clean_lines(raw_df))))
    forests = fit_forests(train_df)
    if forests:
        _publish(forests, store.folder, test_df)


def fit_forests(
    train_df: DataFrame, sensors: Sequence[str] = SENSORS
) -> TrainedForests | None:
    """Fit both forests concurrently. Return None if the training data is empty."""
    with TrainingSet(train_df, sensors) as training_set:
        models = run_concurrently(
            train_df.sparkSession,
            lambda fit: fit(),
            [training_set.forest, training_set.classifier],
        )
    return TrainedForests(*models) if training_set.size else None


def tune_forest(
    raw_df: DataFrame,
    output_path: str,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Grid-search forest sizes on held-out runs and save the best model, with its scaling, as a new pipeline."""
    files.require_absent(raw_df.sparkSession, output_path)
    trials = try_forests(*_split_by_run(raw_df), tree_counts, depths)
    best = best_trial(trials)
    if best:
        best.model.write().save(output_path)
    return create_small_dataframe(
        raw_df.sparkSession,
        [
            (
                trial.trees,
                trial.depth,
                trial.train_rows,
                trial.test_rows,
                trial.rmse,
                trial is best,
            )
            for trial in trials
        ],
        "num_trees int, max_depth int, train_rows bigint, validation_rows bigint, rmse double, chosen boolean",
    )


def retrain_and_promote(raw_df: DataFrame, store: ModelStore) -> DataFrame:
    """Fit a new RUL forest and publish it only if its RMSE on held-out runs beats the deployed model's."""
    spark = raw_df.sparkSession
    train_df, test_df = _split_by_run(raw_df)
    deployed = store.newest()
    deployed_rmse = (
        test_df.withColumn("predicted", deployed.rul("sensors"))
        .agg(rmse("predicted"))
        .first()[0]
    )
    (candidate,) = try_forests(train_df, test_df, [FOREST_TREES], [FOREST_DEPTH])
    should_promote = candidate.rmse is not None and candidate.rmse < deployed_rmse
    if should_promote:
        path = create_scratch_path(spark, "candidate")
        candidate.model.write().save(path)
        verify = partial(_verify_loaded_forests, {RUL_FOREST: candidate.model}, test_df)
        store.replace_rul_forest(
            deployed, load_saved_trees(spark, candidate.model, path), verify
        )
    rows = [
        ("candidate", candidate.test_rows, candidate.rmse, should_promote),
        ("deployed", candidate.test_rows, deployed_rmse, not should_promote),
    ]
    return create_small_dataframe(
        spark, rows, "model string, test_rows bigint, rmse double, in_service boolean"
    )


def _publish(forests: TrainedForests, output_path: str, lines: DataFrame) -> None:
    spark = lines.sparkSession
    fitted = {RUL_FOREST: forests.rul, FAILURE_FOREST: forests.failure}
    saved_path = forests.save(spark, f"{output_path}/pipelines")
    rul_trees, failure_trees = (
        load_saved_trees(spark, model, f"{saved_path}/{name}")
        for name, model in fitted.items()
    )
    ModelStore(spark, output_path).publish(
        IDENTITY_SCALING,
        rul_trees.union(failure_trees),
        partial(_verify_loaded_forests, fitted, lines),
    )


def _verify_loaded_forests(
    fitted: Mapping[str, PipelineModel], lines: DataFrame, loaded: SavedForests
) -> None:
    """Raise unless the loaded and fitted forests' predictions match within tolerance on every row."""
    predictions_df = loaded.predict(lines.select("sensors"))
    for name, model in fitted.items():
        predictions_df = apply_pipeline(model, predictions_df, name)
    relative_error = sum(
        F.abs(F.col(name) - F.col(OUTPUT_COLUMNS[name])) / (1 + F.abs(name))
        for name in fitted
    )
    max_error = predictions_df.agg(F.zeroifnull(F.max(relative_error))).first()[0]
    if not max_error <= _TOLERANCE:
        raise RuntimeError(
            f"the saved forests differ from the fitted ones by up to {max_error}; nothing was published"
        )


def _split_by_run(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split(
        materialize(filter_complete_lines(with_runs(clean_lines(raw_df)))),
        key="machine_id",
    )
