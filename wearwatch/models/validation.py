"""Holdout validation, cross-validation and grid search on complete lines.

Consecutive lines of a run are nearly identical, so a line-level split leaks data and overstates accuracy.
Model selection holds out whole runs instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.models.evaluation import rmse
from wearwatch.models.pipelines import apply_pipeline
from wearwatch.models.training import TrainingSet, run_concurrently
from wearwatch.operators.sampling import split
from wearwatch.schema import HOURS
from wearwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """A forest fitted on the training runs and its RMSE on the test runs; both are None if either split is empty."""

    trees: int
    depth: int
    train_rows: int
    test_rows: int
    model: PipelineModel | None
    rmse: float | None


def predict_holdout(
    lines: DataFrame, fit: Callable[[TrainingSet], PipelineModel], output_col: str
) -> DataFrame:
    """Fit a model on the training split and return the test split with predictions in `output_col`."""
    train, test = split(materialize(lines))
    with TrainingSet(train) as training_set:
        return apply_pipeline(fit(training_set), test, output_col)


def cross_validate(lines: DataFrame, folds: int = 3) -> DataFrame:
    """Return out-of-fold linear and forest RUL predictions for every line, with folds grouped by run."""
    with_fold = materialize(
        lines.withColumn("fold", (F.col("run") % folds).cast("int"))
    )

    def predict_fold(fold: int) -> DataFrame:
        with TrainingSet(
            with_fold.filter(F.col("fold") != fold), forests=folds
        ) as training_set:
            with_linear = apply_pipeline(
                training_set.linear(),
                with_fold.filter(F.col("fold") == fold),
                "linear_hours",
            )
            predictions = apply_pipeline(
                training_set.forest(), with_linear, "forest_hours"
            )
        # Materialize each fold separately so that no task has to deserialise all the forests.
        return materialize(
            predictions.select(
                "line_no", "machine_id", "fold", HOURS, "linear_hours", "forest_hours"
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(lines.sparkSession, predict_fold, range(folds)),
    )


def try_forests(
    train: DataFrame, test: DataFrame, trees: Sequence[int], depths: Sequence[int]
) -> list[Trial]:
    """Run a grid search, fitting and evaluating a forest for every combination of tree count and depth."""
    test_rows = test.count()
    with TrainingSet(train, forests=len(trees)) as training_set:

        def run_trial(params: tuple[int, int]) -> Trial:
            model = training_set.forest(*params) if test_rows else None
            test_rmse = (
                apply_pipeline(model, test, "predicted")
                .agg(rmse("predicted"))
                .first()[0]
            )
            return Trial(*params, training_set.size, test_rows, model, test_rmse)

        params_by_cost_desc = sorted(
            product(trees, depths), key=lambda params: params[::-1], reverse=True
        )
        return run_concurrently(train.sparkSession, run_trial, params_by_cost_desc)


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the trial with the lowest RMSE, breaking ties by fewer trees and then lower depth."""
    evaluated = (trial for trial in trials if trial.rmse is not None)
    return min(
        evaluated,
        key=lambda trial: (trial.rmse, trial.trees, trial.depth),
        default=None,
    )
