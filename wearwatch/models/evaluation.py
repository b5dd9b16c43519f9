"""Model evaluation against the log's ground-truth remaining useful life (RUL). All inputs must be complete lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import has_multiple_values
from wearwatch.functions.health import (
    CRITICAL_HOURS,
    WARNING_HOURS,
    health_band,
    predicts_failure,
)
from wearwatch.models.forests import SavedForests
from wearwatch.models.scoring import Models, score
from wearwatch.operators.ordered import OrderedRows, previous, total
from wearwatch.schema import FAILURE, HOURS, LOG_ORDER
from wearwatch.sources.tables import create_small_dataframe

ALERT_THRESHOLDS = tuple(range(10, 151, 10))


def rmse(predicted: str) -> Column:
    """Return an aggregate expression for the root mean squared error of the predicted hours."""
    return F.sqrt(_mean_squared_error(predicted))


def r_squared(predicted: str) -> Column:
    """Return an aggregate expression for R-squared, which is null if the true hours have no variance."""
    return F.when(
        has_multiple_values(HOURS),
        1 - F.try_divide(_mean_squared_error(predicted), F.var_pop(HOURS)),
    )


def accuracy(failure_prob: str) -> Column:
    """Return an aggregate expression for the fraction of lines whose failure label is predicted correctly."""
    return F.avg(
        (predicts_failure(F.col(failure_prob)) == _is_failure()).cast("double")
    )


def preview(lines: DataFrame, models: Models, n_lines: int = 5) -> DataFrame:
    """Return true and predicted values for the first `n_lines` lines by line number."""
    rank = F.row_number().over(Window.orderBy("line_no"))
    first_lines = (
        lines.orderBy("line_no").limit(n_lines).withColumn("preview_rank", rank)
    )
    return score(first_lines, models).select(
        "line_no", "preview_rank", HOURS, FAILURE, "rul_pred", "status_label"
    )


def rul_errors(lines: DataFrame, versions: Sequence[SavedForests]) -> DataFrame:
    """Compute RUL error metrics for each model version, by true health band and overall ('all')."""
    predictions = _predict_by_version(lines, versions, SavedForests.rul, HOURS)
    error = F.col("predicted") - F.col(HOURS)
    return (
        predictions.withColumn(
            "true_band", F.explode(F.array(health_band(F.col(HOURS)), F.lit("all")))
        )
        .groupBy("model_version", "true_band")
        .agg(
            F.count("*").alias("line_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            rmse("predicted").alias("rmse"),
            r_squared("predicted").alias("r2"),
        )
    )


def failure_metrics(lines: DataFrame, versions: Sequence[SavedForests]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and exact ROC AUC for each model version.

    AUC is derived from counts per distinct score and a running total, which avoids a pairwise join.
    """
    score_counts = (
        _predict_by_version(lines, versions, SavedForests.failure_prob, FAILURE)
        .groupBy("model_version", "predicted")
        .agg(
            F.count_if(_is_failure()).alias("failing"),
            F.count_if(~_is_failure()).alias("healthy"),
        )
    )
    failing = F.col("failing")
    healthy = F.col("healthy")
    is_flagged = predicts_failure(F.col("predicted"))
    ranked = (
        OrderedRows.of(score_counts, ["model_version"], ["predicted"])
        .look_back(healthy_below=total(healthy))
        .rows
    )
    versions_df = create_small_dataframe(
        lines.sparkSession,
        [[models.version] for models in versions],
        "model_version bigint",
    )
    true_pos, false_pos, false_neg, true_neg = (
        F.zeroifnull(F.sum(F.when(condition, count)))
        for condition in (is_flagged, ~is_flagged)
        for count in (failing, healthy)
    )
    concordant_pairs = F.sum(failing * (F.col("healthy_below") + healthy / 2))
    return (
        ranked.unionByName(versions_df, allowMissingColumns=True)
        .groupBy("model_version")
        .agg(
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            false_neg.alias("false_neg"),
            true_neg.alias("true_neg"),
            F.try_divide(true_pos + true_neg, F.sum(failing + healthy)).alias(
                "accuracy"
            ),
            F.try_divide(true_pos, true_pos + false_pos).alias("failure_precision"),
            F.try_divide(true_pos, true_pos + false_neg).alias("failure_recall"),
            F.try_divide(
                concordant_pairs, F.sum(failing).cast("double") * F.sum(healthy)
            ).alias("roc_auc"),
        )
    )


def calibration(
    lines: DataFrame, versions: Sequence[SavedForests], bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed failure rate, per model version and probability bin."""
    probability = F.col("predicted")
    bin_index = F.least(F.floor(probability * bins), F.lit(bins - 1))
    return (
        _predict_by_version(lines, versions, SavedForests.failure_prob, FAILURE)
        .groupBy("model_version", (bin_index / bins).alias("chance_from"))
        .agg(
            F.count("*").alias("line_count"),
            F.avg(probability).alias("mean_chance"),
            F.avg(FAILURE).alias("failure_rate"),
            F.avg((probability - F.col(FAILURE)) ** 2).alias("brier_score"),
        )
    )


def threshold_sweep(
    lines: DataFrame, models: SavedForests, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Compute true positives, false positives, false negatives, precision and recall at each predicted RUL threshold."""
    threshold_counts = [
        F.struct(
            F.lit(hours).alias("threshold_hours"),
            F.count_if(F.col("rul_pred") < hours).alias("flagged"),
            F.count_if((F.col("rul_pred") < hours) & _is_failure()).alias("caught"),
        )
        for hours in thresholds
    ]
    totals = lines.select(FAILURE, models.rul("sensors").alias("rul_pred")).agg(
        F.count_if(_is_failure()).alias("failing"),
        F.array(*threshold_counts).alias("outcomes"),
    )
    flagged = F.col("flagged")
    true_pos = F.col("caught")
    failing = F.col("failing")
    return totals.select(failing, F.inline("outcomes")).select(
        "threshold_hours",
        flagged,
        true_pos,
        (flagged - true_pos).alias("false_alarms"),
        (failing - true_pos).alias("missed"),
        F.try_divide(true_pos, flagged).alias("alert_precision"),
        F.try_divide(true_pos, failing).alias("alert_recall"),
    )


def lead_times(lines: DataFrame, models: Models) -> DataFrame:
    """Return each run's true RUL at its first alert of each type, and the number of times a critical alert cleared."""
    scored = score(lines.select("machine_id", *LOG_ORDER, HOURS, "sensors"), models)
    predicted_rul = F.col("rul_pred")

    def true_rul_at_first(condition: Column) -> Column:
        return F.min_by(HOURS, F.when(condition, F.struct(*LOG_ORDER)))

    return (
        OrderedRows.of(scored, ["machine_id"], LOG_ORDER)
        .look_back(before=previous(predicted_rul))
        .rows.groupBy("machine_id")
        .agg(
            F.count("*").alias("scored_lines"),
            true_rul_at_first(predicted_rul < WARNING_HOURS).alias(
                "warning_lead_hours"
            ),
            true_rul_at_first(predicted_rul < CRITICAL_HOURS).alias(
                "critical_lead_hours"
            ),
            true_rul_at_first(F.col("status_label") == "broken").alias(
                "broken_lead_hours"
            ),
            F.count_if(
                (F.col("before") < CRITICAL_HOURS) & (predicted_rul >= CRITICAL_HOURS)
            ).alias("relapses"),
        )
    )


def _predict_by_version(
    lines: DataFrame,
    versions: Sequence[SavedForests],
    predict_fn: Callable[[SavedForests, str], Column],
    label_col: str,
) -> DataFrame:
    """Score all model versions in a single pass, returning one row per line and version with its `predicted` value."""
    predictions = F.array(
        *(
            F.struct(F.lit(models.version), predict_fn(models, "sensors"))
            for models in versions
        )
    )
    return lines.select(
        label_col,
        F.inline(
            predictions.cast("array<struct<model_version: bigint, predicted: double>>")
        ),
    )


def _mean_squared_error(predicted: str) -> Column:
    return F.avg((F.col(predicted) - F.col(HOURS)) ** 2)


def _is_failure() -> Column:
    return F.col(FAILURE) == 1
