"""Model training tests: linear models are checked against least squares, tree models by holdout metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    make_leaf,
    make_log_line,
    make_hourly_log_df,
    make_raw_log_df,
    make_stump,
    make_table,
)
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from wearwatch.jobs.training import retrain_and_promote, train_and_publish, tune_forest
from wearwatch.models.pipelines import TrainedForests, apply_pipeline, load_for_scoring
from wearwatch.models.scoring import score
from wearwatch.models.store import ModelStore
from wearwatch.models.training import TrainingSet
from wearwatch.models.validation import cross_validate, predict_holdout
from wearwatch.operators.history import clean_lines, with_runs
from wearwatch.operators.sampling import split
from wearwatch.plans import inputs, training
from wearwatch.plans.sql import load_statement
from wearwatch.schema import FAILURE, HOURS, SENSORS
from wearwatch.sources.tables import SnapshotTable


class ReferenceLog:
    """A dataset's complete log lines as NumPy arrays, prepared and split by DuckDB and sorted by line number."""

    def __init__(self, data_dir: str):
        splits = run_sql(load_statement("split_train_test"), data_dir).drop_columns(
            "machine_id"
        )
        prepared = run_sql(load_statement("prepare_history"), data_dir)
        lines = prepared.join(splits, "line_no", join_type="inner").sort_by("line_no")
        self.line_nos, self.hours, self.failing = (
            lines[name].to_numpy() for name in ("line_no", HOURS, FAILURE)
        )
        self.sensors = np.column_stack([lines[name] for name in SENSORS])
        self.test, self.test_run = (
            lines[name].to_numpy() == "test" for name in ("side", "run_side")
        )
        self.runs = np.array(
            [int(name[1:]) for name in lines["machine_id"].to_pylist()]
        )

    def least_squares(self, train_mask: np.ndarray) -> np.ndarray:
        """Fit least squares on the rows selected by `train_mask` and return predictions for all rows."""
        centred = (self.sensors - self.sensors[train_mask].mean(axis=0))[
            :, np.ptp(self.sensors[train_mask], axis=0) > 0
        ]
        mean = self.hours[train_mask].mean()
        return (
            mean
            + centred
            @ np.linalg.lstsq(centred[train_mask], self.hours[train_mask] - mean)[0]
        )

    def rmse_of_the_mean(self) -> float:
        return np.sqrt(
            np.mean(
                np.square(self.hours[self.test_run] - self.hours[~self.test_run].mean())
            )
        )


def r_squared(y_true, y_pred) -> float:
    return 1 - np.mean(np.square(y_true - y_pred)) / np.var(y_true)


def columns(df) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*collect_sorted_rows(df))]


@pytest.fixture(scope="module")
def data_dir(small_data) -> str:
    return small_data


@pytest.fixture(scope="module")
def log(data_dir) -> ReferenceLog:
    return ReferenceLog(data_dir)


def test_linear_coefficients_match_least_squares_on_scaled_sensors(
    spark, data_dir, log
):
    coefficients = dict(
        collect_sorted_rows(training.linear_rul_coefficients(spark, data_dir))
    )
    has_variance = np.ptp(log.sensors, axis=0) > 0
    slopes = np.array([coefficients[name] for name in SENSORS])
    scaled = (
        log.sensors[:, has_variance] / log.sensors.std(axis=0, ddof=1)[has_variance]
    )
    y_pred = coefficients["intercept"] + scaled @ slopes[has_variance]
    assert (
        len(coefficients) == 51
        and not has_variance.all()
        and (slopes[~has_variance] == 0).all()
    )
    np.testing.assert_allclose(
        y_pred, log.least_squares(np.full(len(y_pred), True)), atol=1e-6
    )


def test_linear_model_fits_on_training_split_only(spark, data_dir, log):
    line_nos, _, y_pred = columns(training.linear_rul_holdout(spark, data_dir))
    assert (line_nos == log.line_nos[log.test]).all()
    np.testing.assert_allclose(
        y_pred, log.least_squares(~log.test)[log.test], atol=1e-6
    )


def test_linear_fit_preserves_precision_with_large_sensor_mean(spark):
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(n, None, n, sensor_00=f"{10**6 + n / 1_000:.3f}")
            for n in range(60)
        ],
    )
    y_true, y_pred = columns(
        predict_holdout(clean_lines(raw_df), TrainingSet.linear, "predicted").select(
            HOURS, "predicted"
        )
    )
    np.testing.assert_allclose(y_pred, y_true, atol=1e-6)


def test_linear_fit_handles_collinear_sensors(spark):
    sensor_values = [
        {"sensor_00": str(n), "sensor_01": str(n), "sensor_02": str(n * n % 17)}
        for n in range(60)
    ]
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(n, None, 3 * n + n * n % 17 + 5, **sensors)
            for n, sensors in enumerate(sensor_values)
        ],
    )
    y_true, y_pred = columns(
        predict_holdout(clean_lines(raw_df), TrainingSet.linear, "predicted").select(
            HOURS, "predicted"
        )
    )
    np.testing.assert_allclose(y_pred, y_true, atol=1e-6)


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        (TrainingSet.linear, 30),
        (TrainingSet.forest, 30),
        (TrainingSet.boosted, 30),
        (TrainingSet.classifier, 0),
    ],
)
def test_model_trained_on_constant_data_predicts_constant_label(spark, fit, expected):
    predictions_df = predict_holdout(
        clean_lines(make_hourly_log_df(spark, [30] * 40)), fit, "predicted"
    )
    assert set(collect_sorted_rows(predictions_df, "predicted")) == {(expected,)}


@pytest.mark.parametrize(
    ("query", "least"),
    [(training.forest_rul_holdout, 0.7), (training.boosted_rul_holdout, 0.5)],
)
def test_tree_models_meet_minimum_holdout_r_squared(spark, data_dir, log, query, least):
    line_nos, y_true, y_pred = columns(query(spark, data_dir))
    assert (line_nos == log.line_nos[log.test]).all() and (
        y_true == log.hours[log.test]
    ).all()
    assert r_squared(y_true, y_pred) >= least


def test_classifier_meets_minimum_holdout_accuracy_and_recall(spark, sample_data):
    _, y_true, y_prob, y_pred = columns(
        training.failure_classifier_holdout(spark, sample_data)
    )
    assert ((y_prob >= 0) & (y_prob <= 1) & (y_pred == (y_prob > 0.5))).all()
    assert np.mean(y_pred == y_true) >= 0.9 and y_pred[y_true == 1].mean() >= 0.6


def test_forest_is_independent_of_input_row_order(spark, awkward):
    lines_df = inputs.load_complete_lines(spark, awkward)
    predictions = []
    for input_df in (lines_df, lines_df.orderBy(F.desc("line_no")).repartition(5)):
        with TrainingSet(input_df) as training_set:
            predictions.append(
                apply_pipeline(training_set.forest(3, 4), lines_df, "predicted").select(
                    "line_no", "predicted"
                )
            )
    assert_tables_equal(*predictions)


def test_feature_importance_favours_sensors_correlated_with_rul(spark, data_dir):
    correlations = run_sql(
        load_statement("sensor_rul_correlation"), data_dir
    ).to_pylist()
    most_correlated = [
        row["sensor"]
        for row in sorted(correlations, key=lambda row: -abs(row["correlation"] or 0))[
            :25
        ]
    ]
    constant_sensors = [
        row["sensor"] for row in correlations if row["correlation"] is None
    ]
    result = collect_sorted_rows(
        training.forest_sensor_importance(spark, data_dir),
        "model",
        "importance_rank",
        "sensor",
        "importance",
    )
    assert [row[:2] for row in result] == [
        (model, rank) for model in ("classifier", "forest") for rank in range(1, 51)
    ]
    for rows in (result[:50], result[50:]):
        importances = {sensor: importance for *_, sensor, importance in rows}
        assert sum(importances.values()) == pytest.approx(1)
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert all(importances[sensor] == 0 for sensor in constant_sensors)
    assert sum(importances[sensor] for sensor in most_correlated) >= 0.7


def test_cross_validation_holds_out_entire_runs(spark, data_dir, log):
    line_nos, _, folds, y_true, linear_pred, forest_pred = columns(
        training.cross_validate_by_run(spark, data_dir)
    )
    assert (line_nos == log.line_nos).all() and (folds == log.runs % 3).all()
    for fold in range(3):
        in_fold = folds == fold
        np.testing.assert_allclose(
            linear_pred[in_fold],
            log.least_squares(~in_fold)[in_fold],
            rtol=1e-7,
            atol=1e-6,
        )
        assert (
            y_true[~in_fold].min() <= forest_pred[in_fold].min()
            and forest_pred[in_fold].max() <= y_true[~in_fold].max()
        )
    assert r_squared(y_true, forest_pred) >= 0.3


def test_validation_returns_nulls_for_single_run(spark, tmp_path):
    raw_df = make_hourly_log_df(spark, [3, 2, 1])
    assert (
        collect_sorted_rows(
            cross_validate(with_runs(clean_lines(raw_df))),
            "linear_hours",
            "forest_hours",
        )
        == [(None, None)] * 3
    )
    assert (
        collect_sorted_rows(
            tune_forest(raw_df, str(tmp_path / "model")), "rmse", "chosen"
        )
        == [(None, False)] * 6
    )


def test_tuning_saves_forest_with_lowest_rmse(spark, data_dir, log, tmp_path):
    trials = collect_sorted_rows(
        tune_forest(inputs.load_raw_log(spark, data_dir), str(tmp_path / "model"))
    )
    split_sizes = (sum(~log.test_run), sum(log.test_run))
    assert [trial[:4] for trial in trials] == [
        (num_trees, depth, *split_sizes)
        for num_trees in (20, 50)
        for depth in (4, 8, 12)
    ]
    rmses = [trial[4] for trial in trials]
    assert max(rmses) < log.rmse_of_the_mean()
    assert [trial[5] for trial in trials] == [
        index == np.argmin(rmses) for index in range(6)
    ]
    _, test_df = split(
        inputs.load_complete_lines_with_runs(spark, data_dir), "machine_id"
    )
    predictions_df = apply_pipeline(
        PipelineModel.load(str(tmp_path / "model")), test_df, "predicted"
    )
    y_true, y_pred = columns(predictions_df.select(HOURS, "predicted"))
    assert np.sqrt(np.mean(np.square(y_true - y_pred))) == pytest.approx(min(rmses))


def test_published_models_reproduce_reported_metrics(spark, data_dir, log, tmp_path):
    report = {
        name: rest
        for name, *rest in collect_sorted_rows(
            train_and_publish(inputs.load_raw_log(spark, data_dir), str(tmp_path))
        )
    }
    scores = {name: fields.pop(1) for name, fields in report.items()}
    split_sizes = [sum(~log.test), sum(log.test)]
    assert report == {
        "linear": ["r2", *split_sizes, False],
        "forest": ["r2", *split_sizes, True],
        "boosted": ["r2", *split_sizes, False],
        "classifier": ["accuracy", *split_sizes, True],
    }
    assert min(scores.values()) >= 0.5 and scores["classifier"] >= 0.9
    assert scores["linear"] == pytest.approx(
        r_squared(log.hours[log.test], log.least_squares(~log.test)[log.test])
    )
    for name, query in {
        "skewness": "sensor_skewness",
        "correlation": "sensor_rul_correlation",
    }.items():
        assert_tables_equal(
            SnapshotTable(spark, f"{tmp_path}/reports/{name}").read(),
            run_sql(load_statement(query), data_dir),
        )

    _, test_df = split(inputs.load_complete_lines(spark, data_dir))
    for models in (
        TrainedForests.load(spark, f"{tmp_path}/pipelines"),
        ModelStore(spark, str(tmp_path)).newest(),
    ):
        _, rul_pred, failure_prob = columns(
            score(test_df, models).select("line_no", "rul_pred", "failure_prob")
        )
        assert r_squared(log.hours[log.test], rul_pred) == pytest.approx(
            scores["forest"], rel=1e-12
        )
        assert np.mean((failure_prob > 0.5) == log.failing[log.test]) == pytest.approx(
            scores["classifier"]
        )


def test_candidate_is_promoted_only_if_rmse_improves(spark, data_dir, log, tmp_path):
    divisors = [0.0] * 25 + [2.0] * 25
    median = float(np.median(log.sensors[:, 30]))
    trees = [
        ("rul", [make_leaf(0.0)]),
        ("failure", make_stump(30, median / 2, 0.0, 1.0)),
        ("failure", make_stump(0, 0.0, 0.5, 1.0)),
    ]
    store = ModelStore(
        spark,
        builders.write_tables(
            tmp_path,
            model_versions=make_table(
                [(1, builders.START, divisors)], builders.VERSIONS_SCHEMA
            ),
            model_trees=make_table(
                [(n, 1, *tree) for n, tree in enumerate(trees)], builders.TREES_SCHEMA
            ),
        ),
    )
    raw_df = inputs.load_raw_log(spark, data_dir)
    previous_models = store.newest()
    candidate, deployed = collect_sorted_rows(retrain_and_promote(raw_df, store))
    baseline_rmse = np.sqrt(np.mean(np.square(log.hours[log.test_run])))
    assert deployed == (
        "deployed",
        sum(log.test_run),
        pytest.approx(baseline_rmse),
        False,
    )
    assert candidate[2] < log.rmse_of_the_mean() and candidate[3]

    lines_df = inputs.load_complete_lines(spark, data_dir)
    assert_tables_equal(
        *(
            score(lines_df, models).select("line_no", "failure_prob")
            for models in (store.newest(), previous_models)
        )
    )
    _, test_df = split(
        inputs.load_complete_lines_with_runs(spark, data_dir), "machine_id"
    )
    y_true, y_pred = columns(score(test_df, store.newest()).select(HOURS, "rul_pred"))
    assert np.sqrt(np.mean(np.square(y_true - y_pred))) == pytest.approx(
        candidate[2], rel=1e-12
    )

    # With constant training features, the next candidate can only predict the mean.
    in_test_run = F.col("line_no").isin(log.line_nos[log.test_run].tolist())
    masked_df = raw_df.withColumns(
        {name: F.when(in_test_run, F.col(name)).otherwise("1") for name in SENSORS}
    )
    assert collect_sorted_rows(
        retrain_and_promote(masked_df, store), "model", "in_service"
    ) == [("candidate", False), ("deployed", True)]
    assert [version.number for version in store.versions()] == [1, 2]


def test_empty_log_trains_and_publishes_no_models(spark, no_data):
    report_df = training.train_and_publish_models(spark, no_data)
    assert (
        collect_sorted_rows(report_df, "score", "train_rows", "test_rows", "saved")
        == [(None, 0, 0, False)] * 4
    )
    promotion_df = training.retrain_and_promote_model(spark, no_data)
    assert collect_sorted_rows(promotion_df) == [
        ("candidate", 0, None, False),
        ("deployed", 0, None, True),
    ]
    assert (
        collect_sorted_rows(
            training.linear_rul_coefficients(spark, no_data), "coefficient"
        )
        == [(None,)] * 51
    )
    assert (
        collect_sorted_rows(
            training.forest_sensor_importance(spark, no_data), "importance"
        )
        == [(0,)] * 100
    )
    assert training.failure_classifier_holdout(spark, no_data).isEmpty()
    assert training.cross_validate_by_run(spark, no_data).isEmpty()


def test_forest_is_independent_of_cluster_size(spark, monkeypatch):
    noise_expr = (
        "transform(sequence(1, 50), n -> double(hash(id, n) % 1000)) AS sensors"
    )
    lines_df = spark.range(28_000).selectExpr(
        "id AS line_no", noise_expr, f"double(id % 500) AS {HOURS}", f"0D AS {FAILURE}"
    )
    forests = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with TrainingSet(lines_df.repartition(cores // 2)) as training_set:
            forests.append(
                training_set.forest(3, 3).stages[-1].toDebugString.partition("\n")[2]
            )
    assert forests[0] == forests[1]


def test_forests_loaded_for_scoring_match_pipeline_predictions(spark, tmp_path):
    noise_expr = (
        "transform(sequence(1, 50), n -> double(hash(id, n) % n) / 7) AS sensors"
    )
    label_exprs = f"double(id % 50) AS {HOURS}", f"double(id % 3 = 0) AS {FAILURE}"
    lines_df = spark.range(400).selectExpr("id AS line_no", noise_expr, *label_exprs)
    with TrainingSet(lines_df.filter("line_no < 300")) as training_set:
        pipelines = TrainedForests(
            training_set.forest(20, 4), training_set.classifier(3, 4)
        )
    pipelines.save(spark, str(tmp_path))
    expected, actual = (
        collect_sorted_rows(
            models.predict(lines_df), "line_no", "rul_pred", "failure_prob"
        )
        for models in (pipelines, load_for_scoring(spark, str(tmp_path)))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
