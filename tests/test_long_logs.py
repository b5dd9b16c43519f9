"""Tests for training on logs too large for a few RUL range partitions. All logs here are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tests import builders
from tests.builders import make_leaf, make_log_line, make_table, make_timestamp_text
from tests.compare import collect_sorted_rows
from tests.test_forest_layout import FitIntercepted, fit_forest, make_noisy_lines
from wearwatch.jobs.rigs import train_rigs
from wearwatch.models.training import TrainingSet
from wearwatch.models.validation import predict_holdout
from wearwatch.plans import inputs, training

LINES, STATES = 2_000, 16


def generate_noisy_rul(line_no: int) -> int:
    """Return an RUL correlated with machine state, with enough noise that each state spans most RUL ranges."""
    return 40 * (line_no % STATES) + line_no * 7_919 % 499


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    lines = (
        make_log_line(
            n,
            make_timestamp_text(minutes=n),
            generate_noisy_rul(n),
            sensor_00=str(n % STATES),
        )
        for n in range(LINES)
    )
    return builders.write_tables(
        tmp_path_factory.mktemp("long_log"),
        sensor_history=make_table(lines, builders.LOG_SCHEMA),
        model_versions=make_table(
            [(1, builders.START, [1.0] * 50)], builders.VERSIONS_SCHEMA
        ),
        model_trees=make_table(
            [(0, 1, "rul", [make_leaf(0.0)]), (1, 1, "failure", [make_leaf(0.0)])],
            builders.TREES_SCHEMA,
        ),
    )


@pytest.fixture(autouse=True)
def short_partitions(monkeypatch):
    """Lower the maximum partition size so that a small log is partitioned like a large one."""
    monkeypatch.setattr("wearwatch.models.training._MOST_LINES_PER_PARTITION", 200)


@pytest.fixture
def placements_of(monkeypatch):
    """Return a job runner that captures row counts by partition and machine state for each tree model."""
    layouts = []

    def record_layout(_, lines_df):
        partition_states_df = lines_df.select(
            F.spark_partition_id().alias("part"),
            vector_to_array("raw_features")[0].alias("state"),
        )
        layouts.append(
            collect_sorted_rows(partition_states_df.groupBy("part", "state").count())
        )
        raise FitIntercepted

    def run_job(job, *args) -> list[list[tuple]]:
        with pytest.raises(FitIntercepted):
            job(*args)
        return layouts

    for estimator_cls in (RandomForestRegressor, RandomForestClassifier, GBTRegressor):
        monkeypatch.setattr(estimator_cls, "fit", record_layout)
    return run_job


def assert_partitioned_by_state(layout: list[tuple]) -> None:
    """Assert that there are at least seven partitions and each partition boundary splits at most one state."""
    num_partitions = len({partition_id for partition_id, _, _ in layout})
    assert num_partitions >= 7 and len(layout) <= STATES + num_partitions - 1


def test_similar_lines_are_colocated_in_balanced_partitions(
    spark, data_dir, placements_of
):
    (layout,) = placements_of(fit_forest, inputs.load_complete_lines(spark, data_dir))
    assert_partitioned_by_state(layout)
    partition_sizes = Counter()
    for partition_id, _, count in layout:
        partition_sizes[partition_id] += count
    assert partition_sizes.total() == LINES and max(partition_sizes.values()) < 240


def test_forest_on_colocated_lines_is_independent_of_input_order_and_partitioning(
    spark,
):
    lines_df = make_noisy_lines(spark, LINES)
    assert fit_forest(lines_df) == fit_forest(
        lines_df.orderBy(F.desc("line_no")).repartition(5)
    )


def test_candidate_training_colocates_similar_lines(spark, data_dir, placements_of):
    (layout,) = placements_of(training.retrain_and_promote_model, spark, data_dir)
    assert_partitioned_by_state(layout)


def test_training_job_shares_partitioning_across_tree_models(
    spark, data_dir, placements_of
):
    first_layout, second_layout, third_layout = placements_of(
        training.train_and_publish_models, spark, data_dir
    )
    assert first_layout == second_layout == third_layout
    assert_partitioned_by_state(first_layout)


def test_sensor_importance_colocates_similar_lines_for_both_forests(
    spark, data_dir, placements_of
):
    first_layout, second_layout = placements_of(
        training.forest_sensor_importance, spark, data_dir
    )
    assert first_layout == second_layout
    assert_partitioned_by_state(first_layout)


def test_full_size_forest_does_not_checkpoint_training_data(spark):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    mtime_before = checkpoint_dir.stat().st_mtime_ns
    predict_holdout(make_noisy_lines(spark, 300), TrainingSet.forest, "predicted")
    assert checkpoint_dir.stat().st_mtime_ns == mtime_before


def test_rig_training_colocates_similar_lines_with_different_sensor_count(
    spark, tmp_path, placements_of
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = (
        f"{n},{make_timestamp_text(minutes=n)},{n % STATES},1,{generate_noisy_rul(n)}"
        for n in range(LINES)
    )
    (export_dir / "rig.csv").write_text(
        "\n".join(["index,time,first,second,rul", *lines])
    )
    first_layout, second_layout = placements_of(
        train_rigs, spark, str(export_dir), str(tmp_path / "rigs")
    )
    assert first_layout == second_layout
    assert_partitioned_by_state(first_layout)
