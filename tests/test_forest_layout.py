"""Tests for training data partitioning, which determines shuffle volume when fitting a random forest."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wearwatch.jobs.rigs import train_rigs
from wearwatch.models.training import TrainingSet
from wearwatch.models.validation import cross_validate, try_forests
from wearwatch.plans import streams, training
from wearwatch.schema import FAILURE, HOURS


class FitIntercepted(Exception):
    """Raised by the patched `fit` method to stop a job before it trains a forest."""


@pytest.fixture
def layouts_of(monkeypatch):
    """Return a job runner that captures (row count, min label, max label) per input partition of each forest."""
    layouts = []

    def record_layout(_, lines):
        by_partition = lines.withColumn("part", F.spark_partition_id()).groupBy("part")
        layouts.append(
            [
                row[1:]
                for row in collect_sorted_rows(
                    by_partition.agg(F.count("*"), F.min(HOURS), F.max(HOURS))
                )
            ]
        )
        raise FitIntercepted

    def run_job(job, *args) -> list[list[tuple]]:
        with pytest.raises(FitIntercepted):
            job(*args)
        return layouts

    # Lower the partition size limits so that a small log is partitioned like a large one.
    monkeypatch.setattr("wearwatch.models.training._FEWEST_LINES_PER_PARTITION", 5)
    monkeypatch.setattr("wearwatch.models.training._MOST_LINES_PER_PARTITION", 1_000)
    for estimator_cls in (RandomForestRegressor, RandomForestClassifier):
        monkeypatch.setattr(estimator_cls, "fit", record_layout)
    return run_job


def make_noisy_lines(spark, row_count: int, hours_expr: str = "id % 500"):
    sensors_expr = (
        "transform(sequence(1, 50), n -> double(hash(id, n) % 1000)) AS sensors"
    )
    label_exprs = f"double({hours_expr}) AS {HOURS}", f"0D AS {FAILURE}"
    return spark.range(row_count).selectExpr(
        "id AS line_no", "id % 3 AS run", sensors_expr, *label_exprs
    )


def fit_forest(lines) -> str:
    with TrainingSet(lines) as training_set:
        return training_set.forest(3, 3).stages[-1].toDebugString.partition("\n")[2]


def assert_range_partitioned(layout: list[tuple], num_partitions: int) -> None:
    assert len(layout) == num_partitions
    assert all(
        prev_max <= next_min for (_, _, prev_max), (_, next_min, _) in pairwise(layout)
    )


@pytest.mark.parametrize("hours", ["id % 500", "least(id, 100)"])
def test_range_partitions_are_complete_and_balanced_despite_label_skew(
    spark, layouts_of, hours
):
    (layout,) = layouts_of(fit_forest, make_noisy_lines(spark, 6_000, hours))
    assert_range_partitioned(layout, 6)
    partition_sizes = [size for size, _, _ in layout]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 1_200


def test_forest_on_large_log_is_independent_of_input_order_and_partitioning(spark):
    lines_df = make_noisy_lines(spark, 36_000)
    assert fit_forest(lines_df) == fit_forest(
        lines_df.orderBy(F.desc("line_no")).repartition(5)
    )


def test_parallel_cross_validation_uses_fewer_partitions_per_fold(spark, layouts_of):
    layouts = layouts_of(cross_validate, make_noisy_lines(spark, 21_000))
    assert [sum(size for size, _, _ in layout) for layout in layouts] == [14_000] * 3
    for layout in layouts:
        assert_range_partitioned(layout, 5)


def test_parallel_grid_search_uses_fewer_partitions_per_forest(spark, layouts_of):
    lines_df = make_noisy_lines(spark, 10_000)
    for layout in layouts_of(try_forests, lines_df, lines_df, [2, 3], [2]):
        assert_range_partitioned(layout, 5)


@pytest.mark.parametrize(
    "query",
    [
        training.retrain_and_promote_model,
        streams.retrain_while_serving,
        training.train_and_publish_models,
        streams.train_then_score_stream,
        training.forest_sensor_importance,
        training.forest_rul_holdout,
    ],
)
def test_training_jobs_fit_forests_on_range_partitions(
    spark, awkward, layouts_of, query
):
    for layout in layouts_of(query, spark, awkward):
        assert_range_partitioned(layout, 4)


def test_rig_training_uses_range_partitions_for_any_sensor_count(
    spark, tmp_path, layouts_of
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = (
        f"{n},2024-01-01 00:{n // 60:02}:{n % 60:02},{n % 7},{n % 11},{300 - n}"
        for n in range(300)
    )
    (export_dir / "rig.csv").write_text(
        "\n".join(["index,time,first,second,rul", *lines])
    )
    for layout in layouts_of(
        train_rigs, spark, str(export_dir), str(tmp_path / "rigs")
    ):
        assert_range_partitioned(layout, 4)
