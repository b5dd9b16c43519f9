"""Tests for the model store and for scoring with stored forest models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    at,
    make_leaf,
    make_log_line,
    make_messages_df,
    make_raw_log_df,
    make_reading_payload,
    make_stump,
    make_table,
)
from tests.compare import collect_sorted_rows
from wearwatch.models import store as model_store
from wearwatch.models.evaluation import lead_times
from wearwatch.models.scoring import PointInTimeModels, join_outputs, score
from wearwatch.models.store import ModelStore
from wearwatch.operators.history import clean_lines, with_runs
from wearwatch.operators.messages import decode_readings
from wearwatch.plans.scoring import backtest_rul_models, compare_model_versions
from wearwatch.sources.tables import create_small_dataframe

DIVISORS = np.array([2.0, 0.0] + [1.0] * 48)
TREES = [
    ("rul", make_stump(0, 1.5, 10.0, 110.0)),
    ("rul", make_stump(1, 0.0, 20.0, 999.0)),
    ("failure", make_stump(2, 0.0, 0.5, 0.75)),
]


def make_trees_df(spark, trees):
    return spark.createDataFrame(
        make_table([(0, 0, *tree) for tree in trees], builders.TREES_SCHEMA)
    )


@pytest.fixture
def store(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.publish(DIVISORS, make_trees_df(spark, TREES))
    return store


def test_threshold_value_takes_left_branch_and_missing_sensors_default_to_zero(
    spark, store
):
    payloads = [
        make_reading_payload(sensor_00=3, sensor_01=7),
        make_reading_payload(sensor_00=3.001, sensor_02=1),
        make_reading_payload(sensor_00="9", sensor_02="9"),
    ]
    scored_df = score(
        decode_readings(make_messages_df(spark, payloads)), store.newest()
    )
    assert collect_sorted_rows(
        scored_df, "msg_offset", "rul_pred", "failure_prob", "status_label"
    ) == [
        (0, 15.0, 0.5, "normal"),
        (1, 65.0, 0.75, "broken"),
        (2, 15.0, 0.5, "normal"),
    ]


def test_model_version_is_effective_from_its_save_time(spark, awkward):
    arrival_times = [
        at(hours=5, microseconds=-1),
        at(hours=5),
        at(days=2, microseconds=-1),
        at(days=2),
        at(days=4),
    ]
    splits = PointInTimeModels(ModelStore(spark, awkward)).divide(
        make_messages_df(spark, [(ts, b"") for ts in arrival_times])
    )
    assert {
        models.version: collect_sorted_rows(split_df, "msg_offset")
        for split_df, models in splits
    } == {1: [(1,), (2,)], 7: [(3,)], 4: [(4,)]}


def test_warning_clears_at_exactly_fifty_hours(spark, store):
    store.publish(
        DIVISORS,
        make_trees_df(spark, [("rul", make_stump(0, 1.5, 49.0, 50.0)), TREES[2]]),
    )
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(n, None, 90 - n, sensor_00=value)
            for n, value in enumerate("90990")
        ],
    )
    assert collect_sorted_rows(
        lead_times(with_runs(clean_lines(raw_df)), store.newest())
    ) == [("M1", 5, 90, 89, 90, 1)]


def test_join_outputs_matches_inner_join_on_duplicate_keys(spark):
    status_rows = [
        ("a", "broken"),
        ("a", "normal"),
        ("a", "normal"),
        ("", "normal"),
        (None, "normal"),
        ("b", "normal"),
    ]
    rul_rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("", 3.0), (None, 4.0), ("c", 5.0)]
    status_df = create_small_dataframe(
        spark, status_rows, "mid string, status_label string"
    )
    rul_df = create_small_dataframe(spark, rul_rows, "mid string, rul_pred double")
    assert collect_sorted_rows(
        join_outputs(status_df, rul_df, ["mid"])
    ) == collect_sorted_rows(status_df.join(rul_df, "mid"))


def test_trees_from_interrupted_publish_are_not_served(spark, store):
    orphaned_trees_df = make_trees_df(spark, [("rul", [make_leaf(-1.0)])]).withColumn(
        "model_version", F.lit(2).cast("bigint")
    )
    orphaned_trees_df.write.mode("append").parquet(
        f"{store.folder}/model_trees.parquet"
    )
    assert store.newest().version == 1
    assert store.publish(DIVISORS, make_trees_df(spark, TREES)) == 3


def test_version_that_fails_validation_is_not_served(spark, store):
    def fail_validation(models):
        raise RuntimeError(f"version {models.version} refused")

    with pytest.raises(RuntimeError, match="version 2 refused"):
        store.publish(DIVISORS, make_trees_df(spark, TREES), fail_validation)
    assert store.newest().version == 1


def test_invalid_models_are_rejected_on_load(spark, store, monkeypatch):
    store.publish(DIVISORS, make_trees_df(spark, TREES[:2]))
    with pytest.raises(ValueError, match="lacks"):
        store.newest()
    store.publish(
        DIVISORS,
        make_trees_df(spark, [*TREES, ("rul", [(0, 1.0, 0, 1, 0.0), make_leaf(1.0)])]),
    )
    with pytest.raises(ValueError, match="never reaches a leaf"):
        store.newest()
    monkeypatch.setattr(model_store, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="at most 5"):
        store.newest()


def test_version_comparison_is_empty_for_single_version(spark, store, awkward):
    comparison_df = compare_model_versions(spark, store.folder)
    assert (
        comparison_df.isEmpty()
        and comparison_df.dtypes == compare_model_versions(spark, awkward).dtypes
    )


def test_publish_adds_versions_without_modifying_single_file_tables(
    spark, small_data, tmp_path
):
    store = ModelStore(spark, small_data).copy_to(str(tmp_path / "store"))
    original_files = {
        file: file.read_bytes() for file in (tmp_path / "store").glob("*.parquet")
    }
    old_versions = [version.number for version in store.versions()]
    new_versions = [
        store.publish(DIVISORS, make_trees_df(spark, TREES)) for _ in range(2)
    ]
    assert len(original_files) == 2 and all(
        file.read_bytes() == content for file, content in original_files.items()
    )
    store_copy = store.copy_to(str(tmp_path / "copy"))
    assert [
        version.number for version in store_copy.versions()
    ] == old_versions + new_versions
    assert collect_sorted_rows(
        score(
            decode_readings(make_messages_df(spark, [make_reading_payload()])),
            store_copy.newest(),
        ),
        "rul_pred",
    ) == [(15,)]


def test_versions_are_broadcast_in_groups_of_bounded_size(spark, store, monkeypatch):
    for _ in range(2):
        store.publish(DIVISORS, make_trees_df(spark, TREES))
    make_raw_log_df(spark, [make_log_line(1, None, 10)]).write.parquet(
        f"{store.folder}/sensor_history.parquet"
    )
    monkeypatch.setattr(model_store, "MAX_NODES", 18)
    assert [[models.version for models in group] for group in store.in_groups()] == [
        [1, 2],
        [3],
    ]
    errors_df = backtest_rul_models(spark, store.folder).filter("true_band = 'all'")
    assert collect_sorted_rows(errors_df, "model_version", "bias") == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]
