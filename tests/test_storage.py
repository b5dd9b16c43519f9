"""Table writes are atomic, and cleanup only deletes data created by the current run."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wearwatch.sources import files, tables
from wearwatch.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from wearwatch.sources.tables import BatchTable, SnapshotTable, list_versions


def make_failing_df(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("made-up fault"))
        .alias("id")
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("id + 1 AS id"))
    ) == [(1,)]


def test_conflicting_write_to_same_version_fails_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), version=0)
    original_paths = sorted(tmp_path.rglob("*"))
    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="another job"
    ):
        patch.setattr(files, "exists", lambda spark, path: False)
        table.replace(spark.range(5), version=0)
    assert sorted(tmp_path.rglob("*")) == original_paths and collect_sorted_rows(
        table.read()
    ) == [(0,)]


@pytest.fixture
def clock(monkeypatch):
    """Mock the retention clock; set its `minutes` attribute to control elapsed time."""
    elapsed = SimpleNamespace(minutes=0)
    monkeypatch.setattr(
        tables, "time", SimpleNamespace(monotonic=lambda: 60 * elapsed.minutes)
    )
    return elapsed


def test_writer_expires_only_its_own_snapshots_one_hour_after_replacement(
    spark, tmp_path, clock
):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for clock.minutes in (0, 500, 501, 560):
        table.replace(spark.range(1))
    assert list_versions(spark, str(tmp_path)) == [0, 1, 2, 3, 4]
    clock.minutes = 561
    table.replace(spark.range(1))
    assert list_versions(spark, str(tmp_path)) == [0, 2, 3, 4, 5]


def test_compaction_limits_folder_count_without_double_counting(
    spark, tmp_path, clock, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(tables, "_FOLDERS_PER_MERGE", 3)
    table = BatchTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_id, widest=9
    )
    for batch_id in range(28):
        clock.minutes += 61
        pre_append_df = table.read()
        table.append(
            spark.range(2, numPartitions=1).selectExpr("id", "1L AS n"), batch_id
        )
        if batch_id % 3 == 0:
            assert collect_sorted_rows(table.read(), "n") == [(batch_id + 1,)] * 2
            table._compactor.submit(lambda: None).result()
    assert collect_sorted_rows(pre_append_df) == [
        (0, 27),
        (1, 27),
    ] and collect_sorted_rows(table.read()) == [(0, 28), (1, 28)]
    assert collect_sorted_rows(table.read_before(27), "n") == [(9,)] * 6
    recently_superseded = {"18-20", "21-23", "24", "25", "26"}
    assert {folder.name[6:] for folder in tmp_path.iterdir()} == {
        "0-8",
        "9-17",
        "18-26",
        "27",
        *recently_superseded,
    }


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint", "id")
    assert table.read().isEmpty()
    with pytest.raises(Exception, match="made-up fault"):
        table.append(make_failing_df(spark), 0)
    assert table.read().isEmpty()
    assert [table.append(spark.range(2), batch_id) for batch_id in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_rows(table.read_before(1)) == [(0,), (1,)]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = Path(create_scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_folder = Path(create_scratch_folder(spark, "test"))
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
