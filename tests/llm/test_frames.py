"""Test the helpers shared by all corpus operators."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wearwatch.llm import frames, queries, tokens
from wearwatch.session import settings_changed


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (20_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, capsys, width, is_broadcast
):
    lookup_df = frames.broadcast_if_small(
        spark.range(1_000).withColumn("text", F.repeat(F.lit("x"), width))
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(10).join(lookup_df, "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_broadcast_object_unpickles_without_package_installed(spark, tmp_path):
    encoder = tokens.broadcast_encoder(spark, queries.get_tokenizer_path())
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).id_limit, 'wearwatch' in sys.modules)"
    command = [sys.executable, "-c", script, encoder._path]
    environment = {**os.environ, "PYTHONPATH": ""}
    assert subprocess.check_output(
        command, cwd=tmp_path, env=environment, text=True
    ).split() == ["49408", "False"]
