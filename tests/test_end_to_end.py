"""End-to-end pipeline tests, from CSV exports to the maintenance queue, mostly run through the CLI."""

import csv
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import fake_kafka
from tests.builders import REQUESTS_SCHEMA, make_request, make_table
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from wearwatch import cli
from wearwatch.operators.messages import decode_readings
from wearwatch.plans import inputs, scoring, streams
from wearwatch.plans.catalog import QUERIES
from wearwatch.plans.sql import load_statement
from wearwatch.schema import HOURS, POSITION
from wearwatch.session import settings_changed
from wearwatch.sources.tables import SnapshotTable
from wearwatch.sources.topics import KafkaTopic, StoredTopic, open_topic


@pytest.fixture
def wearwatch(spark, tmp_path_factory):
    """Provide a CLI runner that passes keyword arguments as flags and returns the result DataFrame, if any."""

    def run_command(command: str, **flags):
        result_path = tmp_path_factory.mktemp("result") / "rows"
        arguments = [command, "--save", result_path]
        for name, value in flags.items():
            arguments += [
                f"--{name.replace('_', '-')}",
                *(value if isinstance(value, list) else [value]),
            ]
        with settings_changed(spark, {"spark.sql.session.timeZone": "UTC"}):
            cli.main([str(argument) for argument in arguments])
        return spark.read.parquet(str(result_path)) if result_path.exists() else None

    return run_command


@pytest.fixture
def requests(tmp_path):
    path = tmp_path / "requests.parquet"
    pq.write_table(
        make_table(
            [make_request(1, "press", 10, 40), make_request(2, "pump", 200, 215)],
            REQUESTS_SCHEMA,
        ),
        path,
    )
    return path


@pytest.fixture
def paths(small_data):
    tables = {
        "log": "sensor_history",
        "sensors": "sensor_messages",
        "predictions": "prediction_messages",
    }
    return {
        "store": small_data,
        **{flag: f"{small_data}/{name}.parquet" for flag, name in tables.items()},
    }


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:1,b:2/sensors?kafka.linger.ms=5") == KafkaTopic(
        "a:1,b:2", "sensors", {"kafka.linger.ms": "5"}
    )
    assert open_topic("hdfs://head/landing") == StoredTopic("hdfs://head/landing")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:1")


def test_pipeline_from_csv_to_maintenance_queue(
    spark, wearwatch, small_data, requests, tmp_path
):
    raw_table = pq.read_table(f"{small_data}/sensor_history.parquet").sort_by("line_no")
    (tmp_path / "exports").mkdir()
    with open(
        tmp_path / "exports" / "rig.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows(
            [raw_table.schema.names, *(row.values() for row in raw_table.to_pylist())]
        )
    log, store, sensors, output = (
        tmp_path / name for name in ("log", "store", "sensors", "fleet")
    )

    wearwatch("ingest", exports=tmp_path / "exports", output=log)
    assert wearwatch("train", log=log, store=store).count() == 4
    wearwatch(
        "backfill",
        log=log,
        requests=requests,
        sensors=sensors,
        output=tmp_path / "rejected",
    )
    topics = {"sensors": sensors, "predictions": tmp_path / "predictions"}
    wearwatch(
        "live",
        **topics,
        models=store,
        output=output,
        checkpoint=tmp_path / "checkpoint",
        trigger="catch-up",
    )

    assert collect_sorted_rows(
        wearwatch("show", view="summary", output=output), "total", "messages"
    ) == [(2, 47)]
    pipeline_paths = [
        store / "pipelines" / "version=0" / name for name in ("rul", "failure")
    ]
    dry_run_df = wearwatch(
        "rehearse", log=log, requests=requests, models=pipeline_paths
    )
    columns = ("mid", "queue_rank", "rul", "status")
    assert_tables_equal(
        wearwatch("queue", output=output).select(*columns), dry_run_df.select(*columns)
    )


def test_live_service_streams_between_two_kafka_clusters(
    spark, wearwatch, small_data, requests, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wearwatch.sources.topics.KAFKA_FORMAT",
        fake_kafka.register_fake_kafka(spark, tmp_path),
    )
    log = f"{small_data}/sensor_history.parquet"
    # The broker addresses are placeholders; nothing connects to them.
    topics = {
        "sensors": "kafka://plant.invalid:9092/sensors",
        "predictions": "kafka://office.invalid:9092/predictions",
    }
    wearwatch(
        "backfill",
        log=log,
        requests=requests,
        sensors=topics["sensors"],
        output=tmp_path / "rejected",
    )
    published_rows = collect_sorted_rows(
        decode_readings(open_topic(topics["sensors"]).read(spark)),
        "mid",
        "msg_offset",
        "seq_id",
    )
    assert [seq_id for *_, seq_id in published_rows] == [
        *range(10, 41),
        *range(200, 216),
    ]

    for start_flags, expected_count in (({}, 0), ({"start": "earliest"}, 47)):
        sink_paths = {
            "output": tmp_path / f"output{expected_count}",
            "checkpoint": tmp_path / f"checkpoint{expected_count}",
        }
        wearwatch(
            "live",
            **topics,
            **sink_paths,
            **start_flags,
            models=small_data,
            trigger="catch-up",
        )
        assert collect_sorted_rows(
            wearwatch("show", view="summary", output=sink_paths["output"]), "messages"
        ) == [(expected_count,)]


@pytest.mark.parametrize(
    ("command", "reads", "view", "query"),
    [
        ("audit", ["sensors"], "audit", "audit_sensor_stream"),
        (
            "out-of-range",
            ["sensors", "log"],
            "out-of-range",
            "stream_out_of_range_sensors",
        ),
        (
            "versioned-scorer",
            ["sensors", "store"],
            "versioned-predictions",
            "score_stream_model_swap",
        ),
        ("monitor", ["predictions"], "trends", "rul_trend_series"),
        ("totals", ["predictions"], "totals", "stream_ingest_stats"),
        ("alerts", ["predictions"], "alerts", "stream_critical_alerts"),
        ("sensor-hours", ["sensors"], "sensor-hours", "stream_sensor_windows"),
        (
            "sliding-health",
            ["predictions"],
            "sliding-health",
            "stream_sliding_fleet_health",
        ),
        ("sessions", ["sensors"], "sessions", "stream_feed_sessions"),
        (
            "distinct-readings",
            ["sensors"],
            "distinct-readings",
            "stream_drop_repeated_readings",
        ),
        ("latency", ["sensors", "predictions"], "latency", "stream_scoring_latency"),
    ],
)
def test_streaming_command_views_match_reference_sql(
    wearwatch, small_data, paths, tmp_path, command, reads, view, query
):
    sink_paths = {"output": tmp_path / "output", "checkpoint": tmp_path / "checkpoint"}
    wearwatch(
        command,
        **{flag: paths[flag] for flag in reads},
        **sink_paths,
        trigger="catch-up",
    )
    expected = run_sql(load_statement(query), small_data)
    assert_tables_equal(
        wearwatch("show", view=view, output=sink_paths["output"]).select(
            *expected.schema.names
        ),
        expected,
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^- \*\*`(\w+)`", documentation, re.MULTILINE) == list(QUERIES)


def test_batch_commands_write_expected_results(
    spark, wearwatch, small_data, paths, tmp_path
):
    def run_reference_sql(query):
        return run_sql(load_statement(query), small_data)

    wearwatch("prepare", log=paths["log"], output=tmp_path / "csv", files=1)
    assert (
        spark.read.csv(str(tmp_path / "csv"), header=True).count()
        == run_reference_sql("prepare_history").num_rows
    )
    wearwatch("decode", sensors=paths["sensors"], output=tmp_path / "decoded")
    assert (
        spark.read.parquet(f"{tmp_path}/decoded/table=readings").count()
        == run_reference_sql("decode_sensor_messages").num_rows
    )
    wearwatch(
        "score", sensors=paths["sensors"], models=small_data, output=tmp_path / "scores"
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "scores")),
        run_reference_sql("score_readings_batch"),
    )
    wearwatch("load-fleet", predictions=paths["predictions"], output=tmp_path / "fleet")
    expected_state = run_reference_sql("merge_fleet_state_by_event_time")
    assert_tables_equal(
        SnapshotTable(spark, str(tmp_path / "fleet"))
        .read()
        .select(*expected_state.schema.names),
        expected_state,
    )


def test_runs_query_by_name(wearwatch, small_data):
    result_df = wearwatch("run", query="fleet_summary", data=small_data)
    assert_tables_equal(result_df, run_sql(load_statement("fleet_summary"), small_data))


def test_live_service_monitors_all_readings_and_external_predictions(spark, awkward):
    mid_expr_by_query = {
        "decode_sensor_messages": "mid",
        "backfill_sensor_topic": "trim(mid, ' ')",
        "decode_prediction_messages": "mid",
    }
    union_sql = " UNION ALL ".join(
        f"SELECT {mid_expr} AS mid, '{name}' AS via FROM ({load_statement(name)})"
        for name, mid_expr in mid_expr_by_query.items()
    )
    count_exprs = "count(*) AS monitored_predictions, count(*) FILTER (via NOT LIKE '%prediction%') AS readings"
    expected = run_sql(
        f"SELECT mid, {count_exprs} FROM ({union_sql}) WHERE mid <> '' GROUP BY mid",
        awkward,
    )
    report_df = streams.run_on_live_topics(spark, awkward)
    assert_tables_equal(
        report_df.where("status IS NOT NULL").select("mid", "monitored_predictions"),
        expected.drop_columns("readings"),
    )
    assert (
        report_df.join(spark.createDataFrame(expected), "mid")
        .where("audited_messages < readings")
        .isEmpty()
    )


def test_retrained_model_stream_predictions_agree_with_saved_models(spark, small_data):
    readings_df = decode_readings(inputs.sensor_messages(spark, small_data))
    retrained_df, baseline_df = streams.train_then_score_stream(
        spark, small_data
    ), scoring.score_readings_batch(spark, small_data)
    assert collect_sorted_rows(
        retrained_df, *POSITION, "mid", "ts_text"
    ) == collect_sorted_rows(readings_df, *POSITION, "mid", "ts_text")
    min_hours, max_hours = (
        inputs.load_complete_lines(spark, small_data)
        .agg(F.min(HOURS), F.max(HOURS))
        .first()
    )
    assert all(
        min_hours <= hours <= max_hours
        for (hours,) in collect_sorted_rows(retrained_df, "rul_pred")
    )

    complete_readings_df = readings_df.where(F.forall("sensors", F.isnotnull)).select(
        *POSITION
    )
    retrained_df, baseline_df = (
        scored_df.join(complete_readings_df, list(POSITION))
        .orderBy(*POSITION)
        .toPandas()
        for scored_df in (retrained_df, baseline_df)
    )
    assert np.corrcoef(retrained_df["rul_pred"], baseline_df["rul_pred"])[0, 1] >= 0.8
    assert np.mean(retrained_df["status_label"] == baseline_df["status_label"]) >= 0.9
