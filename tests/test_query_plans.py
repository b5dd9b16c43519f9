"""Physical plan checks that guard hot paths against performance regressions."""

import re

import pytest

from tests.builders import (
    REQUESTS_SCHEMA,
    make_messages_table,
    make_prediction_payload,
    make_request,
    make_table,
    write_tables,
)
from tests.compare import collect_sorted_rows
from wearwatch.jobs.messages import backfill
from wearwatch.models.evaluation import rul_errors
from wearwatch.models.scoring import score
from wearwatch.models.store import ModelStore
from wearwatch.operators.history import with_runs
from wearwatch.operators.messages import decode_readings, encode_predictions
from wearwatch.operators.replay import request_outcomes, join_requested_lines
from wearwatch.plans import fleet, history, inputs, messages, scoring, sensors, streams
from wearwatch.sources.scratch import materialize
from wearwatch.sources.topics import KafkaTopic, StoredTopic

JSON_PARSE_MARKER = "from_json(StructField(MID"
NUMBER_PARSE_MARKER = "RLIKE(concat_ws"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_parses_and_predicts_once_without_shuffle(spark, awkward, plan_of):
    scored_df = score(
        decode_readings(inputs.sensor_messages(spark, awkward)),
        inputs.load_latest_models(spark, awkward),
    )
    plan = plan_of(encode_predictions(scored_df))
    assert (
        plan.count(JSON_PARSE_MARKER),
        plan.count("forest_means("),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_prepare_history_does_not_shuffle_or_reparse_sensors(spark, awkward, plan_of):
    assert "Exchange" not in plan_of(with_runs(inputs.load_lines(spark, awkward)))
    assert NUMBER_PARSE_MARKER not in plan_of(history.prepare_history(spark, awkward))


def backtest(spark, data_dir):
    return rul_errors(
        inputs.load_complete_lines(spark, data_dir),
        next(ModelStore(spark, data_dir).in_groups()),
    )


@pytest.mark.parametrize(
    "query",
    [
        history.split_train_test,
        sensors.sensor_skewness,
        sensors.sensor_rul_correlation,
        sensors.sensor_outage_report,
        sensors.approx_sensor_quantiles,
        scoring.zero_fill_impact,
        backtest,
        fleet.fleet_summary,
    ],
)
def test_filters_do_not_duplicate_parsing(spark, awkward, plan_of, query):
    plan = plan_of(query(spark, awkward))
    assert plan.count(JSON_PARSE_MARKER) + plan.count(NUMBER_PARSE_MARKER) == 1
    assert not re.search(r"- Filter .*sensor_05", plan)


def test_replay_ranges_use_equi_join(spark, awkward, plan_of):
    plan = plan_of(
        join_requested_lines(
            inputs.load_lines(spark, awkward),
            inputs.load_replay_requests(spark, awkward),
        )
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that starts capturing the DataFrames a module materializes."""

    def spy_on_materialize(module: str) -> list:
        materialized_dfs = []
        monkeypatch.setattr(
            f"wearwatch.{module}.materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
        return materialized_dfs

    return spy_on_materialize


def test_request_outcomes_are_counted_without_joining_lines_to_requests(
    spark, plan_of, stored_by
):
    materialized_dfs = stored_by("operators.replay")
    lines_df = spark.range(0, 200_000, 2).withColumnRenamed("id", "line_no")
    requests_df = spark.createDataFrame(
        make_table(
            (make_request(n, "a", n, 10**12) for n in range(50_000)), REQUESTS_SCHEMA
        )
    )
    outcomes_df = request_outcomes(lines_df, requests_df)
    expected = [(n, 100_000 - (n + 1) // 2, n + n % 2, 199_998) for n in range(50_000)]
    assert (
        collect_sorted_rows(
            outcomes_df, "request_id", "lines_sent", "first_line", "last_line"
        )
        == expected
    )
    assert [df.count() for df in materialized_dfs] == [
        200_000
    ] and "Generate" not in plan_of(outcomes_df)


def test_recent_predictions_pushes_down_time_filter_when_latest_messages_are_rejected(
    spark, tmp_path, plan_of, stored_by
):
    payloads = [make_prediction_payload("a", n) for n in range(70_000)] + [
        b"rejected"
    ] * 9_000
    materialized_dfs = stored_by("operators.fleet")
    data_dir = write_tables(tmp_path, prediction_messages=make_messages_table(payloads))
    assert collect_sorted_rows(
        fleet.recent_predictions(spark, data_dir), "recency", "rul"
    ) == [(n, 70_000 - n) for n in range(1, 1_001)]
    assert len(materialized_dfs) == 2 and all(
        "GreaterThanOrEqual(record_ts" in plan_of(df) for df in materialized_dfs
    )


def test_backfill_sorts_keys_without_sensors_and_encodes_before_kafka_shuffle(
    spark, awkward, tmp_path, monkeypatch, plan_of, stored_by
):
    ordered_dfs = stored_by("operators.ordered")
    sent_dfs = []
    monkeypatch.setattr(
        KafkaTopic, "_send", lambda topic, records: sent_dfs.append(records)
    )
    for topic in (
        StoredTopic(str(tmp_path / "topic")),
        KafkaTopic("nowhere.invalid:1", "sensors"),
    ):
        backfill(
            inputs.load_raw_log(spark, awkward),
            inputs.load_replay_requests(spark, awkward),
            topic,
            str(tmp_path / "report"),
        )
    assert ordered_dfs and not any("sensors" in df.columns for df in ordered_dfs)
    after_shuffle, before_shuffle = plan_of(*sent_dfs).split(
        "Exchange hashpartitioning(msg_key"
    )
    assert "Json" in before_shuffle and "Json" not in after_shuffle


@pytest.mark.parametrize(
    "query", [messages.backfill_sensor_topic, streams.run_on_live_topics]
)
def test_backfill_does_not_broadcast_sensor_data(
    spark, awkward, monkeypatch, plan_of, query
):
    plans, original_deliver = [], StoredTopic.deliver
    monkeypatch.setattr(
        StoredTopic,
        "deliver",
        lambda topic, df: plans.append(plan_of(df)) or original_deliver(topic, df),
    )
    query(spark, awkward)
    assert re.findall(r"(\w+Join) \[seq_id", plans[-1]) == ["SortMergeJoin"]


def test_join_requested_lines_does_not_broadcast_either_side(spark, plan_of):
    lines_df = materialize(spark.range(2_000).withColumnRenamed("id", "line_no"))
    requests_df = spark.createDataFrame(
        make_table(
            (make_request(n, "a", n % 2_000, n % 2_000) for n in range(20_000)),
            REQUESTS_SCHEMA,
        )
    )
    joined_df = join_requested_lines(lines_df, requests_df)
    assert sorted(joined_df.collect()) == [(n, "a", n % 2_000) for n in range(20_000)]
    assert set(re.findall(r"(\w+Join) \[block", plan_of(joined_df))) == {
        "SortMergeJoin"
    }
