"""Streams give the same result across batches, stops and crashes as SQL gives over all messages."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    MESSAGES_SCHEMA,
    TREES_SCHEMA,
    at,
    make_leaf,
    make_messages_table,
    make_prediction_payload,
    make_reading_payload,
    make_table,
    make_timestamp_text,
)
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from wearwatch.models.scoring import LatestModels
from wearwatch.models.store import IDENTITY_SCALING, ModelStore
from wearwatch.operators.history import parse_raw_log
from wearwatch.operators.messages import decode_readings, decode_raw_predictions
from wearwatch.operators.profile import sensor_statistics
from wearwatch.plans import inputs, streams
from wearwatch.plans.sql import load_statement
from wearwatch.schema import ARRIVAL_ORDER, POSITION
from wearwatch.sources.files import OwnFolder
from wearwatch.sources.tables import BatchTable
from wearwatch.sources.topics import StoredTopic
from wearwatch.streaming import (
    alerts,
    latency,
    monitor,
    repeats,
    scorer,
    sessions,
    windows,
)
from wearwatch.streaming.running import CATCH_UP, await_queries
from wearwatch.streaming.service import FleetService


class Feed:
    """A topic folder that a test fills bit by bit."""

    def __init__(self, spark, folder: Path, archive: str | None = None, parts: int = 3):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self.parts = []
        if archive:
            rows = pq.read_table(archive).sort_by(
                [(name, "ascending") for name in ARRIVAL_ORDER]
            )
            self.parts = [
                rows[n * len(rows) // parts : (n + 1) * len(rows) // parts]
                for n in range(parts)
            ]

    def with_lag(self) -> Feed:
        """Hold all of partition 0 back until the others have been delivered."""
        rows = pa.concat_tables(self.parts)
        prompt, lagging = (
            rows.filter((pc.field("partition_id") == 0) == lags)
            for lags in (False, True)
        )
        assert len(prompt) and len(lagging)
        self.parts = [prompt[: len(prompt) // 2], prompt[len(prompt) // 2 :], lagging]
        return self

    def deliver(self, rows) -> None:
        pq.write_table(rows, self._folder / "_draft")
        (self._folder / "_draft").rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def stream(self):
        return StoredTopic(str(self._folder)).read_stream(self._spark)


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    """Compact within every second batch, so that the crashes below hit compactions too."""
    monkeypatch.setattr("wearwatch.sources.tables._FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(BatchTable, "_compact_meanwhile", BatchTable._compact)


@pytest.fixture
def sensors(spark, awkward, tmp_path):
    return Feed(spark, tmp_path / "sensors", inputs.sensor_topic(awkward).path)


@pytest.fixture
def answers(spark, awkward, tmp_path):
    return Feed(spark, tmp_path / "predictions", inputs.prediction_topic(awkward).path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def expect(awkward):
    def check(actual, name):
        expected = run_sql(load_statement(name), awkward)
        assert expected.num_rows > 0
        assert_tables_equal(actual.select(*expected.schema.names), expected)

    return check


@pytest.fixture
def crashing(monkeypatch):
    """Run a job so that it dies right after publishing its n-th folder, then run it again."""

    def run(start, after: int):
        rename, published = OwnFolder.rename, []

        def rename_then_fail(folder, target):
            rename(folder, target)
            published.append(target)
            if len(published) == after:
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(OwnFolder, "rename", rename_then_fail)
            patch.setattr(OwnFolder, "remove", lambda folder: None)
            run_until_caught_up(start)
        run_until_caught_up(start)

    return run


@pytest.fixture
def in_steps(crashing):
    """Deliver a feed's parts one by one, restarting the job for each and crashing it in all but the first."""

    def run(feed: Feed, start, writes_per_batch: int, backwards: bool = False):
        for step, part in enumerate(reversed(feed.parts) if backwards else feed.parts):
            feed.deliver(part)
            if step and writes_per_batch:
                crashing(start, after=min(step, writes_per_batch))
            else:
                run_until_caught_up(start)

    return run


def run_until_caught_up(start) -> None:
    started = start()
    await_queries(*(started if isinstance(started, list) else [started]))


def test_scorer(spark, awkward, sensors, output, checkpoint, in_steps, expect):
    models = inputs.load_latest_models(spark, awkward)
    topic = StoredTopic(output)
    in_steps(
        sensors,
        lambda: scorer.start_scorer(
            sensors.stream(), models, topic, checkpoint, CATCH_UP
        ),
        1,
    )
    expect(decode_raw_predictions(topic.read(spark)), "score_sensor_stream")
    keys = (
        topic.read(spark)
        .select(F.json_object_keys(F.col("payload").cast("string")))
        .distinct()
    )
    assert collect_sorted_rows(keys) == [
        (["MID", "timestamp", "status_label", "rul_pred"],)
    ]


def test_versioned_scorer(
    spark, awkward, sensors, output, checkpoint, in_steps, expect
):
    store = ModelStore(spark, awkward)
    in_steps(
        sensors,
        lambda: scorer.start_versioned_scorer(
            sensors.stream(), store, output, checkpoint, CATCH_UP
        ),
        1,
    )
    expect(scorer.read_versioned_predictions(spark, output), "score_stream_model_swap")


def test_the_versioned_scorer_can_publish_what_it_stores(
    spark, awkward, output, checkpoint, tmp_path
):
    source = inputs.sensor_topic(awkward).read_stream(spark)
    topic = StoredTopic(str(tmp_path / "topic"))
    await_queries(
        scorer.start_versioned_scorer(
            source, ModelStore(spark, awkward), output, checkpoint, CATCH_UP, topic
        )
    )
    published = decode_raw_predictions(topic.read(spark)).drop(*POSITION)
    assert not published.isEmpty()
    assert_tables_equal(
        published,
        scorer.read_versioned_predictions(spark, output).select(*published.columns),
    )


def test_a_running_scorer_takes_up_a_new_version(
    spark, awkward, sensors, output, checkpoint, tmp_path
):
    store = ModelStore(spark, awkward).copy_to(str(tmp_path / "models"))
    trees = spark.read.parquet(f"{awkward}/model_trees.parquet").filter(
        "model_version = 1"
    )
    sensors.deliver(make_messages_table([(at(days=5), make_reading_payload())]))
    query = scorer.start_versioned_scorer(
        sensors.stream(), store, output, checkpoint, {"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
        published = store.publish(store.newest().sensor_std, trees)
        sensors.deliver(
            make_messages_table([(at(days=50_000), make_reading_payload())])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        scorer.read_versioned_predictions(spark, output), "model_version"
    ) == [(4,), (published,)]


def test_audit(spark, sensors, output, checkpoint, in_steps, expect):
    in_steps(
        sensors,
        lambda: scorer.start_audit(sensors.stream(), output, checkpoint, CATCH_UP),
        0,
    )
    expect(scorer.read_audit(spark, output), "audit_sensor_stream")


def test_starting_at_latest_skips_the_backlog_only_once(
    spark, sensors, output, checkpoint, tmp_path
):
    rows = make_messages_table([make_reading_payload()] * 3)
    for number in range(3):
        sensors.deliver(rows[number : number + 1])
        topic = StoredTopic(str(tmp_path / "sensors")).starting_at(
            "latest", spark, checkpoint
        )
        await_queries(
            scorer.start_audit(topic.read_stream(spark), output, checkpoint, CATCH_UP)
        )
    assert collect_sorted_rows(scorer.read_audit(spark, output), "msg_offset") == [
        (1,),
        (2,),
    ]


def test_range_check(spark, awkward, sensors, output, checkpoint, in_steps, expect):
    baseline = sensor_statistics(parse_raw_log(inputs.load_raw_log(spark, awkward)))
    in_steps(
        sensors,
        lambda: scorer.start_range_check(
            sensors.stream(), baseline, output, checkpoint, CATCH_UP
        ),
        0,
    )
    expect(scorer.read_out_of_range(spark, output), "stream_out_of_range_sensors")


def test_monitor_and_its_views(spark, answers, output, checkpoint, in_steps, expect):
    in_steps(
        answers,
        lambda: monitor.start_monitor(answers.stream(), output, checkpoint, CATCH_UP),
        2,
        backwards=True,
    )
    tables = monitor.FleetTables(spark, output)
    seen = {
        "first_seen": F.col("first_arrival.record_ts"),
        "last_seen": F.col("last_arrival.record_ts"),
    }
    expect(tables.fleet.read().withColumns(seen), "monitor_fleet_stream")
    expect(tables.history.read(), "decode_prediction_messages")
    expect(tables.summary(), "fleet_summary")
    expect(tables.distribution(), "health_distribution")
    expect(tables.trends(), "rul_trend_series")
    expect(tables.queue(), "maintenance_queue")


def test_scoring_monitor(spark, awkward, sensors, output, checkpoint, in_steps, expect):
    models = inputs.load_latest_models(spark, awkward)

    def start():
        return monitor.start_scoring_monitor(
            sensors.stream(), models, output, checkpoint, CATCH_UP
        )

    in_steps(sensors, start, 1, backwards=True)
    counts = (
        "last_arrival.record_ts AS last_seen",
        "messages AS readings",
        "broken_messages AS broken_readings",
    )
    expect(
        monitor.FleetTables(spark, output).fleet.read().selectExpr("*", *counts),
        "sensor_stream_to_fleet_state",
    )


def test_ingest_totals(spark, answers, output, checkpoint, in_steps, expect):
    assert collect_sorted_rows(monitor.read_ingest_totals(spark, output)) == [
        (0, 0, 0, None)
    ]
    in_steps(
        answers,
        lambda: monitor.start_ingest_totals(
            answers.stream(), output, checkpoint, CATCH_UP
        ),
        1,
        backwards=True,
    )
    expect(monitor.read_ingest_totals(spark, output), "stream_ingest_stats")


def test_alerts(spark, answers, output, checkpoint, in_steps, expect):
    in_steps(
        answers,
        lambda: alerts.start_alerts(answers.stream(), output, checkpoint, CATCH_UP),
        2,
    )
    expect(alerts.read_alerts(spark, output), "stream_critical_alerts")


def test_alerts_store_only_the_machines_of_each_batch_and_forget_none(
    spark, answers, output, checkpoint
):
    for batch in ({"a": 1, "b": 1, "c": 1}, {"a": 100}, {"a": 49, "b": 2}):
        answers.deliver(
            make_messages_table(
                make_prediction_payload(mid, rul) for mid, rul in batch.items()
            )
        )
        await_queries(
            alerts.start_alerts(answers.stream(), output, checkpoint, CATCH_UP)
        )
    assert collect_sorted_rows(
        alerts.read_alerts(spark, output), "mid", "alert_no"
    ) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/state/batch=1")) == [
        ("a", False, 1)
    ]

    answers.deliver(make_messages_table([make_prediction_payload("c", 1)]))
    with pytest.raises(StreamingQueryException, match="out of step"):
        await_queries(
            alerts.start_alerts(
                answers.stream(), f"{output}-other", checkpoint, CATCH_UP
            )
        )


def test_sensor_hours(spark, sensors, output, checkpoint, in_steps, expect):
    in_steps(
        sensors,
        lambda: windows.start_sensor_hours(
            sensors.stream(), output, checkpoint, CATCH_UP
        ),
        1,
    )
    expect(windows.read_sensor_hours(spark, output), "stream_sensor_windows")


def test_untimely_readings_are_set_aside(spark, sensors, output, checkpoint):
    clocks = [
        make_timestamp_text(seconds=-600),
        make_timestamp_text(seconds=600),
        make_timestamp_text(seconds=-601),
        make_timestamp_text(days=999),
        "None",
    ]
    sensors.deliver(
        make_messages_table(
            [
                (at(), make_reading_payload(timestamp=clock, sensor_00=1))
                for clock in clocks
            ]
        )
    )
    await_queries(
        *windows.start_sensor_hours(sensors.stream(), output, checkpoint, CATCH_UP)
    )
    assert collect_sorted_rows(
        windows.read_sensor_hours(spark, output), "window_start"
    ) == [(at(hours=-1),), (at(),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/untimely"), "msg_offset"
    ) == [(2,), (3,), (4,)]


def test_sliding_health(spark, answers, output, checkpoint, in_steps, expect):
    in_steps(
        answers,
        lambda: windows.start_sliding_health(
            answers.stream(), output, checkpoint, CATCH_UP
        ),
        1,
    )
    expect(windows.read_sliding_health(spark, output), "stream_sliding_fleet_health")


def test_sessions(spark, sensors, output, checkpoint, in_steps, expect):
    in_steps(
        sensors,
        lambda: sessions.start_sessions(sensors.stream(), output, checkpoint, CATCH_UP),
        2,
    )
    expect(sessions.read_sessions(spark, output), "stream_feed_sessions")


def test_dropping_repeats(
    spark, awkward, sensors, output, checkpoint, in_steps, expect
):
    in_steps(
        sensors,
        lambda: repeats.start_dropping_repeats(
            sensors.stream(), output, checkpoint, CATCH_UP
        ),
        2,
    )
    kept = repeats.read_distinct_readings(spark, output)
    expect(kept, "stream_drop_repeated_readings")
    assert kept.exceptAll(
        decode_readings(inputs.sensor_messages(spark, awkward))
    ).isEmpty()


def test_a_dropped_repeat_keeps_the_reading_remembered(
    spark, sensors, output, checkpoint
):
    arrivals = [at(), at(hours=24), at(hours=47), at(hours=71, microseconds=1)]
    rows = make_messages_table(
        [(arrival, make_reading_payload()) for arrival in arrivals]
    )
    for number in range(len(arrivals)):
        sensors.deliver(rows[number : number + 1])
        await_queries(
            repeats.start_dropping_repeats(
                sensors.stream(), output, checkpoint, CATCH_UP
            )
        )
    assert collect_sorted_rows(
        repeats.read_distinct_readings(spark, output), *POSITION
    ) == [(0, 0), (0, 3)]


@pytest.mark.parametrize("deliveries", [("s", "spp", "sp"), ("pp", "sss", "p")])
def test_latency_whichever_stream_is_ahead(
    spark, sensors, answers, output, checkpoint, crashing, expect, deliveries
):
    def start():
        return latency.start_latency(
            sensors.stream(), answers.stream(), output, checkpoint, CATCH_UP
        )

    for step, topics in enumerate(deliveries):
        for feed in ({"s": sensors, "p": answers}[topic] for topic in topics):
            feed.deliver(feed.parts.pop(0))
        if step:
            crashing(start, after=step)
        else:
            run_until_caught_up(start)
    expect(latency.read_latencies(spark, output), "stream_scoring_latency")


@pytest.mark.parametrize(
    "start",
    [
        monitor.start_monitor,
        alerts.start_alerts,
        windows.start_sliding_health,
        scorer.start_audit,
    ],
)
def test_an_output_refuses_a_stream_with_another_checkpoint(
    answers, output, tmp_path, start
):
    answers.deliver(make_messages_table([make_prediction_payload("a", 1)]))
    await_queries(start(answers.stream(), output, str(tmp_path / "first"), CATCH_UP))
    with pytest.raises(Exception, match="checkpoint"):
        await_queries(
            start(answers.stream(), output, str(tmp_path / "second"), CATCH_UP)
        )


def test_a_stream_that_never_had_a_batch_can_start_again(
    spark, sensors, output, checkpoint
):
    scorer.start_audit(sensors.stream(), output, checkpoint).stop()
    sensors.deliver(make_messages_table([make_reading_payload()]))
    await_queries(scorer.start_audit(sensors.stream(), output, checkpoint, CATCH_UP))
    assert scorer.read_audit(spark, output).count() == 1


def test_a_batch_without_readings_publishes_nothing(
    spark, awkward, sensors, output, checkpoint
):
    sensors.deliver(MESSAGES_SCHEMA.empty_table())
    sensors.deliver(make_messages_table([b"ping"]))
    topic = StoredTopic(output)
    await_queries(
        scorer.start_scorer(
            sensors.stream(),
            inputs.load_latest_models(spark, awkward),
            topic,
            checkpoint,
            CATCH_UP,
        )
    )
    assert topic.read(spark).isEmpty()


@pytest.fixture
def lagging(spark, sample_data, output, checkpoint, tmp_path):
    """Run a job over sample topics whose partition 0 comes weeks late, in a third batch."""

    def run(start, *topics):
        feeds = [
            Feed(spark, tmp_path / topic.__name__, topic(sample_data).path).with_lag()
            for topic in topics
        ]
        for step in range(3):
            for feed in feeds:
                feed.deliver(feed.parts[step])
            run_until_caught_up(
                lambda: start(
                    *(feed.stream() for feed in feeds), output, checkpoint, CATCH_UP
                )
            )

    return run


@pytest.mark.parametrize(
    ("name", "start", "read", "topics"),
    [
        (
            "stream_sensor_windows",
            windows.start_sensor_hours,
            windows.read_sensor_hours,
            "s",
        ),
        (
            "stream_sliding_fleet_health",
            windows.start_sliding_health,
            windows.read_sliding_health,
            "p",
        ),
        ("stream_feed_sessions", sessions.start_sessions, sessions.read_sessions, "s"),
        ("stream_scoring_latency", latency.start_latency, latency.read_latencies, "sp"),
    ],
)
def test_a_lagging_partition_changes_nothing(
    spark, sample_data, output, lagging, name, start, read, topics
):
    lagging(
        start,
        *(
            {"s": inputs.sensor_topic, "p": inputs.prediction_topic}[topic]
            for topic in topics
        ),
    )
    assert_tables_equal(read(spark, output), run_sql(load_statement(name), sample_data))


def test_a_lagging_partition_loses_and_doubles_no_reading(
    spark, sample_data, output, lagging
):
    lagging(repeats.start_dropping_repeats, inputs.sensor_topic)
    expected = run_sql(
        load_statement("stream_drop_repeated_readings"), sample_data
    ).select(repeats.DEDUP_KEY)
    assert_tables_equal(
        repeats.read_distinct_readings(spark, output).select(*repeats.DEDUP_KEY),
        expected,
    )


def test_a_late_original_is_dropped_only_if_a_copy_within_a_day_took_its_place(
    spark, sensors, output, checkpoint
):
    arrivals = {"a": at(hours=25), "b": at(hours=25, microseconds=1)}
    rows = make_messages_table(
        [
            *((when, make_reading_payload(mid)) for mid, when in arrivals.items()),
            *((at(hours=1), make_reading_payload(mid)) for mid in "ab"),
        ]
    )
    for part in (rows[:2], rows[2:]):
        sensors.deliver(part)
        await_queries(
            repeats.start_dropping_repeats(
                sensors.stream(), output, checkpoint, CATCH_UP
            )
        )
    assert collect_sorted_rows(
        repeats.read_distinct_readings(spark, output), "msg_offset"
    ) == [(0,), (1,), (3,)]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_critical_alerts,
        streams.stream_sensor_windows,
        streams.stream_sliding_fleet_health,
        streams.stream_feed_sessions,
        streams.stream_drop_repeated_readings,
        streams.stream_scoring_latency,
    ],
)
def test_an_unordered_archive_is_taken_in_several_batches(
    spark, awkward, output, checkpoint, expect, monkeypatch, query
):
    monkeypatch.setattr(streams, "_locations", lambda spark: (output, checkpoint))
    expect(query(spark, awkward), query.__name__)
    assert list(Path(checkpoint).glob("**/commits/1"))


def test_the_service_skips_its_backlog_follows_other_scorers_and_takes_up_a_promotion(
    spark, awkward, output, checkpoint, tmp_path
):
    sent = Feed(spark, tmp_path / "sent")
    received = Feed(spark, tmp_path / "received")
    sent.deliver(make_messages_table([make_reading_payload("backlog")]))
    received.deliver(make_messages_table([make_prediction_payload("backlog", 1)]))
    store = ModelStore(spark, awkward).copy_to(str(tmp_path / "models"))
    topics = [
        StoredTopic(str(tmp_path / name)) for name in ("sent", "scored", "received")
    ]
    service = FleetService(
        topics[:1], topics[1], output, checkpoint, topics[2:]
    ).starting_at("latest", spark)
    with service.running(
        spark, LatestModels(store), {"processingTime": "100 milliseconds"}
    ) as queries:
        received.deliver(
            make_messages_table(
                [(at(hours=1), make_prediction_payload("elsewhere", 7))]
            )
        )
        for hours, mid in ((11, "first"), (22, "second")):
            trees = make_table(
                [(0, 0, "rul", [make_leaf(hours)]), (1, 0, "failure", [make_leaf(0)])],
                TREES_SCHEMA,
            )
            store.publish(IDENTITY_SCALING, spark.createDataFrame(trees))
            sent.deliver(
                make_messages_table([(at(hours=hours), make_reading_payload(mid))])
            )
            for query in queries:
                query.processAllAvailable()
    assert collect_sorted_rows(service.machine_report(spark), "mid", "rul") == [
        ("elsewhere", 7),
        ("first", 11),
        ("second", 22),
    ]
