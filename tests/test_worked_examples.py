"""Query tests on small synthetic tables with boundary values and hand-computed expected results."""

import math
from datetime import date, timedelta
from statistics import correlation, stdev

import pytest

from tests import builders
from tests.builders import (
    at,
    make_leaf,
    make_log_line,
    make_messages_table,
    make_prediction_payload,
    make_reading_payload,
    make_request,
    make_stump,
    make_table,
    make_timestamp_text,
)
from tests.compare import collect_sorted_rows
from wearwatch.plans import fleet, history, messages, scoring, sensors, streams
from wearwatch.schema import SENSORS

TICK = timedelta(microseconds=1)
SATURDAY, SUNDAY, MONDAY, MONDAY_BEFORE = (date(2024, 3, day) for day in (9, 10, 11, 4))

# The first line numbers that the hash-based split assigns to the test set.
HELD_OUT = [5, 15, 44, 45, 47, 48]

# An RUL increase of exactly 1, or an increase after a null, does not start a new run. The runs are lines 1-4, 5-7 and 8.
RUNS = [
    make_log_line(
        n + 1, make_timestamp_text(hours=n), rul, sensor_00="n/a" if n == 1 else "1"
    )
    for n, rul in enumerate([24, 25, None, 90, 91.0004, 90, 23.9996, 50])
]


def make_first_sensor_tree(low: float, middle: float, high: float) -> list[tuple]:
    """Build a tree that predicts `low` if the first sensor is <= 1, `middle` if it is <= 2, and `high` otherwise."""
    return [
        (0, 1.0, 1, 2, 0.0),
        make_leaf(low),
        (0, 2.0, 3, 4, 0.0),
        make_leaf(middle),
        make_leaf(high),
    ]


TREES = [
    (1, "rul", [make_leaf(50.0)]),
    (1, "failure", make_stump(0, 1.0, 0.5, 0.0)),
    (2, "rul", make_first_sensor_tree(20.0, 50.0, 100.0)),
    (2, "failure", make_first_sensor_tree(1.0, 0.5, 0.1)),
]
# Model version 2 predicts 20, 50, 50 and 100 hours for these lines, with failure probabilities 1, 0.5, 0.5 and 0.1.
SCORED_LINES = [
    make_log_line(n, None, rul, sensor_00=value)
    for n, (value, rul) in enumerate(zip("1223", (10, 20, 50, 100)))
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given rows and checks its result, optionally filtered and projected."""

    def assert_query_result(
        query,
        expected,
        columns=(),
        where="true",
        log=(),
        readings=(),
        predictions=(),
        requests=(),
    ):
        data_dir = builders.write_tables(
            tmp_path,
            sensor_history=make_table(log, builders.LOG_SCHEMA),
            sensor_messages=make_messages_table(readings),
            prediction_messages=make_messages_table(predictions),
            replay_requests=make_table(requests, builders.REQUESTS_SCHEMA),
            model_versions=make_table(
                [(version, at(), [1.0] * 50) for version in (1, 2)],
                builders.VERSIONS_SCHEMA,
            ),
            model_trees=make_table(
                [(n, *tree) for n, tree in enumerate(TREES)], builders.TREES_SCHEMA
            ),
        )
        expected_approx = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]
        assert (
            collect_sorted_rows(query(spark, data_dir).filter(where), *columns)
            == expected_approx
        )

    return assert_query_result


def make_log_lines(ruls, **sensor_values):
    return [
        make_log_line(
            n, None, rul, **{name: values[n] for name, values in sensor_values.items()}
        )
        for n, rul in enumerate(ruls)
    ]


def make_complete_reading(mid="a", **overrides):
    return make_reading_payload(mid, **dict.fromkeys(SENSORS, 1) | overrides)


def test_run_boundaries(check):
    check(
        history.run_boundaries,
        [(5, 5, 91.0004, 90, 2, "M2"), (8, 8, 50, 23.9996, 3, "M3")],
        log=RUNS,
    )


def test_history_row_counts(check):
    check(history.history_row_counts, [(8, 2, 3, 1, 6, 2, 5, 1)], log=RUNS)


def test_run_summary(check):
    expected = [
        ("M1", 4, 2, 0, at(), at(hours=3), 24, 90, False),
        ("M2", 3, 3, 1, at(hours=4), at(hours=6), 91, 24, True),
        ("M3", 1, 1, 0, at(hours=7), at(hours=7), 50, 50, False),
    ]
    check(history.run_summary, expected, log=RUNS)


def test_rul_label_check(check):
    hours_and_ruls = [
        (0, 0.1),
        (0, 0),
        (0, -0.11),
        (1, None),
        (2, -2.11),
        (3, -2.11),
        (4, 99),
    ]
    log = [
        make_log_line(n, make_timestamp_text(hours=hour), rul)
        for n, (hour, rul) in enumerate(hours_and_ruls)
    ]
    check(history.rul_label_check, [(2, 1, "M1", 0, 0.11), (5, 4, "M1", 1, 0)], log=log)


def test_history_column_profile(check):
    log = make_log_lines(
        [7, None, None, None, None, ""],
        sensor_00=[" 1 ", "1e0", "+4", "NaN", "1,5", None],
    )
    expected = [
        ("rul", 4, 1, 1, 1, 7, 7, 7, None),
        ("sensor_00", 1, 3, 2, 2, 1, 4, 2, math.sqrt(3)),
    ]
    check(
        sensors.history_column_profile,
        expected,
        where="column_name IN ('rul', 'sensor_00')",
        log=log,
    )


def test_scale_sensor_features(check):
    log = make_log_lines([1, 1, 1, None], sensor_00=["2", "4", "6.0004", "99"])
    expected = [(0, 1.0, 0), (1, 2.0, 0), (2, 3.0, 0)]
    check(
        history.scale_sensor_features,
        expected,
        ("line_no", "sensor_00", "sensor_01"),
        log=log,
    )


def test_sensor_rul_correlation(check):
    log = make_log_lines([1, 2, 3, 4], sensor_00="1329", sensor_01="321x")
    expected = [("sensor_00", 3, 0.5), ("sensor_01", 3, -1.0), ("sensor_02", 3, None)]
    check(
        sensors.sensor_rul_correlation, expected, where="sensor <= 'sensor_02'", log=log
    )


def test_sensor_correlation_matrix(check):
    log = make_log_lines([1, 1, 1, None], sensor_00="1329", sensor_01="1249")
    expected = [("sensor_00", "sensor_01", correlation([1, 3, 2], [1, 2, 4]))]
    check(
        sensors.sensor_correlation_matrix,
        expected,
        where="correlation IS NOT NULL",
        log=log,
    )


def test_sensor_wear_profile(check):
    log = make_log_lines([23.9996, 23.999, 5, -1, 9, 8], sensor_00="712459")
    expected = [
        (-1, 1, 1, 4, 4, None),
        (0, 4, 2, 4.25, 3.5, stdev([1, 2, 5, 9])),
        (1, 1, 1, 7, 7, None),
    ]
    check(
        sensors.sensor_wear_profile,
        [("sensor_00", *row) for row in expected],
        where="sensor = 'sensor_00'",
        log=log,
    )


def test_sensor_drift(check):
    readings = [
        (at(days=2) - TICK, make_reading_payload(sensor_00=n)) for n in range(10)
    ] + [(at(days=2), make_reading_payload(sensor_00=0))] * 5
    psi = 0.45 * math.log(0.55 / 0.1) + 9 * -0.05 * math.log(0.05 / 0.1)
    expected = [
        ("sensor_00", MONDAY_BEFORE, 10, 0.0, False),
        ("sensor_00", MONDAY, 5, psi, True),
    ]
    check(
        sensors.sensor_drift,
        expected,
        log=make_log_lines([None] * 10, sensor_00="0123456789"),
        readings=readings,
    )


def test_rolling_sensor_spikes(check):
    baseline = [3, -3, 3, -3, 0, 0, 0, 0, 0, 0]
    series = {
        "at": [*baseline, 10],
        "over": [*baseline, -11],
        "few": [*baseline[:9], 99],
        "old": [1] + [0] * 30 + [99],
        "just": [1] + [0] * 29 + [1],
    }
    readings = [
        make_reading_payload(mid, make_timestamp_text(seconds=n), sensor_00=value)
        for mid, values in series.items()
        for n, value in enumerate(values)
    ]
    expected = [
        ("just", at(seconds=30), "sensor_00", 1, 1 / 30, 29 / math.sqrt(30)),
        ("over", at(seconds=10), "sensor_00", -11, 0.0, -5.5),
    ]
    check(sensors.rolling_sensor_spikes, expected, readings=readings[::-1])


def test_sensor_outage_report(check):
    readings = [
        make_complete_reading(sensor_00=None, sensor_02=None),
        make_complete_reading(sensor_00=0, sensor_01="1", sensor_02=math.nan),
    ]
    expected = [
        ("a", "sensor_00", 2, 1, 0.5, at(seconds=1), False),
        ("a", "sensor_01", 2, 1, 0.5, at(), True),
        ("a", "sensor_02", 2, 2, 1, None, True),
    ]
    check(
        sensors.sensor_outage_report,
        expected,
        readings=[*readings, make_reading_payload(" ")],
    )


def test_partition_health(check):
    readings = [
        make_reading_payload(mid, make_timestamp_text(hours=hour))
        for mid, hour in zip("aaaab", (5, 5, 3, 4, 1))
    ] + [make_reading_payload("a", "None")]
    check(
        messages.partition_health,
        [(0, 7, 1, sum(map(len, readings)), 0, 6, 0, 2, 2)],
        readings=[*readings, None],
    )


def test_sequence_gaps(check):
    readings = [
        make_reading_payload("a", seq_id=n) for n in (9, 3, 4, 4, 11, 5, None)
    ] + [
        make_reading_payload("a", None, seq_id=10),
        make_reading_payload("b", seq_id=7),
    ]
    check(messages.sequence_gaps, [("a", 6, 8, 3), ("a", 10, 10, 1)], readings=readings)


def test_message_reject_report(check):
    readings = [
        b"",
        b"[]",
        make_reading_payload(None, None),
        make_reading_payload("a", None),
        (at(days=1) - TICK, make_reading_payload("")),
        (at(days=1), None),
    ]
    expected = [
        ("predictions", SATURDAY, outcome, 1, 0.5)
        for outcome in ("no_machine", "no_rul")
    ]
    expected += [
        ("sensors", SATURDAY, outcome, 1, 0.2)
        for outcome in ("accepted", "empty", "malformed", "no_machine", "no_timestamp")
    ]
    expected += [("sensors", SUNDAY, "empty", 1, 1)]
    check(
        messages.message_reject_report,
        expected,
        readings=readings,
        predictions=[
            make_prediction_payload("", 1),
            make_prediction_payload("a", "soon"),
        ],
    )


def test_replay_request_outcomes(check):
    requests = [
        make_request(1, "a", 2, 8),
        make_request(1, "a", 2, 8),
        make_request(2, "a", 9, 99),
        make_request(3, "a", 3, 2),
        make_request(4, "a", 1, 1),
    ]
    expected = [
        (1, "sent", 7, 2, 8),
        (2, "no_lines", 0, None, None),
        (3, "backward_range", 0, None, None),
        (4, "sent", 1, 1, 1),
    ]
    check(
        messages.replay_request_outcomes,
        [(n, "a", *rest) for n, *rest in expected],
        log=RUNS,
        requests=requests,
    )


def test_recent_predictions(check):
    predictions = [(at(), make_prediction_payload("a", n)) for n in range(1_001)] + [
        (at(), make_prediction_payload("a", None)),
        (at() - TICK, make_prediction_payload("b", 1)),
    ]
    check(
        fleet.recent_predictions,
        [(n, at(), "a", 1_001 - n) for n in range(1, 1_001)],
        predictions=predictions,
    )


def test_status_agreement(check):
    predictions = [
        make_prediction_payload("a", 49.9, status_label="BROKEN"),
        make_prediction_payload("a", 50),
        make_prediction_payload("a", 99),
        make_prediction_payload("b", 100),
    ]
    expected = [
        ("BROKEN", "critical", 1, 0.25, 1, 0),
        ("normal", "normal", 1, 0.25, 1, 1),
        ("normal", "warning", 2, 0.5, 1, 1),
    ]
    check(fleet.status_agreement, expected, predictions=predictions)


def test_health_band_episodes(check):
    predictions = [
        (at(days=day), make_prediction_payload("a", rul))
        for day, rul in [(0, 99), (9, 50), (10, 49), (10, "NaN")]
    ]
    expected = [
        ("a", 1, "warning", None, at(), at(days=10), 2, 50),
        ("a", 2, "critical", "warning", at(days=10), at(days=10), 1, 49),
        ("a", 3, "normal", "critical", at(days=10), None, 1, None),
    ]
    check(fleet.health_band_episodes, expected, predictions=predictions)


def test_weekly_time_in_band(check):
    predictions = [
        (at(hours=hour), make_prediction_payload("a", rul))
        for hour, rul in [(40, 100), (45, 49), (50, 50), (51, 50)]
    ]
    check(
        fleet.weekly_time_in_band,
        [("a", MONDAY_BEFORE, 3, 0, 5), ("a", MONDAY, 2, 1, 0)],
        predictions=predictions,
    )


def test_weekly_time_in_band_omits_weeks_with_zero_duration(check):
    predictions = [
        (at(hours=45), make_prediction_payload("a", 49)),
        (at(days=2), make_prediction_payload("b", 49)),
    ]
    check(
        fleet.weekly_time_in_band,
        [("a", MONDAY_BEFORE, 3, 0, 0)],
        predictions=predictions,
    )


def test_alert_resolution_times(check):
    predictions = [
        (at(hours=hour), make_prediction_payload("a", rul))
        for hour, rul in enumerate([50, 49, 99, "NaN", 10, 100, 1])
    ]
    expected = [
        ("a", 1, at(hours=1), at(hours=5), 4),
        ("a", 2, at(hours=6), None, None),
    ]
    check(fleet.alert_resolution_times, expected, predictions=predictions)


def test_explain_critical_alerts(check):
    log = make_log_lines([100, 100, 100, 99.999], **dict.fromkeys(SENSORS[:5], "1239"))
    reading_at_alert = make_reading_payload(
        "a", sensor_00=3, sensor_01=-2, sensor_02=6, sensor_03=4, sensor_09=999
    )
    readings = [
        (at() - TICK, make_complete_reading()),
        (at(), reading_at_alert),
        (at() + TICK, make_complete_reading()),
    ]
    expected = [
        ("a", 1, 1, at(), "sensor_01", -2, -4.0),
        ("a", 1, 2, at(), "sensor_02", 6, 4.0),
        ("a", 1, 3, at(), "sensor_03", 4, 2.0),
    ]
    check(
        fleet.explain_critical_alerts,
        expected,
        log=log,
        readings=readings,
        predictions=[make_prediction_payload("a", 49), make_prediction_payload("b", 1)],
    )


def test_backtest_rul_models(check):
    expected = [
        (2, "all", 4, 10, 10, math.sqrt(250), 1 - 1_000 / 4_900),
        (2, "critical", 2, 20, 20, math.sqrt(500), -19.0),
        (2, "normal", 1, 0, 0, 0, None),
        (2, "warning", 1, 0, 0, 0, None),
    ]
    check(
        scoring.backtest_rul_models,
        [(1, "normal", 1, -50, 50, 50, None), *expected],
        where="model_version = 2 OR bias < 0",
        log=SCORED_LINES,
    )


def test_backtest_failure_models(check):
    check(
        scoring.backtest_failure_models,
        [(1, 0, 0, 2, 2, 0.5, None, 0, 0.75), (2, 1, 0, 1, 2, 0.75, 1, 0.5, 0.875)],
        log=SCORED_LINES,
    )


def test_failure_calibration(check):
    expected = [
        (2, 0.1, 1, 0.1, 0, 0.01),
        (2, 0.5, 2, 0.5, 0.5, 0.25),
        (2, 0.9, 1, 1, 1, 0),
    ]
    check(
        scoring.failure_calibration,
        expected,
        where="model_version = 2",
        log=SCORED_LINES,
    )


def test_alert_threshold_sweep(check):
    expected = [
        (20, 0, 0, 0, 2, None, 0),
        (50, 1, 1, 0, 1, 1, 0.5),
        (60, 3, 2, 1, 0, 2 / 3, 1),
        (150, 4, 2, 2, 0, 0.5, 1),
    ]
    check(
        scoring.alert_threshold_sweep,
        expected,
        where="threshold_hours IN (20, 50, 60, 150)",
        log=SCORED_LINES,
    )


def test_preview_predictions(check):
    log = [
        make_log_line(n, None, None if n == HELD_OUT[0] else 24, sensor_00="2")
        for n in range(1, 99)
    ]
    check(
        scoring.preview_predictions,
        [(n, rank, 24, 0, 50, "normal") for rank, n in enumerate(HELD_OUT[1:6], 1)],
        log=log,
    )


def test_compare_model_versions(check):
    readings = [
        make_reading_payload("a"),
        make_reading_payload("a", sensor_00=1),
        make_reading_payload(""),
        make_reading_payload("a", sensor_00=2),
        make_reading_payload("b", sensor_00=3),
    ]
    expected = [
        ("warning", "critical", 3, 1, 30, 3),
        ("warning", "normal", 1, 1, 50, 0),
        ("warning", "warning", 1, 1, 0, 0),
    ]
    check(scoring.compare_model_versions, expected, readings=readings)


def test_zero_fill_impact(check):
    readings = [
        make_complete_reading(sensor_00=0),
        make_complete_reading(sensor_00=None),
        make_complete_reading(sensor_01=None, sensor_02="1"),
    ]
    check(
        scoring.zero_fill_impact,
        [(0, 1, "a", 1, 20, 50, True), (0, 2, "a", 2, 20, 20, False)],
        log=SCORED_LINES,
        readings=readings,
    )


def test_stream_feed_sessions(check):
    readings = [
        (at(), make_reading_payload("a", seq_id=4)),
        (at(hours=1), make_reading_payload("a", seq_id=2)),
        (at(hours=2) + TICK, make_reading_payload("a")),
    ]
    expected = [
        ("a", at(), at(hours=1), 2, 2, 4),
        ("a", at(hours=2) + TICK, at(hours=2) + TICK, 1, None, None),
    ]
    check(streams.stream_feed_sessions, expected, readings=readings)


def test_stream_scoring_latency(check):
    prediction_times = [
        ("a", at()),
        ("b", at(minutes=10)),
        ("c", at(minutes=10) + TICK),
        ("c", at() - TICK),
        ("d", at(seconds=9)),
        ("d", at(seconds=2) - TICK),
    ]
    readings = [(at(), make_reading_payload(mid, "t")) for mid in "abcd"]
    predictions = [
        (record_ts, make_prediction_payload(mid, 1, timestamp="t"))
        for mid, record_ts in prediction_times
    ]
    expected = [("a", 0), ("b", 600_000), ("c", None), ("d", 1_999)]
    check(
        streams.stream_scoring_latency,
        expected,
        ("mid", "latency_ms"),
        readings=readings,
        predictions=predictions,
    )


def test_stream_sliding_fleet_health(check):
    predictions = [
        (at(), make_prediction_payload("a", 50)),
        (at(minutes=15) - TICK, make_prediction_payload("a", 60)),
        (at(minutes=45), make_prediction_payload("b", 49)),
    ]
    window_metrics = [(2, 1, 0, 50)] * 3 + [(3, 2, 1, 49)] + [(1, 1, 1, 49)] * 3
    check(
        streams.stream_sliding_fleet_health,
        [(at(minutes=15 * n), *row) for n, row in enumerate(window_metrics, -3)],
        predictions=predictions,
    )


def test_stream_out_of_range_sensors(check):
    log = make_log_lines([None, None], sensor_00=["1", "2.0004"], sensor_01=[None, "x"])
    readings = [
        make_reading_payload("a", sensor_00=value, sensor_01=99)
        for value in (1, 2.0004, 2.0005, 0.9, None)
    ]
    expected = [
        (0, 2, "sensor_00", "a", 2.0005, 1, 2.0004),
        (0, 3, "sensor_00", "a", 0.9, 1, 2.0004),
    ]
    check(streams.stream_out_of_range_sensors, expected, log=log, readings=readings)
