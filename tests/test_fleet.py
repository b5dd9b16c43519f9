"""Tests for the fleet views, using hand-computed expected results."""

import math
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_messages_df,
    make_prediction_payload,
    make_reading_payload,
    make_timestamp_text,
)
from tests.compare import assert_tables_equal, collect_sorted_rows
from wearwatch.jobs.messages import upsert_latest_predictions
from wearwatch.operators import fleet, fleet_history, forecast
from wearwatch.operators.alerts import track_alerts
from wearwatch.operators.messages import decode_predictions, decode_readings
from wearwatch.plans import inputs


def predictions(spark, payloads):
    return decode_predictions(make_messages_df(spark, payloads))


def test_queue_rounds_for_display_and_breaks_ties_by_first_arrival(spark):
    payloads = [
        make_prediction_payload("nan", "NaN"),
        make_prediction_payload("b", 1),
        make_prediction_payload("a", 49.999, timestamp=""),
        make_prediction_payload("b", 50.004),
    ]
    queue_df = fleet.queue(
        fleet.fleet_state(
            predictions(
                spark,
                [*payloads, make_prediction_payload("c", 2.665, timestamp="noon")],
            )
        )
    )
    assert collect_sorted_rows(
        queue_df, "queue_rank", "machine_name", "rul", "status", "last_update"
    ) == [
        (1, "Machine c", 2.66, "critical", "noon"),
        (2, "Machine b", 50.0, "warning", "Unknown"),
        (3, "Machine a", 50.0, "critical", "Unknown"),
        (4, "Machine nan", pytest.approx(math.nan, nan_ok=True), "normal", "Unknown"),
    ]
    assert collect_sorted_rows(
        fleet.get_queue_page(queue_df, "mid", descending=True, page=2, size=3),
        "sort_pos",
        "mid",
    ) == [(4, "a")]
    assert fleet.get_queue_page(queue_df, page=2).isEmpty()


def test_late_message_is_latest_by_arrival_but_not_by_event_time(spark):
    predictions_df = predictions(
        spark,
        [
            make_prediction_payload("a", 10, timestamp=make_timestamp_text(hours=1)),
            make_prediction_payload("a", 200, timestamp=make_timestamp_text()),
        ],
    )
    assert collect_sorted_rows(fleet.fleet_state(predictions_df), "rul") == [(200,)]
    assert collect_sorted_rows(
        fleet.get_latest_by_event_time(predictions_df), "rul"
    ) == [(10,)]
    assert collect_sorted_rows(
        fleet.distribution(fleet.fleet_state(predictions_df))
    ) == [("normal", 3, 1, 1.0, True)]
    assert collect_sorted_rows(fleet.summary(fleet.fleet_state(predictions_df))) == [
        (1, 0, 0, 1, 2, "00:00:01")
    ]


def test_upsert_handles_overlapping_and_out_of_order_batches(spark, awkward, tmp_path):
    messages_df = inputs.prediction_messages(spark, awkward)
    for batch_filter in (
        "msg_offset >= 500",
        "partition_id = 0",
        "msg_offset < 500",
        "msg_offset >= 500",
    ):
        stored_df = upsert_latest_predictions(
            messages_df.filter(batch_filter), str(tmp_path)
        )
    assert_tables_equal(
        stored_df, fleet.get_latest_by_event_time(decode_predictions(messages_df))
    )


def test_trends_require_five_messages_and_show_first_ten_machines(spark):
    payloads = [make_prediction_payload(f"m{n}", n) for n in range(12)]
    assert fleet.trend_series(predictions(spark, payloads[:4])).isEmpty()
    assert fleet.trend_series(predictions(spark, payloads[:5])).count() == 5
    series_df = fleet.trend_series(predictions(spark, payloads))
    assert collect_sorted_rows(series_df, "series_no", "mid") == [
        (n + 1, f"m{n}") for n in range(10)
    ]
    state_df = fleet.fleet_state(
        predictions(spark, [make_prediction_payload("m0", 70)])
    )
    assert collect_sorted_rows(
        fleet.with_current_status(series_df, state_df), "mid", "current_status"
    )[:2] == [("m0", "warning"), ("m1", "normal")]


def test_machine_alerts_again_only_after_returning_to_normal(spark):
    alerts_df, state_df = track_alerts(
        predictions(
            spark,
            [
                make_prediction_payload("a", rul)
                for rul in (49, 60, 10, "NaN", 5, 100, 50, 49.9)
            ],
        )
    )
    assert collect_sorted_rows(alerts_df, "alert_no", "rul") == [(1, 49), (2, 49.9)]
    assert collect_sorted_rows(state_df) == [("a", True, 2)]


def test_daily_health_forward_fills_days_without_messages(spark):
    messages = [
        (at(), make_prediction_payload("a", 10)),
        (at(hours=1), make_prediction_payload("b", 70)),
        (at(days=2), make_prediction_payload("a", 150)),
    ]
    daily_rows = collect_sorted_rows(
        fleet_history.daily_health(predictions(spark, messages))
    )
    assert [counts for _, *counts in daily_rows] == [
        [2, 1, 1, 0, 2],
        [2, 1, 1, 0, 0],
        [2, 0, 1, 1, 1],
    ]


def test_machine_is_flagged_silent_only_after_more_than_24_hours(spark):
    before_cutoff = at(microseconds=-1)
    readings_df = decode_readings(
        make_messages_df(
            spark,
            [
                (at(), make_reading_payload("unscored")),
                (before_cutoff, make_reading_payload("stale")),
            ],
        )
    )
    predictions_df = predictions(
        spark,
        [
            (at(), make_prediction_payload("fresh", 1)),
            (before_cutoff, make_prediction_payload("stale", 1)),
        ],
    )
    silent_df = fleet_history.find_silent_machines(
        readings_df, predictions_df, now=F.lit(at(hours=24))
    )
    assert collect_sorted_rows(silent_df, "mid", "cause") == [
        ("stale", "no_readings"),
        ("unscored", "not_scored"),
    ]


def test_smoothed_constant_series_does_not_drift_across_threshold(spark):
    smoothed_df = forecast.smooth_predictions(
        predictions(
            spark,
            [make_prediction_payload("a", 50), make_prediction_payload("b", 100)] * 150,
        )
    )
    assert set(collect_sorted_rows(smoothed_df, "smoothed", "smoothed_status")) == {
        (50.0, "warning"),
        (100.0, "normal"),
    }


def test_smoothed_long_series_matches_sequential_ewma(spark):
    series_df = spark.range(40_000).selectExpr(
        "'a' AS mid",
        "timestamp_micros(0) AS record_ts",
        "0 AS partition_id",
        "id AS msg_offset",
        "double(id % 997) AS rul",
    )
    expected = accumulate(
        (n % 997 for n in range(40_000)), lambda level, rul: level + (rul - level) / 5
    )
    smoothed_rows = collect_sorted_rows(
        forecast.smooth_predictions(series_df), "msg_offset", "smoothed"
    )
    assert [level for _, level in smoothed_rows] == pytest.approx(
        list(expected), rel=1e-12
    )


def test_forecast_uses_only_last_three_days(spark):
    rul_by_hour = {-73: 0, -72: 244, -30: 160, -2: 104, -1: 102, 0: 100}
    payloads = [
        make_prediction_payload("a", rul, timestamp=make_timestamp_text(hours=hour))
        for hour, rul in rul_by_hour.items()
    ]
    (forecast_row,) = collect_sorted_rows(
        forecast.forecast_decline(predictions(spark, payloads)),
        "points",
        "slope",
        "fitted_rul",
        "hours_to_critical",
    )
    assert forecast_row == pytest.approx((5, -2, 100, 25))
