"""Tests for data quality checks on live readings, using hand-computed expected results."""

from tests.builders import (
    at,
    make_messages_df,
    make_reading_payload,
    make_timestamp_text,
)
from tests.compare import collect_sorted_rows
from wearwatch.operators import ordered
from wearwatch.operators.delivery import arrival_delays
from wearwatch.operators.messages import decode_machine_readings
from wearwatch.operators.sensor_faults import find_stuck_spans


def test_stuck_spans_merge_across_chunks_but_not_across_gaps(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MIN_CHUNKS", 100)
    values = [5] * 8 + [None] + [5] * 7 + [6] * 9
    messages_df = make_messages_df(
        spark,
        [
            make_reading_payload(
                timestamp=make_timestamp_text(hours=n), sensor_00=value
            )
            for n, value in enumerate(values)
        ],
    )
    spans_df = find_stuck_spans(decode_machine_readings(messages_df))
    assert collect_sorted_rows(spans_df, "started_at", "readings", "sensor_value") == [
        (at(), 8, 5),
        (at(hours=16), 9, 6),
    ]


def test_delays_are_rounded_down_before_threshold_check(spark):
    delays_ms = [600_000, 600_000.9, 600_001, -600_000, -600_000.1]
    messages_df = make_messages_df(
        spark,
        [
            (
                at(milliseconds=delay_ms),
                make_reading_payload(timestamp=make_timestamp_text()),
            )
            for delay_ms in delays_ms
        ],
    )
    assert collect_sorted_rows(
        arrival_delays(decode_machine_readings(messages_df)),
        "late_readings",
        "early_readings",
    ) == [(0, 1), (1, 0)]
