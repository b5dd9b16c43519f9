"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json
import math
import random

from tests.builders import (
    REQUESTS_SCHEMA,
    at,
    make_log_line,
    make_messages_df,
    make_prediction_payload,
    make_raw_log_df,
    make_reading_payload,
    make_request,
    make_table,
    make_timestamp_text,
)
from tests.compare import assert_tables_equal, collect_sorted_rows
from wearwatch.jobs.messages import backfill, store_readings
from wearwatch.operators.history import parse_raw_log
from wearwatch.operators.messages import (
    audit_trail,
    decode_predictions,
    decode_readings,
    inspect_predictions,
)
from wearwatch.operators.replay import join_requested_lines
from wearwatch.plans import inputs
from wearwatch.schema import SENSORS
from wearwatch.sources.tables import SnapshotTable
from wearwatch.sources.topics import StoredTopic


def collect_column(df, column_name):
    return [value for _, value in collect_sorted_rows(df, "msg_offset", column_name)]


def test_payload_must_be_exactly_one_json_object(spark):
    readable = [
        b"{}",
        b' {"a": NaN}\r\n',
        b'{"a": {"b": "}"}}',
        b'{"seq_id": "mistyped"}',
    ]
    unreadable = [
        None,
        b"",
        b"null",
        b"[{}]",
        b'{"a": 1',
        b'{"a": 1,}',
        b'{"a": 01}',
        b'{"a": "\\q"}',
        b'{"a": "\xff"}',
        b"{} x",
        b"{}}",
        b"{}{}",
        b"{},{}",
        b"{}] {}",
        b"{},null] {}",
        b"{'a': 1}",
    ]
    audit_df = audit_trail(make_messages_df(spark, readable + unreadable))
    assert collect_column(audit_df, "readable") == [True] * len(readable) + [
        False
    ] * len(unreadable)


def test_fuzzed_payload_parsing_matches_json_module(spark):
    rng, payloads = random.Random(3), []
    for _ in range(20_000):
        corrupted = bytearray(
            make_reading_payload(
                "a\\ü",
                "t",
                seq_id=12,
                sensor_00=-1.5e3,
                sensor_01="x",
                via={"MID": [1, None]},
            )
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(corrupted))
            corrupted[offset : offset + rng.randrange(4)] = rng.choices(
                b'{}[]",:\\ 0e.-u\t\xc3', k=rng.randrange(3)
            )
        payloads.append(bytes(corrupted))

    def resolve_duplicate_keys(pairs: list[tuple]) -> dict:
        """Keep the last value for each key, preferring numbers. JSON leaves duplicate key handling unspecified."""
        return dict(sorted(pairs, key=lambda pair: isinstance(pair[1], int | float)))

    def parse_json_object(payload: bytes) -> dict | None:
        try:
            body = json.loads(
                payload.decode(), object_pairs_hook=resolve_duplicate_keys
            )
        except ValueError:
            return None
        return body if isinstance(body, dict) else None

    bodies = [parse_json_object(payload) for payload in payloads]
    messages_df = make_messages_df(spark, payloads)
    parse_results = zip(
        payloads, bodies, collect_column(audit_trail(messages_df), "readable")
    )
    assert [
        payload
        for payload, body, readable in parse_results
        if readable != (body is not None)
    ] == []
    values = [
        body.get("sensor_00")
        for body in bodies
        if body and {"MID", "timestamp"} <= set(body)
    ]
    expected = [
        value if isinstance(value, int | float) and math.isfinite(value) else None
        for value in values
    ]
    assert [
        sensors[0]
        for sensors in collect_column(decode_readings(messages_df), "sensors")
    ] == expected


def test_invalid_sensor_value_does_not_affect_other_fields(spark):
    invalid_values = [
        None,
        math.nan,
        math.inf,
        "4.5",
        "NaN",
        "",
        True,
        [1],
        {"sensor_01": 9},
    ]
    messages_df = make_messages_df(
        spark,
        [
            make_reading_payload(sensor_00=value, sensor_01=2, seq_id=7)
            for value in invalid_values
        ],
    )
    assert collect_sorted_rows(decode_readings(messages_df), "seq_id", "sensors") == [
        (7, [None, 2.0, *[None] * 48])
    ] * len(invalid_values)


def test_decode_readings_trims_only_spaces_from_machine_ids(spark):
    mids = [" 7 ", 17, "\tPump", "  ", "lüfter"]
    messages_df = make_messages_df(
        spark,
        [
            *(make_reading_payload(mid, via={"MID": "relay"}) for mid in mids),
            make_reading_payload(None),
            make_reading_payload("a", None),
        ],
    )
    assert collect_column(decode_readings(messages_df), "mid") == [
        "7",
        "17",
        "\tPump",
        "",
        "lüfter",
    ]


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    # The first timestamp falls in a daylight saving time gap in the session time zone.
    valid_timestamps = [make_timestamp_text(hours=26.5), f" {make_timestamp_text()} "]
    invalid_timestamps = [
        "None",
        "",
        "2024-03-09T00:00:00",
        "2023-02-29 00:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 00:00:60",
    ]
    messages_df = make_messages_df(
        spark,
        [
            make_reading_payload(timestamp=ts_text)
            for ts_text in valid_timestamps + invalid_timestamps
        ],
    )
    assert collect_column(decode_readings(messages_df), "event_time") == [
        at(hours=26.5),
        at(),
        *[None] * len(invalid_timestamps),
    ]


def test_prediction_status_uses_unrounded_rul(spark):
    messages_df = make_messages_df(
        spark,
        [
            make_prediction_payload(0, hours)
            for hours in (-1, 0, 49.999, "50", 99.999, 100, math.nan, "NaN", -math.inf)
        ],
    )
    expected = ["critical"] * 3 + ["warning"] * 2 + ["normal"] * 3 + ["critical"]
    assert collect_column(decode_predictions(messages_df), "status") == expected


def test_rejected_prediction_reports_first_matching_reason(spark):
    payloads = [
        None,
        b"[]",
        make_prediction_payload("", None),
        *(
            make_prediction_payload("a", hours)
            for hours in (None, "soon", True, [1], "1d")
        ),
    ]
    outcomes = collect_column(
        inspect_predictions(make_messages_df(spark, payloads)), "outcome"
    )
    assert outcomes == ["empty", "malformed", "no_machine", *["no_rul"] * 5]


def test_every_message_is_either_stored_or_quarantined(spark, tmp_path):
    payloads = [
        make_reading_payload(),
        None,
        b"\xfe",
        make_reading_payload(None),
        make_reading_payload("a", None),
    ]
    readings_df, quarantine_df = store_readings(
        make_messages_df(spark, payloads), str(tmp_path / "out")
    )
    assert collect_sorted_rows(readings_df, "msg_offset") == [(0,)]
    assert collect_column(quarantine_df, "outcome") == [
        "empty",
        "malformed",
        "no_machine",
        "no_timestamp",
    ]
    assert collect_column(quarantine_df, "payload") == payloads[1:]


def test_backfill_publishes_in_order_to_one_partition_per_machine(spark, tmp_path):
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(
                n, None if n == 3 else make_timestamp_text(), 99, sensor_00="x"
            )
            for n in (5, 1, 3, 2, 4)
        ],
    )
    valid_requests = [
        make_request(1, "a", 2, 3),
        make_request(1, "a", 2, 3),
        make_request(2, "b", 3, 10**15),
        make_request(3, "a", 1, 2),
    ]
    skipped_requests = [
        make_request(4, "a", None, None, "stop"),
        make_request(5, "a", 1, 2, "START"),
        make_request(6, "", 1, 2),
    ]
    skipped_requests += [make_request(7, "a", 1, None), make_request(8, "a", 2, 1)]
    topic = StoredTopic(str(tmp_path / "topic"))
    report_path = str(tmp_path / "report")
    for _ in range(2):
        backfill(
            raw_df,
            spark.createDataFrame(
                make_table(valid_requests + skipped_requests, REQUESTS_SCHEMA)
            ),
            topic,
            report_path,
        )

    published_rows = collect_sorted_rows(
        topic.read(spark), "msg_key", "partition_id", "msg_offset", "payload"
    )
    bodies = [json.loads(payload) for *_, payload in published_rows]
    assert len({row[:2] for row in published_rows}) == 2
    assert len({row[1:3] for row in published_rows}) == len(published_rows)
    assert [body["seq_id"] for body in bodies] == [1, 2, 2, 3] * 2 + [3, 4, 5] * 2
    assert list(bodies[3].items()) == [
        ("MID", "a"),
        ("seq_id", 3),
        ("timestamp", ""),
        *zip(SENSORS, [None] + [1] * 49),
    ]
    assert collect_sorted_rows(
        SnapshotTable(spark, report_path).read(), "request_id", "problem"
    ) == [
        (5, "unknown_command"),
        (6, "no_machine"),
        (7, "no_range"),
        (8, "backward_range"),
    ]


def test_sharding_hot_blocks_preserves_join_result(spark, awkward):
    lines_df = parse_raw_log(inputs.load_raw_log(spark, awkward)).drop("sensors")
    requests_df = inputs.load_replay_requests(spark, awkward)
    assert_tables_equal(
        join_requested_lines(lines_df, requests_df, requests_per_shard=2),
        join_requested_lines(lines_df, requests_df),
    )
