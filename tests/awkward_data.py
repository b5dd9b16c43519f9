"""Generate a dataset rich in edge cases: ties, boundary values, gaps, a skewed machine id and corrupt records.

All data, including the corrupted cells and payloads, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests import builders
from tests.builders import at, make_table, make_timestamp_text
from wearwatch.schema import SENSORS

_EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "12,5",
    "1d",
    "0x1p3",
    "\t4",
    " 2.5 ",
    "+.5",
    "7.",
    "-0.0",
    "1E+1",
    "2.0005",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "None",
    "2024-02-30 00:00:00",
    "2024-03-09T01:00:00",
    "2024-3-9 1:00:00",
    "2024-03-09 24:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    " busy ",
    "Busy",
    "busy\t",
    17,
    "17",
    0,
    "lüfter",
    "泵-1",
    "😀",
    "Ａ",
    'a"\\\0',
    "long" * 5_000,
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    "4.5",
    "NaN",
    "ERR",
    True,
    [1],
    {"sensor_00": 1},
    0,
    -0.0,
    900.0,
]
_EDGE_CASE_HOURS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    "NaN",
    "Infinity",
    "soon",
    "",
    True,
    [5],
    "12.5",
    " 1e2 ",
    "1d",
]
_THRESHOLD_HOURS = [0, -3, 49.999, 50, 99.999, 100, 2.675, 2.665]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"ping",
    b'[{"MID": "a", "timestamp": "t", "rul_pred": 1}]',
    b'{"MID": "a", "timestamp": "t", "rul_pred": 1',
    b'{"MID": "a", "timestamp": "t", "rul_pred": 1} x',
    b'{"MID": "a", "timestamp": "t", "rul_pred": 1}{"MID": "b"}',
    b'{"MID": "a\xff", "timestamp": "t", "rul_pred": 1}',
    b"{'MID': 'a', 'timestamp': 't', 'rul_pred': 1}",
    b'{"mid": "a", "timestamp": "t", "rul_pred": 1}',
]
_ARRIVAL_GAPS = [0, 0, 0, 0.0005, 1, 1, 5, 60, 600, 3_600, 3_600.001]


def write(data_dir: Path, size: int = 600, seed: int = 7) -> str:
    """Write all tables to `data_dir`, with roughly `size` rows in each log and message table."""
    rng = random.Random(seed)
    sensor_messages, prediction_messages = _generate_topic_messages(rng, size)
    versions, trees = _generate_models(rng)
    return builders.write_tables(
        data_dir,
        sensor_history=make_table(
            _shuffle_rows(rng, _generate_log(rng, size)), builders.LOG_SCHEMA
        ),
        sensor_messages=make_table(
            _shuffle_rows(rng, sensor_messages), builders.MESSAGES_SCHEMA
        ),
        prediction_messages=make_table(
            _shuffle_rows(rng, prediction_messages), builders.MESSAGES_SCHEMA
        ).drop_columns("msg_key"),
        replay_requests=make_table(
            _generate_requests(rng, size), builders.REQUESTS_SCHEMA
        ),
        model_versions=make_table(versions, builders.VERSIONS_SCHEMA),
        model_trees=make_table(_shuffle_rows(rng, trees), builders.TREES_SCHEMA),
    )


def _shuffle_rows(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))


def _maybe_corrupt(
    rng: random.Random, value: object, edge_cases: list, probability: float
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_sensor_values(rng: random.Random, row_index: int) -> list[float]:
    """Return one value per sensor: a constant, a step function, a two-valued signal, then Gaussian noise."""
    return [0.1, row_index // 45, rng.choice([1, 1, 1, 1, 1, 2])] + [
        round(rng.gauss(5, 2), 4) for _ in SENSORS[3:]
    ]


def _generate_log(rng: random.Random, size: int) -> list[tuple]:
    lines, rul, line_no = [], 150.0, 0
    for hour in range(size):
        rul = (
            rng.uniform(60, 200)
            if rul < -30 or rng.random() < 0.02
            else rul + rng.choice([-1, -1, -1, -9, 1])
        )
        line_no += _maybe_corrupt(rng, 1, [2, 300, 10**12], 0.01)
        ts_text = _maybe_corrupt(
            rng,
            make_timestamp_text(hours=hour),
            [*_EDGE_CASE_TIMESTAMPS, f" {make_timestamp_text(hours=hour)} "],
            0.05,
        )
        ts_text = (
            make_timestamp_text(hours=size // 2)
            if size // 3 < hour < 2 * size // 3
            else ts_text
        )
        sensor_values = [
            _maybe_corrupt(rng, str(value), _EDGE_CASE_CELLS, 0.005)
            for value in _generate_sensor_values(rng, hour)
        ]
        lines.append(
            (
                line_no,
                ts_text,
                *sensor_values,
                _maybe_corrupt(
                    rng,
                    f"{rul:.4f}",
                    [*_EDGE_CASE_CELLS, "23.9996", "24", "2.665"],
                    0.05,
                ),
            )
        )
    return lines


def _generate_topic_messages(
    rng: random.Random, size: int
) -> tuple[list[tuple], list[tuple]]:
    sensor_messages = []
    prediction_messages = []
    readings = []
    arrival_time = at()
    for row_index in range(size):
        arrival_time += timedelta(
            seconds=_maybe_corrupt(
                rng, rng.choice(_ARRIVAL_GAPS), [86_400, 200_000], 0.005
            )
        )
        event_time = arrival_time - timedelta(
            seconds=_maybe_corrupt(
                rng, 0, [600, 601, -600, -601, 90_000, -(10**8)], 0.1
            )
        )
        reading = {
            "MID": _maybe_corrupt(
                rng,
                rng.choice(["busy", f"motor{rng.randrange(40)}"]),
                _EDGE_CASE_NAMES,
                0.1,
            ),
            "seq_id": _maybe_corrupt(
                rng, row_index // 2, [None, "3", 4.0, -5, 10**15], 0.05
            ),
            "timestamp": _maybe_corrupt(
                rng,
                f"{event_time:%Y-%m-%d %H:%M:%S}",
                [*_EDGE_CASE_TIMESTAMPS, f" {event_time:%Y-%m-%d %H:%M:%S} "],
                0.05,
            ),
            **{
                sensor: _maybe_corrupt(rng, value, _EDGE_CASE_VALUES, 0.01)
                for sensor, value in zip(
                    SENSORS, _generate_sensor_values(rng, row_index)
                )
            },
            **_maybe_corrupt(rng, {}, [{"via": {"MID": "relay"}}, {"note": "}"}], 0.05),
        }
        reading = _maybe_corrupt(
            rng, reading, readings[:1] * 3 + readings[-3:] or [reading], 0.2
        )
        readings.append(reading)
        key = rng.choice([b"sensors", None, b"\xff", "泵".encode()])
        sensor_messages.append(
            (
                rng.randrange(3),
                2 * row_index,
                arrival_time,
                key,
                _generate_payload(rng, reading),
            )
        )
        for prediction_index in range(rng.choice([0, 1, 1, 1, 2])):
            prediction = {
                "MID": reading["MID"],
                "timestamp": reading["timestamp"],
                "status_label": rng.choice(
                    ["normal", "normal", "broken", "BROKEN", None]
                ),
                "rul_pred": _maybe_corrupt(
                    rng,
                    rng.uniform(0, 160),
                    _EDGE_CASE_HOURS + _THRESHOLD_HOURS * 2,
                    0.4,
                ),
            }
            delay = timedelta(seconds=rng.choice([0, 0, 0.0015, 2, 600, 600.001, -1]))
            prediction_messages.append(
                (
                    rng.randrange(2),
                    2 * row_index + prediction_index,
                    arrival_time + delay,
                    None,
                    _generate_payload(rng, prediction),
                )
            )
    return sensor_messages, prediction_messages


def _generate_payload(rng: random.Random, body: dict) -> bytes | None:
    json_text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    return _maybe_corrupt(
        rng,
        _maybe_corrupt(rng, json_text, [f" {json_text}\n"], 0.02).encode(),
        _MALFORMED_PAYLOADS,
        0.07,
    )


def _generate_requests(rng: random.Random, size: int) -> list[tuple]:
    requests = []
    for request_id in range(size // 15):
        start_line = _maybe_corrupt(
            rng, rng.randrange(size // 3), [None, -5, 10**12], 0.2
        )
        end_line = _maybe_corrupt(
            rng, (start_line or 0) + rng.randrange(-3, 40), [None, 2**62], 0.2
        )
        motor_id = rng.choice(
            [
                "busy",
                "busy",
                " busy ",
                f"motor{request_id}",
                f"motor{request_id}",
                "泵",
                " ",
                "",
                None,
            ]
        )
        requests.append(
            builders.make_request(
                request_id,
                motor_id,
                start_line,
                end_line,
                _maybe_corrupt(rng, "start", ["stop", "START", None], 0.2),
            )
        )
    return requests + requests[:10]


def _generate_models(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    saved_at_by_version = {1: at(hours=5), 2: at(days=4), 4: at(days=4), 7: at(days=2)}
    versions = [
        (version, saved_at, [rng.choice([0.0, 1.0, 1.0, 2.0]) for _ in SENSORS])
        for version, saved_at in saved_at_by_version.items()
    ]
    leaf_values = {"rul": range(0, 200, 25), "failure": [0.0, 0.25, 0.5, 0.75, 1.0]}
    forest_keys = [
        (version, forest) for version in saved_at_by_version for forest in leaf_values
    ] * 4
    return versions, [
        (tree_id, *key, _generate_tree(rng, leaf_values[key[1]]))
        for tree_id, key in enumerate(forest_keys)
    ]


def _generate_tree(rng: random.Random, leaf_values) -> list[tuple]:
    nodes = [builders.make_leaf(rng.choice(leaf_values))]
    for _ in range(rng.randrange(8)):
        leaf_index = rng.choice(
            [index for index, node in enumerate(nodes) if node[0] == -1]
        )
        nodes[leaf_index] = (
            rng.randrange(len(SENSORS)),
            rng.choice([0.0, 1.0, 2.5, 5.0]),
            len(nodes) + 1,
            len(nodes),
            0.0,
        )
        nodes += [builders.make_leaf(rng.choice(leaf_values)) for _ in range(2)]
    return nodes
