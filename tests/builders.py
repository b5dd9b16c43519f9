"""Builders for small test datasets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearwatch.schema import SENSORS

START = datetime(2024, 3, 9, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_NODE_TYPE = pa.struct(
    [
        ("sensor_pos", pa.int32()),
        ("threshold", pa.float64()),
        ("left_pos", pa.int32()),
        ("right_pos", pa.int32()),
        ("node_value", pa.float64()),
    ]
)
LOG_SCHEMA = pa.schema(
    [
        ("line_no", pa.int64()),
        *((name, pa.string()) for name in ("ts_text", *SENSORS, "rul")),
    ]
)
MESSAGES_SCHEMA = pa.schema(
    [
        ("partition_id", pa.int64()),
        ("msg_offset", pa.int64()),
        ("record_ts", _TIMESTAMP_TYPE),
        ("msg_key", pa.binary()),
        ("payload", pa.binary()),
    ]
)
REQUESTS_SCHEMA = pa.schema(
    [
        ("request_id", pa.int64()),
        ("sent_at", _TIMESTAMP_TYPE),
        *((name, pa.string()) for name in ("motor_id", "cmd", "csv_file")),
        *((name, pa.int64()) for name in ("start_line", "end_line")),
    ]
)
VERSIONS_SCHEMA = pa.schema(
    [
        ("model_version", pa.int64()),
        ("saved_at", _TIMESTAMP_TYPE),
        ("sensor_std", pa.list_(pa.float64())),
    ]
)
TREES_SCHEMA = pa.schema(
    [
        ("tree_id", pa.int64()),
        ("model_version", pa.int64()),
        ("forest", pa.string()),
        ("nodes", pa.list_(_NODE_TYPE)),
    ]
)


def make_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_timestamp_text(**offset: float) -> str:
    return f"{at(**offset):%Y-%m-%d %H:%M:%S}"


def make_log_line(
    line_no: int, ts_text: str | None, rul: object, **sensor_values: str | None
) -> tuple:
    """Build a raw log line. Unspecified sensor values default to 1."""
    return (
        line_no,
        ts_text,
        *(sensor_values.get(sensor, "1") for sensor in SENSORS),
        None if rul is None else str(rul),
    )


def make_raw_log_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_table(lines, LOG_SCHEMA))


def make_hourly_log_df(spark: SparkSession, rul_values: Sequence[object]) -> DataFrame:
    """Build a raw log DataFrame with one line per hour."""
    return make_raw_log_df(
        spark,
        (
            make_log_line(hour + 1, make_timestamp_text(hours=hour), rul)
            for hour, rul in enumerate(rul_values)
        ),
    )


def make_request(
    request_id: int,
    motor_id: str | None,
    start_line: int | None,
    end_line: int | None,
    cmd: str | None = "start",
) -> tuple:
    return (request_id, START, motor_id, cmd, "log.csv", start_line, end_line)


def make_reading_payload(
    mid: object = "pump", timestamp: object = "2024-03-09 00:00:00", **fields: object
) -> bytes:
    return json.dumps({"MID": mid, "timestamp": timestamp, **fields}).encode()


def make_prediction_payload(mid: object, rul: object, **fields: object) -> bytes:
    return json.dumps({"MID": mid, "rul_pred": rul, **fields}).encode()


def make_messages_table(
    payloads: Iterable[bytes | None | tuple[datetime, bytes]],
) -> pa.Table:
    """Build a table of messages in one topic partition, one second apart unless given as (arrival time, payload)."""
    timestamped_payloads = (
        entry if isinstance(entry, tuple) else (at(seconds=i), entry)
        for i, entry in enumerate(payloads)
    )
    return make_table(
        (
            (0, offset, arrival_time, None, payload)
            for offset, (arrival_time, payload) in enumerate(timestamped_payloads)
        ),
        MESSAGES_SCHEMA,
    )


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None | tuple[datetime, bytes]]
) -> DataFrame:
    return spark.createDataFrame(make_messages_table(payloads))


def make_leaf(value: float) -> tuple:
    return (-1, 0.0, -1, -1, value)


def make_stump(
    sensor_pos: int, threshold: float, left_value: float, right_value: float
) -> list[tuple]:
    """Build a decision tree with a single split."""
    return [
        (sensor_pos, threshold, 1, 2, 0.0),
        make_leaf(left_value),
        make_leaf(right_value),
    ]


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a directory of two Parquet part files and return the data directory path."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        midpoint = table.num_rows // 2
        for part_index, part in enumerate((table[:midpoint], table[midpoint:])):
            pq.write_table(
                part, data_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
            )
    return str(data_dir)
