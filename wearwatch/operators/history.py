"""Prepare the run-to-failure log: parse numeric values, add failure labels and segment machine runs.

The log has no machine id. Remaining useful life (RUL) counts down and jumps up when the next
machine is mounted, so each such reset starts a new run.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.numbers import parse_number, parse_numbers
from wearwatch.functions.sensors import (
    has_null_sensors,
    sensor_array,
    expand_sensor_columns,
)
from wearwatch.operators.ordered import (
    RangeBoundaries,
    OrderedRows,
    with_row_number,
    previous,
    row_count,
    total,
)
from wearwatch.operators.rows import with_pushdown_barrier
from wearwatch.schema import FAILURE, HOURS, LOG_ORDER, SENSORS
from wearwatch.sources.csv_files import EXPORT_ORDER
from wearwatch.sources.scratch import materialize

# An RUL increase of more than this many hours starts a new run.
RESET_JUMP_HOURS = 1.0
# Lines with an RUL below this threshold are labelled as failing.
FAILURE_HORIZON_HOURS = 24.0
# Number of decimal places in prepared values.
DECIMALS = 3

# Maximum number of run starts sent to every task; above this, fall back to sorting the lines.
MAX_LISTED_RESETS = 50_000


def as_raw_log(staged: DataFrame) -> DataFrame:
    """Convert staged export lines to a raw log, numbered from 1 by file name and position. Only blocks are sorted."""
    block_keys = ["file_name", "block"]
    blocks = staged.groupBy(*block_keys).agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines")
    )
    offsets = materialize(
        OrderedRows.of(blocks, [], block_keys)
        .look_back(earlier=total(F.col("lines")))
        .rows
    )
    line_no = F.col("earlier") + F.col("row") - F.col("first_row") + 1
    return staged.join(offsets, block_keys).select(
        line_no.alias("line_no"), "ts_text", *SENSORS, "rul"
    )


def parse_raw_log(raw_log: DataFrame) -> DataFrame:
    """Parse the log's string values into unrounded `sensors` and `rul`; non-numeric values become null."""
    return _parse_numeric_columns(raw_log, ["line_no", "ts_text"])


def clean_lines(
    raw_log: DataFrame, horizon_hours: float = FAILURE_HORIZON_HOURS
) -> DataFrame:
    """Parse and round `sensors` and add both label columns, without assigning runs. Requires no shuffle.

    `rul` stays unrounded, because failure labels and resets are computed before rounding.
    """
    return _with_labels(
        _parse_numeric_columns(raw_log, ["line_no", "ts_text"], DECIMALS), horizon_hours
    )


def clean_fields(exported: DataFrame, sensor_count: int) -> DataFrame:
    """Like `clean_lines`, for export lines whose `fields` hold an index, timestamp, `sensor_count` sensors and RUL."""
    sensor_fields = F.slice(
        F.concat("fields", F.array_repeat(F.lit(None), sensor_count + 2)),
        3,
        sensor_count,
    )
    extracted = exported.withColumns(
        {
            "ts_text": F.get("fields", 1),
            "sensors": sensor_fields,
            "rul": parse_number(F.get("fields", sensor_count + 2)),
        }
    )
    parsed = extracted.drop("fields").withColumn(
        "sensors", parse_numbers(F.col("sensors"), DECIMALS)
    )
    return _with_labels(parsed, FAILURE_HORIZON_HOURS)


def is_complete() -> Column:
    """Return a predicate that is true when the RUL and all sensor values are non-null."""
    return F.col("rul").isNotNull() & ~has_null_sensors()


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return the lines usable for training: those with no null RUL or sensor values."""
    return with_pushdown_barrier(lines, "sensors", F.col("sensors")).filter(
        is_complete()
    )


def segment_runs(
    lines: DataFrame, reset_threshold: float = RESET_JUMP_HOURS
) -> OrderedRows:
    """Segment the ordered log into runs, adding `row_pos` (0-based), `prev_rul`, `is_reset`, `run` and `machine_id`.

    All input columns are materialized and shuffled; `with_runs` is cheaper for wide rows.
    """
    flagged = _flag_resets(lines, reset_threshold)
    reset_flag = F.col("is_reset").cast("bigint")
    numbered = flagged.look_back(run=total(reset_flag)).with_columns(
        run=F.col("run") + reset_flag + 1
    )
    return numbered.with_columns(machine_id=_run_name())


def find_run_starts(
    lines: DataFrame, reset_threshold: float = RESET_JUMP_HOURS
) -> DataFrame:
    """Return the start position of every run except the first, reading only the ordering columns and `rul`."""
    return (
        _flag_resets(lines.select(*LOG_ORDER, "rul"), reset_threshold)
        .rows.filter("is_reset")
        .select(*LOG_ORDER)
    )


def with_runs(
    lines: DataFrame,
    reset_threshold: float = RESET_JUMP_HOURS,
    max_listed: int = MAX_LISTED_RESETS,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Add each line's `run` (1-based) and `machine_id`. Pass `starts` to reuse a stored `find_run_starts` result.

    There are usually few run starts, so each line looks up its run in that list and the sensors are
    never shuffled. Falls back to `segment_runs` when there are more than `max_listed`.
    """
    resets = RangeBoundaries.of(
        (find_run_starts(lines, reset_threshold) if starts is None else starts).limit(
            max_listed + 1
        )
    )
    if len(resets) > max_listed:
        return segment_runs(lines, reset_threshold).rows.select(
            *lines.columns, "run", "machine_id"
        )
    assigned = resets.place(lines, "run", operator.le)
    return assigned.withColumn("run", F.col("run").cast("bigint") + 1).withColumn(
        "machine_id", _run_name()
    )


def to_prepared_table(
    lines: DataFrame, sensor_names: Sequence[str] = SENSORS
) -> DataFrame:
    """Convert lines with assigned runs to the prepared history schema, with one column per sensor."""
    return expand_sensor_columns(
        lines.select("line_no", "ts_text", "sensors", HOURS, "machine_id", FAILURE),
        sensor_names,
    )


def to_training_table(lines: DataFrame) -> DataFrame:
    """Return the sensor and label columns of complete lines, excluding identifier columns."""
    return expand_sensor_columns(
        filter_complete_lines(lines).select("sensors", HOURS, FAILURE)
    )


def get_new_lines(existing: DataFrame, exported: DataFrame) -> DataFrame:
    """Return cleaned export lines with new timestamps, numbered after the last existing line.

    Exports overlap, so readings are deduplicated on `ts_text`, keeping the first by file name and
    then position. Lines with a null `ts_text` are dropped.
    """
    first_line = F.min_by(
        F.struct("file_name", "sensors", "rul"), F.struct(*EXPORT_ORDER)
    )
    new_lines = (
        _parse_numeric_columns(exported, [*EXPORT_ORDER, "ts_text"], DECIMALS)
        .filter(F.col("ts_text").isNotNull())
        .groupBy("ts_text")
        .agg(first_line.alias("line"))
        .join(existing.select("ts_text").distinct(), "ts_text", "left_anti")
        .select("ts_text", "line.*")
    )
    last_line_no = existing.agg(F.max("line_no")).first()[0] or 0
    numbered = with_row_number(
        _with_labels(new_lines, FAILURE_HORIZON_HOURS), ["ts_text"], "line_no"
    )
    return numbered.withColumn("line_no", F.col("line_no") + last_line_no)


def _parse_numeric_columns(
    raw_log: DataFrame, passthrough_columns: list[str], decimals: int | None = None
) -> DataFrame:
    # Building the array in a separate projection keeps the generated code small enough to compile quickly.
    packed = raw_log.select(
        *passthrough_columns,
        sensor_array().alias("sensors"),
        parse_number(F.col("rul")).alias("rul"),
    )
    return packed.withColumn("sensors", parse_numbers(F.col("sensors"), decimals))


def _with_labels(lines: DataFrame, horizon_hours: float) -> DataFrame:
    failure_label = F.when(F.col("rul") < horizon_hours, 1.0).otherwise(0.0)
    return lines.withColumns({HOURS: F.round("rul", DECIMALS), FAILURE: failure_label})


def _flag_resets(lines: DataFrame, reset_threshold: float) -> OrderedRows:
    """Flag RUL increases above `reset_threshold`. A line is never a reset if its RUL or the previous RUL is null."""
    log = OrderedRows.of(lines, [], LOG_ORDER).look_back(
        row_pos=row_count(), prev_rul=previous(F.col("rul"))
    )
    return log.with_columns(
        is_reset=F.coalesce(
            F.col("rul") - F.col("prev_rul") > reset_threshold, F.lit(False)
        )
    )


def _run_name() -> Column:
    return F.concat(F.lit("M"), F.col("run").cast("string"))
