"""Reports on the machine runs in the log. Each report takes the output of `clean_lines`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.times import hours_between, parse_timestamp
from wearwatch.operators.history import is_complete, segment_runs, with_runs
from wearwatch.operators.ordered import OrderedRows, last_non_null
from wearwatch.operators.rows import with_pushdown_barrier
from wearwatch.operators.sampling import is_held_out, split_label
from wearwatch.schema import FAILURE, HOURS, LOG_ORDER


def find_run_boundaries(lines: DataFrame) -> DataFrame:
    """Return the starting line of every run except the first, with the RUL before and after the reset."""
    resets = _segment_selected_columns(lines).rows.filter("is_reset")
    return resets.select(
        (F.col("row_pos") + 1).alias("row_num"),
        "line_no",
        "rul",
        "prev_rul",
        F.col("run").alias("machine_group"),
        "machine_id",
    )


def row_counts(lines: DataFrame) -> DataFrame:
    """Return one row of counts reconciling the log's lines with the train and test sets."""
    complete = F.col("complete")
    held_out = is_held_out("line_no")
    return _with_runs_and_completeness(lines).agg(
        F.count("*").alias("line_count"),
        F.zeroifnull(F.max("run") - 1).alias("resets"),
        F.zeroifnull(F.max("run")).alias("runs"),
        F.count_if(F.col(FAILURE) == 1).alias("failing_lines"),
        F.count_if(complete).alias("complete_lines"),
        F.count_if(~complete).alias("dropped_lines"),
        F.count_if(complete & ~held_out).alias("train_rows"),
        F.count_if(complete & held_out).alias("test_rows"),
    )


def rul_curves(lines: DataFrame) -> DataFrame:
    """Return RUL, rounded to two decimals, by global row position. Each run forms one decreasing curve."""
    return _segment_selected_columns(lines, HOURS).rows.select(
        "row_pos", "machine_id", F.bround(HOURS, 2).alias("rul")
    )


def assign_splits(lines: DataFrame) -> DataFrame:
    """Label each complete line as train or test under both the line-level and the run-level split."""
    complete_lines = _with_runs_and_completeness(lines).filter("complete")
    return complete_lines.select(
        "line_no",
        "machine_id",
        split_label("line_no").alias("side"),
        split_label("machine_id").alias("run_side"),
    )


def summary(lines: DataFrame) -> DataFrame:
    """Summarise each run: line counts, time span, first and last RUL, and whether it neared failure."""
    timestamped = _with_runs_and_completeness(lines).select("*", _parsed_time())
    labelled_sort_key = F.when(F.col(HOURS).isNotNull(), F.struct(*LOG_ORDER))
    runs = timestamped.groupBy("machine_id").agg(
        F.count("*").alias("line_count"),
        F.count_if("complete").alias("complete_lines"),
        F.count_if(F.col(FAILURE) == 1).alias("failing_lines"),
        F.min("time").alias("started_at"),
        F.max("time").alias("ended_at"),
        F.min_by(HOURS, labelled_sort_key).alias("first_rul"),
        F.max_by(HOURS, labelled_sort_key).alias("last_rul"),
    )
    return runs.withColumn("neared_failure", F.col("failing_lines") > 0)


def find_label_mismatches(lines: DataFrame, tolerance_hours: float = 0.1) -> DataFrame:
    """Find lines where the drop in RUL differs from the time elapsed since the run's previous valid line.

    A mismatch suggests a run boundary masked by a missing RUL, or an incorrect timestamp.
    """
    is_valid = F.col("rul").isNotNull() & F.col("time").isNotNull()
    valid_line = F.when(is_valid, F.struct("line_no", "run", "time", "rul"))
    with_previous = (
        _segment_selected_columns(lines, _parsed_time())
        .look_back(before=last_non_null(valid_line))
        .rows
    )
    deltas = with_previous.filter(
        is_valid & (F.col("before.run") == F.col("run"))
    ).select(
        "line_no",
        F.col("before.line_no").alias("prev_line_no"),
        "machine_id",
        hours_between("before.time", "time").alias("elapsed_hours"),
        (F.col("before.rul") - F.col("rul")).alias("rul_drop"),
    )
    return deltas.filter(
        F.abs(F.col("elapsed_hours") - F.col("rul_drop")) > tolerance_hours
    )


def _with_runs_and_completeness(lines: DataFrame) -> DataFrame:
    return with_pushdown_barrier(with_runs(lines), "complete", is_complete())


def _segment_selected_columns(lines: DataFrame, *columns: Column | str) -> OrderedRows:
    return segment_runs(lines.select(*LOG_ORDER, "rul", *columns))


def _parsed_time() -> Column:
    return parse_timestamp(F.col("ts_text")).alias("time")
