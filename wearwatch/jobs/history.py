"""Batch jobs for the rig's log: ingesting exports, preparing the data and appending incremental loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.history import (
    as_raw_log,
    clean_lines,
    to_prepared_table,
    find_run_starts,
    get_new_lines,
    with_runs,
)
from wearwatch.schema import FAILURE
from wearwatch.sources import files
from wearwatch.sources.csv_files import (
    export_csv,
    read_headers,
    reading_lines,
    parse_export_lines,
)
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import SnapshotTable, read_table, list_versions

log = logging.getLogger(__name__)

_FIRST_LOAD = "first_load"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log from a Parquet table of string values or from the output directory of `ingest_exports`."""
    if files.is_file(spark, path) or not files.exists(spark, f"{path}/staged"):
        return read_table(spark, path, spread_by=["line_no"])
    return as_raw_log(SnapshotTable(spark, f"{path}/staged").read())


def ingest_exports(spark: SparkSession, exports_dir: str, output: str) -> DataFrame:
    """Stage the lines of all accepted CSV exports in `output/staged`, overwriting existing data.

    Returns the staged table. `output/files` records which files were accepted or rejected.
    """
    headers = write_file_report(read_headers(spark, exports_dir), output)
    with reading_lines(spark, exports_dir) as lines:
        return (
            SnapshotTable(spark, f"{output}/staged")
            .replace(parse_export_lines(lines, headers))
            .drop("block", "row")
        )


def write_file_report(headers: DataFrame, output: str) -> DataFrame:
    """Write each export's validation result and rejection reason, and log a warning if any were rejected."""
    report_df = SnapshotTable(headers.sparkSession, f"{output}/files").replace(
        headers.coalesce(1)
    )
    rejected_count = report_df.filter(~F.col("accepted")).count()
    if rejected_count:
        log.warning("refused %d file(s); see %s/files", rejected_count, output)
    return report_df


def export_prepared(
    raw_df: DataFrame, output: str, file_count: int | None = None
) -> DataFrame:
    """Write the prepared history, including incomplete lines, as CSV to a new directory, and return it."""
    files.require_absent(raw_df.sparkSession, output)
    prepared_df = materialize(to_prepared_table(with_runs(clean_lines(raw_df))))
    export_csv(prepared_df, output, file_count)
    return prepared_df


def store_prepared(raw_df: DataFrame, output: str) -> DataFrame:
    """Store the prepared lines in `output/prepared` as the initial load for `append_exports`.

    The unrounded RUL is kept because run boundaries must be recomputed when lines are appended.
    """
    return _store_load(
        clean_lines(raw_df).withColumn("file_name", F.lit(None).cast("string")),
        output,
        [],
    )


def append_exports(spark: SparkSession, exports_dir: str, output: str) -> DataFrame:
    """Append new readings from CSV exports to `output/prepared`, and return the updated table.

    Idempotent: rerunning a completed or interrupted load adds no duplicates. Appended lines have `file_name` set.
    """
    load_dirs = _list_load_dirs(spark, output)
    headers = write_file_report(read_headers(spark, exports_dir), output)
    with reading_lines(spark, exports_dir) as lines:
        new_lines = get_new_lines(
            _read_load_lines(spark, load_dirs), parse_export_lines(lines, headers)
        )
    return _store_load(new_lines, output, load_dirs)


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored prepared lines and assign runs using the latest run boundaries."""
    load_dirs = _list_load_dirs(spark, output)
    return with_runs(
        _read_load_lines(spark, load_dirs),
        starts=spark.read.parquet(f"{load_dirs[-1]}/run_starts"),
    )


def summarise_additions_by_run(prepared_df: DataFrame) -> DataFrame:
    """Return the total, appended and failing line counts and the time range for each run of a stored prepared table."""
    return prepared_df.groupBy("machine_id").agg(
        F.count("*").alias("line_count"),
        F.count("file_name").alias("added_lines"),
        F.count_if(F.col(FAILURE) == 1).alias("failing_lines"),
        F.min("ts_text").alias("first_ts_text"),
        F.max("ts_text").alias("last_ts_text"),
    )


def _store_load(lines: DataFrame, output: str, previous_dirs: list[str]) -> DataFrame:
    """Commit a new version containing this load's lines and the run starts of the whole log.

    A late-arriving line can split a run and renumber all later runs. Storing runs separately avoids rewriting old lines.
    """
    spark = lines.sparkSession
    table_dir = f"{output}/prepared"
    with files.publishing(
        spark,
        table_dir,
        f"version={max(list_versions(spark, table_dir), default=-1) + 1}",
    ) as staging:
        lines.write.parquet(f"{staging.path}/lines")
        find_run_starts(
            _read_load_lines(spark, [*previous_dirs, staging.path])
        ).write.parquet(f"{staging.path}/run_starts")
        if not previous_dirs:
            files.make_folder(spark, f"{staging.path}/{_FIRST_LOAD}")
    return read_prepared(spark, output)


def _list_load_dirs(spark: SparkSession, output: str) -> list[str]:
    """List the directories of the latest `store_prepared` load and all later appends, oldest first."""
    load_dirs = []
    for version in reversed(list_versions(spark, f"{output}/prepared")):
        load_dirs.insert(0, f"{output}/prepared/version={version}")
        if files.exists(spark, f"{load_dirs[0]}/{_FIRST_LOAD}"):
            return load_dirs
    raise FileNotFoundError(f"no prepared log has been stored in {output}")


def _read_load_lines(spark: SparkSession, load_dirs: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{load_dir}/lines" for load_dir in load_dirs))
