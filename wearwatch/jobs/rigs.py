"""Train on exports from rigs with any number of sensors. Files with the same column count form one log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.jobs.history import write_file_report
from wearwatch.jobs.training import fit_forests
from wearwatch.models.pipelines import TrainedForests
from wearwatch.models.training import run_concurrently
from wearwatch.operators import profile
from wearwatch.operators.history import (
    clean_fields,
    filter_complete_lines,
    is_complete,
    to_prepared_table,
    with_runs,
)
from wearwatch.operators.ordered import OrderedRows, total
from wearwatch.operators.sampling import split_label
from wearwatch.schema import FAILURE, HOURS, sensor_names
from wearwatch.sources import files
from wearwatch.sources.csv_files import (
    parse_data_fields,
    export_csv,
    read_headers,
    reading_lines,
)
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

# In addition to its sensors, each line has an index, a timestamp and the RUL.
_NON_SENSOR_FIELD_COUNT = 3
_VALID_FIELD_COUNTS = range(_NON_SENSOR_FIELD_COUNT + 1, 2**31)

_SCHEMA = (
    f"file_name string, file_line bigint, sensor_count int, machine_id string, {HOURS} double, {FAILURE} double, "
    "side string, predicted_hours double, failure_prob double"
)


def train_rigs(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Prepare and profile each log, and fit both random forests on its training split.

    Creates `output` with a `files` validation report and one `sensors=N` directory per log, containing the
    `prepared` CSV, `skewness`, `correlation` and `pipelines`. Returns every line with its run, labels, split
    (`side`) and the saved models' predictions. Incomplete lines have a null split and null predictions.
    """
    files.require_absent(spark, output)
    headers = write_file_report(
        read_headers(spark, exports, _VALID_FIELD_COUNTS), output
    )
    with reading_lines(spark, exports) as lines:
        numbered_lines = _with_line_numbers(materialize(lines))
    columns = (
        "file_name",
        "file_line",
        "line_no",
        (F.col("header_fields") - _NON_SENSOR_FIELD_COUNT).alias("sensor_count"),
    )
    fields_df = materialize(
        parse_data_fields(numbered_lines, headers).select(*columns, "fields")
    )

    def train(sensor_count: int) -> DataFrame:
        return _train_on_log(
            fields_df.filter(F.col("sensor_count") == sensor_count),
            sensor_count,
            f"{output}/sensors={sensor_count}",
        )

    sensor_counts = sorted(
        count for (count,) in fields_df.select("sensor_count").distinct().collect()
    )
    empty_df = create_small_dataframe(spark, [], _SCHEMA)
    results = (
        empty_df.unionByName(df, allowMissingColumns=True)
        for df in run_concurrently(spark, train, sensor_counts)
    )
    return reduce(
        DataFrame.union, (df.select(*empty_df.columns) for df in results), empty_df
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `file_line` (0 for the header) and a global `line_no` ordered by file name."""
    block_keys = ["file_name", "block"]
    preceding_count = total(F.col("count"))
    file_offsets = (
        OrderedRows.of(lines.groupBy(*block_keys).count(), ["file_name"], ["block"])
        .look_back(file_line=preceding_count)
        .rows
    )
    block_offsets = materialize(
        OrderedRows.of(file_offsets, [], block_keys)
        .look_back(line_no=preceding_count)
        .rows
    )
    return lines.join(block_offsets, block_keys).withColumns(
        {name: F.col(name) + F.col("place") for name in ("file_line", "line_no")}
    )


def _train_on_log(fields_df: DataFrame, sensor_count: int, output: str) -> DataFrame:
    spark = fields_df.sparkSession
    names = sensor_names(sensor_count)
    lines = materialize(with_runs(clean_fields(fields_df, sensor_count)))
    keyed_lines = filter_complete_lines(lines).withColumn(
        "key", F.concat_ws(":", "file_name", "file_line")
    )
    complete_lines = keyed_lines.withColumn("side", split_label("key"))
    export_csv(to_prepared_table(lines, names), f"{output}/prepared")
    profile.skewness(lines, names=names).write.parquet(f"{output}/skewness")
    profile.target_correlation(complete_lines, names=names).write.parquet(
        f"{output}/correlation"
    )
    forests = fit_forests(complete_lines.filter(F.col("side") == "train"), names)
    if forests:
        forests.save(spark, f"{output}/pipelines")
        complete_lines = TrainedForests.load(spark, f"{output}/pipelines").predict(
            complete_lines, names
        )
    all_lines = complete_lines.unionByName(
        lines.filter(~is_complete()), allowMissingColumns=True
    )
    return all_lines.withColumnRenamed("rul_pred", "predicted_hours")
