"""Read the rig's CSV exports and write the prepared history as CSV.

An export is either a single file or a `file_name=<name>` partition folder of part files, ordered by name.
Exports are read as text lines because Spark's CSV reader cannot expose each file's own header, and a single
oversized line makes it fail the whole load.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.schema import SENSORS
from wearwatch.session import settings_changed
from wearwatch.sources import files
from wearwatch.sources.tables import create_small_dataframe

# Header names vary between exports, so fields are mapped to columns by position.
EXPORT_COLUMNS = ("source_index", "ts_text", *SENSORS, "rul")
EXPORT_ORDER = ("file_name", "block", "row")

_STANDARD_WIDTH = range(len(EXPORT_COLUMNS), len(EXPORT_COLUMNS) + 1)
_PARTITION_DIR_PREFIX = "file_name="
_HIDDEN_FILE_PATTERN = re.compile(r"^[._]|\._COPYING_$")
_MAX_CONCURRENT_HEADER_READS = 16
_MAX_HEADER_LENGTH = 2**20
_IDS_PER_TASK = 2**33

# Matches a comma and the field after it. In quoted fields, commas are literal and quotes are escaped by doubling.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTE_PATTERN = r'^"|"\z|"(")'


def read_headers(
    spark: SparkSession, folder: str, allowed_widths: range = _STANDARD_WIDTH
) -> DataFrame:
    """Validate headers and return one row per export with `file_name`, `header_fields`, `problem` and `accepted`.

    Positional mapping would mislabel every sensor after a missing or extra column, so a file is accepted
    only if its header's field count is in `allowed_widths`. Empty files and hidden files that Spark would
    silently skip are also rejected. Only the first line of each file is read.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        entries = [name for name in files.children(spark, folder) if name != "_SUCCESS"]
        header_rows = pool.map(partial(_read_header, spark, folder), entries)
        headers = create_small_dataframe(
            spark,
            header_rows,
            "file_name string, first_piece string, header string, problem string",
        )
    field_count = F.array_size(_fields(F.col("header")))
    reject_reason = F.coalesce(
        "problem",
        F.when(
            ~field_count.between(allowed_widths[0], allowed_widths[-1]), "wrong_width"
        ),
    )
    return headers.select(
        "file_name",
        field_count.alias("header_fields"),
        "first_piece",
        reject_reason.alias("problem"),
        reject_reason.isNull().alias("accepted"),
    )


@contextmanager
def reading_lines(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of each `line` with its `file_name`, input split (`block`) and index in it (`place`).

    The zero-based index is valid only while each task reads a single split, so materialize the result
    inside the `with` block.
    """
    # Spark percent-encodes file names. Escape literal plus signs so they are not decoded as spaces.
    part_file = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    if files.has_glob_match(spark, folder, f"{_PARTITION_DIR_PREFIX}*"):
        text_df = spark.read.schema("value string, file_name string").text(folder)
        export_name = F.col("file_name")
    else:
        text_df = spark.read.text(folder)
        export_name = part_file
    input_split = F.struct(
        part_file.alias("piece"), F.col("_metadata.file_block_start").alias("start")
    )
    lines = text_df.select(
        export_name.alias("file_name"),
        input_split.alias("block"),
        F.col("value").alias("line"),
    )
    one_split_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    with settings_changed(spark, one_split_per_task):
        yield lines.withColumn("place", F.monotonically_increasing_id() % _IDS_PER_TASK)


def parse_data_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data lines of accepted exports into a `fields` array, unquoted but not trimmed.

    Lines containing only spaces are skipped, and empty fields become null. `block` and `row` define the
    line order of an export; `row` is consecutive within a block.
    """
    non_blank_lines = lines.filter(F.ltrim("line") != "").withColumn(
        "row", F.monotonically_increasing_id()
    )
    is_header = (
        (F.col("block.piece") == F.col("first_piece"))
        & (F.col("block.start") == 0)
        & (F.col("place") == 0)
    )
    data_lines = non_blank_lines.join(headers.filter("accepted"), "file_name").filter(
        ~is_header
    )
    return data_lines.withColumn(
        "fields",
        F.transform(_fields(F.col("line")), lambda field: F.when(field != "", field)),
    )


def parse_export_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Map the output of `parse_data_fields` to `EXPORT_COLUMNS`. Missing fields are null; extra ones are ignored."""
    column_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(EXPORT_COLUMNS)
    )
    return parse_data_fields(lines, headers).selectExpr(*EXPORT_ORDER, *column_exprs)


def export_csv(df: DataFrame, path: str, file_count: int | None = None) -> None:
    """Write CSV with a header in every file. Fails without writing if the path exists."""
    writer = (df.repartition(file_count) if file_count else df).write
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        return F.when(
            field.startswith('"'), F.regexp_replace(field, _QUOTE_PATTERN, "$1")
        ).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        unquote_field,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def _read_header(
    spark: SparkSession, folder: str, entry: str
) -> tuple[str, str | None, str | None, str | None]:
    """Return an export's name, the part file containing its header, the header line and any rejection reason."""
    export_name, part_files = entry, [entry]
    if entry.startswith(_PARTITION_DIR_PREFIX):
        export_name, folder = (
            unquote(entry.removeprefix(_PARTITION_DIR_PREFIX)),
            f"{folder}/{entry}",
        )
        part_files = sorted(
            name
            for name in files.children(spark, folder)
            if not _HIDDEN_FILE_PATTERN.search(name)
        )
    elif _HIDDEN_FILE_PATTERN.search(entry):
        return export_name, None, None, "hidden_name"
    elif not files.is_file(spark, f"{folder}/{entry}"):
        return export_name, None, None, "not_a_file"
    for part_file in part_files:
        header = files.first_line(spark, f"{folder}/{part_file}", _MAX_HEADER_LENGTH)
        if header is not None:
            return export_name, part_file, header, None
    return export_name, None, None, "empty"
