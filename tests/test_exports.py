"""Tests for ingesting the rig's CSV exports and exporting the prepared log. The malformed files are synthetic."""

import csv
import gzip
import itertools
import random
from pathlib import Path

import pytest

from tests.builders import (
    make_log_line,
    make_hourly_log_df,
    make_raw_log_df,
    make_timestamp_text,
)
from tests.compare import collect_sorted_rows
from wearwatch.jobs.history import (
    summarise_additions_by_run,
    append_exports,
    export_prepared,
    ingest_exports,
    read_log,
    store_prepared,
)
from wearwatch.schema import FAILURE, HOURS, SENSORS
from wearwatch.session import settings_changed
from wearwatch.sources.csv_files import read_headers, reading_lines, parse_export_lines
from wearwatch.sources.tables import SnapshotTable

HEADER = ",".join(["", "timestamp", *SENSORS, "rul"])


def make_csv_line(
    index: object, ts_text: str, rul: object, first_sensor: str = "1"
) -> str:
    return ",".join([str(index), ts_text, first_sensor, *["1"] * 49, str(rul)])


def write_exports(
    export_dir: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    export_dir.mkdir()
    for name, lines in files.items():
        (export_dir / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(export_dir)


def test_files_are_validated_by_header_field_count(spark, tmp_path):
    line = make_csv_line(0, "t", 5)
    quoted_header = ",".join(
        ["", "time", *(f'"Channel ""{n}"", raw"' for n in range(50)), "hours"]
    )
    files = {
        "plain.csv": [HEADER, line],
        "ü 100%+.csv": [quoted_header, line],
        "narrow.csv": [HEADER.removesuffix(",rul"), line],
        "wide.csv": [HEADER + ",spare", line],
        "blank.csv": ["", HEADER, line],
    }
    staged_df = ingest_exports(
        spark, write_exports(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_sorted_rows(staged_df, "file_name") == [
        ("plain.csv",),
        ("ü 100%+.csv",),
    ]
    rejected_df = (
        SnapshotTable(spark, str(tmp_path / "out" / "files"))
        .read()
        .filter("NOT accepted")
    )
    assert collect_sorted_rows(rejected_df, "file_name", "header_fields") == [
        ("blank.csv", 1),
        ("narrow.csv", 52),
        ("wide.csv", 54),
    ]


def test_unreadable_files_are_reported(spark, tmp_path):
    lines = [HEADER, make_csv_line(0, "t", 5)]
    export_dir = write_exports(
        tmp_path / "in",
        {"_b.csv": lines, ".c.csv": lines, "empty.csv": [], "_SUCCESS": []},
    )
    Path(export_dir, "a.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode("utf-8-sig"))
    )
    assert collect_sorted_rows(
        ingest_exports(spark, export_dir, str(tmp_path / "out")), "file_name", "rul"
    ) == [("a.csv.gz", "5")]
    report_df = SnapshotTable(spark, str(tmp_path / "out" / "files")).read()
    assert collect_sorted_rows(report_df, "file_name", "accepted", "problem") == [
        (".c.csv", False, "hidden_name"),
        ("_b.csv", False, "hidden_name"),
        ("a.csv.gz", True, None),
        ("empty.csv", False, "empty"),
    ]


def test_parsing_uses_single_scan_and_no_python_udfs(spark, tmp_path, capsys):
    export_dir = write_exports(tmp_path / "in", {"a.csv": [HEADER]})
    with reading_lines(spark, export_dir) as lines_df:
        parse_export_lines(lines_df, read_headers(spark, export_dir)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan text") == 1
        and "Arrow" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lines_are_staged_as_strings_and_padded_or_truncated_to_schema(
    spark, tmp_path, ending
):
    lines = [
        HEADER,
        make_csv_line(1, '"t"', " 5 ", '"say ""Δ"", twice"'),
        "",
        "   ",
        "\t",
        "2,t",
        make_csv_line(3, '""', "7" + ",8" * 30_000, "C:\\dump"),
        "#4,t",
        HEADER,
    ]
    staged_df = ingest_exports(
        spark,
        write_exports(tmp_path / "in", {"a.csv": lines}, ending),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(
        staged_df, "source_index", "ts_text", "sensor_00", "rul"
    ) == [
        (None, "timestamp", "sensor_00", "rul"),
        ("\t", None, None, None),
        ("#4", "t", None, None),
        ("1", "t", 'say "Δ", twice', " 5 "),
        ("2", "t", None, None),
        ("3", None, "C:\\dump", "7"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, tmp_path, quoting):
    rng = random.Random(5)
    cells = (
        "".join(rng.choices('"",, \t\\#1Δ', k=rng.randrange(5)))
        for _ in itertools.count()
    )
    rows = [[f"{index:03d}", *itertools.islice(cells, 52)] for index in range(200)]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting).writerows(rows)
    staged_df = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(staged_df.drop("file_name")) == [
        tuple(cell or None for cell in row) for row in rows[1:]
    ]


def test_ingest_overwrites_previous_load(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    ingest_exports(
        spark,
        write_exports(
            tmp_path / "old", {"a.csv": [HEADER, make_csv_line(0, "old", 1)]}
        ),
        output_dir,
    )
    new_export_dir = write_exports(
        tmp_path / "new", {"a.csv": [HEADER, make_csv_line(0, "new", 1)]}
    )
    for _ in range(2):
        assert collect_sorted_rows(
            ingest_exports(spark, new_export_dir, output_dir), "ts_text"
        ) == [("new",)]
    assert ingest_exports(
        spark, write_exports(tmp_path / "none", {}), output_dir
    ).isEmpty()


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    files = {
        name: [
            HEADER,
            *(make_csv_line(n, f"{name}{n}", 1) + "\n" * (n % 2) for n in range(300)),
        ]
        for name in "ba"
    }
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        ingest_exports(
            spark, write_exports(tmp_path / "in", files), str(tmp_path / "out")
        )
    expected = list(
        enumerate((f"{name}{n}" for name in "ab" for n in range(300)), start=1)
    )
    assert (
        collect_sorted_rows(
            read_log(spark, str(tmp_path / "out")), "line_no", "ts_text"
        )
        == expected
    )


def test_multipart_export_has_single_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a", "b"):
        part_files = {
            "1": [HEADER, make_csv_line(0, f"{name}0", 1)],
            "2": [make_csv_line(1, f"{name}1", 1), f"2,{name}2"],
        }
        write_exports(tmp_path / "in" / f"file_name={name}.csv", part_files)
    ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = list(enumerate(["a0", "a1", "a2", "b0", "b1", "b2"], start=1))
    assert (
        collect_sorted_rows(
            read_log(spark, str(tmp_path / "out")), "line_no", "ts_text"
        )
        == expected
    )


def test_append_skips_existing_timestamps_and_renumbers_runs(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    # The last two RUL values differ by more than 1 only before rounding.
    store_prepared(make_hourly_log_df(spark, [50, 49, 10.0001, 11.0004]), output_dir)
    late_arriving_ts = make_timestamp_text(minutes=30)
    latest_ts = make_timestamp_text(hours=9)
    files = {
        "a.csv": [
            HEADER,
            make_csv_line(0, make_timestamp_text(), 1),
            make_csv_line(1, "", 1),
            make_csv_line(2, late_arriving_ts, 5),
            make_csv_line(3, late_arriving_ts, 50),
        ],
        "b.csv": [
            HEADER,
            make_csv_line(0, late_arriving_ts, 50),
            make_csv_line(1, latest_ts, 10),
        ],
    }
    export_dir = write_exports(tmp_path / "in", files)
    for _ in range(2):
        prepared_df = append_exports(spark, export_dir, output_dir)
        assert collect_sorted_rows(prepared_df, "line_no") == [
            (n,) for n in range(1, 7)
        ]
        assert collect_sorted_rows(summarise_additions_by_run(prepared_df)) == [
            ("M1", 2, 1, 1, make_timestamp_text(), late_arriving_ts),
            ("M2", 2, 0, 1, make_timestamp_text(hours=1), make_timestamp_text(hours=2)),
            ("M3", 2, 1, 2, make_timestamp_text(hours=3), latest_ts),
        ]
    assert [
        spark.read.parquet(f"{output_dir}/prepared/version={n}/lines").count()
        for n in range(3)
    ] == [4, 2, 0]
    assert collect_sorted_rows(
        store_prepared(make_hourly_log_df(spark, [1]), output_dir),
        "line_no",
        "machine_id",
    ) == [(1, "M1")]


def test_export_prepared_writes_standard_csv_and_never_overwrites(spark, tmp_path):
    raw_df = make_raw_log_df(
        spark, [make_log_line(1, ' a "b", c ', 23.9996, sensor_00="n/a")]
    )
    export_prepared(raw_df, str(tmp_path / "csv"), file_count=1)
    with pytest.raises(FileExistsError):
        export_prepared(make_hourly_log_df(spark, [1]), str(tmp_path / "csv"))
    (csv_path,) = (tmp_path / "csv").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["line_no", "ts_text", *SENSORS, HOURS, "machine_id", FAILURE],
        ["1", ' a "b", c ', "", *["1.0"] * 49, "24.0", "M1", "1.0"],
    ]
