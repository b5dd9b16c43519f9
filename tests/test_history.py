"""Tests for log preparation (number parsing, labels, runs, sampling and profiling) on hand-computed cases."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_log_line,
    make_hourly_log_df,
    make_raw_log_df,
    make_timestamp_text,
)
from tests.compare import assert_tables_equal, collect_sorted_rows
from wearwatch.functions.numbers import parse_numbers
from wearwatch.operators import profile, runs
from wearwatch.operators.history import (
    clean_lines,
    filter_complete_lines,
    to_prepared_table,
    with_runs,
)
from wearwatch.operators.sampling import sample_lines, split
from wearwatch.plans import inputs
from wearwatch.schema import FAILURE, HOURS
from wearwatch.sources.tables import create_small_dataframe


@pytest.mark.parametrize("max_listed", [0, 100])
def test_assigns_runs_and_labels(spark, max_listed):
    lines_df = with_runs(
        clean_lines(
            make_hourly_log_df(spark, [24, 23.9996, 2, 3, 4.5, None, 200, 300])
        ),
        max_listed=max_listed,
    )
    assert collect_sorted_rows(lines_df, "line_no", HOURS, "machine_id", FAILURE) == [
        (1, 24.0, "M1", 0),
        (2, 24.0, "M1", 1),
        (3, 2.0, "M1", 1),
        (4, 3.0, "M1", 1),
        (5, 4.5, "M2", 1),
        (6, None, "M2", 0),
        (7, 200.0, "M2", 0),
        (8, 300.0, "M3", 0),
    ]


def test_runs_are_unchanged_when_resets_exceed_max_listed(spark, awkward):
    lines_df = inputs.load_lines(spark, awkward)
    assert_tables_equal(
        to_prepared_table(with_runs(lines_df, max_listed=2)),
        to_prepared_table(with_runs(lines_df)),
    )


def test_log_is_ordered_by_raw_timestamp_then_line_number(spark):
    timestamps = {
        1: "None",
        2: make_timestamp_text(),
        3: None,
        4: f" {make_timestamp_text(days=9)}",
        5: make_timestamp_text(),
    }
    lines_df = clean_lines(
        make_raw_log_df(
            spark,
            [
                make_log_line(line_no, ts_text, line_no)
                for line_no, ts_text in timestamps.items()
            ],
        )
    )
    assert [
        rul
        for _, rul in collect_sorted_rows(runs.rul_curves(lines_df), "row_pos", "rul")
    ] == [3, 4, 2, 5, 1]


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    valid_cases = {
        " 2.5 ": 2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "2.26E+01": 22.6,
        "1.0005": 1.001,
        "-1.0005": -1.001,
        "1e300": 1e300,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "1f",
        "0x1p3",
        "\t4",
        "4\n",
        "1 2",
        "e",
        ".",
        "٣",
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(n, None, cell, sensor_50=cell)
            for n, cell in enumerate(expected)
        ],
    )
    parsed_rows = collect_sorted_rows(clean_lines(raw_df), "line_no", "sensors", HOURS)
    assert (
        [sensors[-1] for _, sensors, _ in parsed_rows]
        == [hours for *_, hours in parsed_rows]
        == list(expected.values())
    )


def test_numbers_parse_identically_in_numeric_and_mixed_rows(spark):
    rng = random.Random(1)
    cells = [
        "".join(rng.choices("0123456789555000..+- ", k=rng.randrange(16)))
        for _ in range(3_000)
    ]
    cells += [f"{rng.randrange(-(10**9), 10**9) / 1_000:.3f}5" for _ in range(1_000)]
    cells_df = create_small_dataframe(spark, zip(cells), "cell string")
    for decimals in (None, 3):
        numeric_result, mixed_result = (
            parse_numbers(F.array("cell", F.lit(other_cell)), decimals)[0]
            for other_cell in ("1", "n/a")
        )
        assert cells_df.filter(~numeric_result.eqNullSafe(mixed_result)).isEmpty()


def test_complete_lines_require_numeric_values_but_not_timestamp(spark):
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(1, None, 5),
            make_log_line(2, "t", None),
            make_log_line(3, "t", 5, sensor_16="n/a"),
        ],
    )
    assert collect_sorted_rows(
        filter_complete_lines(clean_lines(raw_df)), "line_no"
    ) == [(1,)]


@pytest.mark.parametrize("size", [1, 40, 5_000])
def test_sample_takes_first_lines_in_hash_order(spark, size):
    sorted_line_nos = sorted(
        range(2_000),
        key=lambda line_no: hashlib.md5(f"cap:{line_no}".encode()).hexdigest(),
    )
    sample_df = sample_lines(spark.range(2_000).toDF("line_no"), size)
    assert collect_sorted_rows(sample_df, "pick_rank", "line_no") == list(
        enumerate(sorted_line_nos[:size], start=1)
    )


def test_train_test_split_is_complete_disjoint_and_about_80_20(spark):
    train_rows, test_rows = (
        set(collect_sorted_rows(split_df))
        for split_df in split(spark.range(5_000).toDF("line_no"))
    )
    assert not train_rows & test_rows and len(train_rows | test_rows) == 5_000
    assert len(test_rows) == pytest.approx(1_000, rel=0.1)


def test_skewness_uses_population_formula_and_flags_only_positive_skew(spark):
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(
                n, None, n, sensor_00=str(n), sensor_01=str(-n), sensor_02=None
            )
            for n in (1, 2, 3, 10)
        ],
    )
    assert collect_sorted_rows(profile.skewness(clean_lines(raw_df)))[:4] == [
        ("sensor_00", 4, pytest.approx(1.018234), True),
        ("sensor_01", 4, pytest.approx(-1.018234), False),
        ("sensor_02", 0, None, False),
        ("sensor_03", 4, None, False),
    ]
