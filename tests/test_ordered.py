"""Chunked window operations match a plain window function, regardless of chunk boundaries."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at
from tests.compare import assert_tables_equal, collect_sorted_rows
from wearwatch.operators.ordered import (
    CHUNK,
    IS_LOOKBACK,
    OrderedRows,
    highest,
    last_non_null,
    with_row_number,
    previous,
    row_count,
    total,
)
from wearwatch.operators.rows import explode_range
from wearwatch.sources.tables import create_small_dataframe

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "", "busy", "busy", "泵"]),
        st.none() | st.integers(0, 5),
        st.none() | st.integers(-9, 9),
    ),
    max_size=60,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=ROWS_STRATEGY,
    chunks=st.sampled_from([1, 3, 7, 100]),
    keys=st.sampled_from([[], ["key"]]),
)
def test_look_back_matches_plain_window(spark, rows, chunks, keys):
    df = create_small_dataframe(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        "key string, time int, value bigint, id int",
    )
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    chunked = OrderedRows.of(df, keys, ["time", "id"], chunks).look_back(
        rows=row_count(),
        total=total(value),
        highest=highest(value),
        known=last_non_null(value),
        previous=previous(value),
    )
    expected_df = df.withColumns(
        {
            "rows": F.count("*").over(preceding_window),
            "total": F.zeroifnull(F.sum(value).over(preceding_window)),
            "highest": F.max(value).over(preceding_window),
            "known": F.last(value, ignorenulls=True).over(preceding_window),
            "previous": F.lag(value).over(window),
        }
    )
    assert_tables_equal(chunked.rows, expected_df)


def test_skewed_keys_and_timestamps_are_balanced_across_chunks(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", "if(id % 2 = 0, 0, id) AS time"
    )
    chunk_sizes_df = (
        OrderedRows.of(df, ["key"], ["time", "id"], chunks=20)
        .chunked.groupBy(CHUNK)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 2 * 60_000 / 20


@pytest.mark.parametrize("chunks", [2, 5, 40])
def test_each_chunk_includes_required_lookback_rows(spark, chunks):
    df = spark.range(40).selectExpr("int(id >= 30) AS key", "id")
    ordered = OrderedRows.of(df, ["key"], ["id"], chunks)
    preceding_ids = F.collect_list("id").over(ordered.window.rowsBetween(-4, -1))
    result_df = (
        ordered.with_lead_in(4)
        .withColumn("before", preceding_ids)
        .filter(~F.col(IS_LOOKBACK))
    )
    assert collect_sorted_rows(result_df, "id", "before") == [
        (n, list(range(max(n - 4, 30 * (n >= 30)), n))) for n in range(40)
    ]


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        ("double", [None, -math.inf, -1e-300, 0.1, 0.1 + 2e-17, math.inf, math.nan]),
        ("string", [None, "", " ", '"', "\\", "a", "Ａ", "😀"]),
        (
            "timestamp",
            [None, at(days=-30_000), at(), at(microseconds=1), at(microseconds=2)],
        ),
    ],
)
def test_row_number_follows_sort_order_for_edge_case_values(spark, kind, ascending):
    df = create_small_dataframe(
        spark,
        reversed(list(enumerate(ascending, start=1))),
        f"expected bigint, value {kind}",
    )
    assert all(
        expected == rank
        for expected, rank in collect_sorted_rows(
            with_row_number(df, ["value"], "rank"), "expected", "rank"
        )
    )


def test_explode_range_emits_all_values_and_skips_empty_ranges(spark):
    ranges_df = create_small_dataframe(
        spark,
        [("long", -5, 10_000), ("one", 3, 3), ("none", 4, 3)],
        "name string, low long, high long",
    )
    exploded_df = explode_range(ranges_df, "n", F.col("low"), F.col("high"))
    stats_df = exploded_df.groupBy("name").agg(
        F.min("n"), F.max("n"), F.count("*"), F.count_distinct("n")
    )
    assert collect_sorted_rows(stats_df) == [
        ("long", -5, 10_000, 10_006, 10_006),
        ("one", 3, 3, 1, 1),
    ]
