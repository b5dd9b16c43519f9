"""Helpers for comparing DataFrames with each other and with reference SQL results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source_path = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source_path}')"
            )
        return pa.table(connection.sql(query))


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    left, right = _in_order(left), _in_order(right)
    for name in left.schema.names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{name}: {next(pair for pair in row_pairs if pair[0][name] != pair[1][name])}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _in_order(table: pa.Table) -> pa.Table:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_columns + float_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
