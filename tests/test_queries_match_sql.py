"""Every query with a SQL equivalent returns the same result as its SQL statement."""

import pytest

from tests.compare import assert_tables_equal, run_sql
from wearwatch.plans.catalog import QUERIES
from wearwatch.plans.sql import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize("data", ["sample_data", "awkward", "no_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_statement(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )
