"""Test that every query with a plain SQL definition returns the same rows as that SQL does in DuckDB."""

from pathlib import Path

import pytest

from martwright import queries
from martwright.cli import discover_queries
from martwright.queries.plain_sql import build_plain_sql
from tests.support import (
    assert_expected_schema,
    assert_same_rows,
    connect_duckdb,
    get_shared_tables_dir,
)

QUERIES = discover_queries()
SQL_QUERY_NAMES = sorted(
    {path.stem for path in Path(queries.__path__[0]).glob("*/*.sql")} & set(QUERIES)
)


def assert_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(build_plain_sql(name))
    assert result_df.columns == expected.columns
    assert_expected_schema(name, result_df)
    assert_same_rows(result_df, expected.fetchall())
    return result_df


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_shared_tables_without_cross_joins_or_python_udfs(spark, name):
    result_df = assert_matches_sql(spark, name, get_shared_tables_dir("sf0.01"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_dirty_data(spark, damaged_tables, name):
    assert_matches_sql(spark, name, damaged_tables)
