"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.queries.plain_sql import build_plain_sql
from martwright.sources.schemas import TABLE_SCHEMAS


def get_shared_tables_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark DDL schema. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame. Trailing columns omitted from a tuple are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every input table as Parquet. Tables with no rows given are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    ntz_columns = {
        name: df[name].cast("timestamp_ntz")
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return sort_rows(df.withColumns(ntz_columns).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float columns, then their float columns, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, None if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order, with a float tolerance of 1e-9."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_sorted_rows(result_df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_expected_schema(query_name: str, result_df: DataFrame) -> None:
    """Assert that the result's column names and types match the query's entry in result_columns.toml."""
    expected_ddl = tomllib.loads(
        Path(__file__).with_name("result_columns.toml").read_text()
    )[query_name]
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(expected_ddl)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named query's reference SQL in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(build_plain_sql(query_name)).fetchall()
