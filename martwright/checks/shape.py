"""Schema checks. They scan no rows, and compare column names and types case-insensitively."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from martwright.checks.base import Check, Findings, Verdict, kind
from martwright.operators.frames import create_literal_df

# Common SQL warehouse aliases for Spark types, accepted alongside Spark's own type names.
TYPE_ALIASES = {
    "string": ("text", "varchar"),
    "long": ("int64",),
    "decimal": ("numeric",),
    "double": ("float", "float64"),
    "boolean": ("bool",),
    "timestamp_ntz": ("datetime",),
}

Columns = dict[str, DataType]


@dataclass(frozen=True, eq=False)
class SchemaCheck(Check):
    """A schema check. `problems` takes column types keyed by lowercase name and returns one message per failure."""

    problems: Callable[[Columns], list[str]]

    def tally(self, df: DataFrame) -> Column:
        return lit(len(self._problems_of(df)))

    @classmethod
    def examine(cls, df: DataFrame, checks: Sequence[Self]) -> Findings:
        rows = [{"problem": error} for error in checks[0]._problems_of(df)]
        errors_df = create_literal_df(df.sparkSession, rows, "problem string")
        return Findings(errors_df, ["*"], [Verdict(lit(True)) for _ in checks])

    def _problems_of(self, df: DataFrame) -> list[str]:
        return self.problems(
            {field.name.lower(): field.dataType for field in df.schema}
        )


def _lowercase_names(names: Sequence[str]) -> list[str]:
    return [name.lower() for name in names]


def _type_names(data_type: DataType) -> set[str]:
    return {
        data_type.simpleString(),
        data_type.typeName(),
        *TYPE_ALIASES.get(data_type.typeName(), ()),
    }


def _missing_column_errors(columns: Columns, required: Sequence[str]) -> list[str]:
    return [
        f"{name} is missing"
        for name in sorted(set(_lowercase_names(required)) - set(columns))
    ]


@kind
def expect_column_values_to_be_in_type_list(
    column_name: str, column_type_list: Sequence[str]
) -> SchemaCheck:
    """Expect the column to have one of the given types. A missing column passes; see `expect_column_to_exist`."""

    def find_errors(columns: Columns) -> list[str]:
        data_type = columns.get(column_name.lower())
        if data_type is None or _type_names(data_type).intersection(
            _lowercase_names(column_type_list)
        ):
            return []
        return [
            f"{column_name} is {data_type.simpleString()}, not {' or '.join(column_type_list)}"
        ]

    return SchemaCheck(find_errors)


@kind
def expect_column_values_to_be_of_type(
    column_name: str, column_type: str
) -> SchemaCheck:
    """Expect the column to have the given type. A missing column passes; see `expect_column_to_exist`."""
    return expect_column_values_to_be_in_type_list(column_name, [column_type])


@kind
def expect_column_to_exist(
    column_name: str, column_index: int | None = None
) -> SchemaCheck:
    """Expect the column to exist, at the 1-based position `column_index` if given."""

    def find_errors(columns: Columns) -> list[str]:
        if column_index is None or column_name.lower() not in columns:
            return _missing_column_errors(columns, [column_name])
        position = list(columns).index(column_name.lower()) + 1
        return (
            []
            if position == column_index
            else [f"{column_name} is column {position}, not {column_index}"]
        )

    return SchemaCheck(find_errors)


@kind
def expect_table_column_count_to_be_between(
    min_value: int | None = None, max_value: int | None = None
) -> SchemaCheck:
    """Expect the column count to be within the bounds, inclusive."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")

    def find_errors(columns: Columns) -> list[str]:
        if min_value is not None and len(columns) < min_value:
            return [f"{len(columns)} columns are fewer than {min_value}"]
        if max_value is not None and len(columns) > max_value:
            return [f"{len(columns)} columns are more than {max_value}"]
        return []

    return SchemaCheck(find_errors)


@kind
def expect_table_column_count_to_equal(value: int) -> SchemaCheck:
    """Expect exactly `value` columns."""
    return expect_table_column_count_to_be_between(value, value)


@kind
def expect_table_column_count_to_equal_other_table(
    compare_model: DataFrame,
) -> SchemaCheck:
    """Expect the same column count as `compare_model`."""
    return expect_table_column_count_to_equal(len(compare_model.columns))


@kind
def expect_table_columns_to_contain_set(column_list: Sequence[str]) -> SchemaCheck:
    """Expect every listed column to exist."""
    return SchemaCheck(lambda columns: _missing_column_errors(columns, column_list))


@kind
def expect_table_columns_to_not_contain_set(column_list: Sequence[str]) -> SchemaCheck:
    """Expect none of the listed columns to exist."""
    forbidden = _lowercase_names(column_list)
    return SchemaCheck(
        lambda columns: [
            f"{name} is forbidden" for name in columns if name in forbidden
        ]
    )


@kind
def expect_table_columns_to_match_set(column_list: Sequence[str]) -> SchemaCheck:
    """Expect exactly the listed columns, in any order."""
    expected = _lowercase_names(column_list)

    def find_errors(columns: Columns) -> list[str]:
        return _missing_column_errors(columns, expected) + [
            f"{name} is not listed" for name in columns if name not in expected
        ]

    return SchemaCheck(find_errors)


@kind
def expect_table_columns_to_match_ordered_list(
    column_list: Sequence[str],
) -> SchemaCheck:
    """Expect exactly the listed columns, in order. A misplaced column fails at its expected and actual positions."""
    expected = set(enumerate(_lowercase_names(column_list), 1))

    def find_errors(columns: Columns) -> list[str]:
        actual = set(enumerate(columns, 1))
        return [
            f"column {position} {'should be' if (position, name) in expected else 'is'} {name}"
            for position, name in sorted(actual ^ expected)
        ]

    return SchemaCheck(find_errors)
