"""Row-level value checks: nulls, ranges, set membership and cross-column comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, array_distinct, size

from martwright.checks.base import (
    Expression,
    RowCheck,
    between,
    is_in,
    kind,
    parse_expression,
)
from martwright.functions.columns import all_of, any_of, literal


def should_check_row(
    columns: Sequence[Column], ignore_row_if: str, row_condition: Expression | None
) -> Column:
    """Build the row filter for a multi-column check from `row_condition` and the `ignore_row_if` null policy."""
    combiners = {"all_values_are_missing": any_of, "any_value_is_missing": all_of}
    if ignore_row_if not in combiners:
        raise ValueError(
            f"ignore_row_if must be one of {', '.join(combiners)}; got {ignore_row_if!r}"
        )
    if not columns:
        raise ValueError("column_list must not be empty")
    has_values = combiners[ignore_row_if](column.isNotNull() for column in columns)
    return (
        has_values
        if row_condition is None
        else parse_expression(row_condition) & has_values
    )


@kind
def expect_column_values_to_be_null(
    column_name: Expression, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values to be null."""
    return RowCheck(parse_expression(column_name).isNull(), row_condition)


@kind
def expect_column_values_to_not_be_null(
    column_name: Expression, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values to be non-null. Empty strings are not treated as null."""
    return RowCheck(parse_expression(column_name).isNotNull(), row_condition)


@kind
def not_null(
    column_name: Expression, row_condition: Expression | None = None
) -> RowCheck:
    """Alias for `expect_column_values_to_not_be_null`."""
    return expect_column_values_to_not_be_null(column_name, row_condition)


@kind
def expect_column_values_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    *,
    strictly: bool = False,
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to be within the bounds."""
    return RowCheck(
        between(min_value, max_value, strictly)(parse_expression(column_name)),
        row_condition,
    )


@kind
def expect_column_values_to_be_in_set(
    column_name: Expression,
    value_set: Sequence[Any],
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to be in `value_set`. Nulls never match, so they fail."""
    return RowCheck(is_in(parse_expression(column_name), value_set), row_condition)


@kind
def expect_column_values_to_not_be_in_set(
    column_name: Expression,
    value_set: Sequence[Any],
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values not to be in `value_set`."""
    return RowCheck(~is_in(parse_expression(column_name), value_set), row_condition)


@kind
def expect_column_pair_values_A_to_be_greater_than_B(
    column_A: Expression,
    column_B: Expression,
    or_equal: bool = False,
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect `column_A` > `column_B`, or >= if `or_equal` is true."""
    col_a = parse_expression(column_A)
    col_b = parse_expression(column_B)
    return RowCheck(col_a >= col_b if or_equal else col_a > col_b, row_condition)


@kind
def expect_column_pair_values_to_be_equal(
    column_A: Expression, column_B: Expression, row_condition: Expression | None = None
) -> RowCheck:
    """Expect the two columns to be equal where both are non-null."""
    return RowCheck(
        parse_expression(column_A) == parse_expression(column_B), row_condition
    )


@kind
def expect_column_pair_values_to_be_in_set(
    column_A: Expression,
    column_B: Expression,
    value_pairs_set: Sequence[Sequence[Any]],
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect each pair of values to be in `value_pairs_set`. A null in either column acts as a wildcard."""
    if any(len(pair) != 2 for pair in value_pairs_set):
        raise ValueError("every entry of value_pairs_set must have exactly two values")
    col_a = parse_expression(column_A)
    col_b = parse_expression(column_B)
    return RowCheck(
        any_of(
            (col_a == literal(a)) & (col_b == literal(b)) for a, b in value_pairs_set
        ),
        row_condition,
    )


@kind
def expect_select_column_values_to_be_unique_within_record(
    column_list: Sequence[Expression],
    ignore_row_if: str = "all_values_are_missing",
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect `distinct_values` to equal the number of listed columns, so a checked row containing a null fails."""
    columns = [parse_expression(column) for column in column_list]
    distinct_count = size(array_distinct(array_compact(array(*columns))))
    return RowCheck(
        distinct_count == len(columns),
        should_check_row(columns, ignore_row_if, row_condition),
        {"distinct_values": distinct_count},
    )
