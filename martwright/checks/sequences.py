"""Monotonicity checks on ordered values, within groups of any size or across the whole table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.checks.base import (
    Check,
    Expression,
    QueryCheck,
    group_keys,
    kind,
    parse_expression,
)
from martwright.operators.ordering import Descending, SortKey, with_previous


def _sequence_check(
    compare: Callable[[Column, Column], Column],
    tiebreaker: SortKey,
    column_name: Expression,
    sort_column: Expression | None,
    group_by: Sequence[Expression] | None,
    row_condition: Expression | None,
) -> Check:
    keys = group_keys(group_by)
    sort_value = parse_expression(column_name if sort_column is None else sort_column)

    def add_lag_columns(df: DataFrame) -> DataFrame:
        values_df = df.select(
            *keys.values(),
            sort_value.alias("sort_value"),
            parse_expression(column_name).alias("value"),
        )
        return with_previous(values_df, ["sort_value", tiebreaker], list(keys)).select(
            *values_df.columns,
            col("previous.sort_value").alias("previous_sort_value"),
            col("previous.value").alias("previous_value"),
        )

    return QueryCheck(
        add_lag_columns, compare(col("value"), col("previous_value")), row_condition
    )


@kind
def expect_column_values_to_be_increasing(
    column_name: Expression,
    sort_column: Expression | None = None,
    *,
    strictly: bool = True,
    group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """Expect `value` > `previous_value` when ordered by `sort_column`, or >= if `strictly` is false.

    Ties in the sort order are broken by ascending value. Comparisons involving a null pass.
    """
    compare = operator.gt if strictly else operator.ge
    return _sequence_check(
        compare, "value", column_name, sort_column, group_by, row_condition
    )


@kind
def expect_column_values_to_be_decreasing(
    column_name: Expression,
    sort_column: Expression | None = None,
    *,
    strictly: bool = True,
    group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """Expect `value` < `previous_value` when ordered by `sort_column`, or <= if `strictly` is false.

    Ties in the sort order are broken by descending value. Comparisons involving a null pass.
    """
    compare = operator.lt if strictly else operator.le
    return _sequence_check(
        compare, Descending("value"), column_name, sort_column, group_by, row_condition
    )
