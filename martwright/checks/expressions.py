"""Checks on arbitrary SQL expressions, evaluated per row, per group or over the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from martwright.checks.base import (
    AggregateCheck,
    Check,
    Expression,
    QueryCheck,
    between,
    group_keys,
    kind,
    parse_expression,
)


@kind
def expression_is_true(
    expression: Expression,
    test_condition: str = "= true",
    group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """The expression followed by `test_condition`, such as `> 0` or `IS NOT NULL`, must not be false."""
    observed = parse_expression(expression).alias("observed")

    def evaluate_expression(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*group_keys(group_by).values()).agg(observed)
            if group_by
            else df.select(observed)
        )

    return QueryCheck(
        evaluate_expression, expr(f"observed {test_condition}"), row_condition
    )


@kind
def expression_between(
    expression: Expression,
    min_value: Any = None,
    max_value: Any = None,
    *,
    strictly: bool = False,
    group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """The expression must lie within the bounds."""
    observed = parse_expression(expression)
    in_range = between(min_value, max_value, strictly)
    if group_by:
        return AggregateCheck(observed, in_range, group_by, row_condition)
    return QueryCheck(
        lambda df: df.select(observed.alias("observed")),
        in_range(col("observed")),
        row_condition,
    )
