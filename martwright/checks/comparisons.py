"""Reconciliation checks that compare aggregates across two tables or within one table."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from martwright.checks.base import (
    Check,
    Expression,
    Findings,
    Verdict,
    fingerprint,
    group_keys,
    kind,
    parse_expression,
    apply_row_condition,
)
from martwright.functions.money import safe_divide
from martwright.operators.frames import with_summary


@dataclass(frozen=True, eq=False)
class ComparisonOperand:
    """A grouped aggregate over the filtered rows of `table`, or of the checked table if `table` is None."""

    table: DataFrame | None
    expression: Expression
    group_by: Sequence[Expression]
    row_condition: Expression | None

    def values(self, checked_table: DataFrame) -> DataFrame:
        """Return the grouping keys followed by the aggregate column."""
        filtered = apply_row_condition(
            checked_table if self.table is None else self.table, self.row_condition
        )
        return filtered.groupBy(*group_keys(self.group_by).values()).agg(
            parse_expression(self.expression)
        )

    def key(self) -> Hashable:
        """Return a key shared by operands that compute the same aggregate."""
        return fingerprint(
            self.table, self.expression, self.row_condition, *self.group_by
        )


@dataclass(frozen=True, eq=False)
class Comparison(Check):
    """The `difference` between `left_value` and `right_value` must satisfy `holds` in every group."""

    left: ComparisonOperand
    right: ComparisonOperand
    holds: Column

    def pass_key(self) -> Hashable:
        return Comparison, self.left.key(), self.right.key()

    @classmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        keys = list(group_keys(checks[0].left.group_by))
        left = checks[0].left.values(table).toDF(*keys, "left_value")
        right = checks[0].right.values(table).toDF(*keys, "right_value")
        difference = F.abs(zeroifnull("left_value") - zeroifnull("right_value"))
        joined = (
            left.join(right, keys, "full") if keys else with_summary(left, right)
        ).withColumns(
            {
                "difference": difference,
                "relative_difference": safe_divide(difference, "left_value"),
            }
        )
        return Findings(joined, ["*"], [Verdict(~check.holds) for check in checks])


def _exact_literal(number: float) -> Column:
    return lit(number if isinstance(number, int) else Decimal(str(number)))


@kind
def equal_expression(
    expression: Expression,
    compare_model: DataFrame | None = None,
    compare_expression: Expression | None = None,
    *,
    group_by: Sequence[Expression] | None = None,
    compare_group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
    compare_row_condition: Expression | None = None,
    tolerance: float = 0,
    tolerance_percent: float | None = None,
) -> Check:
    """Two aggregates must match within `tolerance` in every group.

    Each `compare_` argument defaults to its left-side counterpart. A group missing from one side is
    treated as 0 on that side, and null join keys never match. `tolerance_percent` overrides `tolerance` with a
    fraction of the left value; groups whose left value is not positive then pass.
    """
    left = ComparisonOperand(None, expression, group_by or (), row_condition)
    right = ComparisonOperand(
        compare_model,
        expression if compare_expression is None else compare_expression,
        compare_group_by or left.group_by,
        row_condition if compare_row_condition is None else compare_row_condition,
    )
    if len(left.group_by) != len(right.group_by):
        raise ValueError("group_by and compare_group_by must be equally long")
    difference = col("difference")
    left_value = col("left_value")
    if tolerance_percent is None:
        return Comparison(left, right, difference <= _exact_literal(tolerance))
    return Comparison(
        left,
        right,
        (left_value <= 0)
        | (difference <= left_value * _exact_literal(tolerance_percent)),
    )


@kind
def expect_column_distinct_count_to_equal_other_table(
    column_name: Expression,
    compare_model: DataFrame | None = None,
    compare_column_name: Expression | None = None,
    row_condition: Expression | None = None,
    compare_row_condition: Expression | None = None,
) -> Check:
    """Two columns must have the same number of distinct non-null values. They may be in the same table."""
    other_column = column_name if compare_column_name is None else compare_column_name
    return equal_expression(
        count_distinct(parse_expression(column_name)),
        compare_model,
        count_distinct(parse_expression(other_column)),
        row_condition=row_condition,
        compare_row_condition=compare_row_condition,
    )


@kind
def expect_table_row_count_to_equal_other_table(
    compare_model: DataFrame,
    factor: float = 1,
    row_condition: Expression | None = None,
    compare_row_condition: Expression | None = None,
) -> Check:
    """The row count must equal the row count of `compare_model` multiplied by `factor`."""
    return equal_expression(
        count("*"),
        compare_model,
        count("*") * _exact_literal(factor),
        row_condition=row_condition,
        compare_row_condition=compare_row_condition,
    )


@kind
def expect_table_row_count_to_equal_other_table_times_factor(
    compare_model: DataFrame,
    factor: float,
    row_condition: Expression | None = None,
    compare_row_condition: Expression | None = None,
) -> Check:
    """Same as `expect_table_row_count_to_equal_other_table`, but `factor` is required."""
    return expect_table_row_count_to_equal_other_table(
        compare_model, factor, row_condition, compare_row_condition
    )
