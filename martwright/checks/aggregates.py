"""Checks on aggregate statistics, per table or per `group_by` group. Null keys form one group."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, Self, TypedDict, Unpack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_samp,
    try_divide,
)

from martwright.checks.base import (
    STATISTIC_PLACES,
    AggregateCheck,
    Check,
    Condition,
    Expression,
    Findings,
    Verdict,
    between,
    fingerprint,
    group_keys,
    kind,
    parse_expression,
    apply_row_condition,
)
from martwright.operators.quantiles import approx_quantiles, compute_exact_quantiles


class Scope(TypedDict, total=False):
    """Optional grouping keys and row filter for a check."""

    group_by: Sequence[Expression] | None
    row_condition: Expression | None


class RangeScope(Scope, total=False):
    """A `Scope` with a `strictly` flag that makes the bounds exclusive."""

    strictly: bool


@dataclass(frozen=True, eq=False)
class QuantileCheck(Check):
    """An exact, interpolated quantile must satisfy `holds`. All quantiles of a column share one ranking."""

    column_name: Expression
    quantile: float
    holds: Condition
    group_by: Sequence[Expression] | None = None
    row_condition: Expression | None = None

    def pass_key(self) -> Hashable:
        return QuantileCheck, fingerprint(
            self.column_name, self.row_condition, *(self.group_by or ())
        )

    @classmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        first_check = checks[0]
        keys = group_keys(first_check.group_by)
        values = apply_row_condition(table, first_check.row_condition).select(
            *keys.values(), parse_expression(first_check.column_name).alias("_value")
        )
        group_quantiles = compute_exact_quantiles(
            values, "_value", [check.quantile for check in checks], list(keys)
        )
        observed = [col("quantiles")[index] for index in range(len(checks))]
        outcomes = [
            Verdict(~check.holds(value), {"observed": value})
            for check, value in zip(checks, observed)
        ]
        return Findings(group_quantiles, list(keys), outcomes)


def _statistic_range_check(
    agg_func: Callable[[Column], Column],
    column_name: Expression,
    min_value: Any,
    max_value: Any,
    strictly: bool = False,
    **scope: Unpack[Scope],
) -> Check:
    return AggregateCheck(
        agg_func(parse_expression(column_name)),
        between(min_value, max_value, strictly),
        **scope,
    )


@kind
def expect_column_min_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The minimum must lie within the bounds."""
    return _statistic_range_check(F.min, column_name, min_value, max_value, **scope)


@kind
def expect_column_max_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The maximum must lie within the bounds."""
    return _statistic_range_check(F.max, column_name, min_value, max_value, **scope)


@kind
def expect_column_sum_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The sum must lie within the bounds."""
    return _statistic_range_check(F.sum, column_name, min_value, max_value, **scope)


@kind
def expect_column_mean_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The mean must lie within the bounds."""
    return _statistic_range_check(avg, column_name, min_value, max_value, **scope)


@kind
def expect_column_stdev_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    *,
    strictly: bool = False,
    **scope: Unpack[Scope],
) -> Check:
    """The sample standard deviation must lie within the bounds. A single value yields null, which passes."""
    in_range = between(min_value, max_value, strictly)
    return AggregateCheck(
        stddev_samp(parse_expression(column_name)),
        lambda stdev: in_range(F.round(stdev, STATISTIC_PLACES)),
        **scope,
    )


@kind
def expect_column_quantile_values_to_be_between(
    column_name: Expression,
    quantile: float,
    min_value: Any = None,
    max_value: Any = None,
    *,
    strictly: bool = False,
    rank_error: float | None = None,
    **scope: Unpack[Scope],
) -> Check:
    """The interpolated quantile must lie within the bounds. Set `rank_error` to use a cheaper approximation."""
    in_range = between(min_value, max_value, strictly)
    if rank_error is None:
        return QuantileCheck(column_name, quantile, in_range, **scope)
    return AggregateCheck(
        approx_quantiles(parse_expression(column_name), [quantile], rank_error)[0],
        in_range,
        **scope,
    )


@kind
def expect_column_median_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    *,
    rank_error: float | None = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The median must lie within the bounds. Set `rank_error` to use a cheaper approximation."""
    return expect_column_quantile_values_to_be_between(
        column_name, 0.5, min_value, max_value, rank_error=rank_error, **scope
    )


@kind
def expect_column_unique_value_count_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The number of distinct non-null values must lie within the bounds."""
    return _statistic_range_check(
        count_distinct, column_name, min_value, max_value, **scope
    )


@kind
def expect_column_proportion_of_unique_values_to_be_between(
    column_name: Expression,
    min_value: Any = None,
    max_value: Any = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The ratio of distinct count to non-null count must lie within the bounds. An all-null column passes."""

    def distinct_ratio(value: Column) -> Column:
        return try_divide(count_distinct(value), count(value))

    return _statistic_range_check(
        distinct_ratio, column_name, min_value, max_value, **scope
    )


@kind
def expect_column_distinct_count_to_equal(
    column_name: Expression, value: int, **scope: Unpack[Scope]
) -> Check:
    """There must be exactly `value` distinct non-null values."""
    return expect_column_unique_value_count_to_be_between(
        column_name, value, value, **scope
    )


@kind
def expect_column_distinct_count_to_be_greater_than(
    column_name: Expression, value: int, **scope: Unpack[Scope]
) -> Check:
    """There must be more than `value` distinct non-null values."""
    return expect_column_unique_value_count_to_be_between(
        column_name, min_value=value, strictly=True, **scope
    )


@kind
def expect_column_distinct_count_to_be_less_than(
    column_name: Expression, value: int, **scope: Unpack[Scope]
) -> Check:
    """There must be fewer than `value` distinct non-null values."""
    return expect_column_unique_value_count_to_be_between(
        column_name, max_value=value, strictly=True, **scope
    )


@kind
def expect_multicolumn_sum_to_equal(
    column_list: Sequence[Expression], sum_total: Any, **scope: Unpack[Scope]
) -> Check:
    """The column sums must add up to `sum_total`. The check passes if any column is all null."""
    if not column_list:
        raise ValueError("column_list must not be empty")
    return AggregateCheck(
        sum(F.sum(parse_expression(column)) for column in column_list),
        between(sum_total, sum_total),
        **scope,
    )


@kind
def expect_table_row_count_to_be_between(
    min_value: int | None = None,
    max_value: int | None = None,
    **scope: Unpack[RangeScope],
) -> Check:
    """The row count must lie within the bounds."""
    return _statistic_range_check(count, lit(1), min_value, max_value, **scope)


@kind
def expect_table_row_count_to_equal(value: int, **scope: Unpack[Scope]) -> Check:
    """There must be exactly `value` rows."""
    return expect_table_row_count_to_be_between(value, value, **scope)
