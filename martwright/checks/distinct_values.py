"""Checks on a column's distinct values: set membership, frequency and casing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    every,
    explode,
    lit,
    lower,
    some,
    when,
)

from martwright.checks.base import (
    Check,
    Expression,
    QueryCheck,
    group_keys,
    is_in,
    kind,
    parse_expression,
)
from martwright.functions.columns import literal
from martwright.operators.frames import deduplicate_with_counts, create_single_row_df


def _set_check(
    column_name: Expression,
    value_set: Sequence[Any],
    fail_on: Sequence[str],
    row_condition: Expression | None,
) -> Check:
    """Build a check that labels a `set_value` as `unexpected` (only in the data) or `missing` (only in the set)."""

    def compare_sets(df: DataFrame) -> DataFrame:
        actual = df.select(
            parse_expression(column_name).alias("set_value"),
            lit(True).alias("from_data"),
        )
        if "unexpected" not in fail_on:
            actual = actual.filter(is_in(col("set_value"), value_set))
        members = array(
            *(literal(member) for member in value_set if member is not None)
        )
        expected = create_single_row_df(df.sparkSession).select(
            explode(members), lit(False)
        )
        mismatch_type = when(every("from_data"), "unexpected").when(
            ~some("from_data"), "missing"
        )
        return (
            actual.union(expected)
            .groupBy("set_value")
            .agg(mismatch_type.alias("problem"))
        )

    return QueryCheck(compare_sets, ~col("problem").isin(*fail_on), row_condition)


@kind
def expect_column_distinct_values_to_be_in_set(
    column_name: Expression,
    value_set: Sequence[Any],
    row_condition: Expression | None = None,
) -> Check:
    """Every distinct value must be in the set. Each unexpected value, including null, counts as one failure."""
    return _set_check(column_name, value_set, ["unexpected"], row_condition)


@kind
def expect_column_distinct_values_to_contain_set(
    column_name: Expression,
    value_set: Sequence[Any],
    row_condition: Expression | None = None,
) -> Check:
    """The column must contain every value in the set."""
    return _set_check(column_name, value_set, ["missing"], row_condition)


@kind
def expect_column_distinct_values_to_equal_set(
    column_name: Expression,
    value_set: Sequence[Any],
    row_condition: Expression | None = None,
) -> Check:
    """The column's distinct values must equal the set. Null counts as an unexpected value."""
    return _set_check(column_name, value_set, ["unexpected", "missing"], row_condition)


@kind
def expect_column_most_common_value_to_be_in_set(
    column_name: Expression,
    value_set: Sequence[Any],
    top_n: int = 1,
    data_type: str | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """The `common_value` at exactly rank `top_n` by row count must be in the set, or be null.

    Ties are broken by ascending value, nulls last. With `data_type`, values are cast before they are counted.
    """
    if top_n < 1:
        raise ValueError(f"top_n counts from 1; got {top_n}")
    value = (
        parse_expression(column_name)
        if data_type is None
        else parse_expression(column_name).cast(data_type)
    )

    def get_value_at_rank(df: DataFrame) -> DataFrame:
        counts = deduplicate_with_counts(
            df.select(value.alias("common_value")), "value_count"
        )
        return (
            counts.orderBy(desc("value_count"), asc_nulls_last("common_value"))
            .limit(top_n)
            .offset(top_n - 1)
        )

    common_value = col("common_value")
    return QueryCheck(
        get_value_at_rank,
        common_value.isNull() | is_in(common_value, value_set),
        row_condition,
    )


@kind
def expect_column_values_to_have_consistent_casing(
    column_name: Expression,
    display_inconsistent_columns: bool = False,
    group_by: Sequence[Expression] | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """No two values may differ only in case: the `spellings` and `lowered_values` counts must match.

    With `display_inconsistent_columns`, each `lowered_value` is checked separately. Otherwise the column
    is checked as a whole, and a null fails it because it is counted in `spellings` but not in `lowered_values`.
    """
    keys = group_keys(group_by)

    def count_case_variants(df: DataFrame) -> DataFrame:
        variant_counts = (
            df.select(*keys.values(), parse_expression(column_name).alias("spelling"))
            .distinct()
            .groupBy(*keys, lower("spelling").alias("lowered_value"))
            .agg(count("*").alias("spellings"))
        )
        if display_inconsistent_columns:
            return variant_counts.withColumn("lowered_values", lit(1).cast("bigint"))
        return variant_counts.groupBy(*keys).agg(
            F.sum("spellings").alias("spellings"),
            count("lowered_value").alias("lowered_values"),
        )

    return QueryCheck(
        count_case_variants, col("spellings") == col("lowered_values"), row_condition
    )
