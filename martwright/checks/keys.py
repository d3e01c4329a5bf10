"""Uniqueness and referential integrity checks. Keys are pre-aggregated before shuffles and joins to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from martwright.checks.base import (
    Check,
    Expression,
    QueryCheck,
    group_keys,
    kind,
    parse_expression,
)
from martwright.checks.values import should_check_row
from martwright.operators.frames import deduplicate_with_counts
from martwright.operators.joins import salted_join


@kind
def expect_compound_columns_to_be_unique(
    column_list: Sequence[Expression],
    ignore_row_if: str = "all_values_are_missing",
    row_condition: Expression | None = None,
) -> Check:
    """The composite key must be unique. Nulls compare as equal, and `occurrences` holds each key's row count."""
    return QueryCheck(
        lambda df: deduplicate_with_counts(
            df.select(*group_keys(column_list).values()), "occurrences"
        ),
        col("occurrences") == 1,
        should_check_row(
            [parse_expression(column) for column in column_list],
            ignore_row_if,
            row_condition,
        ),
    )


@kind
def expect_column_values_to_be_unique(
    column_name: Expression, row_condition: Expression | None = None
) -> Check:
    """Non-null values must be unique. Each duplicated value is one failure, reported with its `occurrences`."""
    return expect_compound_columns_to_be_unique(
        [column_name], row_condition=row_condition
    )


@kind
def unique(column_name: Expression, row_condition: Expression | None = None) -> Check:
    """Alias for `expect_column_values_to_be_unique`."""
    return expect_column_values_to_be_unique(column_name, row_condition)


@kind
def relationships(
    column_name: Expression,
    to: DataFrame,
    field: Expression | None = None,
    row_condition: Expression | None = None,
) -> Check:
    """Every non-null foreign key must exist in `field` of the parent table `to`. `field` defaults to `column_name`.

    Each `missing_value` is reported once, and each of its `orphan_rows` counts as a failure.
    """

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        child_counts = deduplicate_with_counts(
            df.select(parse_expression(column_name).alias("missing_value")).dropna(),
            "orphan_rows",
        )
        parent_keys = to.select(
            parse_expression(column_name if field is None else field).alias(
                "missing_value"
            )
        ).distinct()
        # Use a left join: Catalyst would push an anti join below the aggregation, onto the skewed child rows.
        joined = child_counts.join(
            parent_keys.withColumn("has_parent", lit(True)), "missing_value", "left"
        )
        return joined.filter(isnull("has_parent")).drop("has_parent")

    def find_orphan_rows(df: DataFrame) -> DataFrame:
        child_rows = df.withColumn("_parent", parse_expression(column_name))
        orphan_keys = find_orphan_keys(df).select(col("missing_value").alias("_parent"))
        return salted_join(child_rows, orphan_keys, "_parent", "semi").drop("_parent")

    return QueryCheck(
        find_orphan_keys,
        lit(False),
        row_condition,
        col("orphan_rows"),
        find_orphan_rows,
    )
