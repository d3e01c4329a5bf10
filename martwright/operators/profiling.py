"""Exact data profiling for any table: schema, null counts, duplicate keys and value frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct, to_json

from martwright.functions.money import percent
from martwright.operators.frames import (
    deduplicate_with_counts,
    create_literal_df,
    stack_variants,
    with_summary,
)


def schema_report(table: DataFrame) -> DataFrame:
    """Return each column's name, one-based position, data type and nullability."""
    columns = [
        {
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for position, field in enumerate(table.schema, 1)
    ]
    schema = "column_name string, position int, data_type string, nullable boolean"
    return create_literal_df(table.sparkSession, columns, schema)


def preview(table: DataFrame, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows, each as a JSON `record`, so previews of different tables can be unioned."""
    return table.limit(rows).select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def null_report(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, null count and null percentage in a single scan."""
    column_stats = {
        field.name: {
            "position": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "null_count": count("*") - count(field.name),
        }
        for position, field in enumerate(table.schema, 1)
    }
    counts_df = table.agg(
        stack_variants("column_name", column_stats), count("*").alias("row_count")
    )
    return counts_df.withColumn(
        "null_percent", percent("null_count", "row_count")
    ).drop("row_count")


def duplicate_keys(table: DataFrame, key_col: str) -> DataFrame:
    """Return one row with the row count, the distinct non-null key count and their difference."""
    return table.agg(
        count("*").alias("row_count"),
        count_distinct(key_col).alias("distinct_keys"),
        (count("*") - count_distinct(key_col)).alias("duplicate_keys"),
    )


def compute_value_distribution(
    table: DataFrame, column: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count and percentage (`pct`) for each value of `column`, including null."""
    counts_df = deduplicate_with_counts(table.select(column), count_col)
    return with_summary(
        counts_df, counts_df.agg(F.sum(count_col).alias("all_rows"))
    ).select(column, count_col, percent(count_col, "all_rows").alias("pct"))
