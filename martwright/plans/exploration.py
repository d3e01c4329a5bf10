"""Exploratory profiling of the raw layer after loading and before cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    datediff,
    desc,
    every,
    isnotnull,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions import money
from martwright.operators import profiling
from martwright.operators.frames import union_with_label, create_literal_df
from martwright.session import run_concurrently
from martwright.sources.schemas import SOURCES, Source
from martwright.sources.warehouse import Warehouse


def order_date_range(raw_orders: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest purchase timestamps and the calendar days between them."""
    purchase_ts = col("order_purchase_timestamp").cast("timestamp")
    return raw_orders.agg(
        F.min(purchase_ts).alias("earliest_order"),
        F.max(purchase_ts).alias("latest_order"),
        datediff(F.max(purchase_ts), F.min(purchase_ts)).alias("date_range_days"),
    )


def monthly_order_volume(raw_orders: DataFrame) -> DataFrame:
    """Count order rows per purchase month (`yyyy-MM`). Rows without a purchase timestamp have a null month."""
    month = trunc(col("order_purchase_timestamp").cast("timestamp"), "month")
    counts_df = raw_orders.groupBy(month.alias("month")).agg(
        count("*").alias("order_count")
    )
    return counts_df.withColumn("month", date_format("month", "yyyy-MM"))


def with_order_row_counts(
    dates_df: DataFrame, date_col: str, raw_orders: DataFrame
) -> DataFrame:
    """Add the order row count per purchase date to a calendar, to show its coverage."""
    purchase_date = to_date(col("order_purchase_timestamp").cast("timestamp"))
    counts_df = raw_orders.groupBy(purchase_date.alias(date_col)).agg(
        count("*").alias("order_rows")
    )
    return dates_df.join(counts_df, date_col, "left").select(
        *dates_df.columns, zeroifnull("order_rows").alias("order_rows")
    )


def order_status_distribution(raw_orders: DataFrame) -> DataFrame:
    """Count order rows per raw status value, to expose inconsistent spellings."""
    return profiling.compute_value_distribution(
        raw_orders, "order_status", "order_count"
    )


def payment_type_stats(raw_order_payments: DataFrame) -> DataFrame:
    """Return the row count and mean payment value, rounded to cents, per raw payment type."""
    value = money.to_decimal("payment_value")
    # Lowering the dividend's precision leaves the quotient enough scale that only the final rounding matters.
    mean = try_divide(F.sum(value).cast("decimal(27,9)"), count(value))
    return raw_order_payments.groupBy("payment_type").agg(
        count("*").alias("payment_count"), mean.cast("decimal(24,2)").alias("avg_value")
    )


def top_categories_by_orders(
    raw_order_items: DataFrame, raw_products: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the `top_n` categories by distinct order count, breaking ties by ascending name."""
    categories_df = (
        raw_products.select("product_id", "product_category_name").dropna().distinct()
    )
    return (
        raw_order_items.select("order_id", "product_id")
        .distinct()
        .join(categories_df, "product_id")
        .groupBy("product_category_name")
        .agg(count_distinct("order_id").alias("order_count"))
        .orderBy(desc("order_count"), "product_category_name")
        .limit(top_n)
    )


def run_report_per_table(
    report_fn: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `report_fn` on each table and union the results, with `table_name` as the first column."""
    return union_with_label(
        "table_name", {name: report_fn(df) for name, df in tables.items()}
    )


def table_summary(
    spark: SparkSession, tables: Mapping[str, DataFrame], sources: Sequence[Source]
) -> DataFrame:
    """Report whether each source is in `tables`, with its row and duplicate key counts, plus a `total` row."""
    null_counts_df = create_literal_df(
        spark, [{}], "row_count bigint, distinct_keys bigint, duplicate_keys bigint"
    )

    def describe_source(source: Source) -> DataFrame:
        found = source.table in tables
        counts_df = (
            profiling.duplicate_keys(tables[source.table], source.key)
            if found
            else null_counts_df
        )
        return counts_df.withColumns(
            {"found": lit(found), "key_column": lit(source.key)}
        )

    non_additive_cols = ("key_column", "distinct_keys", "duplicate_keys")
    return (
        union_with_label(
            "table_name", {source.table: describe_source(source) for source in sources}
        )
        .rollup("table_name")
        .agg(
            every("found").alias("found"),
            F.sum("row_count").alias("row_count"),
            *(
                when(isnotnull("table_name"), F.max(name)).alias(name)
                for name in non_additive_cols
            ),
        )
        .fillna({"table_name": "total"})
    )


def profile_raw_layer(
    warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> dict[str, DataFrame]:
    """Export every exploration report as CSV, and return the exported DataFrames by name.

    Missing tables are flagged in `table_summary`, and reports that depend on them are skipped.
    """
    spark = warehouse.spark
    table_names = [source.table for source in sources if warehouse.exists(source.table)]
    tables = dict(
        zip(table_names, run_concurrently(spark, warehouse.read, table_names))
    )

    reports = {"table_summary": table_summary(spark, tables, sources)}
    if tables:
        reports["table_schemas"] = run_report_per_table(profiling.schema_report, tables)
        reports["table_previews"] = run_report_per_table(profiling.preview, tables)
        reports["raw_column_report"] = run_report_per_table(
            profiling.null_report, tables
        )
    if "raw_orders" in tables:
        orders_df = tables["raw_orders"]
        reports["order_date_range"] = order_date_range(orders_df)
        reports["monthly_order_volume"] = monthly_order_volume(orders_df).orderBy(
            "month"
        )
        reports["order_status_distribution"] = order_status_distribution(
            orders_df
        ).orderBy(desc("order_count"))
    if "raw_order_payments" in tables:
        payments_df = tables["raw_order_payments"]
        reports["payment_type_stats"] = payment_type_stats(payments_df).orderBy(
            desc("payment_count")
        )
    if "raw_order_items" in tables and "raw_products" in tables:
        items_df = tables["raw_order_items"]
        products_df = tables["raw_products"]
        reports["top_categories_by_orders"] = top_categories_by_orders(
            items_df, products_df
        )
    return warehouse.export_all(reports)
