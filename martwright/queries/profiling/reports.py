"""Profiling reports on the raw tables, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import money
from martwright.operators import profiling, sketches
from martwright.operators.frames import union_all
from martwright.plans import exploration
from martwright.session import run_concurrently
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse


def _read_raw_tables_as_stored(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    table_names = [source.table for source in SOURCES]
    return dict(
        zip(
            table_names,
            run_concurrently(
                spark, TableFolder(spark, data_dir).read_as_stored, table_names
            ),
        )
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all exploration reports and return the per-table summary of row counts and duplicate keys."""
    return exploration.profile_raw_layer(Warehouse.scratch(spark, data_dir))[
        "table_summary"
    ]


def raw_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null statistics of every raw column."""
    return exploration.run_report_per_table(
        profiling.null_report, _read_raw_tables_as_stored(spark, data_dir)
    )


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by the orders."""
    return exploration.order_date_range(TableFolder(spark, data_dir).read("raw_orders"))


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per purchase month."""
    return exploration.monthly_order_volume(
        TableFolder(spark, data_dir).read("raw_orders")
    )


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of order rows per status."""
    return exploration.order_status_distribution(
        TableFolder(spark, data_dir).read("raw_orders")
    )


def payment_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and mean value per payment type."""
    return exploration.payment_type_stats(
        TableFolder(spark, data_dir).read("raw_order_payments")
    )


def top_categories_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by order count."""
    read = TableFolder(spark, data_dir).read
    return exploration.top_categories_by_orders(
        read("raw_order_items"), read("raw_products")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column."""
    return exploration.run_report_per_table(
        sketches.estimated_cardinalities, _read_raw_tables_as_stored(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's price quartiles and 95th percentile, with at most 0.2% rank error."""
    items = TableFolder(spark, data_dir).read("raw_order_items")
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return sketches.estimate_group_quantiles(
        items, "price", quantiles, ["seller_id"], rank_error=0.002
    )


def approx_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products, prices and buyers with a frequency of at least 0.3% (+/- 0.1%) in their column."""
    read = TableFolder(spark, data_dir).read
    tables = [
        read("raw_order_items").select(
            "seller_id", "product_id", money.format_amount("price").alias("price")
        ),
        read("raw_customers").select("customer_unique_id"),
    ]
    return union_all(
        sketches.estimate_frequent_values(table, min_share=0.003, share_error=0.0005)
        for table in tables
    )
