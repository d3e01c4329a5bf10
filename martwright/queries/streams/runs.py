"""Run each streaming job on the input tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martwright.functions import money
from martwright.plans.marts import dim_date
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse
from martwright.streaming import order_feed, order_items


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the orders and return their current state."""
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    order_feed.upsert_orders(
        tables.stream("order_feed"), tables.read("raw_orders"), warehouse
    ).awaitTermination()
    return order_feed.read_current_orders(warehouse)


def stream_daily_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order changes per day and status, deduplicating redelivered records."""
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    order_feed.maintain_daily_activity(
        tables.stream("order_feed"), warehouse
    ).awaitTermination()
    return order_feed.DAILY_ACTIVITY.read(warehouse)


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with a stream-stream join of items and orders."""
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    items = tables.stream("raw_order_items")
    orders = tables.stream("raw_orders")
    order_items.maintain_fact_orders(items, orders, warehouse).awaitTermination()
    return warehouse.read(order_items.LIVE_FACT_TABLE)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly revenue, units and distinct orders from a stream of items."""
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    items = tables.stream("raw_order_items")
    orders = tables.read("raw_orders")
    order_items.maintain_monthly_sales(
        items, orders, dim_date(spark), warehouse
    ).awaitTermination()
    return order_items.MONTHLY_SALES.read(warehouse)


def stream_item_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and price totals for accepted items and for each combination of quarantine reasons."""
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    products = tables.read("raw_products")
    sellers = tables.read("raw_sellers")
    order_items.gate_order_items(
        tables.stream("raw_order_items"), products, sellers, warehouse
    ).awaitTermination()
    accepted = warehouse.read(order_items.ACCEPTED_TABLE).withColumn(
        "reasons", lit("accepted")
    )
    return (
        accepted.unionByName(warehouse.read(order_items.QUARANTINE_TABLE))
        .groupBy(col("reasons").alias("verdict"))
        .agg(
            count("*").alias("item_rows"),
            money.total(money.to_decimal("price")).alias("price_total"),
        )
    )
