"""Build and publish the warehouse models, individually or all together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.build import build_models, describe_models
from martwright.plans.exploration import with_order_row_counts
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse


def _publish_and_read(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse, [model])
    return warehouse.read(model)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of customers with trimmed ids, numeric zip codes and standardised casing."""
    return _publish_and_read(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of orders with trimmed ids, standardised status, parsed timestamps and purchase date."""
    return _publish_and_read(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of order items with decimal amounts and per-item totals."""
    return _publish_and_read(spark, data_dir, "stg_order_items")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of payments that have an order id and a non-negative value."""
    return _publish_and_read(spark, data_dir, "stg_payments")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of products that have an id."""
    return _publish_and_read(spark, data_dir, "stg_products")


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of reviews that have an order id."""
    return _publish_and_read(spark, data_dir, "stg_reviews")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of sellers that have an id."""
    return _publish_and_read(spark, data_dir, "stg_sellers")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension and read it back."""
    return _publish_and_read(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension and read it back."""
    return _publish_and_read(spark, data_dir, "dim_products")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seller dimension and read it back."""
    return _publish_and_read(spark, data_dir, "dim_sellers")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension and return it with the order row count for each date."""
    date_dimension = _publish_and_read(spark, data_dir, "dim_date")
    return with_order_row_counts(
        date_dimension, "full_date", TableFolder(spark, data_dir).read("raw_orders")
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table and read it back."""
    return _publish_and_read(spark, data_dir, "fact_orders")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve models and return statistics for each published model."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return describe_models(warehouse, build_models(warehouse))
