"""Sales reports on a star schema derived from the raw tables on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import fulfilment, marts, sales
from martwright.plans.build import make_derived_model_reader
from martwright.plans.calendar_tables import build_retail_calendar
from martwright.sources.tables import TableReader


def _read_order_sales(read: TableReader) -> DataFrame:
    return marts.aggregate_order_sales(read("stg_order_items"), read("stg_orders"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct order counts per month."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.monthly_sales(_read_order_sales(read), read("dim_date"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly sales with year-over-year growth, a peak month flag and total revenue."""
    return sales.sales_summary(monthly_sales(spark, data_dir))


def weekly_sales_against_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gap-filled weekly sales with sales 52 weeks earlier."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.weekly_sales_against_prior_year(
        _read_order_sales(read), read("dim_date")
    )


def fiscal_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by 4-5-4 retail calendar period, with year-to-date revenue."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.fiscal_period_sales(
        _read_order_sales(read), build_retail_calendar(spark), items="items_sold"
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product categories with their English names, ranked by revenue and by units sold."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.category_performance(
        read("fact_orders"), read("dim_products"), read("raw_category_translation")
    )


def sales_by_state_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter, customer state and category, joining all four dimensions."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.sales_by_state_and_category(
        read("fact_orders"),
        read("dim_date"),
        read("dim_customers"),
        read("dim_products"),
        read("dim_sellers"),
    )


def order_totals_without_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its item, payment and review aggregates."""
    read = make_derived_model_reader(spark, data_dir)
    return sales.compute_order_totals(
        read("stg_orders"),
        read("stg_order_items"),
        read("stg_payments"),
        read("stg_reviews"),
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times, stage durations and delays by purchase month and customer state."""
    read = make_derived_model_reader(spark, data_dir)
    return fulfilment.compute_delivery_performance(
        read("stg_orders"), read("dim_customers")
    )


def seller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's active period, sales, missed deadlines, repeat buyers and review score."""
    return fulfilment.seller_retention(make_derived_model_reader(spark, data_dir))
