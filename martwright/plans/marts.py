"""The star schema: a sales fact at order-item grain and its four dimensions.

Keys are not deduplicated here. Duplicates are kept for validation to report, and they fan out in joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    when,
    year,
)

from martwright.functions import dates, money
from martwright.functions.text import trim_whitespace
from martwright.operators.frames import deduplicate_with_counts
from martwright.operators.joins import salted_join
from martwright.sources.tables import TableReader

# Default date range of the warehouse (inclusive).
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2018, 12, 31)

# Upstream staging models for each mart.
MART_INPUTS = {
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products",),
    "dim_sellers": ("stg_sellers",),
    "dim_date": (),
    "fact_orders": ("stg_order_items", "stg_orders"),
}
MART_MODELS = tuple(MART_INPUTS)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Build the customer dimension, mapping each per-order `customer_key` to a unique customer and location."""
    return stg_customers.select(
        col("customer_id").alias("customer_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Build the product dimension with each product's weight and untranslated category."""
    return stg_products.select(
        col("product_id").alias("product_key"),
        col("product_category_name").alias("category_name"),
        col("product_weight_g").alias("weight_g"),
    )


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Build the seller dimension with each seller's address."""
    return stg_sellers.select(
        col("seller_id").alias("seller_key"),
        "seller_city",
        "seller_state",
        "seller_zip_code_prefix",
    )


def dim_date(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, one row per day in the inclusive range. Joining it drops sales outside the range."""
    day = date_add(lit(first_day), col("id").cast("int"))
    return spark.range(0, (last_day - first_day).days + 1, numPartitions=1).select(
        dates.date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        month(day).alias("month"),
        quarter(day).alias("quarter"),
        dates.day_of_week(day, isoweek=False).alias("day_of_week"),
        (dates.day_of_week(day) >= 6).alias("is_weekend"),
    )


def fact_orders(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Build the sales fact with one row per item and matching order row, regardless of order status."""
    orders = stg_orders.select("order_id", "customer_id", "order_purchase_date")
    return salted_join(stg_order_items, orders, "order_id").select(
        concat("order_id", lit("-"), col("order_item_id").cast("string")).alias(
            "order_item_sk"
        ),
        col("order_id").alias("order_key"),
        col("product_id").alias("product_key"),
        col("seller_id").alias("seller_key"),
        col("customer_id").alias("customer_key"),
        dates.date_key("order_purchase_date").alias("date_key"),
        "price",
        "freight_value",
        col("total_item_value").alias("total_sale_amount"),
        money.share("freight_value", "total_item_value").alias("freight_percentage"),
    )


def aggregate_order_sales(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    by_item: Sequence[str] = (),
    by_order: Sequence[str] = (),
) -> DataFrame:
    """Compute `fact_orders` totals and `items_sold` per order and day, for reports that need no item-level detail.

    `by_item` and `by_order` list extra staging columns to group by; `_id` becomes `_key` as in the fact table.
    Both sides are pre-aggregated before the shuffle to avoid skew from large orders or duplicate order rows.
    """
    item_totals = stg_order_items.groupBy("order_id", *by_item).agg(
        F.sum("total_item_value").alias("amount"), count("*").alias("items")
    )
    orders = deduplicate_with_counts(
        stg_orders.select("order_id", "order_purchase_date", *by_order)
    )
    return item_totals.join(orders, "order_id").select(
        *(
            col(name).alias(name.replace("_id", "_key"))
            for name in ("order_id", *by_item, *by_order)
        ),
        dates.date_key("order_purchase_date").alias("date_key"),
        money.times("amount", "copies").alias("total_sale_amount"),
        (col("items") * col("copies")).alias("items_sold"),
    )


def filter_orders_by_date_range(
    stg_orders: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the orders placed between `first_day` and `last_day`, inclusive."""
    return stg_orders.filter(col("order_purchase_date").between(first_day, last_day))


def fact_coverage(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Summarise raw item counts and revenue by `outcome`: whether they reach the fact table and, if not, why."""
    has_ids = isnotnull("order_id") & isnotnull("product_id") & isnotnull("seller_id")
    item_totals = raw_order_items.groupBy("order_id", has_ids.alias("has_ids")).agg(
        count("*").alias("items"),
        F.sum(money.to_decimal("price") + money.to_decimal("freight_value")).alias(
            "amount"
        ),
    )
    orders = raw_orders.groupBy(trim_whitespace("order_id").alias("known_id")).agg(
        count("customer_id").alias("usable_rows")
    )
    outcome = (
        when(~col("has_ids"), "item lacks an id")
        .when(isnull("known_id"), "unknown order")
        .when(col("usable_rows") == 0, "order lacks a customer")
        .when(col("order_id") != col("known_id"), "padded order id")
        .when(col("usable_rows") > 1, "counted more than once")
        .otherwise("counted once")
    )
    return (
        item_totals.join(orders, trim_whitespace("order_id") == col("known_id"), "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("items").alias("item_rows"), money.total("amount").alias("amount"))
    )


def build_mart(
    spark: SparkSession,
    name: str,
    read: TableReader,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build the named mart from the staging models returned by `read`."""
    builders: dict[str, Callable[..., DataFrame]] = {
        "dim_customers": dim_customers,
        "dim_products": dim_products,
        "dim_sellers": dim_sellers,
        "dim_date": lambda: dim_date(spark, first_day, last_day),
        "fact_orders": fact_orders,
    }
    return builders[name](*map(read, MART_INPUTS[name]))
