"""Sales analyses on the star schema. Revenue is price plus freight, regardless of order status.

Dimension joins use no broadcast hints: customers and products grow with order volume, so Spark picks
the join strategy from their measured size. Windows run over one row per calendar period, never over sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    upper,
    when,
    zeroifnull,
)

from martwright.functions import dates, money
from martwright.functions.text import trim_whitespace
from martwright.operators.frames import deduplicate_with_counts
from martwright.operators.ordering import with_ranks


def monthly_sales(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct orders per month with sales, from `fact_orders` or `aggregate_order_sales`."""
    return (
        sales.join(dim_date, "date_key")
        .groupBy("year", "month")
        .agg(
            money.total("total_sale_amount").alias("revenue"),
            count_distinct("order_key").alias("order_count"),
        )
    )


def sales_summary(monthly_totals: DataFrame) -> DataFrame:
    """Summarize `monthly_sales` with year-over-year growth, a peak month flag and total revenue."""
    global_window = Window.partitionBy()
    prior_year_window = Window.orderBy(12 * col("year") + col("month")).rangeBetween(
        -12, -12
    )
    prior_year_revenue = F.max("revenue").over(prior_year_window)
    return monthly_totals.select(
        "year",
        "month",
        "revenue",
        prior_year_revenue.alias("prior_year_revenue"),
        money.safe_divide("revenue", prior_year_revenue).alias("growth_ratio"),
        (col("revenue") == F.max("revenue").over(global_window)).alias("is_peak"),
        F.sum("revenue").over(global_window).alias("total_revenue"),
    )


def weekly_sales_against_prior_year(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare each Sunday-based week, from the first sale to the last, with the week 364 days earlier.

    `sales` is `fact_orders` or the output of `aggregate_order_sales`.
    """
    date_to_week = dim_date.select(
        "date_key", dates.week_start("full_date").alias("week_start_date")
    )
    weeks_with_sales = (
        sales.join(date_to_week, "date_key")
        .groupBy("week_start_date")
        .agg(
            money.total("total_sale_amount").alias("revenue"),
            count_distinct("order_key").alias("order_count"),
        )
    )
    all_weeks = (
        date_to_week.select("week_start_date")
        .distinct()
        .join(weeks_with_sales, "week_start_date", "left")
        .fillna(0)
    )
    week_window = Window.orderBy("week_start_date")
    cumulative_orders = F.sum("order_count").over(week_window)
    remaining_orders = F.sum("order_count").over(
        week_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        all_weeks.withColumn(
            "in_span", (cumulative_orders > 0) & (remaining_orders > 0)
        )
        .filter("in_span")
        .drop("in_span")
        .withColumn("prior_year_revenue", lag("revenue", 52).over(week_window))
        .withColumn("growth_ratio", money.safe_divide("revenue", "prior_year_revenue"))
    )


def fiscal_period_sales(
    sales: DataFrame, fiscal_calendar: DataFrame, items: str | None = None
) -> DataFrame:
    """Aggregate sales by 4-5-4 fiscal period, with fiscal year-to-date revenue.

    Each row of `sales` counts as one item, as in `fact_orders`, unless `items` names an item count column.
    """
    period_totals = (
        sales.join(
            fiscal_calendar.withColumn("date_key", dates.date_key("date_day")),
            "date_key",
        )
        .groupBy("fiscal_year_number", "fiscal_period_number")
        .agg(
            money.total("total_sale_amount").alias("revenue"),
            F.sum(items or lit(1)).alias("items_sold"),
            count_distinct("order_key").alias("order_count"),
        )
    )
    ytd_window = Window.partitionBy("fiscal_year_number").orderBy(
        "fiscal_period_number"
    )
    return period_totals.withColumn(
        "year_to_date_revenue", F.sum("revenue").over(ytd_window)
    )


def translate_categories(df: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Add `category_english`: the alphabetically first translation, falling back to `category_name`."""
    translations = category_translation.groupBy(
        col("product_category_name").alias("category_name")
    ).agg(F.min("category_english").alias("category_english"))
    return df.join(translations, "category_name", "left").withColumn(
        "category_english", coalesce("category_english", "category_name")
    )


def get_product_categories(dim_products: DataFrame) -> DataFrame:
    """Return distinct product-category pairs with their dimension row counts in `product_rows`."""
    return deduplicate_with_counts(
        dim_products.select("product_key", "category_name"), "product_rows"
    )


def category_performance(
    fact_orders: DataFrame, dim_products: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Compute revenue, units and mean price per category, ranked separately by revenue and by units."""
    product_totals = fact_orders.groupBy("product_key").agg(
        F.sum("total_sale_amount").alias("revenue"),
        count("*").alias("items"),
        F.sum("price").alias("price_total"),
        count("price").alias("prices"),
    )
    product_rows = col("product_rows")
    price_total = F.sum(money.times("price_total", product_rows))
    price_count = F.sum(col("prices") * product_rows)
    category_totals = (
        product_totals.join(
            get_product_categories(dim_products).dropna(), "product_key"
        )
        .groupBy("category_name")
        .agg(
            money.total(money.times("revenue", product_rows)).alias("revenue"),
            F.sum(col("items") * product_rows).alias("items_sold"),
            money.safe_divide(price_total, price_count).alias("avg_price"),
        )
    )
    translated = translate_categories(category_totals, category_translation).select(
        "category_name", "category_english", "revenue", "items_sold", "avg_price"
    )
    return with_ranks(
        translated, {"revenue_rank": "revenue", "items_rank": "items_sold"}
    )


def top_categories(
    performance: DataFrame, top_n: int = 15, by: str = "revenue"
) -> DataFrame:
    """Return the top `category_performance` rows by `revenue` or `items_sold`, breaking ties by category name."""
    return performance.orderBy(desc(by), "category_name").limit(top_n)


def sales_by_state_and_category(
    fact_orders: DataFrame,
    dim_date: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
) -> DataFrame:
    """Aggregate sales by quarter, customer state and category, including units from same-state sellers.

    Follows inner join semantics: a sale counts once per combination of matching dimension rows,
    and is dropped if any dimension has no match.
    """
    customers = deduplicate_with_counts(
        dim_customers.select("customer_key", "customer_unique_id", "customer_state"),
        "customer_rows",
    )
    sellers = deduplicate_with_counts(
        dim_sellers.select(
            "seller_key", upper(trim_whitespace("seller_state")).alias("seller_state")
        ),
        "seller_rows",
    )
    key_columns = ["order_key", "date_key", "seller_key", "product_key", "customer_key"]
    sales = deduplicate_with_counts(
        fact_orders.select(*key_columns, "total_sale_amount", "freight_value"),
        "sale_rows",
    )
    weight = (
        col("sale_rows")
        * col("customer_rows")
        * col("product_rows")
        * col("seller_rows")
    )
    group_columns = ["year", "quarter", "customer_state", "category_name"]
    return (
        sales.join(dim_date, "date_key")
        .join(sellers, "seller_key")
        .join(get_product_categories(dim_products), "product_key")
        .join(customers, "customer_key")
        .groupBy(*group_columns)
        .agg(
            F.sum(weight).alias("items_sold"),
            count_distinct("order_key").alias("order_count"),
            count_distinct("customer_unique_id").alias("buyers"),
            money.total(money.times("total_sale_amount", weight)).alias("revenue"),
            money.total(money.times("freight_value", weight)).alias("freight_total"),
            F.sum(
                when(col("seller_state") == col("customer_state"), weight).otherwise(0)
            ).alias("same_state_items"),
        )
    )


def compute_order_totals(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
) -> DataFrame:
    """Return one row per order with item, payment and review metrics, pre-aggregated to avoid join fan-out."""
    item_totals = stg_order_items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum("total_item_value").alias("item_total")
    )
    payments_by_type = stg_payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    payment_totals = payments_by_type.groupBy("order_id").agg(
        F.sum("payments").alias("payment_count"),
        F.sum("paid").alias("payment_total"),
        money.name_of_largest("payment_type", "paid").alias("main_payment_type"),
        F.max("installments").alias("max_installments"),
    )
    review_scores = (
        stg_reviews.filter(col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(avg("review_score").alias("avg_review_score"))
    )
    return (
        stg_orders.select("order_id")
        .distinct()
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_scores, "order_id", "left")
        .select(
            "order_id",
            zeroifnull("item_count").alias("item_count"),
            money.zero_if_null("item_total").alias("item_total"),
            zeroifnull("payment_count").alias("payment_count"),
            money.zero_if_null("payment_total").alias("payment_total"),
            "main_payment_type",
            "max_installments",
            "avg_review_score",
        )
    )
