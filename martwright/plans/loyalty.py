"""Customer loyalty analysis: RFM segment migration and first-order factors associated with repeat purchases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from martwright.functions import money
from martwright.operators.frames import union_with_label, with_summary
from martwright.plans.fulfilment import days_late
from martwright.plans.marts import filter_orders_by_date_range, aggregate_order_sales
from martwright.plans.retention import (
    SEGMENT_RULES,
    purchases,
    rfm_segments,
    with_rfm_scores,
)
from martwright.sources.scratch import checkpointed, staged
from martwright.sources.tables import TableReader

NEW_CUSTOMER_SEGMENT = "New"


def compute_segment_migration(
    purchases: DataFrame, rules: Mapping[str, str] = SEGMENT_RULES
) -> DataFrame:
    """Compute monthly customer counts and revenue for each segment transition, including unchanged segments.

    Segments are based on purchases up to month end, so later purchases never change an earlier month.
    """
    segments = rfm_segments(
        with_rfm_scores(
            staged(compute_monthly_rfm_metrics(purchases)), within=["month"]
        ),
        rules,
    )
    previous_segment = lag("segment", 1, NEW_CUSTOMER_SEGMENT).over(
        Window.partitionBy("customer_unique_id").orderBy("month")
    )
    return (
        segments.withColumn("from_segment", previous_segment)
        .groupBy("month", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("customers"), money.total("spend").alias("revenue"))
    )


def compute_monthly_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute each customer's month-end RFM metrics and `spend` for every `month` from their first purchase on.

    All windows run over monthly aggregates, so their size does not depend on a customer's order count.
    """
    month = col("month")
    is_first_month = month == F.min(month).over(
        Window.partitionBy("customer_unique_id", "order_key")
    )
    active_months = checkpointed(
        purchases.groupBy(
            "customer_unique_id",
            "order_key",
            trunc("purchase_date", "month").alias("month"),
        )
        .agg(
            F.max("purchase_date").alias("last_purchase_date"),
            F.sum("spend").alias("spend"),
        )
        .withColumn("is_new_order", is_first_month)
        .groupBy("customer_unique_id", "month")
        .agg(
            F.max("last_purchase_date").alias("last_purchase_date"),
            count_if("is_new_order").alias("new_orders"),
            F.sum("spend").alias("spend"),
        )
    )
    as_of_dates = active_months.groupBy("month").agg(
        date_add(F.max("last_purchase_date"), 1).alias("analysis_date")
    )
    month_before_next = add_months(lead("month").over(Window.orderBy("month")), -1)
    as_of_dates = as_of_dates.withColumn("until", coalesce(month_before_next, month))
    calendar = staged(
        as_of_dates.select(_explode_months("month", "until"), "analysis_date")
    )

    customer_window = Window.partitionBy("customer_unique_id").orderBy("month")
    running_totals = with_summary(
        active_months, calendar.agg(F.max("month").alias("last_month"))
    ).select(
        "customer_unique_id",
        "last_purchase_date",
        "spend",
        F.sum("new_orders").over(customer_window).alias("frequency"),
        money.zero_if_null(F.sum("spend").over(customer_window)).alias("monetary"),
        month.alias("since"),
        coalesce(
            add_months(lead("month").over(customer_window), -1), "last_month"
        ).alias("until"),
    )
    return (
        running_totals.select("*", _explode_months("since", "until"))
        .join(calendar, "month")
        .select(
            "customer_unique_id",
            "month",
            datediff("analysis_date", "last_purchase_date").alias("recency_days"),
            "frequency",
            "monetary",
            when(month == col("since"), col("spend")).alias("spend"),
        )
    )


def _explode_months(start_col: str, end_col: str) -> Column:
    return explode(sequence(start_col, end_col, expr("INTERVAL 1 MONTH"))).alias(
        "month"
    )


def compute_repeat_purchase_drivers(read: TableReader) -> DataFrame:
    """Compute repeat purchase rate and average spend for each value of five factors of a customer's first order.

    A customer is counted under every value a factor has in that order, or under null if it has none.
    `lift` is the ratio of a group's repeat rate to the overall repeat rate.
    """
    orders = filter_orders_by_date_range(read("stg_orders"))
    timestamp_col = "order_purchase_timestamp"
    sales = aggregate_order_sales(
        read("stg_order_items"), orders, by_order=["customer_id", timestamp_col]
    )
    customers = checkpointed(
        purchases(sales, read("dim_customers"), read("dim_date"), timestamp_col)
        .groupBy("customer_unique_id")
        .agg(
            F.min(struct(timestamp_col, "order_key"))["order_key"].alias("order_id"),
            (F.min("order_key") != F.max("order_key")).alias("repeats"),
            money.total("spend").alias("monetary"),
        )
    )
    factors = _get_order_factors(read)
    factor_values = union_with_label("factor", factors).dropna().distinct()
    factor_stats = (
        customers.withColumn("factor", explode(lit(list(factors))))
        .join(factor_values, ["order_id", "factor"], "left")
        .groupBy("factor", "factor_value")
        .agg(
            count("*").alias("customers"),
            count_if("repeats").alias("repeat_buyers"),
            F.sum("monetary").alias("spend"),
        )
    )
    repeat_rate = col("repeat_buyers") / col("customers")
    return with_summary(
        factor_stats,
        customers.agg(avg(col("repeats").cast("int")).alias("overall_rate")),
    ).select(
        "factor",
        "factor_value",
        "customers",
        "repeat_buyers",
        repeat_rate.alias("repeat_rate"),
        money.safe_divide(repeat_rate, "overall_rate").alias("lift"),
        money.safe_divide("spend", "customers").alias("avg_spend"),
    )


def _get_order_factors(read: TableReader) -> dict[str, DataFrame]:
    """Return a DataFrame of `order_id` and `factor_value` for each factor."""
    products = (
        read("stg_order_items")
        .select("order_id", col("product_id").alias("product_key"))
        .distinct()
    )
    categories = products.join(
        read("dim_products").select("product_key", "category_name").distinct(),
        "product_key",
    )
    delivery_status = when(days_late() > 0, "late").when(days_late() <= 0, "on_time")
    factor_sources = {
        "category": (categories, col("category_name")),
        "review_score": (read("stg_reviews"), col("review_score")),
        "payment_type": (read("stg_payments"), col("payment_type")),
        "payment_installments": (read("stg_payments"), col("payment_installments")),
        "delivery": (read("stg_orders"), delivery_status),
    }
    return {
        factor: df.select("order_id", value.cast("string").alias("factor_value"))
        for factor, (df, value) in factor_sources.items()
    }
