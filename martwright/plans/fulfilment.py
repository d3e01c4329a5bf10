"""Order fulfilment metrics: delivery performance by month and state, and per-seller performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    to_date,
    trunc,
    unix_seconds,
    when,
)

from martwright.functions import money
from martwright.operators.quantiles import compute_exact_quantiles
from martwright.plans.marts import filter_orders_by_date_range, aggregate_order_sales
from martwright.sources.scratch import checkpointed
from martwright.sources.tables import TableReader

SECONDS_PER_DAY = 86_400

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery for a `stg_orders` row; negative if early."""
    return datediff("order_delivered_customer_date", "order_estimated_delivery_date")


def compute_delivery_performance(
    stg_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Compute delivery metrics by purchase month and customer state.

    Includes delivery counts, delays, mean days per stage and exact delivery time quantiles. Each order row is
    counted once, under its customer's alphabetically first state. Negative durations are excluded.
    """
    customer_states = dim_customers.groupBy(
        col("customer_key").alias("customer_id")
    ).agg(F.min("customer_state").alias("customer_state"))
    # Wrap the join keys in a struct so that rows with a null month or state still match.
    group_key = struct(
        trunc("order_purchase_date", "month").alias("purchase_month"), "customer_state"
    )
    orders = checkpointed(
        stg_orders.join(customer_states, "customer_id", "left").select(
            group_key.alias("group"),
            isnotnull("order_delivered_customer_date").alias("is_delivered"),
            when(days_late() > 0, days_late()).alias("days_late"),
            _elapsed_seconds(
                "order_purchase_timestamp", "order_delivered_customer_date"
            ).alias("delivery"),
            *(
                _elapsed_seconds(*timestamp_cols).alias(stage)
                for stage, timestamp_cols in STAGES.items()
            ),
        )
    )
    metrics = orders.groupBy("group").agg(
        count("*").alias("order_rows"),
        count_if("is_delivered").alias("delivered_rows"),
        count("days_late").alias("late_rows"),
        avg("days_late").alias("avg_days_late"),
        *(
            (avg(stage) / SECONDS_PER_DAY).alias(f"avg_{stage}_days")
            for stage in STAGES
        ),
    )
    return metrics.join(
        compute_exact_quantiles(orders, "delivery", [0.5, 0.9], ["group"]),
        "group",
        "left",
    ).select(
        "group.*",
        *metrics.columns[1:],
        money.safe_divide(col("quantiles")[0], lit(SECONDS_PER_DAY)).alias(
            "median_delivery_days"
        ),
        money.safe_divide(col("quantiles")[1], lit(SECONDS_PER_DAY)).alias(
            "p90_delivery_days"
        ),
    )


def _elapsed_seconds(start_col: str, end_col: str) -> Column:
    elapsed = unix_seconds(end_col) - unix_seconds(start_col)
    return when(elapsed >= 0, elapsed)


def seller_retention(read: TableReader) -> DataFrame:
    """Compute each seller's active period, sales, late shipments, returning buyers and mean review score.

    Sellers without sales are omitted. Buyers and reviews are joined once per order and aggregated per seller
    separately, so join fan-out cannot inflate sales.
    """
    handover_col = "order_delivered_carrier_date"
    sales = checkpointed(
        aggregate_order_sales(
            read("stg_order_items"),
            filter_orders_by_date_range(read("stg_orders")),
            by_item=["seller_id", "shipping_limit_date"],
            by_order=["customer_id", handover_col],
        )
    )
    sale_date = to_date("date_key", "yyyyMMdd")
    is_late = col(handover_col) > col("shipping_limit_date")
    seller_totals = sales.groupBy("seller_key").agg(
        F.min(sale_date).alias("first_sale_date"),
        F.max(sale_date).alias("last_sale_date"),
        count_distinct(trunc(sale_date, "month")).cast("int").alias("active_months"),
        F.sum("items_sold").alias("items_sold"),
        count_distinct("order_key").alias("order_count"),
        money.total("total_sale_amount").alias("revenue"),
        F.sum(when(is_late, col("items_sold")).otherwise(0)).alias("late_items"),
    )
    buyer_counts = (
        sales.join(
            read("dim_customers")
            .select("customer_key", "customer_unique_id")
            .distinct(),
            "customer_key",
        )
        .groupBy("seller_key", "customer_unique_id")
        .agg((F.min("order_key") != F.max("order_key")).alias("returns"))
        .groupBy("seller_key")
        .agg(count("*").alias("buyers"), count_if("returns").alias("returning_buyers"))
    )
    review_totals = (
        read("stg_reviews")
        .filter(col("review_score").between(1, 5))
        .groupBy(col("order_id").alias("order_key"))
        .agg(F.sum("review_score").alias("points"), count("*").alias("reviews"))
    )
    seller_ratings = (
        sales.select("seller_key", "order_key")
        .distinct()
        .join(review_totals, "order_key")
        .groupBy("seller_key")
        .agg((F.sum("points") / F.sum("reviews")).alias("avg_review_score"))
    )
    seller_metrics = seller_totals.join(buyer_counts, "seller_key", "left").fillna(
        0, ["buyers", "returning_buyers"]
    )
    return seller_metrics.join(seller_ratings, "seller_key", "left")
