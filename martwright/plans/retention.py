"""Customer retention analysis: recency, frequency and monetary (RFM) scores, segments, campaigns and cohorts.

Each order has its own customer record, so customers are identified by `customer_unique_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    first,
    lit,
    trunc,
    when,
)

from martwright.functions import dates, money
from martwright.functions.columns import TimestampLike, as_timestamp
from martwright.operators.frames import (
    deduplicate_with_counts,
    stack_variants,
    with_summary,
)
from martwright.operators.ordering import Descending, with_row_number
from martwright.operators.quantiles import approx_quantiles, compute_exact_quantiles
from martwright.plans.sales import get_product_categories
from martwright.sources.scratch import checkpointed, staged

RFM_MEASURES = ("recency_days", "frequency", "monetary")

# SQL condition on RFM metrics and scores for each segment. The first matching rule applies.
SEGMENT_RULES = {
    "At-Risk Customers": "recency_days > 400",
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal Customers": "f_score >= 4",
    "Potential Loyalists": "r_score >= 4 AND m_score >= 4",
    "Promising": "r_score >= 4 AND frequency = 1",
}
DEFAULT_SEGMENT = "Need Attention"

# Campaign for each targeted segment.
CAMPAIGNS = {
    "At-Risk Customers": "win_back",
    "Champions": "protect",
    "Promising": "second_purchase",
}


def purchases(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    dim_date: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Return each customer's orders with `purchase_date` and `spend`, split by any fact columns in `group_cols`.

    An order's spend is counted once per matching customer dimension row, including duplicates.
    """
    orders = (
        fact_orders.join(dim_date, "date_key")
        .groupBy(
            "order_key",
            "customer_key",
            col("full_date").alias("purchase_date"),
            *group_cols,
        )
        .agg(F.sum("total_sale_amount").alias("spend"))
    )
    customers = deduplicate_with_counts(
        dim_customers.select("customer_key", "customer_unique_id")
    )
    return (
        orders.join(customers, "customer_key")
        .withColumn("spend", money.times("spend", "copies"))
        .drop("copies")
    )


def rfm_metrics(purchases: DataFrame, as_of: TimestampLike | None = None) -> DataFrame:
    """Compute each customer's days since last purchase, distinct order count and lifetime spend.

    Recency is measured at `as_of`, which defaults to the day after the latest purchase in the dataset.
    """
    customers = aggregate_customer_purchases(purchases)
    if as_of is None:
        customers = checkpointed(customers)
        analysis_date = customers.agg(date_add(F.max("last_purchase_date"), 1)).scalar()
    else:
        analysis_date = as_timestamp(as_of)
    recency_days = datediff(analysis_date, "last_purchase_date").alias("recency_days")
    return customers.select(
        "customer_unique_id",
        "last_purchase_date",
        recency_days,
        "frequency",
        "monetary",
    )


def aggregate_customer_purchases(purchases: DataFrame) -> DataFrame:
    """Compute each customer's `last_purchase_date`, `frequency` and `monetary` value."""
    return purchases.groupBy("customer_unique_id").agg(
        F.max("purchase_date").alias("last_purchase_date"),
        count_distinct("order_key").alias("frequency"),
        money.total("spend").alias("monetary"),
    )


def rfm_scores(
    metrics: DataFrame, bins: int = 5, rank_error: float | None = None
) -> DataFrame:
    """Score each RFM metric from 1 (worst) to `bins` using its quantiles across all customers.

    Scores use cut points rather than a global sort, so ties get the same score. Cut points are
    exact by default, or approximated in a single pass if `rank_error` is set.
    """
    return with_rfm_scores(
        metrics.select("customer_unique_id", *RFM_MEASURES), bins, rank_error
    )


def with_rfm_scores(
    metrics: DataFrame,
    bins: int = 5,
    rank_error: float | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the three scores described in `rfm_scores`, with quantiles computed per group of the `within` columns."""
    if bins < 2:
        raise ValueError(f"scores need at least two bins; got {bins}")
    probabilities = [i / bins for i in range(1, bins)]
    if rank_error is None:
        cut_points = _compute_exact_cut_points(metrics, probabilities, within)
    else:
        cut_points = metrics.groupBy(*within).agg(
            *(
                approx_quantiles(name, probabilities, rank_error).alias(f"{name}_cuts")
                for name in RFM_MEASURES
            )
        )

    def count_cut_points_below(measure: str) -> Column:
        return sum(
            (col(f"{measure}_cuts")[i] < col(measure)).cast("int")
            for i in range(bins - 1)
        )

    return (
        metrics.join(staged(cut_points), list(within))
        if within
        else with_summary(metrics, cut_points)
    ).select(
        *metrics.columns,
        (bins - count_cut_points_below("recency_days")).alias("r_score"),
        (1 + count_cut_points_below("frequency")).alias("f_score"),
        (1 + count_cut_points_below("monetary")).alias("m_score"),
    )


def _compute_exact_cut_points(
    metrics: DataFrame, probabilities: list[float], within: Sequence[str]
) -> DataFrame:
    values = metrics.select(
        *within,
        stack_variants(
            "measure", {name: {"value": col(name)} for name in RFM_MEASURES}
        ),
    )
    quantiles = compute_exact_quantiles(
        values, "value", probabilities, [*within, "measure"], interpolate=False
    )
    return quantiles.groupBy(*within).agg(
        *(
            F.max(when(col("measure") == name, col("quantiles"))).alias(f"{name}_cuts")
            for name in RFM_MEASURES
        )
    )


def rfm_segments(
    scores: DataFrame,
    rules: Mapping[str, str] = SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add a `segment` column with the label of the first matching SQL condition, or `default` if none match."""
    labels = [when(expr(condition), label) for label, condition in rules.items()]
    return scores.withColumn("segment", coalesce(*labels, lit(default)))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Summarise each segment: customer count, revenue, their percentages of the total, and mean spend and recency."""
    customer_count = count("*")
    revenue = money.total("monetary")
    global_window = Window.partitionBy()
    return segments.groupBy("segment").agg(
        customer_count.alias("customers"),
        (
            100
            * money.safe_divide(
                customer_count, F.sum(customer_count).over(global_window)
            )
        ).alias("customer_pct"),
        revenue.alias("revenue"),
        (100 * money.safe_divide(revenue, F.sum(revenue).over(global_window))).alias(
            "revenue_pct"
        ),
        money.safe_divide(revenue, customer_count).alias("avg_spend"),
        avg("recency_days").alias("avg_recency_days"),
    )


def repeat_buyer_stats(customers: DataFrame) -> DataFrame:
    """Return one row of one-time and repeat buyer statistics from any DataFrame with a `frequency` per customer."""
    one_time_buyers = count_if(col("frequency") == 1)
    return customers.agg(
        count("*").alias("customers"),
        one_time_buyers.alias("one_time_buyers"),
        (count("*") - one_time_buyers).alias("repeat_buyers"),
        avg("frequency").alias("avg_frequency"),
        money.safe_divide(100 * one_time_buyers, count("*")).alias("one_time_pct"),
    )


def get_favourite_categories(
    product_purchases: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return each customer's `top_category` by spend, given `purchases` split by `product_key`."""
    return (
        product_purchases.join(
            get_product_categories(dim_products).dropna(), "product_key"
        )
        .groupBy("customer_unique_id", "category_name")
        .agg(F.sum(money.times("spend", "product_rows")).alias("spend"))
        .groupBy("customer_unique_id")
        .agg(money.name_of_largest("category_name", "spend").alias("top_category"))
    )


def select_campaign_targets(
    segments: DataFrame,
    favourite_categories: DataFrame,
    campaigns: Mapping[str, str] = CAMPAIGNS,
) -> DataFrame:
    """Return each campaign's customers with their favourite category and `priority` (1 = highest lifetime spend)."""
    campaign = coalesce(
        *(when(col("segment") == segment, name) for segment, name in campaigns.items())
    )
    targets = (
        segments.select("customer_unique_id", campaign.alias("campaign"), "monetary")
        .dropna(subset=["campaign"])
        .join(favourite_categories, "customer_unique_id", "left")
    )
    ranked = with_row_number(
        targets,
        "priority",
        [Descending("monetary"), "customer_unique_id"],
        ["campaign"],
    )
    return ranked.select(
        "customer_unique_id", "campaign", "monetary", "priority", "top_category"
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by first-purchase month and months elapsed since then."""
    # Both windows run over monthly aggregates, so their size does not depend on customer or cohort order counts.
    active_months = (
        purchases.groupBy(
            "customer_unique_id", trunc("purchase_date", "month").alias("month")
        )
        .agg(F.sum("spend").alias("spend"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    months_since = dates.periods_elapsed("month", "cohort_month", "month").cast("int")
    cohort_activity = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), money.total("spend").alias("revenue"))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention_rate"),
        "revenue",
    )
