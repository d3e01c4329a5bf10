"""ML models that complement the rule-based segments: repeat purchase propensity, churn risk and clustering."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    date_add,
    datediff,
    every,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    row_number,
    some,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from martwright.functions import money
from martwright.functions.text import standardise_text
from martwright.operators.joins import repartition_unless_skewed
from martwright.operators.learning import (
    evaluate_predictions,
    with_cluster,
    with_predicted_probability,
)
from martwright.plans.retention import RFM_MEASURES
from martwright.session import overridden
from martwright.sources.schemas import PAYMENT_TYPES
from martwright.sources.scratch import checkpointed
from martwright.sources.tables import TableReader

HORIZON_DAYS = 180

# Approximate values for centring features, used only to keep the fit well conditioned.
TYPICAL_REVIEW_SCORE = 4
TYPICAL_LOG_SPEND = 5

# Avoid reshuffling data that is already partitioned by one of the join keys; only the other side is shuffled.
CO_PARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class PredictionResult:
    """Model output: one row of `scores` per customer and a single row of `quality` metrics on held-out outcomes."""

    scores: DataFrame
    quality: DataFrame


def _safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def predict_repeat_buyer_propensity(
    purchases: DataFrame,
    read: TableReader,
    score_from: date,
    known_until: date,
    horizon_days: int = HORIZON_DAYS,
) -> PredictionResult:
    """Predict the probability of a repeat order within the horizon for customers acquired on or after `score_from`.

    Features come from first orders only. The model is trained on customers whose horizon ended before
    `score_from` and evaluated on scored customers whose horizon ended before `known_until`.
    `read` supplies the staging views and dimensions used for order features.
    """
    horizon = timedelta(horizon_days)
    first_purchase = col("first_purchase_date")
    is_scoring_row = first_purchase >= score_from
    is_training_row = first_purchase < score_from - horizon
    first_orders = _get_first_orders(
        _with_customer_details(purchases, read), read("dim_customers"), horizon_days
    )
    numeric_features = {
        "review_stars": zeroifnull(col("review_score") - TYPICAL_REVIEW_SCORE),
        "top_review": zeroifnull((col("review_score") == 5).cast("int")),
        "no_review": isnull("review_score").cast("int"),
        "dearest_product": _safe_log1p("spend") - TYPICAL_LOG_SPEND,
        "installment_count": _safe_log1p("installments"),
        "weeks_late": _clamp(col("days_late") / 7, 2),
    }
    feature_tags = concat(
        _to_feature_tags("payment", col("payment_types")),
        _to_feature_tags("category", split(standardise_text("category_name"), "_")),
        _to_feature_tags("state", array("customer_state")),
    )
    customer_features = _with_order_details(
        first_orders.filter(is_scoring_row | is_training_row), read
    ).select(
        "customer_unique_id",
        "first_purchase_date",
        "repeated",
        *(feature.alias(name) for name, feature in numeric_features.items()),
        feature_tags.alias("tags"),
    )
    with overridden(customer_features.sparkSession, CO_PARTITION_SETTINGS):
        customer_features = checkpointed(customer_features)
    scored = with_predicted_probability(
        customer_features.filter(is_scoring_row),
        "repeat_probability",
        training=customer_features.filter(is_training_row),
        outcome="repeated",
        numbers=list(numeric_features),
        tags="tags",
    )
    return PredictionResult(
        scored.select(
            "customer_unique_id", "first_purchase_date", "repeat_probability"
        ),
        evaluate_predictions(
            scored.filter(first_purchase < known_until - horizon),
            "repeat_probability",
            "repeated",
        ),
    )


def _to_feature_tags(prefix: str, values: Column) -> Column:
    non_null_values = array_compact(coalesce(values, array()))
    return transform(non_null_values, lambda value: concat(lit(f"{prefix}="), value))


def _with_customer_details(purchases: DataFrame, read: TableReader) -> DataFrame:
    """Add order timing and customer state. Both joins use `customer_key` to reuse the partitioning of `purchases`."""
    timing = (
        repartition_unless_skewed(read("stg_orders"), "customer_id")
        .groupBy(
            col("order_id").alias("order_key"),
            col("customer_id").alias("customer_key"),
            col("order_purchase_date").alias("purchase_date"),
        )
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            F.max(
                datediff(
                    "order_delivered_customer_date", "order_estimated_delivery_date"
                )
            ).alias("days_late"),
        )
    )
    states = (
        read("dim_customers")
        .groupBy("customer_key")
        .agg(F.min("customer_state").alias("customer_state"))
    )
    return purchases.join(states, "customer_key", "left").join(
        timing, ["order_key", "customer_key", "purchase_date"]
    )


def _get_first_orders(
    purchases: DataFrame, dim_customers: DataFrame, horizon_days: int
) -> DataFrame:
    """Return each customer's first order, its highest-spend product, and whether they reordered within the horizon."""
    sort_key = struct(
        "purchased_at",
        "order_key",
        (-money.zero_if_null("spend")).alias("dearest_first"),
        "product_key",
        "customer_key",
        "spend",
        "days_late",
        "customer_state",
    )
    partial_aggregates = purchases.groupBy(
        "customer_key", "customer_unique_id", "purchase_date"
    ).agg(
        F.min(sort_key).alias("first"),
        F.min("order_key").alias("least"),
        F.max("order_key").alias("greatest"),
    )
    daily_purchases = (
        repartition_unless_skewed(
            partial_aggregates, "customer_unique_id", keys=dim_customers
        )
        .groupBy("customer_unique_id", "purchase_date")
        .agg(
            F.min("first").alias("first_of_day"),
            (F.min("least") != F.max("greatest")).alias("has_several"),
        )
    )
    # Each window partition has at most one row per day, regardless of the customer's order count.
    customer_window = Window.partitionBy("customer_unique_id").orderBy("purchase_date")
    has_other_order = col("has_several") | (
        col("first_of_day.order_key") != col("first.order_key")
    )
    days_since_first_order = datediff("purchase_date", "first.purchased_at")
    return (
        daily_purchases.withColumn("first", first("first_of_day").over(customer_window))
        .groupBy("customer_unique_id", "first")
        .agg(
            F.min("purchase_date").alias("first_purchase_date"),
            some(
                has_other_order & days_since_first_order.between(1, horizon_days)
            ).alias("repeated"),
        )
        .select("customer_unique_id", "first_purchase_date", "repeated", "first.*")
    )


def _with_order_details(orders: DataFrame, read: TableReader) -> DataFrame:
    """Add payment, review and category attributes to each order without join fan-out."""
    order_key = col("order_id").alias("order_key")
    payment_type = col("payment_type")
    payments = (
        read("stg_payments")
        .groupBy(order_key)
        .agg(
            collect_set(when(payment_type.isin(*PAYMENT_TYPES), payment_type)).alias(
                "payment_types"
            ),
            F.max("payment_installments").alias("installments"),
        )
    )
    valid_reviews = read("stg_reviews").filter(col("review_score").between(1, 5))
    reviews = valid_reviews.groupBy(order_key).agg(
        avg("review_score").alias("review_score")
    )
    categories = (
        read("dim_products")
        .groupBy("product_key")
        .agg(F.min("category_name").alias("category_name"))
    )
    return (
        orders.join(payments, "order_key", "left").join(reviews, "order_key", "left")
        # Checkpoint so AQE can split partitions skewed by popular products; it cannot when joining an aggregate.
        .join(checkpointed(categories), "product_key", "left")
    )


def predict_churn_risk(
    purchases: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> PredictionResult:
    """Predict the probability that each existing customer makes no purchase in the horizon starting at `cutoff`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cutoff. Purchases on or after the cutoff are used only for evaluation.
    """
    training_date = cutoff - timedelta(horizon_days)
    as_of = col("as_of")
    purchase_date = col("purchase_date")
    is_before_snapshot = purchase_date < as_of
    numeric_features = {
        "horizons_away": col("recency_days") / horizon_days,
        "order_count": log("frequency"),
        "spend_size": _safe_log1p("monetary") - TYPICAL_LOG_SPEND,
    }
    snapshots = checkpointed(
        purchases.withColumn("as_of", explode(lit([training_date, cutoff])))
        .filter(purchase_date < date_add(as_of, horizon_days))
        .groupBy("customer_unique_id", "as_of")
        .agg(
            datediff(as_of, F.max(when(is_before_snapshot, purchase_date))).alias(
                "recency_days"
            ),
            count_distinct(when(is_before_snapshot, col("order_key"))).alias(
                "frequency"
            ),
            money.total(when(is_before_snapshot, col("spend"))).alias("monetary"),
            every(is_before_snapshot).alias("churned"),
        )
        .filter(col("frequency") > 0)
        .withColumns(numeric_features)
    )
    scored = with_predicted_probability(
        snapshots.filter(as_of == cutoff),
        "churn_probability",
        training=snapshots.filter(as_of == training_date),
        outcome="churned",
        numbers=list(numeric_features),
        prior_strength=0.5,
    )
    return PredictionResult(
        scored.select("customer_unique_id", *RFM_MEASURES, "churn_probability"),
        evaluate_predictions(scored, "churn_probability", "churned"),
    )


def cluster_customers(metrics: DataFrame, clusters: int = 6) -> DataFrame:
    """Cluster customers on log-transformed RFM metrics. `cluster_id` 1 has the highest mean spend."""
    customers = metrics.select("customer_unique_id", *RFM_MEASURES)
    clustered = with_cluster(
        customers, "group", [_safe_log1p(name) for name in RFM_MEASURES], clusters
    )
    # One row per cluster, so the unpartitioned window and the broadcast both stay small.
    cluster_ids = clustered.groupBy("group").agg(
        row_number()
        .over(Window.orderBy(avg("monetary").desc(), "group"))
        .alias("cluster_id")
    )
    return clustered.join(broadcast(cluster_ids), "group").drop("group")
