"""Retention reports and predictions on a star schema derived from the raw tables on the fly."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martwright.functions import money
from martwright.operators.frames import union_with_label
from martwright.operators.joins import repartition_unless_skewed
from martwright.plans import loyalty, predictions, retention
from martwright.plans.analysis import export_analysis
from martwright.plans.build import build_models, make_derived_model_reader
from martwright.plans.marts import filter_orders_by_date_range, aggregate_order_sales
from martwright.sources.scratch import checkpointed
from martwright.sources.tables import TableReader
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _read_purchases(read: TableReader, *detail_keys: str) -> DataFrame:
    item_columns = [key.replace("_key", "_id") for key in detail_keys]
    items = (
        repartition_unless_skewed(read("stg_order_items"), "order_id")
        if item_columns
        else read("stg_order_items")
    )
    sales = aggregate_order_sales(
        items,
        repartition_unless_skewed(
            filter_orders_by_date_range(read("stg_orders")), "order_id"
        ),
        item_columns,
        ["customer_id"],
    )
    return retention.purchases(
        sales,
        repartition_unless_skewed(read("dim_customers"), "customer_key"),
        read("dim_date"),
        *detail_keys,
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and lifetime spend."""
    return retention.rfm_metrics(
        _read_purchases(make_derived_model_reader(spark, data_dir))
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores (1 to 5) using exact quintiles."""
    return retention.rfm_scores(rfm_metrics(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores (1 to 5) using approximate quintiles with at most 0.1% rank error."""
    return retention.rfm_scores(rfm_metrics(spark, data_dir), rank_error=0.001)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and retention segment."""
    return retention.rfm_segments(rfm_scores(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and value of each retention segment."""
    return retention.segment_summary(rfm_segments(spark, data_dir))


def repeat_buyer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean orders per customer and the share of one-time buyers."""
    return retention.repeat_buyer_stats(
        retention.aggregate_customer_purchases(
            _read_purchases(make_derived_model_reader(spark, data_dir))
        )
    )


def retention_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select win-back, retention and conversion targets, ranked by customer value, with a category to offer each."""
    read = make_derived_model_reader(spark, data_dir)
    purchases = checkpointed(_read_purchases(read, "product_key").drop("customer_key"))
    segments = retention.rfm_segments(
        retention.rfm_scores(retention.rfm_metrics(purchases))
    )
    return retention.select_campaign_targets(
        segments, retention.get_favourite_categories(purchases, read("dim_products"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who purchase in each subsequent month."""
    return retention.cohort_retention(
        _read_purchases(make_derived_model_reader(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and revenue for month-to-month transitions between retention segments."""
    return loyalty.compute_segment_migration(
        _read_purchases(make_derived_model_reader(spark, data_dir))
    )


def repeat_purchase_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down repeat purchases and spend by the first order's category, review, payment and delivery."""
    return loyalty.compute_repeat_purchase_drivers(
        make_derived_model_reader(spark, data_dir)
    )


def export_retention_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the required marts, export the analysis as CSV, and return row counts and totals read from the files."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(
        warehouse, ["fact_orders", "dim_customers", "dim_products", "dim_date"]
    )
    amount_columns = {
        "monthly_sales": "revenue",
        "top_categories": "revenue",
        "rfm_segments": "monetary",
    }
    totals = {
        name: df.agg(
            count("*").alias("row_count"),
            money.total(amount_columns[name]).alias("total_amount"),
        )
        for name, df in export_analysis(warehouse).items()
    }
    return union_with_label("export_name", totals)


def _predict_repeat_buyers(
    spark: SparkSession, data_dir: str
) -> predictions.PredictionResult:
    read = make_derived_model_reader(spark, data_dir)
    return predictions.predict_repeat_buyer_propensity(
        _read_purchases(read, "product_key"),
        read,
        score_from=date(2018, 1, 1),
        known_until=date(2018, 10, 28),
    )


def _predict_churn(spark: SparkSession, data_dir: str) -> predictions.PredictionResult:
    return predictions.predict_churn_risk(
        _read_purchases(make_derived_model_reader(spark, data_dir)),
        cutoff=date(2018, 5, 1),
    )


def _report_and_get_scores(
    model_name: str, prediction: predictions.PredictionResult
) -> DataFrame:
    logger.info(
        "held-out quality of the %s model: %s",
        model_name,
        prediction.quality.first().asDict(),
    )
    return prediction.scores


def repeat_buyer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a second order within 180 days for each customer acquired in 2018."""
    return _report_and_get_scores(
        "repeat buyer", _predict_repeat_buyers(spark, data_dir)
    )


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability (no purchase in the next 180 days) as of 2018-05-01."""
    return _report_and_get_scores("churn", _predict_churn(spark, data_dir))


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout evaluation metrics for the repeat buyer and churn models."""
    metrics_by_model = {
        "repeat_buyer": _predict_repeat_buyers(spark, data_dir).quality,
        "churn": _predict_churn(spark, data_dir).quality,
    }
    return union_with_label("model", metrics_by_model)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six k-means clusters based on recency, frequency and spend."""
    return predictions.cluster_customers(rfm_metrics(spark, data_dir))
