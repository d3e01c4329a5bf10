"""Time series data quality checks: monotonicity, freshness, gaps and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from martwright import checks
from martwright.functions import dates, money
from martwright.operators.frames import union_with_label, stack_variants
from martwright.operators.ordering import with_previous
from martwright.plans.build import make_derived_model_reader
from martwright.sources.scratch import checkpointed
from martwright.sources.tables import TableFolder

# Extraction time of the raw tables, used as the reference time for freshness checks.
SNAPSHOT_TIME = "2018-11-01 00:00:00"


def check_monotonic_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed records where, within an order, extraction time does not increase or estimated delivery moves later."""
    feed = TableFolder(spark, data_dir).read("order_feed")
    estimated_delivery = (
        col("order_estimated_delivery_date").cast("timestamp").alias("promise")
    )
    # Both rules use the same ordering, so sort the feed once and compare consecutive records.
    lagged_feed = with_previous(
        feed.select("order_id", "record_id", "extracted_ms", estimated_delivery),
        ["record_id"],
        ["order_id"],
    )
    expect_greater = checks.expect_column_pair_values_A_to_be_greater_than_B
    rules = {
        "extracted_increasing": expect_greater("extracted_ms", "previous.extracted_ms"),
        "promise_decreasing": expect_greater(
            "previous.promise", "promise", or_equal=True
        ),
    }
    return checks.find_violations(lagged_feed, rules).select(
        "rule",
        "order_id",
        "record_id",
        col("previous.record_id").alias("previous_record_id"),
    )


def check_increasing_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with an earlier extraction time than the preceding record, across the whole feed."""
    feed = TableFolder(spark, data_dir).read("order_feed")
    non_decreasing_check = checks.expect_column_values_to_be_increasing(
        "extracted_ms", "record_id", strictly=False
    )
    return non_decreasing_check.violations(feed).toDF(
        "record_id", "extracted_ms", "previous_record_id", "previous_extracted_ms"
    )


def check_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest timestamp for each freshness rule and whether the data is stale."""
    read = TableFolder(spark, data_dir).read

    def measure_freshness(
        table: str,
        column: str,
        interval: int,
        unit: str,
        row_condition: str | None = None,
    ) -> DataFrame:
        check = checks.expect_row_values_to_have_recent_data(
            column, unit, interval, row_condition=row_condition, as_of=SNAPSHOT_TIME
        )
        return check.measure(read(table))

    results = {
        "purchases": measure_freshness(
            "raw_orders", "order_purchase_timestamp", 1, "day"
        ),
        "deadlines": measure_freshness(
            "raw_order_items", "shipping_limit_date", 7, "day"
        ),
        "feed": measure_freshness("order_feed", "received_at", 1, "minute"),
        "bad_reviews": measure_freshness(
            "raw_order_reviews", "review_creation_date", 1, "month", "review_score = 1"
        ),
        "refunds": measure_freshness(
            "raw_orders",
            "order_purchase_timestamp",
            1,
            "day",
            "order_status = 'refunded'",
        ),
    }
    return (
        union_with_label("rule", results)
        .withColumn("is_stale", ~col("passed"))
        .drop("passed")
    )


def check_grouped_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller-product pairs with no order items in the 90 days before the snapshot."""
    items = TableFolder(spark, data_dir).read("raw_order_items")
    freshness_check = checks.expect_grouped_row_values_to_have_recent_data(
        "shipping_limit_date",
        "day",
        90,
        ["seller_id", "product_id"],
        as_of=SNAPSHOT_TIME,
    )
    return freshness_check.violations(items).drop("cutoff")


def check_moving_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales anomalies, overall and per seller, in the two weeks around Black Friday 2017."""
    fact_orders = make_derived_model_reader(spark, data_dir)("fact_orders")
    series_keys = stack_variants(
        "scope",
        {
            "overall": {"seller_id": lit(None)},
            "seller": {"seller_id": col("seller_key")},
        },
    )
    sales = fact_orders.select(
        series_keys, dates.date_from_key("date_key").alias("day"), "total_sale_amount"
    )
    anomaly_check = checks.expect_column_values_to_be_within_n_moving_stdevs(
        "total_sale_amount", "day", ["scope", "seller_id"], as_of="2017-12-01"
    )
    day = to_date("period_start").alias("day")
    total = col("total").cast(money.TOTAL_TYPE)
    return anomaly_check.violations(sales).select(
        "scope", "seller_id", day, total, "change", "z_score"
    )


def check_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days, months and six-hour weekday intervals with no orders."""
    orders = TableFolder(spark, data_dir).read("raw_orders")
    # No rule needs sub-hour granularity, so all three share a single scan for the distinct hours.
    purchase_hour = dates.period_start(
        "hour", col("order_purchase_timestamp").cast("timestamp")
    )
    distinct_hours = checkpointed(
        orders.select(purchase_hour.alias("purchased")).distinct()
    )
    expect_no_gaps = checks.expect_row_values_to_have_data_for_every_n_datepart
    rules = {
        "daily": expect_no_gaps("purchased", "day"),
        "monthly": expect_no_gaps("purchased", "month"),
        "six_hourly": expect_no_gaps(
            "purchased",
            "hour",
            6,
            test_start_date="2017-01-01",
            test_end_date="2018-10-01",
            exclusion_condition=dates.day_of_week("date_hour") <= 5,
        ),
    }
    period_start = coalesce("date_day", "date_month", "date_hour").alias("period_start")
    return checks.find_violations(distinct_hours, rules).select("rule", period_start)
