"""Row-level data quality checks. All rules for a table are applied in a single scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from martwright import checks
from martwright.checks import find_violations
from martwright.functions import money
from martwright.functions.text import standardise_text
from martwright.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES
from martwright.sources.tables import TableFolder

# Order lifecycle timestamp columns, in expected chronological order.
ORDER_STAGES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def _select_row_violations(
    violations: DataFrame, id_column: str, observed_column: str
) -> DataFrame:
    return violations.select("rule", col(id_column).alias("row_id"), observed_column)


def check_null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with a null in a required column, and canceled orders with a delivery date."""
    orders = TableFolder(spark, data_dir).read("raw_orders")
    status = standardise_text("order_status")
    delivery_column = "order_delivered_customer_date"
    rules = {
        "order_id_filled": checks.not_null("order_id"),
        "customer_id_filled": checks.not_null("customer_id"),
        "purchase_time_filled": checks.not_null("order_purchase_timestamp"),
        "delivered_has_date": checks.expect_column_values_to_not_be_null(
            delivery_column, status == "delivered"
        ),
        "canceled_has_no_date": checks.expect_column_values_to_be_null(
            delivery_column, status == "canceled"
        ),
    }
    return find_violations(orders, rules).select(
        "rule", "order_id", "customer_id", "order_status", delivery_column
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items with an out-of-range price, freight value or shipping deadline."""
    items = TableFolder(spark, data_dir).read("raw_order_items")
    expect_between = checks.expect_column_values_to_be_between
    price = money.to_decimal("price")
    freight = money.to_decimal("freight_value")
    deadline = col("shipping_limit_date").cast("timestamp")
    rules = {
        "price_positive": expect_between("price", 0, strictly=True),
        "freight_range": expect_between("freight_value", 0, 200),
        "total_range": expect_between(price + freight, 0, 10_000, strictly=True),
        "freight_ratio": expect_between(
            "freight_value / price", max_value=1, row_condition="price > 0"
        ),
        "deadline_range": expect_between(
            deadline, datetime(2016, 1, 1), datetime(2018, 12, 31, 23, 59, 59)
        ),
    }
    return find_violations(items, rules).select(
        "rule",
        "order_id",
        "order_item_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )


def check_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with an unknown or disallowed type, or an invalid installment count for their type."""
    payments = TableFolder(spark, data_dir).read("raw_order_payments")
    rules = {
        "known_type": checks.expect_column_values_to_be_in_set(
            "payment_type", PAYMENT_TYPES
        ),
        "banned_type": checks.expect_column_values_to_not_be_in_set(
            "payment_type", ["not_defined", "store_wallet"]
        ),
        "single_installment": checks.expect_column_values_to_be_in_set(
            "payment_installments",
            [0, 1],
            row_condition="payment_type IN ('boleto', 'voucher', 'debit_card')",
        ),
    }
    return find_violations(payments, rules).drop("payment_value")


def check_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer address fields and review comments with an invalid length."""
    read = TableFolder(spark, data_dir).read
    customer_rules = {
        "state_length": checks.expect_column_value_lengths_to_equal(
            "customer_state", 2
        ),
        "zip_length": checks.expect_column_value_lengths_to_equal(
            "customer_zip_code_prefix", 5
        ),
        "city_length": checks.expect_column_value_lengths_to_be_between(
            "customer_city", 2, 40
        ),
    }
    review_rules = {
        "message_length": checks.expect_column_value_lengths_to_be_between(
            "review_comment_message", 2, 200
        )
    }
    customer_violations = find_violations(read("raw_customers"), customer_rules)
    review_violations = find_violations(read("raw_order_reviews"), review_rules)
    return _select_row_violations(
        customer_violations, "customer_id", "value_length"
    ).union(_select_row_violations(review_violations, "review_id", "value_length"))


def check_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use LIKE patterns to find category names in an unexpected format and comments containing contact details."""
    read = TableFolder(spark, data_dir).read
    category = "product_category_name"
    message = "review_comment_message"
    suffix_patterns = ["%viagem", "%praia", "%inverno", "%bolso", "%varanda"]
    contact_patterns = ["%@%", "%http%"]
    product_rules = {
        "category_shape": checks.expect_column_values_to_match_like_pattern(
            category, "%_de_%"
        ),
        "category_any": checks.expect_column_values_to_match_like_pattern_list(
            category, suffix_patterns, "any"
        ),
        "category_all": checks.expect_column_values_to_match_like_pattern_list(
            category, ["%s_de%", "%a%"], "all"
        ),
    }
    review_rules = {
        "no_address": checks.expect_column_values_to_not_match_like_pattern(
            message, "%_@_%"
        ),
        "no_contact_all": checks.expect_column_values_to_not_match_like_pattern_list(
            message, contact_patterns, "all"
        ),
        "no_contact_any": checks.expect_column_values_to_not_match_like_pattern_list(
            message, contact_patterns, "any"
        ),
    }
    product_violations = find_violations(read("raw_products"), product_rules)
    review_violations = find_violations(read("raw_order_reviews"), review_rules)
    return _select_row_violations(
        product_violations, "product_id", "checked_value"
    ).union(_select_row_violations(review_violations, "review_id", "checked_value"))


def check_regex_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with a malformed order id, or a comment that is not a sentence or contains contact details."""
    reviews = TableFolder(spark, data_dir).read("raw_order_reviews")
    message = "review_comment_message"
    contact_patterns = ["https?://", "[a-z0-9]@[a-z]"]
    rules = {
        "order_id_format": checks.expect_column_values_to_match_regex(
            "order_id", r"\A[0-9a-f]{32}\z"
        ),
        "content_any": checks.expect_column_values_to_match_regex_list(
            message, ["[A-Za-z]", "[0-9]"], "any"
        ),
        "sentence_all": checks.expect_column_values_to_match_regex_list(
            message, [r"\A[A-Z]", "[a-z] [a-z]"], "all"
        ),
        "no_long_number": checks.expect_column_values_to_not_match_regex(
            message, "[0-9]{7}"
        ),
        "no_contact_all": checks.expect_column_values_to_not_match_regex_list(
            message, contact_patterns, "all"
        ),
        "no_contact_any": checks.expect_column_values_to_not_match_regex_list(
            message, contact_patterns, "any"
        ),
    }
    return find_violations(reviews, rules).select("rule", "review_id", "order_id")


def check_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent lifecycle timestamps, or a status that conflicts with their delivery date."""
    orders = TableFolder(spark, data_dir).read("raw_orders")
    purchased_at, approved_at, shipped_at, delivered_at = (
        col(stage).cast("timestamp") for stage in ORDER_STAGES
    )
    expect_greater = checks.expect_column_pair_values_A_to_be_greater_than_B
    valid_status_pairs = [(status, status == "delivered") for status in ORDER_STATUSES]
    rules = {
        "approval_after_purchase": expect_greater(approved_at, purchased_at),
        "carrier_after_approval": expect_greater(
            shipped_at, approved_at, or_equal=True
        ),
        "delivery_after_carrier": expect_greater(
            delivered_at, shipped_at, or_equal=True
        ),
        "approved_same_day": checks.expect_column_pair_values_to_be_equal(
            to_date(approved_at), to_date(purchased_at)
        ),
        "status_pair": checks.expect_column_pair_values_to_be_in_set(
            standardise_text("order_status"),
            isnotnull("order_delivered_customer_date"),
            valid_status_pairs,
        ),
    }
    return find_violations(orders, rules).select(
        "rule", "order_id", "order_status", "order_purchase_timestamp"
    )


def check_unique_within_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with two equal timestamps and products with two equal dimensions, which suggest copied fields."""
    read = TableFolder(spark, data_dir).read
    expect_unique = checks.expect_select_column_values_to_be_unique_within_record
    size_columns = ["product_length_cm", "product_height_cm", "product_width_cm"]
    order_violations = find_violations(
        read("raw_orders"),
        {"stage_times": expect_unique(ORDER_STAGES, "any_value_is_missing")},
    )
    product_violations = find_violations(
        read("raw_products"),
        {"product_sides": expect_unique(size_columns, "all_values_are_missing")},
    )
    return _select_row_violations(
        order_violations, "order_id", "distinct_values"
    ).union(_select_row_violations(product_violations, "product_id", "distinct_values"))
