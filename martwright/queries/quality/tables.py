"""Column-level, table-level and cross-table data quality checks."""

from __future__ import annotations

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright import checks
from martwright.checks import declare, find_violations
from martwright.functions.text import standardise_text
from martwright.operators.frames import union_with_label, union_all
from martwright.sources.schemas import ORDER_STATUSES
from martwright.sources.tables import TableFolder


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the raw tables that have no match in the parent table."""
    read = TableFolder(spark, data_dir).read

    def find_orphans(
        child_table: str, foreign_key: str, parent_table: str
    ) -> DataFrame:
        return checks.relationships(foreign_key, to=read(parent_table)).violations(
            read(child_table)
        )

    violations = {
        "order_customer": find_orphans("raw_orders", "customer_id", "raw_customers"),
        "item_order": find_orphans("raw_order_items", "order_id", "raw_orders"),
        "item_product": find_orphans("raw_order_items", "product_id", "raw_products"),
        "item_seller": find_orphans("raw_order_items", "seller_id", "raw_sellers"),
        "payment_order": find_orphans("raw_order_payments", "order_id", "raw_orders"),
        "review_order": find_orphans("raw_order_reviews", "order_id", "raw_orders"),
        "product_category": find_orphans(
            "raw_products", "product_category_name", "raw_category_translation"
        ),
    }
    return union_with_label("rule", violations)


def check_distinct_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected or missing order statuses, installment counts and payment types."""
    read = TableFolder(spark, data_dir).read
    orders = read("raw_orders")
    payments = read("raw_order_payments")
    expected_types = ["credit_card", "boleto", "voucher", "debit_card", "bank_transfer"]
    status_check = checks.expect_column_distinct_values_to_be_in_set(
        standardise_text("order_status"), ORDER_STATUSES
    )
    installments_check = checks.expect_column_distinct_values_to_contain_set(
        "payment_installments", range(1, 13)
    )
    payment_type_check = checks.expect_column_distinct_values_to_equal_set(
        standardise_text("payment_type"), expected_types
    )
    violations = {
        "status_within": status_check.violations(orders),
        "installments_cover": installments_check.violations(payments).withColumn(
            "set_value", col("set_value").cast("string")
        ),
        "type_equal": payment_type_check.violations(payments),
    }
    return union_with_label("rule", violations)


def check_most_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the nth most common value of each selected column is in the expected set."""
    read = TableFolder(spark, data_dir).read
    decimal_type = "decimal(24,2)"

    def check_value_at_rank(
        table: str, column: str, rank: int, expected: list, data_type: str | None = None
    ) -> DataFrame:
        check = checks.expect_column_most_common_value_to_be_in_set(
            column, expected, rank, data_type
        )
        return check.measure(read(table)).withColumn(
            "common_value", col("common_value").cast("string")
        )

    results = {
        "top_status": check_value_at_rank(
            "raw_orders", "order_status", 1, ["delivered"]
        ),
        "second_payment_type": check_value_at_rank(
            "raw_order_payments", "payment_type", 2, ["credit_card", "debit_card"]
        ),
        "third_price": check_value_at_rank(
            "raw_order_items", "price", 3, [49.90, 99.90], decimal_type
        ),
        "top_freight": check_value_at_rank(
            "raw_order_items", "freight_value", 1, [0], decimal_type
        ),
        "top_message": check_value_at_rank(
            "raw_order_reviews", "review_comment_message", 1, ["ok"]
        ),
    }
    return union_with_label("rule", results)


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent casing in cities, states and categories, both per value and per column."""
    read = TableFolder(spark, data_dir).read
    columns_by_table = {
        "raw_customers": ["customer_city", "customer_state"],
        "raw_sellers": ["seller_city"],
        "raw_products": ["product_category_name"],
    }
    unpivoted = union_all(
        read(table).unpivot([], columns, "column_name", "value")
        for table, columns in columns_by_table.items()
    )
    expect_consistent_casing = checks.expect_column_values_to_have_consistent_casing
    rules = {
        "detail": expect_consistent_casing(
            "value", display_inconsistent_columns=True, group_by=["column_name"]
        ),
        "summary": expect_consistent_casing("value", group_by=["column_name"]),
    }
    return find_violations(unpivoted, rules).select(
        "column_name",
        col("rule").alias("scope"),
        "lowered_value",
        "spellings",
        "lowered_values",
    )


def check_cross_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and distinct counts between tables to detect incomplete loads."""
    read = TableFolder(spark, data_dir).read
    orders = read("raw_orders")
    items = read("raw_order_items")
    payments = read("raw_order_payments")
    expect_equal_row_count = checks.expect_table_row_count_to_equal_other_table
    expect_equal_distinct_count = (
        checks.expect_column_distinct_count_to_equal_other_table
    )
    comparisons = {
        "orders_to_customers": expect_equal_row_count(read("raw_customers")).measure(
            orders
        ),
        "items_to_orders": checks.expect_table_row_count_to_equal_other_table_times_factor(
            orders, 2
        ).measure(
            items
        ),
        "first_items_to_first_payments": expect_equal_row_count(
            payments,
            row_condition="order_item_id = 1",
            compare_row_condition="payment_sequential = 1",
        ).measure(items),
        "paid_orders": expect_equal_distinct_count("order_id", payments).measure(
            orders
        ),
        "active_sellers": expect_equal_distinct_count(
            "seller_id", read("raw_sellers")
        ).measure(items),
    }
    return union_with_label("rule", comparisons).drop("relative_difference")


def check_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored table schemas against the column names, positions and types that a consumer expects."""
    orders = "raw_orders"
    items = "raw_order_items"
    sellers = "raw_sellers"
    seller_columns = ["seller_id", "seller_city", "seller_state", "seller_name"]
    expect_type = checks.expect_column_values_to_be_of_type
    expect_type_in = checks.expect_column_values_to_be_in_type_list
    expect_equal_column_count = checks.expect_table_column_count_to_equal_other_table
    declarations = [
        declare(
            orders,
            checks.expect_column_to_exist,
            "order_status",
            column_index=3,
            name="status_position",
        ),
        declare(
            orders,
            checks.expect_column_to_exist,
            "order_purchase_date",
            name="date_exists",
        ),
        declare(
            orders,
            checks.expect_table_column_count_to_be_between,
            min_value=5,
            max_value=10,
            name="count_range",
        ),
        declare(
            items,
            checks.expect_table_column_count_to_equal,
            value=8,
            name="count_equal",
        ),
        declare(
            orders,
            expect_equal_column_count,
            compare_model="order_feed",
            name="count_other",
        ),
        declare(
            orders,
            expect_type,
            "order_purchase_timestamp",
            column_type="timestamp",
            name="time_type",
        ),
        declare(
            items,
            expect_type_in,
            "price",
            column_type_list=["double", "decimal"],
            name="price_type",
        ),
        declare(
            items, expect_type, "discount", column_type="double", name="absent_type"
        ),
        declare(
            sellers,
            checks.expect_table_columns_to_contain_set,
            column_list=seller_columns,
            name="contain_set",
        ),
        declare(
            sellers,
            checks.expect_table_columns_to_not_contain_set,
            column_list=seller_columns,
            name="exclude_set",
        ),
        declare(
            sellers,
            checks.expect_table_columns_to_match_set,
            column_list=seller_columns,
            name="match_set",
        ),
        declare(
            sellers,
            checks.expect_table_columns_to_match_ordered_list,
            column_list=seller_columns,
            name="match_order",
        ),
    ]
    return checks.validate(
        spark, TableFolder(spark, data_dir).read_as_stored, declarations
    ).select(
        col("check_name").alias("rule"),
        col("failures").cast("int"),
        (col("status") == "pass").alias("passed"),
    )


def run_declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graded report of `raw_layer_checks.toml`, a suite for the raw tables that uses every kind of check."""
    with as_file(files(__package__) / "raw_layer_checks.toml") as path:
        declarations = checks.load_declarations(path)
    return checks.validate(
        spark, TableFolder(spark, data_dir).read_as_stored, declarations
    )
