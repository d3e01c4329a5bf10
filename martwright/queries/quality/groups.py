"""Group-level data quality checks: key uniqueness, per-order and per-seller aggregates, and outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright import checks
from martwright.checks import Check, find_violations
from martwright.functions import money
from martwright.operators.clipping import clip_until_stable
from martwright.operators.frames import union_with_label, union_all
from martwright.plans.build import make_derived_model_reader
from martwright.sources.tables import TableFolder


def _find_violating_groups(
    df: DataFrame, group_key: str, rules: Mapping[str, Check], data_type: str = "double"
) -> DataFrame:
    return find_violations(df, rules).select(
        "rule", col(group_key).alias("group_value"), col("observed").cast(data_type)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and review ids, and duplicate composite keys in items and payments."""
    read = TableFolder(spark, data_dir).read
    expect_compound_unique = checks.expect_compound_columns_to_be_unique

    def find_duplicate_ids(table: str, key: str) -> DataFrame:
        return (
            checks.unique(key)
            .violations(read(table))
            .select(key, lit(None).cast("bigint"), "occurrences")
        )

    duplicates = {
        "order_key": find_duplicate_ids("raw_orders", "order_id"),
        "review_key": find_duplicate_ids("raw_order_reviews", "review_id"),
        "item_key": expect_compound_unique(["order_id", "order_item_id"]).violations(
            read("raw_order_items")
        ),
        "payment_key": expect_compound_unique(
            ["order_id", "payment_sequential"], "any_value_is_missing"
        ).violations(read("raw_order_payments")),
    }
    return union_with_label(
        "rule",
        {
            rule: df.toDF("id_value", "position_value", "occurrences")
            for rule, df in duplicates.items()
        },
    )


def check_group_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with unexpected item or review counts, misnumbered payments, or free items with a nonzero total."""
    read = TableFolder(spark, data_dir).read
    by_order = ["order_id"]
    rules = {
        "raw_order_items": {
            "basket_size": checks.expect_table_row_count_to_be_between(
                1, 20, group_by=by_order
            ),
            "free_items_total": checks.expect_multicolumn_sum_to_equal(
                [money.to_decimal("price"), money.to_decimal("freight_value")],
                0,
                group_by=by_order,
                row_condition="price <= 0",
            ),
        },
        "raw_order_reviews": {
            "one_review": checks.expect_table_row_count_to_equal(1, group_by=by_order)
        },
        "raw_order_payments": {
            "payment_numbering": checks.expression_is_true(
                "max(payment_sequential) - count(*)", "= 0", by_order
            )
        },
    }
    violations = (
        _find_violating_groups(read(table), "order_id", rules[table], money.TOTAL_TYPE)
        for table in rules
    )
    return union_all(violations).withColumnRenamed("group_value", "order_id")


def check_aggregate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers whose min, max, sum, mean or standard deviation of price is out of bounds."""
    items = (
        TableFolder(spark, data_dir)
        .read("raw_order_items")
        .withColumn("price", money.to_decimal("price"))
    )
    by_seller = ["seller_id"]
    rules = {
        "min_price": checks.expect_column_min_to_be_between(
            "price", 0, strictly=True, group_by=by_seller
        ),
        "max_price": checks.expect_column_max_to_be_between(
            "price", max_value=2000, group_by=by_seller
        ),
        "sum_price": checks.expect_column_sum_to_be_between(
            "price", 100, 1_000_000, group_by=by_seller
        ),
        "mean_price": checks.expect_column_mean_to_be_between(
            "price", 50, 200, group_by=by_seller
        ),
        "stdev_price": checks.expect_column_stdev_to_be_between(
            "price", max_value=150, group_by=by_seller
        ),
    }
    return find_violations(items, rules)


def check_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-bounds exact medians and upper quantiles of seller prices and payment values."""
    read = TableFolder(spark, data_dir).read
    expect_median = checks.expect_column_median_to_be_between
    expect_quantile = checks.expect_column_quantile_values_to_be_between
    price = money.to_decimal("price")
    payment_value = money.to_decimal("payment_value")
    seller_rules = {
        "seller_median": expect_median(price, 50, 200, group_by=["seller_id"]),
        "seller_p95": expect_quantile(
            price, 0.95, max_value=500, group_by=["seller_id"]
        ),
    }
    payment_rules = {
        "type_median": expect_median(
            payment_value, 100, 150, group_by=["payment_type"]
        ),
        "overall_p99": expect_quantile(payment_value, 0.99, max_value=500),
    }
    seller_violations = _find_violating_groups(
        read("raw_order_items"), "seller_id", seller_rules
    )
    return seller_violations.union(
        _find_violating_groups(
            read("raw_order_payments"), "payment_type", payment_rules
        )
    )


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with out-of-bounds distinct product or order counts, and conflicting customer records."""
    read = TableFolder(spark, data_dir).read
    by_seller = ["seller_id"]
    seller_rules = {
        "seller_products": checks.expect_column_unique_value_count_to_be_between(
            "product_id", 2, 50, group_by=by_seller
        ),
        "seller_orders": checks.expect_column_distinct_count_to_be_greater_than(
            "order_id", 2, group_by=by_seller
        ),
        "seller_order_share": checks.expect_column_proportion_of_unique_values_to_be_between(
            "order_id", 0.5, 1, group_by=by_seller
        ),
    }
    unique_id_check = checks.expect_column_distinct_count_to_equal(
        "customer_unique_id", 1, group_by=["customer_id"]
    )
    state_count_check = checks.expect_column_distinct_count_to_be_less_than(
        "customer_state", 3, group_by=["customer_unique_id"]
    )
    return union_all(
        [
            _find_violating_groups(read("raw_order_items"), "seller_id", seller_rules),
            _find_violating_groups(
                read("raw_customers"), "customer_id", {"one_person": unique_id_check}
            ),
            _find_violating_groups(
                read("raw_customers"),
                "customer_unique_id",
                {"few_states": state_count_check},
            ),
        ]
    )


def reconcile_payments_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their item total by more than one cent or more than 5%."""
    read = make_derived_model_reader(spark, data_dir)
    comparison_args = (
        "sum(total_item_value)",
        read("stg_payments"),
        "sum(payment_value)",
    )
    rules = {
        "absolute": checks.equal_expression(
            *comparison_args, group_by=["order_id"], tolerance=0.01
        ),
        "relative": checks.equal_expression(
            *comparison_args, group_by=["order_id"], tolerance_percent=0.05
        ),
    }
    return find_violations(read("stg_order_items"), rules).select(
        "rule",
        "order_id",
        col("left_value").cast(money.TOTAL_TYPE).alias("item_total"),
        col("right_value").cast(money.TOTAL_TYPE).alias("payment_total"),
        col("difference").cast(money.TOTAL_TYPE),
        "relative_difference",
    )


def check_outlier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, products and sellers whose price total is more than three standard deviations from the mean."""
    items = TableFolder(spark, data_dir).read("raw_order_items")

    def find_outliers(group_key: str) -> DataFrame:
        check = checks.expect_column_values_to_be_within_n_stdevs(
            money.to_decimal("price"), [group_key]
        )
        return check.violations(items).withColumnRenamed(group_key, "group_value")

    outliers = union_with_label(
        "group_column",
        {key: find_outliers(key) for key in ("order_id", "product_id", "seller_id")},
    )
    return outliers.withColumn("total", col("total").cast(money.TOTAL_TYPE))


def clip_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the values remaining for each payment type after iterative three-sigma clipping converges."""
    payments = make_derived_model_reader(spark, data_dir)("stg_payments")
    return clip_until_stable(
        payments, "payment_value", ["payment_type"]
    ).withColumnRenamed("values", "payments")
