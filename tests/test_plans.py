"""Test the physical plan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from martwright import checks
from martwright.cli import discover_queries
from martwright.functions.text import WHITE_SPACE
from martwright.operators.ordering import with_previous, with_row_number
from martwright.plans import marts, sales
from martwright.plans.build import make_derived_model_reader
from martwright.sources.tables import TableFolder
from tests.support import get_shared_tables_dir

QUERIES = discover_queries()


def get_final_plan(df):
    """Execute the query and return its final adaptive (AQE) plan, with the initial plan sections removed."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().replace(WHITE_SPACE, " ")
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(\1   .*\n?)*", "", plan, flags=re.MULTILINE
    )


@pytest.fixture(autouse=True)
def untruncated_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize(
    "name",
    [
        "check_null_rules",
        "check_regex_patterns",
        "order_week_buckets",
        "check_file_headers",
    ],
)
def test_row_level_queries_use_one_scan_and_no_shuffle(spark, name):
    plan = get_final_plan(QUERIES[name](spark, get_shared_tables_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name, scans",
    [
        ("check_aggregate_bounds", 1),
        ("order_status_distribution", 1),
        ("reconcile_payments_with_items", 2),
        ("check_moving_anomalies", 2),
        ("sales_summary", 2),
        ("check_outlier_totals", 3),
        ("check_consistent_casing", 3),
    ],
)
def test_checks_and_aggregates_avoid_redundant_scans(spark, name, scans):
    assert (
        get_final_plan(QUERIES[name](spark, get_shared_tables_dir("sf0.01"))).count(
            "FileScan"
        )
        == scans
    )


def test_monthly_sales_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_final_plan(
        QUERIES["monthly_sales"](spark, get_shared_tables_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]"
        in plan
    )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_ordering_operators_shuffle_once(spark, partition_by):
    df = spark.range(1000).selectExpr("id", "id % 3 AS key")
    for result_df in (
        with_row_number(df, "number", ["id"], partition_by),
        with_previous(df, ["id"], partition_by),
    ):
        plan_above_scan = get_final_plan(result_df).partition("Scan ExistingRDD")[0]
        assert re.findall(r"Exchange (\w+)", plan_above_scan) == [
            "shufflepartitionidpassthrough"
        ]


def test_cohort_retention_aggregates_items_and_filters_orders_before_join(
    spark, no_broadcasts
):
    plan = get_final_plan(
        QUERIES["cohort_retention"](spark, get_shared_tables_dir("sf0.001"))
    )
    plan_below_join = plan.split("Join [order_id")[-1]
    assert (
        "partial_sum(total_item_value" in plan_below_join
        and ">= 2016-01-01" in plan_below_join
    )


def test_relationships_check_aggregates_child_rows_before_join(spark, no_broadcasts):
    read_table = TableFolder(spark, get_shared_tables_dir("sf0.01")).read
    plan = get_final_plan(
        checks.relationships("seller_id", read_table("raw_sellers")).violations(
            read_table("raw_order_items")
        )
    )
    assert (
        plan.index("Join") < plan.index("partial_count") and plan.count("Exchange") == 2
    )


def test_fact_join_splits_skewed_order_key_across_tasks(
    spark, no_broadcasts, many_partitions
):
    read_model = make_derived_model_reader(spark, get_shared_tables_dir("sf0.001"))
    items_df = read_model("stg_order_items")
    orders_df = read_model("stg_orders")
    skewed_items_df = spark.range(0, 100_000, 1, 1).select(
        lit(orders_df.first().order_id).alias("order_id")
    )
    fact_df = marts.fact_orders(
        items_df.unionByName(skewed_items_df, allowMissingColumns=True), orders_df
    )
    partition_sizes = [
        size for _, size in fact_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 25_000 < 100_000 < sum(partition_sizes)


def test_star_join_uses_skew_join_for_skewed_seller_key(spark, no_broadcasts, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    read_model = make_derived_model_reader(spark, get_shared_tables_dir("sf0.01"))
    skewed_key = when(
        col("price") > 20, read_model("dim_sellers").first().seller_key
    ).otherwise(col("seller_key"))
    dimension_dfs = map(
        read_model, ["dim_date", "dim_customers", "dim_products", "dim_sellers"]
    )
    report_df = sales.sales_by_state_and_category(
        read_model("fact_orders").withColumn("seller_key", skewed_key), *dimension_dfs
    )
    assert re.search(r"Join\(skew=true\) \[seller_key", get_final_plan(report_df))


@pytest.mark.parametrize(
    "name", ["sales_by_state_and_category", "category_performance", "cohort_retention"]
)
def test_reports_do_not_force_broadcast_of_unbounded_tables(spark, no_broadcasts, name):
    assert "Broadcast" not in get_final_plan(
        QUERIES[name](spark, get_shared_tables_dir("sf0.001"))
    )
