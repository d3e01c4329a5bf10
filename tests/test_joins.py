"""Tests that salted joins match unsalted joins and distribute duplicate rows across partitions."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    length,
    lit,
    spark_partition_id,
)

from martwright.operators.joins import (
    repartition_unless_skewed,
    find_hot_keys,
    salted_join,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions", "no_broadcasts")


def table(spark, value_col, *hot_keys):
    """Build 20,000 identical rows per hot key and 10,000 keys with two rows each, interleaved over eight partitions."""
    num_groups = len(hot_keys) + 1
    uniform_key = expr(f"CAST(id div {2 * num_groups} AS string)")
    key = get(
        array(*map(lit, hot_keys), uniform_key), (col("id") % num_groups).cast("int")
    )
    return spark.range(0, 20_000 * num_groups, 1, 8).select(
        key.alias("key"), length(key).alias(value_col)
    )


def counted(df):
    return collect_sorted_rows(df.groupBy(*df.columns).count())


def test_hot_keys_include_null(spark):
    assert set(find_hot_keys(table(spark, "value", "7", None), "key")) == {"7", None}
    assert find_hot_keys(table(spark, "value"), "key") == {}
    assert find_hot_keys(table(spark, "value").limit(0), "key") == {}


def test_hot_key_threshold_is_relative_to_partition_size(spark, set_conf):
    df = spark.range(1_000_000).selectExpr("if(id % 125 = 0, -1, id) AS key")
    assert find_hot_keys(df, "key") == {}
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "true")
    set_conf("spark.sql.shuffle.partitions", "8000")
    assert find_hot_keys(df, "key") == {-1: pytest.approx(64, rel=0.3)}


@pytest.mark.parametrize("hot_side", [0, 1])
def test_salted_join_balances_duplicates_from_single_file(spark, tmp_path, hot_side):
    spark.range(0, 200_000, 1, 1).select(lit("7").alias("key")).write.parquet(
        str(tmp_path / "copies")
    )
    join_inputs = [table(spark, "value")]
    join_inputs.insert(hot_side, spark.read.parquet(str(tmp_path / "copies")))
    partition_sizes = [
        count
        for _, count in salted_join(*join_inputs, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 2 * 400_000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = table(spark, "left_value", "7", "unmatched", None)
    right = table(spark, "right_value", "8")
    assert counted(salted_join(left, right, "key", how)) == counted(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("hot_on_left, hot_on_right", [(["7"], []), ([], ["7"])])
def test_salted_join_distributes_duplicates_across_partitions(
    spark, hot_on_left, hot_on_right
):
    joined_df = salted_join(
        table(spark, "left_value", *hot_on_left),
        table(spark, "right_value", *hot_on_right),
        "key",
    )
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("key") == "7"))
        .collect()
    )
    assert sum(count for _, count in hot_key_counts) == 20_002 * 2
    assert max(count for _, count in hot_key_counts) <= 20_000


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(
            table(spark, "left_value"), table(spark, "right_value"), "key", "full"
        )


@pytest.mark.parametrize("key, shuffles", [("id div 2", 1), ("least(id, 10000)", 2)])
def test_repartitioning_avoids_extra_shuffle_unless_skewed(spark, key, shuffles):
    df = spark.range(30_000).selectExpr(f"{key} AS key", "id % 3 AS kind")
    counts_df = (
        repartition_unless_skewed(df, "key")
        .groupBy("key", "kind")
        .count()
        .groupBy("key")
        .sum("count")
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())
