"""Test distributed replacements for single-task windows against naive results when groups span many partitions."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lag,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
)

from martwright.operators.clipping import clip_until_stable
from martwright.operators.frames import repeated
from martwright.operators.ordering import (
    Descending,
    with_previous,
    with_ranks,
    with_row_number,
    with_running_total,
)
from martwright.operators.quantiles import compute_exact_quantiles
from martwright.queries.quality.groups import clip_outliers_until_stable
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    get_shared_tables_dir,
    run_reference_sql,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_keys(count):
    rng = random.Random(count)
    return [
        rng.choice(["hot"] * 5 + [None] * 3 + [f"k{rng.randrange(40)}"] * 2)
        for _ in range(count)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_running_totals_and_row_numbers_match_window_functions(spark, partition_by):
    records = [
        (key, n * 37 % 601, n % 4) for n, key in enumerate(generate_skewed_keys(600))
    ]
    df = create_dataframe(spark, records, "key string, id int, n int")
    partition_window = Window.partitionBy(*partition_by)
    ordered_window = partition_window.orderBy(desc("id"))
    assert_same_rows(
        with_running_total(df, "n", [Descending("id")], partition_by),
        df.select(
            "*", F.sum("n").over(ordered_window), F.sum("n").over(partition_window)
        ).collect(),
    )
    assert_same_rows(
        with_row_number(df, "number", [Descending("id")], partition_by),
        df.select("*", row_number().over(ordered_window)).collect(),
    )


def test_ties_share_a_rank(spark):
    pairs = [(n % 7, n * n % 101) for n in range(300)]
    ranked_df = with_ranks(
        create_dataframe(spark, pairs, "a int, b int"), {"a_rank": "a", "b_rank": "b"}
    )
    assert_same_rows(
        ranked_df,
        [
            (a, b, 1 + sum(x > a for x, _ in pairs), 1 + sum(y > b for _, y in pairs))
            for a, b in pairs
        ],
    )


def test_row_numbers_are_stable_after_shuffle_output_is_lost(spark):
    numbered_df = with_row_number(spark.range(5_000), "number", [Descending("id")])
    expected = [(row_id, 5_000 - row_id) for row_id in range(5_000)]
    assert sorted(numbered_df.collect()) == expected
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == expected


def test_large_group_is_split_across_tasks(spark):
    numbered_df = with_row_number(
        spark.range(20_000).withColumn("key", lit("all")), "number", ["id"], ["key"]
    )
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id()).agg(F.count("number")).collect()
    )
    assert max(size for _, size in partition_sizes) <= 10_000


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_with_previous_handles_duplicates_and_nulls(spark, partition_by):
    records = [
        (key, n, None if n % 7 == 0 else n % 11)
        for n, key in enumerate(generate_skewed_keys(400))
    ]
    df = create_dataframe(
        spark,
        records + records[::9] + [records[5]] * 150,
        "key string, id int, value int",
    )
    ordered_window = Window.partitionBy(*partition_by).orderBy("id")
    assert_same_rows(
        with_previous(df, ["id"], partition_by).select(
            *df.columns, "previous.id", "previous.value"
        ),
        df.select(
            "*", lag("id").over(ordered_window), lag("value").over(ordered_window)
        ).collect(),
    )


def test_partition_boundaries_preserve_timestamps_fractions_and_special_characters(
    spark,
):
    df = spark.range(200).selectExpr(
        "timestamp_micros(id div 4) AS at",
        "CAST(timestamp_micros(id) AS timestamp_ntz) AS local",
        "if(id % 4 = 0, NULL, id / 7) AS share",
        "CAST(id / 7 AS decimal(38,9)) AS amount",
        "concat(char(id), '\"') AS text",
    )
    ordered_window = Window.orderBy("at", desc("share"))
    expected_df = df.withColumn(
        "previous", lag(struct(*df.columns)).over(ordered_window)
    )
    assert set(with_previous(df, ["at", Descending("share")]).collect()) == set(
        expected_df.collect()
    )


def test_repeats_rows_across_chunks(spark):
    df = create_dataframe(
        spark,
        [("a", 7), ("b", 3), ("c", 0), ("d", -1), ("e", None)],
        "key string, times int",
    )
    expected = [("a", 7, n) for n in range(7)] + [("b", 3, n) for n in range(3)]
    assert (
        collect_sorted_rows(repeated(df, "times", "index", rows_per_chunk=3))
        == expected
    )


@pytest.mark.parametrize(
    "interpolate, method", [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_quantiles_match_numpy(spark, interpolate, method):
    rng = random.Random(3)
    probabilities = [0, 0.125, 0.25, 0.5, 0.875, 1]
    pairs = [
        (key, rng.choice([None, 49.9, rng.randrange(-500, 9000) / 100]))
        for key in generate_skewed_keys(900)
    ]
    result_df = compute_exact_quantiles(
        create_dataframe(spark, pairs, "key string, value double"),
        "value",
        probabilities,
        ["key"],
        interpolate,
    )
    assert_same_rows(
        result_df.select("key", posexplode("quantiles")),
        [
            (key, position, float(np.quantile(values, probability, method=method)))
            for key, values in group_by_key(pairs).items()
            for position, probability in enumerate(probabilities)
        ],
    )


def test_discrete_quantiles_are_exact_despite_floating_point_error(spark):
    probabilities = [step / 6 for step in range(1, 6)]
    assert collect_sorted_rows(
        compute_exact_quantiles(
            spark.range(1, 7), "id", probabilities, interpolate=False
        )
    ) == [([1, 2, 3, 4, 5],)]


def compute_expected_clipped_stats(key, values):
    retained, passes = [Fraction(value) for value in values], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    stdev = float(statistics.variance(retained)) ** 0.5 if len(retained) > 1 else None
    return (
        key,
        len(values),
        passes,
        len(retained),
        float(statistics.mean(retained)),
        stdev,
        min(retained),
        max(retained),
    )


@pytest.mark.parametrize("max_bins", [64, 250_000])
def test_sigma_clipping_matches_reference(spark, max_bins):
    rng = random.Random(5)
    cents = [
        (key, int(rng.lognormvariate(8, 1.1)) - 500)
        for key in generate_skewed_keys(700)
    ]
    cents += [
        ("hot", 99_999_999_999),
        ("hot", -4_000_000),
        ("hot", None),
        ("single", 5),
    ] + [("constant", 10)] * 20
    cents += [("on_bound", 30), ("on_bound", -10)] + [("on_bound", 10)] * 17
    pairs = [(key, value and Decimal(value) / 100) for key, value in cents]
    df = create_dataframe(spark, pairs, "key string, value decimal(14,2)")
    result_df = clip_until_stable(df, "value", ["key"], max_bins=max_bins)
    assert_same_rows(
        result_df,
        [
            compute_expected_clipped_stats(*group)
            for group in group_by_key(pairs).items()
        ],
    )


def test_sigma_clipping_matches_reference_on_shared_payments(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    payments_by_type = group_by_key(
        (payment_type, value)
        for _, _, payment_type, _, value in run_reference_sql("stg_payments", data_dir)
    )
    assert_same_rows(
        clip_outliers_until_stable(spark, data_dir),
        [compute_expected_clipped_stats(*group) for group in payments_by_type.items()],
    )
