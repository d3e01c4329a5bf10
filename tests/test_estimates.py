"""Tests for sketch error bounds and model performance on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martwright.operators import sketches
from martwright.operators.learning import (
    _nearest,
    _refine_centroids,
    evaluate_predictions,
    with_predicted_probability,
)
from martwright.plans import predictions, retention
from martwright.plans.build import make_derived_model_reader
from martwright.queries.analytics import customers
from martwright.queries.plain_sql import build_plain_sql
from martwright.queries.profiling import reports
from martwright.sources.schemas import SOURCES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    get_shared_tables_dir,
    run_reference_sql,
    write_tables,
)


def filled_values(data_dir, table, column):
    return (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[column]
        .drop_null()
        .to_pylist()
    )


def is_within_rank_error(sorted_values, value, quantile, rank_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 1 + rank_error * len(sorted_values)
    target_rank = quantile * len(sorted_values)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_cardinality_estimates_are_within_tolerance(spark):
    data_dir = get_shared_tables_dir("sf0.1")
    estimates = reports.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == sum(len(source.columns) for source in SOURCES)
    for table, column, non_null_count, estimate in estimates:
        values = filled_values(data_dir, table, column)
        assert estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = create_dataframe(spark, [("",), ("",), (None,)], "text string, nothing double")
    assert collect_sorted_rows(sketches.estimated_cardinalities(df)) == [
        ("nothing", 0, 0),
        ("text", 2, 1),
    ]
    assert collect_sorted_rows(sketches.estimated_cardinalities(df.limit(0))) == [
        ("nothing", 0, 0),
        ("text", 0, 0),
    ]


def test_price_quantiles_are_within_rank_error(spark):
    data_dir = get_shared_tables_dir("sf0.1")
    sql = "SELECT seller_id, list(price ORDER BY price) FROM raw_order_items WHERE price IS NOT NULL GROUP BY ALL"
    prices = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = reports.approx_price_quantiles(spark, data_dir).collect()
    assert {row.seller_id: row.price_count for row in estimates} == {
        key: len(values) for key, values in prices.items()
    }
    for seller, _, *quantiles in estimates:
        assert all(
            is_within_rank_error(prices[seller], *pair, 0.002)
            for pair in zip(quantiles, (0.25, 0.5, 0.75, 0.95))
        )


def assert_common_values(estimates, values):
    counts, total = Counter(values), len(values)
    heavy_hitters = {value for value, count in counts.items() if count >= 0.004 * total}
    assert heavy_hitters <= {row.common_value for row in estimates}
    for row in estimates:
        assert row.filled_rows == total and counts[row.common_value] >= 0.002 * total
        assert abs(row.count_estimate - counts[row.common_value]) <= 0.001 * total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        [str(n) for n in range(90_000)]
        + ["hot"] * 45_000
        + [f"warm{n % 7}" for n in range(4_000)]
        + [""] * 700
    )
    random.Random(1).shuffle(values)
    df = create_dataframe(
        spark, [(value,) for value in values + [None] * 50_000], "value string"
    )
    assert_common_values(
        sketches.estimate_frequent_values(df, 0.003, 0.0005).collect(), values
    )


def test_finds_frequent_values_in_raw_tables(spark, damaged_tables):
    estimates = reports.approx_common_values(spark, damaged_tables).collect()
    for column in ("seller_id", "product_id", "price", "customer_unique_id"):
        table = "raw_customers" if column == "customer_unique_id" else "raw_order_items"
        values = [
            f"{value:.2f}" if column == "price" else value
            for value in filled_values(damaged_tables, table, column)
        ]
        assert_common_values(
            [row for row in estimates if row.column_name == column], values
        )


def test_approx_rfm_score_boundaries_are_near_quintiles(spark):
    data_dir = get_shared_tables_dir("sf0.1")
    scores = customers.approx_rfm_scores(spark, data_dir).toPandas()
    assert len(scores) == len(run_reference_sql("rfm_metrics", data_dir))
    tolerance = 1 + 0.005 * len(scores)
    buckets_by_measure = {
        "recency_days": 5 - scores.r_score,
        "frequency": scores.f_score - 1,
        "monetary": scores.m_score - 1,
    }
    for measure, buckets in buckets_by_measure.items():
        ranks = scores[measure].astype(float).rank(method="min") - 1
        min_bucket, max_bucket = (
            (ranks + margin) * 5 // len(scores) for margin in (-tolerance, tolerance)
        )
        assert buckets.between(min_bucket, max_bucket).all()
        assert buckets.groupby(scores[measure]).nunique().max() == 1


def get_purchase_days(data_dir):
    """Return the distinct purchase dates for each customer."""
    purchase_days = defaultdict(set)
    sql = f"SELECT customer_unique_id, full_date FROM ({build_plain_sql('purchases')})"
    for customer, day in connect_duckdb(data_dir).sql(sql).fetchall():
        purchase_days[customer].add(day)
    return purchase_days


def roc_auc(probabilities, labels):
    labels = np.array(labels)
    positives = labels.sum()
    rank_sum = pd.Series(probabilities).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_repeat_buyer_model_meets_auc_and_calibration_thresholds(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    purchase_days = get_purchase_days(data_dir)
    scored_rows = customers.repeat_buyer_propensity(spark, data_dir).collect()
    cohort_2018 = [
        (customer, min(days))
        for customer, days in purchase_days.items()
        if min(days).year == 2018
    ]
    assert sorted(row[:2] for row in scored_rows) == sorted(cohort_2018)
    eval_rows = [
        row for row in scored_rows if row.first_purchase_date < date(2018, 5, 1)
    ]
    labels = [
        any(1 <= (day - first_day).days <= 180 for day in purchase_days[customer])
        for customer, first_day, _ in eval_rows
    ]
    probabilities = [row.repeat_probability for row in eval_rows]
    assert roc_auc(probabilities, labels) >= 0.6
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)


def test_churn_model_meets_auc_and_calibration_thresholds(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    cutoff = date(2018, 5, 1)
    purchase_days = get_purchase_days(data_dir)
    scores = customers.churn_risk_scores(spark, data_dir)
    history_sql = f"""
        SELECT customer_unique_id, DATE '{cutoff}' - max(full_date), count(DISTINCT order_key),
               coalesce(sum(total_sale_amount), 0)
        FROM ({build_plain_sql("purchases")}) WHERE full_date < '{cutoff}' GROUP BY ALL"""
    assert_same_rows(
        scores.drop("churn_probability"),
        connect_duckdb(data_dir).sql(history_sql).fetchall(),
    )
    customer_ids, probabilities = zip(
        *scores.select("customer_unique_id", "churn_probability").collect()
    )
    labels = [
        not any(
            cutoff <= day < cutoff + timedelta(180) for day in purchase_days[customer]
        )
        for customer in customer_ids
    ]
    assert roc_auc(probabilities, labels) >= 0.75
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    (metrics,) = (
        customers.prediction_quality(spark, data_dir).where("model = 'churn'").collect()
    )
    assert (metrics.persons, metrics.observed_share) == (
        len(customer_ids),
        pytest.approx(np.mean(labels)),
    )
    assert metrics.roc_auc == pytest.approx(roc_auc(probabilities, labels), abs=0.005)


def test_churn_scores_do_not_leak_future_data(spark, damaged_tables):
    read = make_derived_model_reader(spark, damaged_tables)
    cutoff = date(2018, 5, 1)
    purchases = retention.purchases(
        read("fact_orders"), read("dim_customers"), read("dim_date")
    )
    full_history_scores, pre_cutoff_scores = (
        dict(
            predictions.predict_churn_risk(df, cutoff)
            .scores.select("customer_unique_id", "churn_probability")
            .collect()
        )
        for df in (purchases, purchases.where(col("purchase_date") < cutoff))
    )
    assert full_history_scores == pytest.approx(pre_cutoff_scores, abs=1e-6)


def test_model_feature_plans_have_expected_shuffle_counts(
    spark, no_broadcasts, monkeypatch
):
    shuffle_counts = []
    original_checkpointed = predictions.checkpointed

    def checkpoint_spy(df):
        shuffle_counts.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )
        return original_checkpointed(df)

    monkeypatch.setattr(predictions, "checkpointed", checkpoint_spy)
    assert (
        customers.prediction_quality(spark, get_shared_tables_dir("sf0.001")).count()
        == 2
    )
    assert shuffle_counts == [1, 15, 9]


def test_roc_auc_is_exact_with_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(20_000).round(5)
    labels = rng.random(20_000) < scores
    scored_df = create_dataframe(
        spark, zip(scores.tolist(), labels.tolist()), "score double, bought boolean"
    )
    auc = evaluate_predictions(scored_df, "score", "bought").first().roc_auc
    assert auc == pytest.approx(roc_auc(scores, labels), abs=1e-9)


def test_clusters_are_compact_and_ordered_by_spend(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    assert_six_valid_clusters(
        customers.customer_clusters(spark, data_dir),
        len(run_reference_sql("rfm_metrics", data_dir)),
    )


def test_outlier_does_not_collapse_other_customers_into_one_cluster(spark):
    spends = [100 + cents / 100 for cents in range(150)] + [1_000_000.0]
    schema = (
        "customer_unique_id string, recency_days int, frequency bigint, monetary double"
    )
    metrics = create_dataframe(
        spark, [(str(spend), 1, 1, spend) for spend in spends], schema
    )
    assert_six_valid_clusters(predictions.cluster_customers(metrics), 151)


def test_empty_cluster_is_reinitialized(spark):
    points = create_dataframe(
        spark,
        [([x], 1) for x in (0.0, 1.0, 10.0, 11.0, 30.0)],
        "_point array<double>, weight long",
    )
    cost, centroids = _refine_centroids(points, [[5.0], [1000.0]], clusters=3)
    assert cost == 1 and [
        cluster for (cluster,) in points.select(_nearest(centroids)["group"]).collect()
    ] == [2, 2, 0, 0, 1]


def assert_six_valid_clusters(clustered_df, expected_count):
    clustered_pdf = clustered_df.toPandas().astype({"monetary": float})
    assert len(clustered_pdf) == expected_count
    points = np.log1p(clustered_pdf[list(retention.RFM_MEASURES)].clip(lower=0))
    points = points.loc[:, points.nunique() > 1]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered_pdf.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered_pdf)), clustered_pdf.cluster_id - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * (points.to_numpy() ** 2).sum()
    assert clustered_pdf.groupby("cluster_id").monetary.mean().is_monotonic_decreasing


@pytest.mark.parametrize("first_size", [-1.0, 1.0])
def test_two_training_rows_give_valid_probabilities_regardless_of_separability(
    spark, first_size
):
    schema = "size double, tags array<string>, bought boolean"
    train_df = create_dataframe(
        spark, [(first_size, [], False), (1.0, [], True)], schema
    )
    test_df = create_dataframe(spark, [(-1.0, ["new"]), (1.0, [])], schema)
    scored_df = with_predicted_probability(
        test_df, "chance", train_df, "bought", ["size"], "tags"
    )
    small_size_prob, large_size_prob = (row.chance for row in scored_df.collect())
    assert 0 <= small_size_prob <= large_size_prob <= 1
    assert (small_size_prob < 0.5 < large_size_prob) == (first_size < 0)


def test_models_score_all_customers_with_insufficient_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            ("o1", "c1", None, "2018-02-03 10:00:00"),
            ("o2", "c2", None, "2018-03-03 10:00:00"),
        ],
        raw_order_items=[
            ("o1", None, "unknown", "s"),
            ("o2", 1, "unknown", "s", None, -5.0, 1.0),
        ],
        raw_customers=[("c1", "ana"), ("c2", "bo")],
    )
    for query in (customers.repeat_buyer_propensity, customers.churn_risk_scores):
        assert [
            (row[0], row[-1]) for row in collect_sorted_rows(query(spark, data_dir))
        ] == [("ana", 0.5), ("bo", 0.5)]
    clusters = customers.customer_clusters(spark, data_dir)
    assert [(row[0], row[-1]) for row in collect_sorted_rows(clusters)] == [
        ("ana", 1),
        ("bo", 2),
    ]
