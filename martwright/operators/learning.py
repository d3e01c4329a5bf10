"""Spark MLlib operators: logistic regression, prediction metrics, and k-means clustering."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from martwright.operators.frames import deduplicate_with_counts, with_summary
from martwright.sources.scratch import checkpointed

logger = logging.getLogger(__name__)

HASHED_TAG_FEATURES = 512

# K-means has converged once at most this fraction of rows changes cluster between iterations.
CONVERGENCE_TOLERANCE = 0.005

Centroids = Sequence[Sequence[float]]


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    training: DataFrame,
    outcome: str,
    numbers: Sequence[str],
    tags: str | None = None,
    prior_strength: float = 4.0,
) -> DataFrame:
    """Fit a logistic regression on `training` and add the predicted probability of the boolean `outcome`.

    `numbers` are non-null numeric features of roughly unit scale. `tags` is an array of categorical values,
    hashed to bound the model size at any cardinality. The L2 penalty is a fixed prior, so it stabilises a small
    training set and has little effect on a large one. With only one class, all rows get the smoothed positive rate.
    """
    num_examples, num_positives = training.agg(count("*"), count_if(outcome)).first()
    if num_positives in (0, num_examples):
        return df.withColumn(output_col, lit((num_positives + 1) / (num_examples + 2)))

    def with_features(input_df: DataFrame) -> DataFrame:
        if tags is None:
            return VectorAssembler(
                inputCols=list(numbers), outputCol="_features"
            ).transform(input_df)
        hasher = HashingTF(
            inputCol=tags,
            outputCol="_tags",
            numFeatures=HASHED_TAG_FEATURES,
            binary=True,
        )
        return VectorAssembler(
            inputCols=[*numbers, "_tags"], outputCol="_features"
        ).transform(hasher.transform(input_df))

    # Newton's method (IRLS) needs a few passes over the training data, whereas `LogisticRegression` needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="_features",
        predictionCol=output_col,
        regParam=prior_strength / num_examples,
        tol=1e-4,
    )
    model = regression.fit(
        checkpointed(with_features(training).select("_features", _as_label(outcome)))
    )
    return model.transform(with_features(df)).select(*df.columns, output_col)


def evaluate_predictions(
    predictions_df: DataFrame, probability_col: str, outcome: str
) -> DataFrame:
    """Return one row of binary classification metrics; `roc_auc` is null unless both classes are present."""
    scores_df = checkpointed(
        predictions_df.select(col(probability_col).alias("score"), _as_label(outcome))
    )
    has_both_classes = scores_df.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scores_df
        )
        if has_both_classes
        else None
    )
    return scores_df.agg(
        count("*").alias("persons"),
        lit(auc).cast("double").alias("roc_auc"),
        avg("score").alias("mean_probability"),
        avg("label").alias("observed_share"),
        avg((col("score") - col("label")) ** 2).alias("brier_score"),
    )


def _as_label(outcome: str) -> Column:
    return col(outcome).cast("double").alias("label")


def with_cluster(
    df: DataFrame,
    output_col: str,
    features: Sequence[Column],
    clusters: int,
    max_unexplained_variance: float = 0.3,
    max_attempts: int = 5,
) -> DataFrame:
    """Standardise the features and add each row's zero-based k-means cluster ID.

    The model is fitted on the exact distinct points, weighted by row count, and no cluster is empty if there are
    enough points. A poor initialisation can leave a within-cluster variance ratio above `max_unexplained_variance`;
    up to `max_attempts` seeds are tried, and if none meets the threshold the best fit is used with a warning.
    """
    stats_df = df.agg(
        array(*map(avg, features)).alias("_means"),
        array(*map(stddev_pop, features)).alias("_stdevs"),
    )
    z_scores = [
        zeroifnull(try_divide(feature - col("_means")[axis], col("_stdevs")[axis]))
        for axis, feature in enumerate(features)
    ]
    scaled_df = with_summary(df, checkpointed(stats_df)).withColumn(
        "_point", array(*z_scores)
    )
    points_df = checkpointed(
        deduplicate_with_counts(scaled_df.select("_point"), "weight")
    )
    squared_norm = _squared_distance([0.0] * len(z_scores))
    num_points, total_sum_squares = points_df.agg(
        count("*"), F.sum(squared_norm * col("weight"))
    ).first()
    if num_points < 2:
        return df.withColumn(output_col, lit(0))

    k_means = KMeans(
        weightCol="weight",
        solver="row",
        k=min(clusters, num_points),
        maxIter=200,
        tol=2e-3,
    )
    fits = []
    for seed in range(max_attempts):
        model = k_means.setSeed(seed).fit(
            points_df.withColumn("features", array_to_vector("_point"))
        )
        cost, centroids = _refine_centroids(
            points_df, [c.tolist() for c in model.clusterCenters()], k_means.getK()
        )
        fits.append((cost / total_sum_squares, centroids))
        if cost / total_sum_squares <= max_unexplained_variance:
            break
    else:
        logger.warning(
            "the best of %d k-means starts leaves %.2f of the variance",
            max_attempts,
            min(fits)[0],
        )
    return scaled_df.select(
        *df.columns, _nearest(min(fits)[1])["group"].alias(output_col)
    )


def _refine_centroids(
    points_df: DataFrame, centroids: Centroids, clusters: int
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm to convergence, re-seeding any missing or empty cluster at the farthest point.

    Return the sum of squared distances and the centroids to use for cluster assignment.
    """
    weight, prev_centroids = col("weight"), None
    while True:
        nearest = col("nearest")
        means = (
            F.sum(col("_point")[axis] * weight) / F.sum(weight)
            for axis in range(len(centroids[0]))
        )
        is_reassigned = (
            nearest["group"] != _nearest(prev_centroids or centroids)["group"]
        )
        stats = sorted(
            points_df.withColumn("nearest", _nearest(centroids))
            .groupBy(nearest["group"])
            .agg(
                array(*means).alias("mean"),
                F.sum(weight).alias("rows"),
                F.sum(weight * is_reassigned.cast("int")).alias("moved"),
                F.sum(weight * nearest["distance"]).alias("cost"),
                F.max(struct(nearest["distance"], "_point")).alias("farthest"),
            )
            .collect()
        )
        if len(stats) < clusters:
            _, farthest_point = max(row.farthest for row in stats)
            prev_centroids, centroids = None, [
                *(row.mean for row in stats),
                farthest_point,
            ]
        elif prev_centroids and sum(
            row.moved for row in stats
        ) <= CONVERGENCE_TOLERANCE * sum(row.rows for row in stats):
            return sum(row.cost for row in stats), prev_centroids
        else:
            prev_centroids, centroids = centroids, [row.mean for row in stats]


def _squared_distance(centroid: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"pow(_point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
    )


def _nearest(centroids: Centroids) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its cluster ID as `group`."""
    candidates = (
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
