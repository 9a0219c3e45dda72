"""K-means clustering and PCA on the four standardised engagement features."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.scoring import SCORE_COMPONENTS, min_max_scale
from ledgerpulse.plans.steps import standardize_features
from ledgerpulse.sources.bank import Source
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

FEATURE_COLUMNS = tuple(SCORE_COMPONENTS.values())


def _scored_users(spark: SparkSession, source: Source) -> DataFrame:
    return standardize_features(spark, source).dropna(subset="raw_score")


def _fit_best_k_means(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Fit one model per seed and pick the best: most non-empty clusters, then lowest cost."""
    # A single extreme outlier can consume an initialisation step, so run one step per cluster.
    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, weightCol="count", maxIter=200, tol=1e-9
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return np.count_nonzero(model.summary.clusterSizes), -model.summary.trainingCost

    return max(models, key=selection_key)


def cluster_users(
    users: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return each user's cluster and centroid distance, and each cluster's size and centroid.

    Clusters are numbered by ascending mean `raw_score`. K-means is fitted on the distinct feature
    vectors, weighted by user count, because there are far fewer of them than users.
    """
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    points = materialize(
        users.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    )
    num_clusters = min(num_clusters, points.count())
    if num_clusters < 2:
        predictions = users.withColumn("prediction", F.lit(0))
    else:
        model = _fit_best_k_means(assembler.transform(points), num_clusters, num_runs)
        predictions = model.transform(assembler.transform(users))

    mean_columns = ("raw_score", *FEATURE_COLUMNS)
    stats = (
        predictions.groupBy("prediction")
        .agg(F.count("*"), *map(F.avg, mean_columns))
        .collect()
    )
    centroids = create_small_dataframe(
        users.sparkSession,
        [
            (rank, *row)
            for rank, row in enumerate(sorted(stats, key=lambda row: row[2:]), 1)
        ],
        "cluster_id long, prediction int, nb_users long, "
        + ", ".join(f"mean_{name} double" for name in mean_columns),
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURE_COLUMNS)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    assignments = predictions.join(F.broadcast(centroids), "prediction").select(
        "user_id", "raw_score", "cluster_id", distance.alias("centre_distance")
    )
    return assignments, centroids.drop("prediction")


def engagement_clusters(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Cluster the scored users into five behavioural segments and save the centroids."""
    assignments, centroids = cluster_users(_scored_users(spark, source))
    store(centroids, resolve_output_folder(spark, output, "cluster-centres"))
    return assignments


def first_principal_component(users: DataFrame) -> tuple[list[float], float] | None:
    """Return the first principal component's weights and its explained variance ratio.

    The weights have unit norm and a positive sum. Returns None if every feature is constant.
    """
    covariances = F.array(
        *(
            F.array(*(F.covar_samp(a, b) for b in FEATURE_COLUMNS))
            for a in FEATURE_COLUMNS
        )
    )
    any_feature_varies = F.greatest(
        *(F.min(name) < F.max(name) for name in FEATURE_COLUMNS)
    )
    covariance_matrix, has_variance = users.agg(covariances, any_feature_varies).first()
    if not has_variance:
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(covariance_matrix))
    weights = eigenvectors[:, -1]
    oriented_weights = -weights if weights.sum() < 0 else weights
    return oriented_weights.tolist(), float(eigenvalues[-1] / eigenvalues.sum())


def principal_engagement_score(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Compute a 0-100 score using PCA weights instead of equal weights, and save the weights."""
    users = _scored_users(spark, source)
    weights, variance_ratio = first_principal_component(users) or (
        [None] * len(FEATURE_COLUMNS),
        None,
    )
    weights_df = create_small_dataframe(
        spark, list(zip(FEATURE_COLUMNS, weights)), "feature string, weight double"
    )
    store(weights_df, resolve_output_folder(spark, output, "principal-weights"))

    projection = sum(
        F.col(name) * weight for name, weight in zip(FEATURE_COLUMNS, weights)
    )
    projected = users.withColumn("projection", projection)
    return min_max_scale(projected, "projection", "principal_score").select(
        "user_id",
        "principal_score",
        F.lit(variance_ratio).cast("double").alias("variance_share"),
    )
