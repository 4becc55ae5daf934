"""Find similar locations by case curve similarity and by demographic clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.errors import ConvergenceError
from epipanel.functions.numbers import has_multiple_values
from epipanel.operators.neighbours import nearest_neighbours
from epipanel.panel import get_location_attributes, aggregate_weekly_cases
from epipanel.session import run_concurrently, materialize, create_small_dataframe
from epipanel.sources.store import StoredTable

PEER_FEATURES = (
    "median_age",
    "aged_65_older",
    "gdp_per_capita",
    "life_expectancy",
    "hospital_beds_per_thousand",
    "human_development_index",
)

# K-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 2e-3
_MAX_ITERATIONS = 100


def similar_case_curves(indicators: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each location's nearest neighbours by cosine similarity of weekly cases."""
    weekly_cases = aggregate_weekly_cases(indicators).filter(F.col("cases") != 0)
    curves = materialize(
        weekly_cases.groupBy("location").agg(
            F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias(
                "cases"
            ),
            F.sqrt(F.sum(F.col("cases") * F.col("cases"))).alias("length"),
        )
    )
    # Use one vector dimension per calendar week in which any location has cases.
    weeks = curves.select(F.explode(F.map_keys("cases"))).distinct().collect()
    sorted_weeks = F.lit(np.array(sorted(week for (week,) in weeks), dtype="int32"))
    unit_vector = F.transform(
        sorted_weeks, lambda week: F.zeroifnull(F.col("cases")[week]) / F.col("length")
    )
    neighbours = nearest_neighbours(
        curves.select("location", unit_vector), num_neighbours
    )
    return neighbours.withColumnRenamed("id", "location")


def location_peer_clusters(
    indicators: DataFrame,
    model_table: StoredTable,
    num_clusters: int = 5,
    features: Sequence[str] = PEER_FEATURES,
    num_runs: int = 16,
) -> DataFrame:
    """Return each location's demographic ``cluster`` and its ``distance`` from the cluster mean.

    Features are standardized, and missing values are imputed with the mean. ``model_table`` is
    overwritten with one row per feature, holding its scaling parameters and centroid coordinates.
    K-means often converges to a poor local optimum, so the best of ``num_runs`` fits is used.
    """
    spark = indicators.sparkSession
    locations = materialize(get_location_attributes(indicators, features))
    feature_stats = locations.agg(*map(_mean_and_stddev, features)).first()
    standardized = (
        F.zeroifnull((F.col(name) - mean) / stddev) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    points = materialize(
        locations.select("location", F.array(*standardized).alias("features"))
    )

    centroids = means = np.zeros((1, len(features)))
    distinct_count = points.select("features").distinct().count()
    if distinct_count > num_clusters:
        centroids = _fit_best_kmeans(points, num_clusters, num_runs)
    if distinct_count:
        centroids, means = _refine_centroids(points, centroids, num_clusters)
    model_rows = [
        (name, *feature_stats[i], means[:, i].tolist())
        for i, name in enumerate(features)
    ]
    schema = "feature string, mean double, stddev double, centres array<double>"
    model_table.replace(create_small_dataframe(spark, model_rows, schema).coalesce(1))

    distance = F.sqrt(_squared_distances(means)[F.col("cluster")])
    return _assign_clusters(points, centroids).select(
        "location", "cluster", distance.alias("distance")
    )


def _mean_and_stddev(name: str) -> Column:
    return F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))


def _fit_best_kmeans(points: DataFrame, num_clusters: int, num_runs: int) -> np.ndarray:
    def fit(seed: int) -> KMeansModel:
        # Each initialization step adds a new point, so k steps yield enough initial centroids.
        options = {
            "initSteps": num_clusters,
            "maxIter": _MAX_ITERATIONS,
            "tol": _CONVERGENCE_TOLERANCE,
        }
        return KMeans(k=num_clusters, seed=seed, **options).fit(points)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return np.array(
        sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return converged centroids with no empty clusters, and the exact means of those clusters."""
    mean_vector = F.array(
        *(F.avg(F.col("features")[dim]) for dim in range(centroids.shape[1]))
    )
    outlier = F.max(F.struct("gap", "features"))
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(mean_vector, outlier)
        )
        _, means, outliers = zip(*sorted(cluster_stats.collect()), strict=True)
        means, (max_squared_distance, farthest_point) = np.array(means), max(outliers)
        if len(means) < num_clusters and max_squared_distance > 1e-24:
            means = np.vstack([means, farthest_point])
        elif (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() <= _CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        centroids = means
    raise ConvergenceError(
        f"the peer groups did not settle in {_MAX_ITERATIONS} passes"
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index (``cluster``) and the squared distance to it (``gap``)."""
    return (
        points.withColumn("gaps", _squared_distances(centroids))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("cluster", F.array_position("gaps", F.col("gap")).cast("int") - 1)
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("features", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.array(*map(F.lit, centroids)), squared_distance_to)
