"""Cluster zone and segment series by their seasonal profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.concurrency import run_concurrently
from thriftwatt.operators.series import SERIES_KEY
from thriftwatt.storage.workspace import checkpoint_with_metrics

_MONTHS = range(12)


def build_seasonal_profiles(figures: DataFrame) -> DataFrame:
    """Return each series' monthly medians, normalized by the mean of those medians.

    Series with a missing month or a non-positive mean are dropped. A series has at most one
    current figure per day, so each median is computed over few values.
    """
    monthly_medians = [
        F.max(F.when(F.col("month") == month + 1, F.col("median"))) for month in _MONTHS
    ]
    return (
        figures.repartition("zone_id")
        .groupBy(*SERIES_KEY, F.month("date_fin").alias("month"))
        .agg(F.median("conso_tr").alias("median"))
        .groupBy(*SERIES_KEY)
        .agg(F.array(*monthly_medians).alias("medians"))
        .withColumn(
            "level",
            F.aggregate("medians", F.lit(0.0), lambda acc, median: acc + median) / 12,
        )
        .where(F.col("level") > 0)
        .select(
            *SERIES_KEY,
            F.transform("medians", lambda median: median / F.col("level")).alias(
                "profile"
            )
        )
    )


def assign_clusters(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 3
) -> DataFrame:
    """Add a `cluster_id` by running k-means to convergence.

    A single initialization often ends in a poor local optimum, so the lowest-cost model of
    `n_starts` runs is used. K-means needs two distinct profiles; with fewer, all rows get cluster 0.
    """
    profiles, metrics = checkpoint_with_metrics(
        profiles, differences=F.min("profile") != F.max("profile")
    )
    if not metrics["differences"]:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    k_means = partial(
        KMeans, k=n_clusters, maxIter=200, tol=1e-7, predictionCol="cluster_id"
    )
    models = run_concurrently(
        profiles.sparkSession,
        [partial(k_means(seed=seed).fit, vectors) for seed in range(n_starts)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's size (`n_members`) and mean profile (`centre`)."""
    centroid = F.array(*(F.avg(F.col("profile")[month]) for month in _MONTHS))
    return members.groupBy("cluster_id").agg(
        F.count("*").alias("n_members"), centroid.alias("centre")
    )


def with_centroid_distance(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each member's Euclidean `distance` to its cluster centroid.

    There are few centroids, so they are collected to the driver and inlined as literals.
    """
    map_literals = (
        F.lit(value)
        for row in centroids.select("cluster_id", "centre").collect()
        for value in row
    )
    centroid = F.create_map(*map_literals).cast("map<int,array<double>>")[
        F.col("cluster_id")
    ]
    squared_diffs = (
        F.pow(F.col("profile")[month] - F.col("centre")[month], 2) for month in _MONTHS
    )
    distance = F.sqrt(sum(squared_diffs, F.lit(0.0)))
    return members.withColumn("centre", centroid).select(
        *SERIES_KEY, "cluster_id", distance.alias("distance")
    )
