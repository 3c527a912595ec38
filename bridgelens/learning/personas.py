"""Cluster wallets by their activity distribution."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import bucket_labels
from bridgelens.models.staging import with_bucket
from bridgelens.models.users import with_user_address
from bridgelens.operators.lineage import materialize, materialize_measured
from bridgelens.parallel import run_concurrently
from bridgelens.settings import DEFAULTS, Settings


class Personas(NamedTuple):
    """Each wallet's persona and distance to its centroid, and each persona's size and centroid."""

    wallets: DataFrame
    centres: DataFrame


def find_personas(
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    num_clusters: int = 6,
    min_transactions: int = 10,
    num_runs: int = 3,
) -> Personas:
    """Cluster wallets by the share of their transactions in each activity bucket.

    k-means finds only a local optimum, so the lowest-cost model of `num_runs` seeds is kept. A
    persona's centroid is the mean of its wallets' profiles, with one column per bucket.
    """
    buckets = bucket_labels(settings)
    row_count = F.count("*")
    shares = (
        F.count_if(F.col("activity_bucket") == bucket) / row_count for bucket in buckets
    )
    profiles, metrics = materialize_measured(
        with_user_address(with_bucket(transactions, settings))
        .groupBy("user_address")
        .agg(row_count.alias("tx_count"), F.array(*shares).alias("profile"))
        .filter(F.col("tx_count") >= min_transactions),
        varied=F.min("profile") != F.max("profile"),
    )
    profile = F.col("profile")
    if metrics["varied"]:
        features_df = profiles.withColumn("features", array_to_vector(profile))
        k_means = KMeans(k=num_clusters, maxIter=40, tol=1e-3, predictionCol="persona")
        fit_tasks = (
            partial(k_means.fit, features_df, {k_means.seed: seed})
            for seed in range(num_runs)
        )
        models = run_concurrently(transactions.sparkSession, *fit_tasks)
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        clustered_df = profiles.withColumn("persona", F.lit(0))

    means = (
        F.avg(profile[index]).alias(bucket) for index, bucket in enumerate(buckets)
    )
    centroids = materialize(
        clustered_df.groupBy("persona").agg(row_count.alias("wallets"), *means)
    )
    squared_diffs = (
        (profile[index] - F.col(bucket)) ** 2 for index, bucket in enumerate(buckets)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    wallets = clustered_df.join(F.broadcast(centroids), "persona").select(
        "user_address",
        "tx_count",
        "persona",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )
    return Personas(wallets, centroids)
