"""Cluster users by transaction behaviour with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

FEATURES = ["f_count", "f_amount", "f_apps", "f_recency"]


def build_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Build log-scaled features per user: transaction count, mean absolute amount, distinct apps and recency."""
    users = materialize(
        transactions.groupBy("userid").agg(
            F.log(F.count("*")).alias("f_count"),
            F.log1p(F.sum(F.abs("amount")).cast("double") / F.count("*")).alias(
                "f_amount"
            ),
            F.log(F.count_distinct("appid")).alias("f_apps"),
            day_of(F.max("transactiontime")).alias("last_day"),
        )
    )
    latest_day = users.agg(F.max("last_day")).first()[0]
    return users.withColumn(
        "f_recency", F.log1p(F.datediff(F.lit(latest_day), "last_day"))
    ).drop("last_day")


def cluster_users(
    features: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Add a `cluster_id` to `features`, clustering on values standardized to zero mean and unit variance.

    k-means can converge to a poor local optimum, so `n_init` seeds run concurrently and the lowest-cost model is used.
    """
    stats = features.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    if stats[0][0] is None:
        return features.withColumn("cluster_id", F.lit(0))
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    points = features.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
        ).fit(points)

    best_model = min(
        run_concurrently(features.sparkSession, fit, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")
