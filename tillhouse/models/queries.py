"""Queries that train and apply each model on the full tables in a data folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.merchants import build_baskets
from tillhouse.functions.times import timestamp
from tillhouse.models.anomalies import fit_baseline, score_transactions
from tillhouse.models.clusters import build_behaviour_features, cluster_users
from tillhouse.models.inactivity import predict_inactivity_risk
from tillhouse.models.recommendations import recommend
from tillhouse.models.reviews import predict_review_risks
from tillhouse.models.trial import estimate_trial_uplift, build_user_features
from tillhouse.models.uplift import estimate_voucher_uplift
from tillhouse.schema import (
    BATCH_DATE,
    MERCHANTS,
    PROMOTIONS,
    REVIEWS,
    TRANS_FEED,
    TRANSACTIONS,
    USERS,
    VOUCHER_TRIAL,
)
from tillhouse.sources.lake import open_data


def behaviour_clusters(
    spark: SparkSession, folder: str, *, clusters: int = 5
) -> DataFrame:
    """Return the behaviour features and cluster assignment of every user with transactions."""
    return cluster_users(
        build_behaviour_features(open_data(spark, folder).table(TRANSACTIONS)), clusters
    )


def inactivity_scores(
    spark: SparkSession, folder: str, *, cutoff: date = date(2023, 12, 4)
) -> DataFrame:
    """Predict each user's probability of making no transaction in the four weeks from `cutoff`."""
    return predict_inactivity_risk(open_data(spark, folder).table(TRANSACTIONS), cutoff)


def merchant_recommendations(
    spark: SparkSession, folder: str, *, before: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Recommend three merchants that each user has not used, based on transactions earlier than `before`."""
    data = open_data(spark, folder)
    history = data.table(TRANSACTIONS).filter(
        F.col("transactiontime") < timestamp(before)
    )
    return recommend(build_baskets(history, data.table(MERCHANTS)))


def unusual_transaction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every staged transaction for anomalies against its user's transaction history."""
    data = open_data(spark, folder)
    incoming = data.feed(TRANS_FEED).select(
        "transid", "userid", "transactiontime", "appid", "amount", BATCH_DATE
    )
    return score_transactions(incoming, fit_baseline(data.table(TRANSACTIONS)))


def review_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fraud and mistake probabilities for each reviewed transaction, with 20% `held_out` from training."""
    data = open_data(spark, folder)
    reviews = data.table(REVIEWS).withColumn(
        "held_out", F.pmod(F.xxhash64("reviewid"), F.lit(5)) == 0
    )
    risks = predict_review_risks(
        reviews, fit_baseline(data.table(TRANSACTIONS)), ~F.col("held_out")
    )
    return risks.select("reviewid", "fraud_risk", "mistake_risk", "verdict", "held_out")


def trial_uplift_scores(
    spark: SparkSession, folder: str, *, on: date = date(2024, 4, 1)
) -> DataFrame:
    """Estimate each user's spend uplift from a voucher offer, training on the first wave of a randomised trial."""
    data = open_data(spark, folder)
    features = build_user_features(
        *map(data.table, (VOUCHER_TRIAL, USERS, PROMOTIONS, TRANSACTIONS)), on
    )
    return estimate_trial_uplift(features, F.col("wave") == 1)


def voucher_uplift_scores(
    spark: SparkSession, folder: str, *, as_of: date | None = None
) -> DataFrame:
    """Estimate each user's four-week spend uplift from a voucher."""
    data = open_data(spark, folder)
    return estimate_voucher_uplift(
        data.table(USERS), data.table(PROMOTIONS), data.table(TRANSACTIONS), as_of=as_of
    )
