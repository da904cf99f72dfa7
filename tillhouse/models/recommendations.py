"""Recommend merchants to users with item-based collaborative filtering.

The model has one entry per merchant pair, so its size depends on the number of merchants, not the number of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize


def compute_merchant_similarity(baskets: DataFrame) -> DataFrame:
    """Compute the cosine similarity between merchants' user sets, as a `neighbours` array per `known` merchant.

    Pairs with no users in common are included with similarity 0, so every merchant is a candidate for every user.
    """
    basket_counts = baskets.groupBy("basket").agg(F.count("*").alias("users"))
    cooccurrences = materialize(
        basket_counts.select("users", "basket", F.explode("basket").alias("known"))
        .select("users", "known", F.explode("basket").alias("appid"))
        .groupBy("known", "appid")
        .agg(F.sum("users").alias("users"))
        .groupBy("known")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("appid", "users"))).alias("with")
        )
        .withColumn("audience", F.col("with")[F.col("known")])
    )
    all_merchants = cooccurrences.agg(
        F.collect_list(F.struct("known", "audience")).alias("everyone")
    ).scalar()

    def score_neighbour(other: Column) -> Column:
        shared_users = F.coalesce(F.try_element_at("with", other["known"]), F.lit(0))
        similarity = shared_users / F.sqrt(
            F.col("audience").cast("double") * other["audience"]
        )
        return F.struct(other["known"].alias("appid"), similarity.alias("similarity"))

    with_candidates = cooccurrences.withColumn("everyone", all_merchants)
    return materialize(
        with_candidates.select(
            "known", F.transform("everyone", score_neighbour).alias("neighbours")
        )
    )


def recommend(baskets: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` merchants each user has not used, ranked by total similarity to those in their basket.

    Scoring runs within the partition that holds a user's basket, so the candidates are never shuffled.
    """
    user_merchants = baskets.select("userid", F.explode("basket").alias("known"))
    candidates = (
        lookup_join(user_merchants, compute_merchant_similarity(baskets), "known")
        .select("userid", "known", F.inline("neighbours"))
        .groupBy("userid", "appid")
        .agg(
            F.sum("similarity").alias("affinity"),
            F.bool_or(F.col("known") == F.col("appid")).alias("tried"),
        )
        .filter(~F.col("tried"))
    )
    ranked = top_n_per_group(
        candidates, ["userid"], [F.desc("affinity"), F.asc("appid")], top_n, "place"
    )
    return ranked.select("userid", F.col("place").cast("int"), "appid")
