"""Merchant reports. All transaction statuses are included, and refunds keep their sign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_total
from tillhouse.functions.times import day_of
from tillhouse.operators.codes import filter_by_lookup
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize


def compute_daily_totals(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate transactions by day, merchant and type. Apps with no merchant are grouped under a null appid."""
    joined = lookup_join(
        transactions,
        merchants.select("appid", F.col("appid").alias("merchant")),
        "appid",
        "left",
    )
    group_keys = [
        day_of("transactiontime").alias("trans_date"),
        F.col("merchant").alias("appid"),
        "transtype",
    ]
    totals = joined.groupBy(*group_keys).agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("userid").alias("user_count"),
        cast_total(F.sum("amount")).alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )
    return lookup_join(totals, merchants, "appid", "left").select(
        *totals.columns[:3], "appname", *totals.columns[3:]
    )


def get_top_spenders(
    transactions: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` users by spend per merchant and month, breaking ties by lowest userid."""
    monthly_spend = (
        filter_by_lookup(transactions, merchants, "appid")
        .groupBy(
            "appid",
            F.trunc(day_of("transactiontime"), "month").alias("month_start"),
            "userid",
        )
        .agg(
            cast_total(F.sum("amount")).alias("total_amount"),
            F.count("*").alias("transaction_count"),
        )
    )
    top_spenders = top_n_per_group(
        monthly_spend,
        ["appid", "month_start"],
        [F.desc("total_amount"), F.asc("userid")],
        top_n,
        "place",
    )
    return lookup_join(top_spenders, merchants, "appid").select(
        "appid",
        "month_start",
        "place",
        "appname",
        "userid",
        "total_amount",
        "transaction_count",
    )


def build_baskets(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Collect each user's distinct merchants into a sorted `basket`, whose size is bounded by the merchant table."""
    user_merchants = filter_by_lookup(
        transactions.select("userid", "appid"), merchants, "appid"
    )
    return user_merchants.groupBy("userid").agg(
        F.sort_array(F.collect_set("appid")).alias("basket")
    )


def find_frequent_itemsets(
    user_baskets: DataFrame,
    min_support_pct: int = 1,
    min_users: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` merchants, with exact support counts.

    As in Apriori, candidates are extended one merchant at a time and infrequent ones are pruned at each level.
    Identical baskets are deduplicated and weighted by user count.
    """
    weighted_baskets = materialize(
        user_baskets.groupBy("basket").agg(F.count("*").alias("users"))
    )
    total_users = weighted_baskets.agg(F.sum("users")).first()[0] or 1
    is_frequent = (F.col("user_count") >= min_users) & (
        F.col("user_count") * 100 >= total_users * min_support_pct
    )

    prefixes = weighted_baskets.select(
        "users",
        F.array().cast("array<bigint>").alias("members"),
        F.col("basket").alias("rest"),
    )
    itemsets_by_level = []
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("at", "next")
        ).select(
            "users",
            F.array_append("members", F.col("next")).alias("members"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        itemsets_by_level.append(
            materialize(
                candidates.groupBy("members")
                .agg(F.sum("users").alias("user_count"))
                .filter(is_frequent)
            )
        )
        prefixes = lookup_join(
            candidates, itemsets_by_level[-1].select("members"), "members", "left_semi"
        )
    return union_by_name(itemsets_by_level[1:]).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("appids"),
        F.size("members").alias("set_size"),
        "user_count",
        (F.col("user_count") / total_users).alias("support"),
    )
