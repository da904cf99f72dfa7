"""Approximate reports. Each scans its table once and shuffles fixed-size sketches instead of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import is_finite
from tillhouse.operators.codes import filter_by_lookup
from tillhouse.operators.skew import frequent_items
from tillhouse.schema import BATCH_DATE
from tillhouse.sources.scratch import materialize

# HyperLogLog with 2^16 registers has a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _users_sketch() -> Column:
    return F.hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("users")


def active_users(transactions: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct users from one HLL sketch per batch date."""
    daily_sketches = transactions.groupBy(BATCH_DATE).agg(
        F.count("*").alias("row_count"), _users_sketch()
    )

    def estimate_users_since(start_offset: int) -> Column:
        # The window is unpartitioned, but holds only one row per calendar day.
        window = Window.orderBy(F.unix_date(BATCH_DATE)).rangeBetween(start_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(window))

    return daily_sketches.select(
        BATCH_DATE,
        "row_count",
        F.hll_sketch_estimate("users").alias("day_users"),
        estimate_users_since(-6).alias("week_users"),
        estimate_users_since(Window.unboundedPreceding).alias("total_users"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the finite amounts per app, along with their exact count, min and max."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_finite(F.col("amount")))
        .groupBy("appid")
        .agg(
            F.count("*").alias("value_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least `min_share` of each column's non-null rows.

    `min_share` should be 0.4% or more. The threshold is 75% of it, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("total_rows"),
            frequent_items(F.col(column), int(1 / threshold) + 2).alias("items"),
        )
        for column in columns
    ]
    items = (
        df.agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
        .select("*", F.inline("items"))
    )
    return items.filter(
        F.col("item").isNotNull() & (F.col("count") >= threshold * F.col("total_rows"))
    ).select(
        "column_name",
        F.col("item").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )


def estimate_audience_overlap(claims: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate the audience, union and intersection sizes for each pair of campaigns with non-empty audiences.

    Only per-campaign sketches are paired, so the pair count is bounded by the lookup table, not the user count.
    """
    matched_claims = filter_by_lookup(
        claims.select("campaignid", "userid").dropna(), campaigns, "campaignid"
    )
    sketches = materialize(matched_claims.groupBy("campaignid").agg(_users_sketch()))
    pairs = (
        sketches.agg(F.sort_array(F.collect_list("campaignid")).alias("ids"))
        .select("ids", F.posexplode("ids").alias("at", "campaign_a"))
        .select(
            "campaign_a",
            F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias(
                "campaign_b"
            ),
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(sketches.toDF(f"campaign_{side}", side), f"campaign_{side}")
    audience_sizes = pairs.select(
        "campaign_a",
        "campaign_b",
        F.hll_sketch_estimate("a").alias("users_a"),
        F.hll_sketch_estimate("b").alias("users_b"),
        F.hll_sketch_estimate(F.hll_union("a", "b")).alias("users_either"),
    )
    overlap = F.col("users_a") + F.col("users_b") - F.col("users_either")
    return audience_sizes.withColumn(
        "users_both", F.greatest(F.lit(0), F.least("users_a", "users_b", overlap))
    )
