"""Campaign performance metrics and voucher sharing detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_used
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.sources.scratch import materialize


def compute_campaign_performance(
    promotions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute voucher and redemption metrics per campaign, attributing each user to their first redemption."""
    used_at = F.when(is_used(F.col("status")), F.col("promotime"))
    user_campaign_stats = (
        lookup_join(
            promotions, campaigns.select("campaignid", "expiredate"), "campaignid"
        )
        .groupBy("campaignid", "userid")
        .agg(
            F.count("*").alias("vouchers"),
            F.count(used_at).alias("used"),
            F.count_if(used_at > F.col("expiredate")).alias("late"),
            F.min(used_at).alias("first_use"),
            F.max(used_at).alias("last_use"),
        )
    )
    # Each user now has at most one row per campaign, so the window partitions stay small.
    is_first_use = F.expr(
        "row_number() OVER (PARTITION BY userid ORDER BY first_use NULLS LAST, campaignid) = 1 AND used > 0"
    )
    return (
        union_by_name(
            [
                user_campaign_stats.withColumn("won", is_first_use),
                campaigns.select("campaignid"),
            ]
        )
        .fillna(0, ["vouchers", "used", "late"])
        .groupBy("campaignid")
        .agg(
            F.sum("vouchers").alias("voucher_count"),
            F.sum("used").alias("used_count"),
            F.count("first_use").alias("user_count"),
            F.sum("late").alias("late_count"),
            F.count_if("won").alias("first_time_users"),
            F.min("first_use").alias("first_use"),
            F.max("last_use").alias("last_use"),
        )
    )


def compute_response_by_segment(
    promotions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute reach and response rate (the share of users who redeemed a voucher) per campaign and `segment`.

    `segments` must have one row per userid. Unmatched users are grouped under a null segment.
    """
    reached_users = promotions.groupBy("campaignid", "userid").agg(
        F.bool_or(is_used(F.col("status"))).alias("responded")
    )
    return (
        reached_users.join(segments.select("userid", "segment"), "userid", "left")
        .groupBy("campaignid", "segment")
        .agg(
            F.count("*").alias("reached_users"),
            F.count_if("responded").alias("responding_users"),
        )
        .withColumn("response_rate", F.col("responding_users") / F.col("reached_users"))
    )


def find_voucher_sharing_groups(claims: DataFrame) -> DataFrame:
    """Find the connected components of users linked by claims on the same voucher code.

    Each claimant gets an edge only to the code's minimum userid. This yields the same components as
    connecting all pairs, with just one edge per claim.
    """
    claims = claims.select("vouchercode", "userid").dropna()
    userid_bounds = claims.groupBy("vouchercode").agg(
        F.min("userid").alias("least"), F.max("userid").alias("greatest")
    )
    shared_codes = materialize(
        userid_bounds.filter(F.col("least") < F.col("greatest")).drop("greatest")
    )
    shared_claims = materialize(
        skew_join(claims, shared_codes, "vouchercode").distinct()
    )

    groups = connected_components(shared_claims.select("userid", "least")).toDF(
        "userid", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    code_counts = shared_claims.groupBy("userid").agg(
        F.count("*").alias("shared_codes")
    )
    members = skew_join(groups, group_sizes, "group_id").join(code_counts, "userid")
    return members.select("userid", "group_id", "group_size", "shared_codes")
