"""Analytics queries that run over the full tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import campaigns, estimates, merchants, segments, spending
from tillhouse.operators.bloom import KeyBloomFilter
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import (
    CAMPAIGNS,
    MERCHANTS,
    PROMO_FEED,
    PROMOTIONS,
    TRANS_FEED,
    TRANSACTIONS,
    USER_FEED,
    USERS,
)
from tillhouse.sources.lake import Export, Lake, open_data, create_trial_lake
from tillhouse.transforms.users import union_level_records


def _read_all_claims(source: Lake | Export) -> DataFrame:
    return union_by_name([source.table(PROMOTIONS), source.feed(PROMO_FEED)])


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profile, transaction and promotion data in one row per user, as the basis for targeting."""
    source = open_data(spark, data_dir)
    return segments.summarize_user_activity(
        source.table(USERS), source.table(PROMOTIONS), source.table(TRANSACTIONS)
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transacting user a recency, frequency and monetary (RFM) segment, such as '531'."""
    return segments.compute_rfm_scores(open_data(spark, data_dir).table(TRANSACTIONS))


def demographic_segments(
    spark: SparkSession, data_dir: str, *, on: date = date(2024, 1, 1)
) -> DataFrame:
    """Aggregate users and spend by age band as of the given date, gender and profile level, with all subtotals."""
    source = open_data(spark, data_dir)
    return segments.compute_demographic_totals(
        source.table(USERS), source.table(TRANSACTIONS), on
    )


def spend_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month user transitions between spend tiers."""
    return segments.count_tier_transitions(
        open_data(spark, data_dir).table(TRANSACTIONS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first transaction."""
    return segments.compute_weekly_retention(
        open_data(spark, data_dir).table(TRANSACTIONS)
    )


def profile_level_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user transitions between verification levels and the time spent at the previous level."""
    source = open_data(spark, data_dir)
    return segments.summarize_level_transitions(
        union_level_records(source.feed(USER_FEED), source.table(USERS))
    )


def daily_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored transactions by day, merchant and type, grouping unmapped apps together."""
    source = open_data(spark, data_dir)
    return merchants.compute_daily_totals(
        source.table(TRANSACTIONS), source.table(MERCHANTS)
    )


def top_users_per_merchant(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the highest-spending users per merchant and month."""
    source = open_data(spark, data_dir)
    return merchants.get_top_spenders(
        source.table(TRANSACTIONS), source.table(MERCHANTS), count
    )


def frequent_merchant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four merchants, as candidates for joint campaigns."""
    source = open_data(spark, data_dir)
    return merchants.find_frequent_itemsets(
        merchants.build_baskets(source.table(TRANSACTIONS), source.table(MERCHANTS))
    )


def rolling_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's rolling 24-hour count and spend at each stored transaction, to monitor wallet limits."""
    return spending.compute_rolling_spend(
        open_data(spark, data_dir).table(TRANSACTIONS)
    )


def voucher_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's spend in the week before and the week after each voucher redemption."""
    source = open_data(spark, data_dir)
    return spending.compute_spend_around_vouchers(
        source.table(PROMOTIONS), source.table(TRANSACTIONS)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vouchers, redemptions and first-time users per campaign."""
    source = open_data(spark, data_dir)
    return campaigns.compute_campaign_performance(
        source.table(PROMOTIONS), source.table(CAMPAIGNS)
    )


def segment_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and response rate per campaign and RFM segment."""
    source = open_data(spark, data_dir)
    return campaigns.compute_response_by_segment(
        source.table(PROMOTIONS),
        segments.compute_rfm_scores(source.table(TRANSACTIONS)),
    )


def shared_voucher_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users connected by stored or staged claims on the same voucher codes."""
    return campaigns.find_voucher_sharing_groups(
        _read_all_claims(open_data(spark, data_dir))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transacting users per batch, over the trailing week and to date."""
    return estimates.active_users(open_data(spark, data_dir).feed(TRANS_FEED))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of staged transaction amounts per app."""
    return estimates.estimate_amount_quantiles(
        open_data(spark, data_dir).feed(TRANS_FEED)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and apps account for at least 1% of staged transactions."""
    return estimates.find_heavy_hitters(
        open_data(spark, data_dir).feed(TRANS_FEED), ["userid", "appid"]
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of campaigns."""
    source = open_data(spark, data_dir)
    return estimates.estimate_audience_overlap(
        _read_all_claims(source), source.table(CAMPAIGNS)
    )


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each staged transid against a saved Bloom filter of stored keys, flagging candidates for an exact check."""
    source = open_data(spark, data_dir)
    warehouse = create_trial_lake(source).warehouse
    stored = source.table(TRANSACTIONS)
    with warehouse.change() as change:
        KeyBloomFilter.build(stored, ["transid"], capacity=stored.count()).save(
            change, TRANSACTIONS
        )
    staged_keys = (
        source.feed(TRANS_FEED)
        .dropna(subset="transid")
        .groupBy("transid")
        .agg(F.count("*").alias("row_count"))
    )
    return KeyBloomFilter.load(warehouse.snapshot(), TRANSACTIONS).flag(
        staged_keys, "maybe_stored"
    )
