"""Key and referential integrity checks that span multiple rows or tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_money
from tillhouse.functions.text import join_names
from tillhouse.functions.times import campaign_start, seconds_between
from tillhouse.operators.admission import deduplicate_records
from tillhouse.operators.bloom import sifted
from tillhouse.operators.constraints import mark_existing_keys
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.schema import BATCH_DATE, TRANS_FEED
from tillhouse.sources.key_index import KeyIndex


def find_duplicate_keys_in_batch(df: DataFrame, key: str) -> DataFrame:
    """Find keys duplicated within a batch. `variants` is 1 for exact duplicates and higher for conflicting records."""
    deduplicated_df = deduplicate_records(df.dropna(subset=key))
    key_counts_df = deduplicated_df.groupBy(BATCH_DATE, key).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("variants")
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def find_previously_seen_keys(
    df: DataFrame, key: str, existing_keys: DataFrame | KeyIndex
) -> DataFrame:
    """Find each batch's keys that already exist in the table or appeared in an earlier batch, valid or not."""
    key_counts_df = (
        df.dropna(subset=key)
        .groupBy(key, BATCH_DATE)
        .agg(F.count("*").alias("row_count"))
    )
    prior_batches_window = (
        Window.partitionBy(key)
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = mark_existing_keys(key_counts_df, key, existing_keys).select(
        BATCH_DATE,
        key,
        F.col("held").alias("in_warehouse"),
        F.min(BATCH_DATE).over(prior_batches_window).alias("first_batch"),
        "row_count",
    )
    return flagged_df.filter(F.col("in_warehouse") | F.col("first_batch").isNotNull())


def classify_foreign_keys(
    df: DataFrame, column: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Classify each foreign key value's parent row as 'stored' (before the load), 'incoming' (with it) or 'missing'."""
    references_df = (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), F.min(BATCH_DATE).alias("first_batch"))
    )
    for state, parent_df in (("stored", before), ("incoming", after)):
        references_df = lookup_join(
            references_df,
            parent_df.select(column, F.lit(state).alias(state)),
            column,
            "left",
        )
    state = F.coalesce("stored", "incoming", F.lit("missing"))
    return references_df.select(
        column, state.alias("parent_state"), "row_count", "first_batch"
    )


def find_vouchers_outside_campaign(
    promotions_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Find voucher records dated before their campaign's start or after its expiry. No constraint rejects these."""
    promo_time = F.col("promotime")
    start = F.col("startdate")
    expiry = F.col("expiredate")
    periods_df = campaigns_df.select(
        "campaignid", campaign_start().alias("startdate"), expiry
    )
    is_after_expiry = promo_time > expiry
    seconds_outside = F.when(
        is_after_expiry, seconds_between(expiry, promo_time)
    ).otherwise(seconds_between(promo_time, start))
    return (
        lookup_join(promotions_df, periods_df, "campaignid")
        .filter(is_after_expiry | (promo_time < start))
        .select(
            *promotions_df.columns,
            start,
            expiry,
            F.when(is_after_expiry, "after_expiry")
            .otherwise("before_start")
            .alias("timing"),
            seconds_outside.alias("seconds_outside"),
        )
    )


def compare_redeliveries(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return staged transactions whose ID is already stored, listing the columns that differ.

    A row with no differences is a harmless duplicate. Any other row is a correction that an append would lose.
    """
    value_columns = [column for column in TRANS_FEED.header if column != "transid"]
    incoming_df = staged_df.dropna(subset="transid").withColumn(
        "amount", to_money(F.col("amount"))
    )
    candidates_df = sifted(
        stored_df, incoming_df.select("transid").distinct(), ["transid"]
    )
    joined_df = skew_join(
        incoming_df,
        candidates_df.select("transid", F.struct(*value_columns).alias("stored")),
        "transid",
    )
    changed_columns = [
        F.when(~F.col(column).eqNullSafe(F.col("stored")[column]), column)
        for column in value_columns
    ]
    return joined_df.select(
        "transid",
        BATCH_DATE,
        join_names(F.array_compact(F.array(*changed_columns))).alias("differences"),
        F.col("amount").alias("feed_amount"),
        F.col("stored.amount").alias("stored_amount"),
    )


def find_users_without_profile(
    profiles_df: DataFrame, promotions_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Find users who have vouchers or transactions but are missing from `profiles_df`. No foreign key prevents this."""
    activity_df = union_by_name(
        [
            promotions_df.select(
                "userid", "vouchercode", F.col("promotime").alias("time")
            ),
            transactions_df.select(
                "userid", "transid", F.col("transactiontime").alias("time")
            ),
        ]
    )
    # Most activity belongs to known users, so filter them out before the shuffle for the distinct count.
    unmatched_df = skew_join(
        activity_df.dropna(subset="userid"),
        profiles_df.select("userid").distinct(),
        "userid",
        "left_anti",
    )
    distinct_activity_df = unmatched_df.groupBy("userid", "vouchercode", "transid").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    return distinct_activity_df.groupBy("userid").agg(
        F.count("vouchercode").alias("voucher_count"),
        F.count("transid").alias("transaction_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
