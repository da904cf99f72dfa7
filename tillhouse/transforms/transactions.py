"""Enrich transactions with the warehouse's user, merchant and transaction type dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.operators.timeline import as_of_join, find_combined_hot_keys, latest
from tillhouse.transforms.users import deduplicate_level_records


def with_point_in_time_level(
    transactions: DataFrame, level_records: DataFrame
) -> DataFrame:
    """Add `profilelevel` and `profile_time` from the user's latest record as of the transaction time."""
    updated_time = F.col("updatedtime")
    record = F.struct(updated_time.alias("profile_time"), "profilelevel")
    events = deduplicate_level_records(level_records).select(
        "userid", updated_time.alias("transactiontime"), record.alias("record")
    )
    hot_keys = find_combined_hot_keys("userid", transactions, level_records)
    matched = as_of_join(
        transactions,
        events,
        "userid",
        "transactiontime",
        hot_keys,
        profile=latest(F.col("record")),
    )
    return matched.select(
        *transactions.columns, "profile.profilelevel", "profile.profile_time"
    )


def enrich_transactions(
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    transaction_types: DataFrame,
    profile_levels: DataFrame,
) -> DataFrame:
    """Left join lookup names and current user attributes. Unmatched rows are kept with null attributes."""
    profiles = users.select(
        "userid", "gender", "birthdate", "profilelevel", F.lit(True).alias("known_user")
    )
    enriched = skew_join(transactions, profiles, "userid", "left").fillna(
        {"known_user": False}
    )
    # Join the lookup tables after the shuffle so that it carries codes instead of text labels.
    for lookup, join_key in (
        (merchants, "appid"),
        (transaction_types, "transtype"),
        (profile_levels, "profilelevel"),
    ):
        enriched = lookup_join(enriched, lookup, join_key, "left")
    return enriched
