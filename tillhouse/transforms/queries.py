"""Queries that apply the transforms to full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.codes import decode, filter_by_lookup, right_join_lookup
from tillhouse.operators.newest import get_latest_rows
from tillhouse.schema import (
    BATCH_DATE,
    GENDER_CODES,
    MERCHANTS,
    PROFILE_LEVELS,
    TRANS_FEED,
    TRANS_TYPES,
    TRANSACTIONS,
    USER_FEED,
    USERS,
)
from tillhouse.sources.lake import open_data
from tillhouse.transforms.transactions import (
    enrich_transactions,
    with_point_in_time_level,
)
from tillhouse.transforms.users import (
    union_level_records,
    merge_changes,
    newest_profiles,
    build_profile_versions,
)


def decode_gender(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Decode gender for every user update, recording in `gender_fault` why a strict decode would fail."""
    data = open_data(spark, folder)
    return decode(
        data.feed(USER_FEED),
        "gender",
        data.table(GENDER_CODES),
        strict=strict,
        fault="gender_fault",
    )


def get_latest_user_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest updates per user and batch, including ties."""
    return get_latest_rows(
        open_data(spark, folder).feed(USER_FEED), [BATCH_DATE, "userid"], "updatedtime"
    )


def current_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest update across all batches, with gender decoded."""
    data = open_data(spark, folder)
    return decode(
        newest_profiles(data.feed(USER_FEED)), "gender", data.table(GENDER_CODES)
    )


def user_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merge action against the users table for each batch and user."""
    data = open_data(spark, folder)
    return merge_changes(data.feed(USER_FEED), data.table(USERS)).drop("profile")


def get_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's profile versions with their validity periods."""
    return build_profile_versions(open_data(spark, folder).feed(USER_FEED))


def known_merchant_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged transactions whose `appid` exists in the merchants table."""
    data = open_data(spark, folder)
    return filter_by_lookup(data.feed(TRANS_FEED), data.table(MERCHANTS), "appid")


def left_join_merchant_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Left join merchants to staged transactions, keeping one null-padded row per unmatched merchant."""
    data = open_data(spark, folder)
    return right_join_lookup(data.feed(TRANS_FEED), data.table(MERCHANTS), "appid")


def transactions_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged transaction with its user's profile level as of the transaction time."""
    data = open_data(spark, folder)
    transactions = data.feed(TRANS_FEED).select(
        "transid", "userid", "transactiontime", BATCH_DATE
    )
    return with_point_in_time_level(
        transactions, union_level_records(data.feed(USER_FEED), data.table(USERS))
    )


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored transactions enriched with merchant names, type names and user attributes."""
    data = open_data(spark, folder)
    transaction_columns = ["transid", "userid", "transactiontime", "appid", "amount"]
    dimension_tables = map(data.table, (USERS, MERCHANTS, TRANS_TYPES, PROFILE_LEVELS))
    enriched = enrich_transactions(
        data.table(TRANSACTIONS).select(*transaction_columns, "transtype"),
        *dimension_tables,
    )
    return enriched.select(
        *transaction_columns,
        "appname",
        "transtypename",
        "gender",
        "birthdate",
        "profilelevelname",
        "known_user",
    )
