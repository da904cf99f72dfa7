"""Dry runs that show what a job would produce from a data folder.

Each runs the real job on a scratch lake seeded from the folder's tables and returns its output.
The folder itself is never modified. The load time is fixed by default, so results are reproducible.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normal_form
from tillhouse.functions.times import timestamp
from tillhouse.operators.constraints import mark_existing_keys, row_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import estimate_size_bytes, skew_join
from tillhouse.plans.corrections import correct_transactions, transaction_history
from tillhouse.plans.loading import ValidationOptions, load_batches
from tillhouse.plans.lookups import initialize_warehouse
from tillhouse.plans.maintenance import (
    delete_rows,
    link_vouchers,
    normalise_voucher_codes,
    repartition_by_event_date,
)
from tillhouse.plans.repairs import ledger_with_repairs, replay_repairs
from tillhouse.plans.strict import load_batches_atomically
from tillhouse.quality.integrity import classify_foreign_keys
from tillhouse.schema import (
    BATCH_DATE,
    CAMPAIGNS,
    FEED_REPAIRS,
    FEEDS,
    MERCHANTS,
    PROFILE_LEVELS,
    PROMO_FEED,
    PROMOTIONS,
    TABLES,
    TIMESTAMP,
    TOTAL,
    TRANS_FEED,
    TRANS_TYPES,
    TRANSACTIONS,
    USER_FEED,
    USERS,
    Feed,
)
from tillhouse.sources.jdbc import open_database
from tillhouse.sources.key_index import KeyIndex
from tillhouse.sources.lake import Lake, open_data, create_trial_lake
from tillhouse.sources.ledger import LEDGER, BatchCounts
from tillhouse.sources.lookup_files import CAMPAIGN_FILE, parse_lookup_file
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.sql_tables import SQL_NAMES
from tillhouse.sources.text import text_files_from_lines

DEFAULT_LOAD_TIME = datetime(2024, 4, 1)
EXPIRY_CUTOFF = datetime(2023, 11, 1)

# These dry runs validate the feeds. An overlong label is a lookup table error, which `audit_warehouse` reports.
_FEED_CHECKS = ValidationOptions(labels=False)


def _build_loaded_lake(
    spark: SparkSession, folder: str, feeds: tuple[Feed, ...], load_time: datetime
) -> Lake:
    data = open_data(spark, folder)
    lake = create_trial_lake(data, *TABLES)
    load_batches(
        lake,
        {feed: data.feed(feed) for feed in feeds},
        load_time=load_time,
        checks=_FEED_CHECKS,
    )
    return lake


def warehouse_setup(
    spark: SparkSession, folder: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Initialize a new warehouse twice from the folder's lookups and return its lookup tables."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data)
    code_tables = (MERCHANTS, PROFILE_LEVELS, TRANS_TYPES)
    seeds = {table: data.table(table) for table in code_tables}
    seeds[CAMPAIGNS] = data.table(CAMPAIGNS).select(*CAMPAIGN_FILE.columns)
    initialize_warehouse(lake.warehouse, seeds, load_time)
    initialize_warehouse(lake.warehouse, seeds, load_time)

    lookup_dfs = {
        table: lake.table(table).toDF("code", "code_name") for table in code_tables
    }
    lookup_dfs[CAMPAIGNS] = lake.table(CAMPAIGNS).withColumnRenamed(
        "campaignid", "code"
    )
    return union_by_name(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in lookup_dfs.items()
    )


def sql_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each registered table and batch in plain SQL after initializing, loading all feeds and reinitializing."""
    data = open_data(spark, folder)
    lake = Lake(
        spark, new_scratch_path(spark, "trial"), namespace=f"trial_{uuid4().hex}"
    )
    seeds = {table: data.table(table) for table in TABLES}
    seeds[CAMPAIGNS] = seeds[CAMPAIGNS].select(*CAMPAIGN_FILE.columns)
    initialize_warehouse(lake.warehouse, seeds, DEFAULT_LOAD_TIME)
    load_batches(
        lake,
        {feed: data.feed(feed) for feed in FEEDS},
        load_time=DEFAULT_LOAD_TIME,
        checks=_FEED_CHECKS,
    )
    initialize_warehouse(lake.warehouse, seeds, DEFAULT_LOAD_TIME)

    time_columns = {feed.target: feed.event_time for feed in FEEDS} | {
        CAMPAIGNS: "expiredate"
    }
    union_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {BATCH_DATE if table.filed_by == BATCH_DATE else "NULL"} AS batch_date,
            CAST({time_columns.get(table, "NULL")} AS {TIMESTAMP}) AS event_time,
            {"amount" if table == TRANSACTIONS else "NULL"} AS amount FROM {lake.sql_tables.name(table)}"""
        for table, name in SQL_NAMES.items()
    )
    return spark.sql(
        f"""SELECT table_name, batch_date, count(*) AS row_count, max(event_time) AS latest_time,
            CAST(sum(amount) AS {TOTAL}) AS total_amount FROM ({union_sql}) GROUP BY table_name, batch_date"""
    )


def transform_and_load(
    spark: SparkSession, folder: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the ledger after loading every staged batch of all three feeds."""
    return (
        _build_loaded_lake(spark, folder, FEEDS, load_time)
        .table(LEDGER)
        .select("feed", BATCH_DATE, *BatchCounts._fields)
    )


def load_users(
    spark: SparkSession, folder: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the users table after upserting every valid staged update."""
    return _build_loaded_lake(spark, folder, (USER_FEED,), load_time).table(USERS)


def load_promotions(
    spark: SparkSession, folder: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the promotions table after appending the staged vouchers that satisfy its constraints."""
    return _build_loaded_lake(spark, folder, (PROMO_FEED,), load_time).table(PROMOTIONS)


def load_transactions(
    spark: SparkSession, folder: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the transactions table after appending the staged transactions that satisfy its constraints."""
    return _build_loaded_lake(spark, folder, (TRANS_FEED,), load_time).table(
        TRANSACTIONS
    )


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined transaction records, each with its first rejection reason, ready for repair."""
    return (
        _build_loaded_lake(spark, folder, (TRANS_FEED,), DEFAULT_LOAD_TIME)
        .refused_rows(TRANS_FEED)
        .read()
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected records and rows by feed, batch and reason, to help prioritize fixes."""
    lake = _build_loaded_lake(spark, folder, FEEDS, DEFAULT_LOAD_TIME)
    rejected_df = union_by_name(
        lake.refused_rows(feed)
        .read()
        .select(F.lit(feed.name).alias("feed"), BATCH_DATE, "reason", "copies")
        for feed in FEEDS
    )
    count_exprs = [
        F.count("*").alias("record_count"),
        F.sum("copies").alias("row_count"),
    ]
    return rejected_df.groupBy("feed", BATCH_DATE, "reason").agg(*count_exprs)


def suspect_batch_transactions(
    spark: SparkSession, folder: str, *, min_invalid_percent: int = 2
) -> DataFrame:
    """Return the loaded transactions from batches with a high share of invalid rows, for review.

    Batches are selected from the ledger, and the join prunes the scan's partitions, so no other batch's files are read.
    """
    snapshot = _build_loaded_lake(
        spark, folder, (TRANS_FEED,), DEFAULT_LOAD_TIME
    ).warehouse.snapshot()
    suspect_batches_df = snapshot.read(LEDGER).filter(
        f"100 * (rows_read - rows_valid) >= {min_invalid_percent} * rows_read"
    )
    # The ledger has one row per feed and day.
    joined_df = snapshot.filed(TRANSACTIONS).join(
        F.broadcast(suspect_batches_df), BATCH_DATE
    )
    return joined_df.select(
        BATCH_DATE, "transid", "userid", "amount", "rows_read", "rows_valid"
    )


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after loading all staged batches and replaying the repairs. The users table starts empty."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data, *[table for table in TABLES if table != USERS])
    load_batches(
        lake, {feed: data.feed(feed) for feed in FEEDS}, load_time=DEFAULT_LOAD_TIME
    )
    replay_repairs(lake, data.table(FEED_REPAIRS), DEFAULT_LOAD_TIME)
    return ledger_with_repairs(lake)


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the staged transactions as inserts and corrections, and return the full version history."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data, TRANS_TYPES, TRANSACTIONS)
    correct_transactions(lake, data.feed(TRANS_FEED), DEFAULT_LOAD_TIME)
    return transaction_history(lake.warehouse.snapshot())


def strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report which promotion and transaction batches an atomic load accepts."""
    data = open_data(spark, folder)
    batches = {feed: data.feed(feed) for feed in (PROMO_FEED, TRANS_FEED)}
    return load_batches_atomically(
        create_trial_lake(data, *TABLES), batches, DEFAULT_LOAD_TIME
    )


def deferred_campaign_references(spark: SparkSession, folder: str) -> DataFrame:
    """Load the promotions together with the campaign file and classify each referenced campaign by origin.

    Promotions whose campaign is neither stored nor incoming are quarantined.
    """
    data = open_data(spark, folder)
    lake = create_trial_lake(data, CAMPAIGNS)
    text_files = text_files_from_lines(
        data.lines().filter(F.col("file_path") == CAMPAIGN_FILE.path)
    )
    promotions_df = data.feed(PROMO_FEED)
    incoming_lookups = {CAMPAIGNS: parse_lookup_file(text_files, CAMPAIGN_FILE)}
    load_batches(
        lake,
        {PROMO_FEED: promotions_df},
        load_time=DEFAULT_LOAD_TIME,
        lookups=incoming_lookups,
    )
    return classify_foreign_keys(
        promotions_df,
        "campaignid",
        before=data.table(CAMPAIGNS),
        after=lake.table(CAMPAIGNS),
    )


def cascade_delete_campaigns(
    spark: SparkSession, folder: str, *, expired_before: datetime = EXPIRY_CUTOFF
) -> DataFrame:
    """Cascade-delete campaigns that expired before the cutoff and return the deleted campaigns, promotions and users."""
    lake = create_trial_lake(open_data(spark, folder), CAMPAIGNS, PROMOTIONS, USERS)
    deleted_df = delete_rows(
        lake.warehouse, {CAMPAIGNS: F.col("expiredate") < timestamp(expired_before)}
    )
    return deleted_df.select(
        "table_name", "row_key", F.col("origin").cast("bigint").alias("campaignid")
    )


def cascade_delete_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count before and after deleting the lowest profile level and transaction type."""
    data = open_data(spark, folder)
    tables = (PROFILE_LEVELS, TRANS_TYPES, USERS, PROMOTIONS, TRANSACTIONS)
    lake = create_trial_lake(data, *tables)
    min_codes = {
        table: data.table(table).agg(F.min(table.key)).first()[0]
        for table in (PROFILE_LEVELS, TRANS_TYPES)
    }
    delete_rows(
        lake.warehouse,
        {table: F.col(table.key) == code for table, code in min_codes.items()},
    )

    row_counts_df = union_by_name(
        source.table(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias(column)
        )
        for table in tables
        for column, source in (("rows_before", data), ("rows_after", lake))
    )
    rows_before = F.sum("rows_before")
    rows_after = F.sum("rows_after")
    return row_counts_df.groupBy("table_name").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )


def cascade_rekey_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the voucher codes and report the outcome for each user who has one."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data, PROMOTIONS, USERS)
    normalise_voucher_codes(lake.warehouse)

    old_code = F.col("old_vouchercode")
    holders_df = (
        data.table(USERS)
        .select("userid", F.col("vouchercode").alias("old_vouchercode"))
        .dropna()
    )
    codes_df = data.table(PROMOTIONS).select(
        F.col("vouchercode").alias("old_vouchercode"), F.lit(True).alias("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "dangling")
        .when(old_code == normal_form(old_code), "unchanged")
        .when(old_code == F.col("vouchercode"), "blocked")
        .otherwise("changed")
    )
    joined_df = skew_join(holders_df, codes_df, "old_vouchercode", "left").join(
        lake.table(USERS), "userid"
    )
    return joined_df.select("userid", old_code, "vouchercode", outcome.alias("outcome"))


def indexed_key_conflicts(
    spark: SparkSession, folder: str, *, expired_before: datetime = EXPIRY_CUTOFF
) -> DataFrame:
    """Return the staged voucher codes found in the key index before or after a cleanup that removes and adds keys.

    The cleanup deletes campaigns that expired before the cutoff, with their promotions, and normalises the remaining codes.
    """
    data = open_data(spark, folder)
    lake = create_trial_lake(data, CAMPAIGNS, PROMOTIONS)
    staged_df = data.feed(PROMO_FEED).select("vouchercode")

    def mark_indexed_codes(codes_df: DataFrame, flag_column: str) -> DataFrame:
        index = KeyIndex(
            lake.warehouse.snapshot(), PROMOTIONS, estimate_size_bytes(staged_df)
        )
        return mark_existing_keys(codes_df, "vouchercode", index).withColumnRenamed(
            "held", flag_column
        )

    before_df = mark_indexed_codes(staged_df.distinct(), "held_before")
    delete_rows(
        lake.warehouse, {CAMPAIGNS: F.col("expiredate") < timestamp(expired_before)}
    )
    normalise_voucher_codes(lake.warehouse)
    return mark_indexed_codes(before_df, "held_after").filter(
        "held_before OR held_after"
    )


def link_user_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing user vouchers with each user's latest, and return every user's voucher and whether it is new."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data, PROMOTIONS, USERS)
    link_vouchers(lake.warehouse)
    holders_df = (
        data.table(USERS).select("userid", F.col("vouchercode").alias("held")).dropna()
    )
    is_new_link = F.col("held").isNull() & F.col("vouchercode").isNotNull()
    return (
        lake.table(USERS)
        .join(holders_df, "userid", "left")
        .select("userid", "vouchercode", is_new_link.alias("linked"))
    )


def refile_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged promotions, write them partitioned by event date and read them back."""
    data = open_data(spark, folder)
    return repartition_by_event_date(
        create_trial_lake(data), PROMO_FEED, data.feed(PROMO_FEED)
    ).read()
