"""Data quality reports over the full tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import join_names
from tillhouse.operators.constraints import (
    broken_rules,
    domain_rules,
    find_orphans,
    required_rules,
    row_key,
    violations,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.quality import integrity, monitoring
from tillhouse.quality.deliveries import batch_sequence
from tillhouse.schema import (
    BATCH_DATE,
    CAMPAIGNS,
    FEEDS,
    MERCHANTS,
    PROMO_FEED,
    TABLES,
    TRANS_FEED,
    TRANSACTIONS,
    USER_FEED,
    Feed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feed_files import check_headers, find_malformed
from tillhouse.sources.lake import Export, Lake, open_data, create_trial_lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.text import text_files_from_lines
from tillhouse.transforms.users import repeated_users


def _union_feed_reports(
    data: Lake | Export,
    build_report: Callable[[Feed, DataFrame], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    return union_by_name(
        build_report(feed, data.feed(feed)).select(F.lit(feed.name).alias("feed"), "*")
        for feed in feeds
    )


def list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's delivered batches in order, using only the file paths."""
    return batch_sequence(open_data(spark, folder).files())


def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, unknown and duplicate column names for each data file."""
    return check_headers(open_data(spark, folder).headers())


def find_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparsable lines in a trial lake, partitioned by feed and date, and return them."""
    data = open_data(spark, folder)
    lake = create_trial_lake(data)
    malformed_df = materialize(find_malformed(text_files_from_lines(data.lines())))

    def quarantine_lines(feed: Feed) -> DataFrame:
        lake.rejected_lines(feed).write(
            malformed_df.filter(F.col("feed") == feed.name).drop("feed")
        )
        return lake.rejected_lines(feed).read()

    return union_by_name(run_concurrently(spark, quarantine_lines, FEEDS)).drop(
        BATCH_DATE
    )


def preview_batches(spark: SparkSession, folder: str, *, rows: int = 20) -> DataFrame:
    """Return the first rows of each users batch in a deterministic order."""
    order_by = [
        F.asc_nulls_last(column)
        for column in ("userid", "updatedtime", "birthdate", "profilelevel", "gender")
    ]
    preview_df = top_n_per_group(
        open_data(spark, folder).feed(USER_FEED), [BATCH_DATE], order_by, rows, "row_no"
    )
    return preview_df.select(BATCH_DATE, "row_no", *USER_FEED.header)


def duplicate_user_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate userids within each batch, before and after deduplicating to the latest records."""
    return repeated_users(open_data(spark, folder).feed(USER_FEED))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report every null in a staged column that the warehouse requires."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        violations_df = broken_rules(df, required_rules(df, feed.target))
        return violations_df.select(BATCH_DATE, "column_name", row_key(feed.key))

    return _union_feed_reports(open_data(spark, folder), build_report)


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged strings that exceed their column's maximum length and amounts that do not fit their column's type."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        violations_df = broken_rules(df, domain_rules(df, feed.target))
        return violations_df.select(
            BATCH_DATE, "column_name", "rule_name", row_key(feed.key), "text_length"
        )

    return _union_feed_reports(
        open_data(spark, folder), build_report, (PROMO_FEED, TRANS_FEED)
    )


def check_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys within each batch, whether their rows are identical or conflicting."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        duplicates_df = integrity.find_duplicate_keys_in_batch(df, feed.key)
        return duplicates_df.select(
            BATCH_DATE, row_key(feed.key), "row_count", "variants"
        )

    return _union_feed_reports(open_data(spark, folder), build_report)


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged keys that already exist in the warehouse or in an earlier batch."""
    data = open_data(spark, folder)

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        seen_keys_df = integrity.find_previously_seen_keys(
            df, feed.key, data.keys(feed.target)
        )
        return seen_keys_df.select(
            BATCH_DATE, row_key(feed.key), "in_warehouse", "first_batch", "row_count"
        )

    return _union_feed_reports(data, build_report)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign key violations in staged rows, or in stored rows for columns that no feed supplies."""
    data = open_data(spark, folder)
    reports = []
    for feed in FEEDS:
        for field in feed.target.foreign_keys:
            if field.name in feed.header:
                child_table = feed.staged
                child_df = data.feed(feed)
            else:
                child_table = feed.target
                child_df = data.table(feed.target).withColumn(
                    BATCH_DATE, F.lit(None).cast("date")
                )
            reports.append(
                find_orphans(
                    child_df.select(feed.key, field.name, BATCH_DATE), field, data.table
                ).select(
                    F.lit(child_table.name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    BATCH_DATE,
                    row_key(feed.key),
                    F.col(field.name).cast("string").alias("missing_value"),
                )
            )
    return union_by_name(reports)


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored table's row count and constraint violations, which writes by other tools can introduce."""
    data = open_data(spark, folder)
    reports = []
    for table in TABLES:
        table_df = data.table(table)
        reports += [
            table_df.agg(
                F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
            ),
            violations(table_df, table, data.table),
        ]
    violated_rules = F.collect_set(F.concat("column_name", F.lit(" "), "rule_name"))
    return (
        union_by_name(reports)
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("rule_name").alias("violation_count"),
            join_names(F.sort_array(violated_rules)).alias("broken_rules"),
        )
    )


def vouchers_outside_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged voucher records dated outside their campaign period, and how far outside they fall."""
    data = open_data(spark, folder)
    return integrity.find_vouchers_outside_campaign(
        data.feed(PROMO_FEED).drop("status"), data.table(CAMPAIGNS)
    )


def reconcile_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged transactions that are already stored and how they differ from the stored rows."""
    data = open_data(spark, folder)
    return integrity.compare_redeliveries(
        data.feed(TRANS_FEED), data.table(TRANSACTIONS)
    )


def find_unknown_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with vouchers or transactions but no profile, across both staged and stored data."""
    data = open_data(spark, folder)

    def union_staged_and_stored(feed: Feed) -> DataFrame:
        return union_by_name(
            df.drop("amount", "gender")
            for df in (data.feed(feed), data.table(feed.target))
        )

    return integrity.find_users_without_profile(
        *map(union_staged_and_stored, (USER_FEED, PROMO_FEED, TRANS_FEED))
    )


def find_unmapped_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Rank apps missing from the merchant table by their staged transaction count."""
    data = open_data(spark, folder)
    return monitoring.rank_unmapped_apps(data.feed(TRANS_FEED), data.table(MERCHANTS))


def report_arrival_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag between event dates and the batch date for each batch."""
    return _union_feed_reports(
        open_data(spark, folder),
        lambda feed, df: monitoring.compute_arrival_lags(df, feed.event_time),
    )


def profile_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null count, distinct count and top value frequency for every column of every batch."""
    return _union_feed_reports(
        open_data(spark, folder), lambda _, df: monitoring.profile_columns(df)
    )


def check_batch_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's row count, flagging anomalies relative to the feed's previous seven batches."""
    return monitoring.detect_volume_anomalies(
        _union_feed_reports(
            open_data(spark, folder), lambda _, df: df.select(BATCH_DATE)
        )
    )
