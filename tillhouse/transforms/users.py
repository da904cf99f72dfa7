"""Build current user profiles and profile history from a stream of updates.

`hot` is the result of `find_hot_keys` on the updates' `userid`. It is used to size tasks and is computed if omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.newest import max_row_by, deduplicate_by_key
from tillhouse.operators.skew import (
    HotKeys,
    aggregate_skewed,
    find_hot_keys,
    spread,
    estimate_num_partitions,
)
from tillhouse.operators.timeline import (
    latest,
    with_running_aggregates,
    total,
    upcoming,
)
from tillhouse.schema import BATCH_DATE

PROFILE_COLUMNS = ["birthdate", "profilelevel", "gender"]


def update_order() -> list[Column]:
    """Return sort keys that prefer the latest update, then the earliest batch, matching daily incremental loads."""
    return [F.col("updatedtime"), -F.unix_date(BATCH_DATE)]


def filter_timestamped_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null `userid` or `updatedtime`."""
    return updates.dropna(subset=["userid", "updatedtime"])


def newest_profiles(updates: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the latest row per user, breaking remaining ties by greatest profile values for determinism."""
    hot = find_hot_keys(updates, "userid") if hot is None else hot
    valid_updates = updates.dropna(subset="userid")
    return aggregate_skewed(
        valid_updates,
        hot,
        lambda df: deduplicate_by_key(df, ["userid"], update_order()),
    )


def _count_duplicates_by_batch(updates: DataFrame) -> DataFrame:
    timestamp_counts = updates.groupBy(BATCH_DATE, "userid", "updatedtime").agg(
        F.count("*").alias("rows")
    )
    latest_row_count = F.coalesce(F.max_by("rows", "updatedtime"), F.lit(1))
    return (
        timestamp_counts.groupBy(BATCH_DATE, "userid")
        .agg(
            F.sum("rows").alias("rows_before"),
            F.when(F.col("userid").isNull(), 1)
            .otherwise(latest_row_count)
            .alias("rows_after"),
        )
        .filter(F.col("rows_before") > 1)
        .withColumn("still_repeated", F.col("rows_after") > 1)
    )


def repeated_users(updates: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Report duplicate user IDs per batch, with row counts before and after keeping the latest updates.

    Rows tied on the latest timestamp are all kept, which would violate the primary key; `still_repeated` flags them.
    """
    hot = find_hot_keys(updates, "userid") if hot is None else hot
    duplicates = aggregate_skewed(updates, hot, _count_duplicates_by_batch)
    # Safe to broadcast: one row per calendar day, regardless of batch size.
    batch_sizes = updates.groupBy(BATCH_DATE).agg(F.count("*").alias("batch_rows"))
    return duplicates.join(F.broadcast(batch_sizes), BATCH_DATE)


def _get_latest_by_batch(updates: DataFrame) -> DataFrame:
    return updates.groupBy(BATCH_DATE, "userid").agg(
        F.count("*").alias("batch_rows"),
        F.max("updatedtime").alias("updatedtime"),
        max_row_by([F.col("updatedtime")], PROFILE_COLUMNS).alias("profile"),
    )


def merge_changes(
    updates: DataFrame,
    stored_users: DataFrame,
    carry: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the latest update's timestamp, `profile` and merge action for each batch and user.

    Batches are merged in date order. The action is 'insert', 'update', 'tie' or 'stale'; the last two are no-ops.
    `carry` lists the columns of `stored_users` to pass through to the output.
    """
    hot = find_hot_keys(updates, "userid") if hot is None else hot
    latest_updates = aggregate_skewed(
        filter_timestamped_updates(updates), hot, _get_latest_by_batch
    )
    # Without hot keys, the join and window reuse the aggregation's partitioning.
    latest_updates = (
        spread(
            latest_updates,
            estimate_num_partitions(updates.sparkSession, hot.all_rows),
            "userid",
        )
        if hot
        else latest_updates
    )
    # Each user now has at most one row per day, so window partitions stay small.
    preceding_window = (
        Window.partitionBy("userid")
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    updated_time = F.col("updatedtime")
    previous_time = F.col("previous_time")
    action = (
        F.when(previous_time.isNull(), "insert")
        .when(updated_time > previous_time, "update")
        .when(updated_time == previous_time, "tie")
    )
    return (
        latest_updates.join(
            stored_users.select("userid", updated_time.alias("stored_time"), *carry),
            "userid",
            "left",
        )
        .withColumn(
            "previous_time",
            F.greatest("stored_time", F.max(updated_time).over(preceding_window)),
        )
        .withColumn("merge_action", action.otherwise("stale"))
        .select(
            BATCH_DATE,
            "userid",
            "batch_rows",
            "updatedtime",
            "previous_time",
            "merge_action",
            "profile",
            *carry,
        )
    )


def build_validity_periods(records: DataFrame, hot: HotKeys) -> DataFrame:
    """Collapse consecutive (userid, updatedtime, value) records with the same value into validity periods.

    The input must have one row per user and timestamp. Each period has `version_no`, `value`, `valid_from`,
    `valid_to` (exclusive) and `next_value`. The last two are null for the current period.
    """
    record = F.struct("updatedtime", "value")
    with_previous = with_running_aggregates(
        records, "userid", "updatedtime", hot, before=latest(record, strict=True)
    )
    period_starts = with_previous.filter(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))
    )
    aggregates = {"version_no": total(F.lit(1)), "after": upcoming(record, strict=True)}
    return with_running_aggregates(
        period_starts.drop("before"), "userid", "updatedtime", hot, **aggregates
    ).select(
        "userid",
        "version_no",
        "value",
        F.col("updatedtime").alias("valid_from"),
        F.col("after.updatedtime").alias("valid_to"),
        F.col("after.value").alias("next_value"),
    )


def build_profile_versions(updates: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 profile history, with validity based on event time rather than arrival time."""
    deduped_updates = deduplicate_by_key(
        filter_timestamped_updates(updates), ["userid", "updatedtime"], update_order()
    )
    profiles = deduped_updates.select(
        "userid", "updatedtime", F.struct(*PROFILE_COLUMNS).alias("value")
    )
    periods = build_validity_periods(
        profiles, find_hot_keys(filter_timestamped_updates(updates), "userid")
    )
    return periods.select("userid", "version_no", "value.*", "valid_from", "valid_to")


def union_level_records(updates: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Union (userid, updatedtime, profilelevel) from the table and feed, dropping null user IDs and timestamps."""
    return filter_timestamped_updates(
        union_by_name(
            df.select("userid", "updatedtime", "profilelevel")
            for df in (stored_users, updates)
        )
    )


def deduplicate_level_records(records: DataFrame) -> DataFrame:
    """Deduplicate `union_level_records` output by user and timestamp, keeping the highest level (null if none)."""
    return records.groupBy("userid", "updatedtime").agg(
        F.max("profilelevel").alias("profilelevel")
    )
