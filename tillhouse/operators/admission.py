"""Key validation for loading multiple daily batches into an append-only table.

The result is the same as loading the batches sequentially in date order, but a backlog of any length takes
a single pass: each key's outcome depends only on the batches containing it, and there is at most one per day.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.constraints import mark_existing_keys
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import find_hot_keys, skew_join, estimate_num_partitions
from tillhouse.schema import BATCH_DATE
from tillhouse.sources.key_index import KeyIndex


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows and count them in `copies`. Null equals null, and NaN equals NaN."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_variants(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate `df` and add `variants`, the number of distinct records per batch and non-null key.

    Deduplication and counting share one shuffle. Hot keys are aggregated separately to avoid a skewed partition.
    """
    group_cols = [key, BATCH_DATE]
    hot_keys = find_hot_keys(df, *group_cols)
    non_hot_df = deduplicate_records(
        (df.filter(~hot_keys.matches) if hot_keys else df).repartition(*group_cols)
    )
    counted = non_hot_df.withColumn(
        "variants", F.count("*").over(Window.partitionBy(*group_cols))
    )
    if not hot_keys:
        return counted
    hot_df = deduplicate_records(df.filter(hot_keys.matches))
    # One row per hot key, so this is small enough to broadcast.
    hot_counts = hot_df.groupBy(*group_cols).agg(F.count("*").alias("variants"))
    return union_by_name([counted, hot_df.join(F.broadcast(hot_counts), group_cols)])


def _with_key_conflict_reason(df: DataFrame, key: str) -> DataFrame:
    """Replace `held` (key already exists) and `variants` (distinct records per batch and key) with a `reason`."""
    batch_date = F.col(BATCH_DATE)
    loaded_on = F.min(F.when(F.col("variants") == 1, batch_date)).over(
        Window.partitionBy(key)
    )
    reason = F.when(F.col("held") | (loaded_on < batch_date), "already_stored").when(
        F.col("variants") > 1, "key_clash"
    )
    return df.withColumn("reason", reason).drop("variants", "held")


def judge_keys(df: DataFrame, key: str, stored: DataFrame | KeyIndex) -> DataFrame:
    """Deduplicate already validated rows and add a key conflict `reason`, which is null for rows to load.

    A key that exists in `stored`, or was loaded from an earlier batch, is 'already_stored'. Distinct records in
    one batch that share a new key are all rejected as 'key_clash', leaving the key available to later batches.
    """
    hot = find_hot_keys(df, key)
    # The join, deduplication and windows each buffer all rows of their partition.
    tasks = estimate_num_partitions(df.sparkSession, hot.all_rows)
    if hot:
        # Pre-aggregate per key and batch to avoid skew, then join the reasons back to the records.
        deduped = deduplicate_records(df)
        counts = deduped.groupBy(key, BATCH_DATE).agg(F.count("*").alias("variants"))
        reasons = _with_key_conflict_reason(
            mark_existing_keys(
                counts, key, stored, tasks=tasks, batch_rows=hot.all_rows
            ),
            key,
        )
        return skew_join(
            deduped,
            reasons,
            [key, BATCH_DATE],
            hot=find_hot_keys(df, key, BATCH_DATE),
            tasks=tasks,
        )
    # Without hot keys, the deduplication, windows and join share a single shuffle by key.
    marked = mark_existing_keys(
        df.repartition(key),
        key,
        stored,
        source=df,
        tasks=tasks,
        batch_rows=hot.all_rows,
    )
    return validate_marked_keys(marked, key)


def validate_marked_keys(df: DataFrame, key: str) -> DataFrame:
    """Apply the `judge_keys` checks to the output of `mark_existing_keys`. Assumes there are no hot keys."""
    variants = F.count("*").over(Window.partitionBy(key, BATCH_DATE))
    return _with_key_conflict_reason(
        deduplicate_records(df).withColumn("variants", variants), key
    )


def summarize_batch_keys(
    checked: DataFrame, key: str, stored: DataFrame | KeyIndex
) -> DataFrame:
    """Return, per batch and key, the `row_count`, any rejection `reason` and the `earlier` batches with that key.

    `checked` must have a row-level `reason`. A key that appears more than once in a batch is a 'repeated_key' even
    if the rows are identical. A key in an earlier batch is only a conflict if that batch is accepted.
    """
    batch_keys = checked.groupBy(key, BATCH_DATE).agg(
        F.count("*").alias("row_count"), F.min("reason").alias("reason")
    )
    window = (
        Window.partitionBy(key)
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reason = F.coalesce(
        "reason",
        F.when(F.col("row_count") > 1, "repeated_key"),
        F.when(F.col("held"), "already_stored"),
    )
    return mark_existing_keys(batch_keys, key, stored).select(
        key,
        BATCH_DATE,
        "row_count",
        reason.alias("reason"),
        F.collect_list(BATCH_DATE).over(window).alias("earlier"),
    )


def find_accepted_days(batch_keys: DataFrame) -> list[date]:
    """Return the dates of batches with no violations and no keys in common with an earlier accepted batch."""
    batches = (
        batch_keys.select(
            BATCH_DATE, "reason", F.explode_outer("earlier").alias("other")
        )
        .groupBy(BATCH_DATE)
        .agg(
            F.count("reason").alias("faults"),
            F.collect_set("other").alias("shares_keys_with"),
        )
        .filter(F.col("faults") == 0)
    )
    accepted: set[date] = set()
    for batch in sorted(batches.collect(), key=lambda batch: batch[BATCH_DATE]):
        if accepted.isdisjoint(batch.shares_keys_with):
            accepted.add(batch[BATCH_DATE])
    return sorted(accepted)


def resolve_batch_conflicts(
    batch_keys: DataFrame, accepted: Collection[date]
) -> DataFrame:
    """Set the final `reason` on the output of `summarize_batch_keys`, given the accepted batch dates."""
    is_loaded = (
        F.exists("earlier", lambda day: day.isin(*accepted))
        if accepted
        else F.lit(False)
    )
    return batch_keys.withColumn(
        "reason", F.coalesce("reason", F.when(is_loaded, "already_stored"))
    ).drop("earlier")
