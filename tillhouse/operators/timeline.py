"""Per-key running aggregates over time, and the as-of joins built on them.

A window partitioned by user would sort all rows of a high-volume user in one task. Instead, each hot key
is split into time slices that are processed in parallel, and only one summary row per slice is carried
across slices. All other keys use a single regular window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import MICROS_PER_HOUR, epoch_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import HotKeys, find_hot_keys, skew_join

# Keys with up to this many rows use hourly slices. Over a month, that is about 140,000 rows per slice.
_MAX_ROWS_FOR_HOURLY_SLICES = 100_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to the current row's timestamp, or from it onward if `ahead` is set.

    `merge` combines two partial aggregates. With `strict`, rows with the same timestamp are excluded.
    """

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    strict: bool = False
    ahead: bool = False

    def over(self, partition_cols: list[str], order_col: str) -> Column:
        order_by = F.desc(order_col) if self.ahead else F.asc(order_col)
        frame_end = -1 if self.strict else Window.currentRow
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(self.value).over(window)


def total(value: Column, *, strict: bool = False) -> RunningAggregate:
    """Build a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value, strict
    )


def latest(value: Column, *, strict: bool = False) -> RunningAggregate:
    """Build a running maximum. To get the most recent record, pass a struct whose first field is its timestamp."""
    return RunningAggregate(F.max, F.greatest, value, strict)


def upcoming(value: Column, *, strict: bool = False) -> RunningAggregate:
    """Build a forward-looking minimum. To get the next record, pass a struct whose first field is its timestamp."""
    return RunningAggregate(F.min, F.least, value, strict, ahead=True)


def slice_micros(hot: HotKeys) -> int:
    """Return the slice duration in microseconds: one hour, scaled down if the hottest key exceeds the row limit."""
    return max(
        1,
        MICROS_PER_HOUR
        * _MAX_ROWS_FOR_HOURLY_SLICES
        // max(hot.most_rows, _MAX_ROWS_FOR_HOURLY_SLICES),
    )


def with_running_aggregates(
    rows: DataFrame, key: str, time: str, hot: HotKeys, **measures: RunningAggregate
) -> DataFrame:
    """Add one running aggregate column per measure. The `key` and `time` columns must not contain nulls.

    Rows with the same key and timestamp go to one task, so pre-aggregate them if there can be many.
    """
    slice_id = (
        F.when(hot.matches, F.expr(f"_tick div {slice_micros(hot)}")).otherwise(0)
        if hot
        else F.lit(0)
    )
    sliced_df = rows.withColumn("_tick", epoch_micros(F.col(time))).withColumn(
        "_slice", slice_id
    )
    partial_df = sliced_df.withColumns(
        {
            name: measure.over([key, "_slice"], "_tick")
            for name, measure in measures.items()
        }
    )
    if not hot:
        return partial_df.drop("_tick", "_slice")

    slice_summary_df = (
        sliced_df.filter(hot.matches)
        .groupBy(key, "_slice")
        .agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    carryover_cols = [
        replace(measure, value=F.col(name), strict=True)
        .over([key], "_slice")
        .alias(name)
        for name, measure in measures.items()
    ]
    carryover_df = slice_summary_df.select(
        key, "_slice", F.struct(*carryover_cols).alias("_carried")
    )
    merged_cols = {
        name: measure.merge(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        partial_df.join(carryover_df, [key, "_slice"], "left")
        .withColumns(merged_cols)
        .drop("_tick", "_slice", "_carried")
    )


def find_combined_hot_keys(key: str, *dfs: DataFrame) -> HotKeys:
    """Detect hot keys across the union of `dfs`. Pass plain scans to avoid recomputing a shuffle."""
    return find_hot_keys(union_by_name(df.select(key).dropna() for df in dfs), key)


def as_of_join(
    rows: DataFrame,
    events_df: DataFrame,
    key: str,
    time: str,
    hot: HotKeys,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add `measures` to each row, computed over its key's events as of the row's timestamp.

    Both DataFrames need the `key` and `time` columns, and `events_df` must have few rows per (key, time).
    Measures must be computed from the other event columns, and are null for rows with a null key or
    timestamp. Rows and events are unioned and sorted together, which avoids a pairwise range join.
    """
    has_key_and_time = F.col(key).isNotNull() & F.col(time).isNotNull()
    events_df = events_df.filter(has_key_and_time)
    hot_timestamps = (
        find_hot_keys(rows.filter(has_key_and_time), key, time) if hot else None
    )

    # If many rows share a (key, time), compute the measures once per distinct pair and join them back.
    probe_df = rows.select(key, time).distinct() if hot_timestamps else rows
    packed_df = probe_df.filter(has_key_and_time).select(
        key, time, F.struct(*probe_df.columns).alias("_asker")
    )
    result_df = (
        with_running_aggregates(
            union_by_name([packed_df, events_df]), key, time, hot, **measures
        )
        .filter(F.col("_asker").isNotNull())
        .select("_asker.*", *measures)
    )
    if hot_timestamps:
        return skew_join(rows, result_df, [key, time], "left").select(
            *rows.columns, *measures
        )
    return union_by_name([result_df, rows.filter(~has_key_and_time)])
