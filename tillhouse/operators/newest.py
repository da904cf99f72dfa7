"""Deduplication to the latest record per key. Every variant aggregates map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import skew_join


def get_latest_timestamps(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest timestamp per key, which is null only if all of the key's timestamps are null."""
    return df.groupBy(*keys).agg(F.max(time_col).alias(time_col))


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest timestamp for each key, including ties.

    Equivalent to a right join to the latest timestamps. Nulls never match, so a null key, or a key with only
    null timestamps, yields one row containing just the key and that timestamp.
    """
    join_keys = [*keys, time_col]
    latest_df = get_latest_timestamps(df, keys, time_col)
    has_null_key = F.coalesce(
        *[F.when(F.col(column).isNull(), True) for column in join_keys], F.lit(False)
    )
    return union_by_name(
        [
            skew_join(df, latest_df, join_keys, "left_semi"),
            latest_df.filter(has_null_key),
        ]
    ).select(*df.columns)


def max_row_by(order_by: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build an aggregate that returns `columns` from the greatest row by `order_by`, breaking ties on `columns`.

    Nulls sort lowest. All values come from the same row, and the result does not depend on input order.
    """
    sort_keys = [
        sort_key.alias(f"_rank{position}") for position, sort_key in enumerate(order_by)
    ]
    return F.max(F.struct(*sort_keys, *columns)).dropFields(
        *[f"_rank{position}" for position in range(len(sort_keys))]
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep exactly one row per key: the greatest by `order_by`, breaking ties on the non-key columns."""
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        max_row_by(order_by, value_cols).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their `row_count`. Null keys form one group."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
