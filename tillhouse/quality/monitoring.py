"""Per-batch metrics for detecting deviations from earlier batches.

All windows run over dates or lags in days, so their size is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.ranking import with_cumulative_sums
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import BATCH_DATE


def compute_arrival_lags(df: DataFrame, event_time_col: str) -> DataFrame:
    """Summarize the lag in days between event date and batch date for each batch."""
    lag, row_count = F.col("lag"), F.col("rows")
    grouped_by_lag = df.groupBy(
        BATCH_DATE,
        F.datediff(BATCH_DATE, day_of(event_time_col)).cast("bigint").alias("lag"),
    )
    batch_window = Window.partitionBy(BATCH_DATE)
    dated_count = F.when(lag.isNotNull(), row_count)
    reaches_p95 = (
        F.sum(dated_count).over(batch_window.orderBy(lag)) * 100
        >= F.sum(dated_count).over(batch_window) * 95
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        grouped_by_lag.agg(F.count("*").alias("rows"))
        .withColumn("covered", reaches_p95)
        .groupBy(BATCH_DATE)
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(lag == 0).alias("on_day"),
            count_rows_where(lag > 0).alias("late_rows"),
            count_rows_where(lag < 0).alias("early_rows"),
            count_rows_where(lag.isNull()).alias("undated_rows"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
            F.min(F.when(F.col("covered"), lag)).alias("p95_lag"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and top value frequency per batch and column in a single scan."""
    columns = [column for column in df.columns if column != BATCH_DATE]
    column_name = F.coalesce(
        *[F.when(F.grouping(column) == 0, column) for column in columns]
    )
    has_value = F.coalesce(
        *[F.when(F.col(column).isNotNull(), True) for column in columns], F.lit(False)
    )
    value_counts_df = df.groupingSets(
        [[BATCH_DATE, column] for column in columns], BATCH_DATE, *columns
    ).agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    return value_counts_df.groupBy(BATCH_DATE, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(F.col("rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, F.col("rows")).otherwise(0)).alias("top_count"),
    )


def detect_volume_anomalies(
    df: DataFrame, lookback: int = 7, tolerance: float = 1.5
) -> DataFrame:
    """Flag batches whose row count is 'high' or 'low' relative to the median of the feed's preceding batches.

    `lookback` is the number of preceding batches and should be odd. Later batches never change an earlier result.
    """
    feed_window = Window.partitionBy("feed").orderBy(BATCH_DATE)
    recent_counts = F.sort_array(
        F.collect_list("row_count").over(feed_window.rowsBetween(-lookback, -1))
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    return (
        df.groupBy("feed", BATCH_DATE)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "days_since",
            F.datediff(BATCH_DATE, F.lag(BATCH_DATE).over(feed_window)).cast("bigint"),
        )
        .withColumn(
            "baseline",
            F.when(
                F.size(recent_counts) == lookback, F.get(recent_counts, lookback // 2)
            ),
        )
        .withColumn(
            "alert",
            F.when(row_count > baseline * tolerance, "high").when(
                row_count * tolerance < baseline, "low"
            ),
        )
    )


def rank_unmapped_apps(
    transactions_df: DataFrame, merchants_df: DataFrame
) -> DataFrame:
    """Rank apps missing from the merchant table by descending row count, with the cumulative `coverage` if mapped."""
    with_appid_df = transactions_df.dropna(subset="appid")
    unmapped_df = (
        lookup_join(with_appid_df, merchants_df.select("appid"), "appid", "left_anti")
        .groupBy("appid")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("userid").alias("user_count"),
            F.min(BATCH_DATE).alias("first_batch"),
            F.max(BATCH_DATE).alias("last_batch"),
        )
    )
    total_count = with_appid_df.count()
    ranked_df = with_cumulative_sums(
        unmapped_df,
        [],
        [F.desc("row_count"), F.asc("appid")],
        place=F.lit(1),
        recovered=F.col("row_count"),
    )
    remaining_count = F.col("recovered_total") - F.col("recovered")
    return ranked_df.select(
        *unmapped_df.columns,
        "place",
        ((total_count - remaining_count) / total_count).alias("coverage"),
    )
