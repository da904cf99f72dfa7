"""Completeness reports for the source folder, by feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.schema import BATCH_DATE, FEEDS
from tillhouse.sources.deliveries import (
    SourceFolder,
    filter_data_files,
    filter_batch_files,
    is_data_file,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.text import TextFiles


def batch_sequence(files_df: DataFrame) -> DataFrame:
    """Number each feed's batches in date order, with the next batch date and the number of missing days before it."""
    feed_window = Window.partitionBy("feed").orderBy(BATCH_DATE)
    next_date = F.lead(BATCH_DATE).over(feed_window)
    batches_df = (
        filter_data_files(files_df)
        .groupBy("feed", BATCH_DATE)
        .agg(F.count("*").alias("file_count"))
    )
    return batches_df.select(
        "feed",
        BATCH_DATE,
        F.row_number().over(feed_window).cast("bigint").alias("batch_no"),
        next_date.alias("next_date"),
        (F.datediff(next_date, BATCH_DATE) - 1).cast("bigint").alias("gap_days"),
        "file_count",
    )


def daily_delivery_status(files_df: DataFrame, text_files: TextFiles) -> DataFrame:
    """Return each feed's status and row count for every day from the first delivery to the last.

    The `day_state` is 'no_folder', 'no_data_file', 'empty' or 'present'. `row_count` counts all record
    lines, including malformed ones.
    """
    folders_df = filter_batch_files(files_df).select(
        "feed", BATCH_DATE, is_data_file().alias("has_data")
    )
    row_counts_df = (
        text_files.records(filter_data_files(text_files.files))
        .groupBy("feed", BATCH_DATE)
        .agg(F.count("*").alias("row_count"))
    )
    calendar_df = (
        folders_df.agg(F.sequence(F.min(BATCH_DATE), F.max(BATCH_DATE)).alias("days"))
        .select(F.explode("days").alias(BATCH_DATE))
        .withColumn("feed", F.explode(F.array(*[F.lit(feed.name) for feed in FEEDS])))
    )
    daily_df = (
        union_by_name([calendar_df, folders_df, row_counts_df])
        .groupBy("feed", BATCH_DATE)
        .agg(
            F.bool_or("has_data").alias("has_data"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        )
    )
    status = (
        F.when(F.col("has_data").isNull(), "no_folder")
        .when(~F.col("has_data"), "no_data_file")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("present")
    )
    return daily_df.select("feed", BATCH_DATE, status.alias("day_state"), "row_count")


def get_delivery_calendar(source: SourceFolder) -> DataFrame:
    """Return the `daily_delivery_status` of the files in a source folder.

    A missing day is not an error: it is read as an empty `TextFiles`, which parses to an empty typed DataFrame.
    """
    with source.read([feed.name for feed in FEEDS]) as text_files:
        return materialize(daily_delivery_status(source.files(), text_files))
