"""Load the warehouse from daily partitions staged with inferred schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import cast_lossless
from tillhouse.operators.frames import create_dataframe, named, union_by_name
from tillhouse.plans.loading import LoadResult, load_batches
from tillhouse.plans.staging import inferred_folder, stage_inferred, get_staged_delivery
from tillhouse.schema import BATCH_DATE, FEEDS, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import Delivery, Ledger

TEXT_COLUMNS = {
    name
    for feed in FEEDS
    for name, dtype in feed.staged.types.items()
    if dtype == "string"
}


def unconverted_rows(lake: Lake, feed: Feed) -> DatePartitionedTable:
    """Return the quarantine table of rows that do not fit the feed's schema, as JSON with the first failing column."""
    ddl = "reason string, column_name string, staged_row string, batch_date date"
    return DatePartitionedTable(
        lake.spark, lake.quarantine_path(f"unconverted/{feed.name}"), ddl
    )


def _cast_to_staged_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast `df` to the feed's staged schema, setting `reason` on rows that would lose a value."""
    source_types = {name: dtype for name, dtype in df.dtypes if name != BATCH_DATE}
    source_columns = {name: named(name) for name in source_types}
    target_types = {name: feed.staged.types[name] for name in feed.header}
    cast_columns = {
        name: (
            cast_lossless(source_columns[name], source_types[name], dtype)
            if name in source_types
            else F.lit(None).cast(dtype)
        )
        for name, dtype in target_types.items()
    }
    errors = [
        (
            F.when(
                column.isNotNull() & cast_columns[name].isNull(),
                F.array(F.lit("bad_value"), F.lit(name)),
            )
            if name in target_types
            else F.when(
                column.isNotNull(), F.array(F.lit("unknown_column"), F.lit(name))
            )
        )
        for name, column in source_columns.items()
    ]
    first_error = F.coalesce(*errors)
    return df.select(
        *[column.alias(name) for name, column in cast_columns.items()],
        BATCH_DATE,
        first_error[0].alias("reason"),
        first_error[1].alias("column_name"),
        F.to_json(F.struct(*source_columns.values())).alias("staged_row"),
    )


def load_inferred(
    lake: Lake, days: Mapping[Feed, Collection[date]], load_time: datetime | None = None
) -> LoadResult:
    """Cast the given days to their feeds' schemas and load them, skipping any not staged by `stage_inferred`.

    Each day has its own schema, so columns are matched by name. A row with a value that cannot be cast, or with
    a value in an unknown column, is quarantined in `unconverted_rows` and counts as read but not valid.
    """
    ledger = Ledger(lake.warehouse.snapshot())

    def prepare_feed(feed: Feed) -> tuple[DataFrame, dict[date, Delivery]]:
        folder = inferred_folder(lake, feed)
        is_valid = F.col("reason").isNull()
        staging = DatePartitionedTable(lake.spark, folder, feed.staged.ddl)
        metadata_by_day = {
            day: metadata
            for day in ledger.pending(feed, days[feed])
            if (metadata := staging.note(day))
        }
        if not metadata_by_day:
            return create_dataframe(lake.spark, feed.staged.ddl), {}
        days_by_schema = defaultdict(list)
        for day, metadata in metadata_by_day.items():
            days_by_schema[metadata["ddl"]].append(day)
        df = union_by_name(
            _cast_to_staged_schema(
                DatePartitionedTable(lake.spark, folder, ddl).read(schema_days), feed
            )
            for ddl, schema_days in days_by_schema.items()
        )
        quarantine = unconverted_rows(lake, feed)
        quarantine.write(
            df.filter(~is_valid).select(
                "reason", "column_name", "staged_row", BATCH_DATE
            ),
            metadata_by_day,
            regroup=False,
        )
        rejected_counts = dict(
            quarantine.read(metadata_by_day).groupBy(BATCH_DATE).count().collect()
        )
        return df.filter(is_valid), {
            day: Delivery(
                files=get_staged_delivery(staging, day).files,
                unreadable=rejected_counts.get(day, 0),
            )
            for day in metadata_by_day
        }

    prepared = dict(
        zip(days, run_concurrently(lake.spark, prepare_feed, days), strict=True)
    )
    pending = {feed: result for feed, result in prepared.items() if result[1]}
    deliveries = {
        feed: feed_deliveries for feed, (_, feed_deliveries) in pending.items()
    }
    return load_batches(
        lake,
        {feed: df for feed, (df, _) in pending.items()},
        load_time=load_time,
        deliveries=deliveries,
    )


def stage_and_load_inferred(
    lake: Lake,
    days: Mapping[Feed, Collection[date] | None],
    load_time: datetime | None = None,
) -> LoadResult:
    """Stage each feed's given days (all days if None) with inferred schemas, then load them into the warehouse."""
    stage_inferred(lake, days, TEXT_COLUMNS)
    requested_days = {
        feed: lake.source.dated_folders(feed) if feed_days is None else feed_days
        for feed, feed_days in days.items()
    }
    return load_inferred(lake, requested_days, load_time)
