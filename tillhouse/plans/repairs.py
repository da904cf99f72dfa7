"""Replay rejected rows that were manually repaired and resubmitted, as corrections to their original batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import is_in_dates
from tillhouse.plans.loading import LoadResult, load_batches
from tillhouse.schema import BATCH_DATE, FEEDS, Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import DELIVERIES, LEDGER, BatchCounts, Delivery, Ledger

_NAME_PREFIX = "repairs-"


def row_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))
    )


def content_based_name(prefix: str, hashes: Column) -> Column:
    """Aggregate row `hashes` into a name. They are summed, so order is irrelevant and duplicates do not cancel out."""
    return F.concat(
        F.lit(prefix), F.hex(F.xxhash64(F.sum(hashes.cast("decimal(38,0)"))))
    )


def unfiled_repairs(lake: Lake) -> str:
    """Return the quarantine path for repairs that match no batch in the ledger."""
    return lake.quarantine_path("unfiled_repairs")


def replay_repairs(
    lake: Lake, repairs: DataFrame, load_time: datetime | None = None, **options
) -> LoadResult:
    """Load `repairs`, which have a `feed` and that feed's staged columns, as an additional delivery for their batches.

    Repairs go through normal validation, add to the batch's counts, and are appended to its quarantine records if
    rejected again. Delivery names are content hashes, so replaying the same repairs for a batch is idempotent, while
    different repairs load as a new delivery. Repairs that match no batch in the ledger are quarantined and not counted.
    """
    ledger = Ledger(lake.warehouse.snapshot())
    loaded_days = {feed: ledger.days(feed) for feed in FEEDS}
    batch_filters = {
        feed: (F.col("feed") == feed.name) & is_in_dates(BATCH_DATE, days)
        for feed, days in loaded_days.items()
    }
    # Hash only the columns that belong to the row's feed.
    content_hash = F.coalesce(
        *[F.when(batch_filters[feed], row_hash(feed.staged.columns)) for feed in FEEDS]
    )
    hashed_df = repairs.withColumn("content", content_hash)
    batch_keys = [
        F.when(F.col("content").isNotNull(), F.col(name)).alias(name)
        for name in ("feed", BATCH_DATE)
    ]
    names_df = hashed_df.groupBy(*batch_keys).agg(
        content_based_name(
            _NAME_PREFIX, F.coalesce("content", row_hash(repairs.columns))
        )
    )
    delivery_names = {(feed, day): name for feed, day, name in names_df.collect()}

    if name := delivery_names.get((None, None)):
        unmatched_df = (
            hashed_df.filter(F.col("content").isNull())
            .drop("content")
            .withColumn("delivery", F.lit(name))
        )
        writer = unmatched_df.write.partitionBy("delivery").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(unfiled_repairs(lake))
    deliveries: dict[Feed, dict[date, Delivery]] = {
        feed: {
            day: Delivery(delivery_names[feed.name, day])
            for day in days
            if (feed.name, day) in delivery_names
        }
        for feed, days in loaded_days.items()
    }
    batches = {
        feed: repairs.filter(batch_filters[feed]) for feed in FEEDS if deliveries[feed]
    }
    return load_batches(
        lake,
        batches,
        load_time=load_time,
        deliveries=deliveries,
        one_run=True,
        **options,
    )


def ledger_with_repairs(lake: Lake) -> DataFrame:
    """Return each batch's counts across all its deliveries, along with the counts contributed by repairs."""
    repairs_df = lake.table(DELIVERIES).filter(
        F.col("delivery").startswith(_NAME_PREFIX)
    )
    repair_totals = [
        F.sum(f"rows_{metric}").alias(f"repairs_{metric}")
        for metric in ("read", "written")
    ]
    ledger_df = lake.table(LEDGER).select("feed", BATCH_DATE, *BatchCounts._fields)
    return ledger_df.join(
        repairs_df.groupBy("feed", BATCH_DATE).agg(*repair_totals),
        ["feed", BATCH_DATE],
        "left",
    ).fillna(0)
