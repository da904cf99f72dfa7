"""Atomic loads, for cases where a partially loaded batch is unacceptable."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import is_in_dates
from tillhouse.operators.admission import (
    find_accepted_days,
    summarize_batch_keys,
    resolve_batch_conflicts,
)
from tillhouse.operators.conform import conform_to_schema, current_load_time
from tillhouse.operators.constraints import with_rejection_reason
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.plans.changes import Insert, apply_changes
from tillhouse.plans.staging import resolve_source_files
from tillhouse.schema import BATCH_DATE, USERS, Feed, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.key_index import get_key_lookup
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import BatchCounts, Ledger
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import WriteTransaction, Warehouse, regrouped

_SUMMARY_SCHEMA = "feed string, batch_date date, rows_read bigint, rows_faulty bigint, accepted boolean, table_rows bigint"


def violations_report(lake: Lake, feed: Feed) -> DatePartitionedTable:
    """Return the report table of each rejected batch's invalid keys, with row counts and rejection reasons."""
    ddl = f"{feed.key} string, row_count bigint, reason string, batch_date date"
    return DatePartitionedTable(
        lake.spark, lake.report_path(f"violations/{feed.name}"), ddl
    )


def _load_feed(
    lake: Lake, txn: WriteTransaction, feed: Feed, df: DataFrame, load_time: datetime
) -> list[tuple]:
    existing_keys = get_key_lookup(
        txn, feed.target, batch_bytes=estimate_size_bytes(df)
    )
    validated_df = with_rejection_reason(df, feed.target, txn.read)
    with materialized(
        summarize_batch_keys(validated_df, feed.key, existing_keys)
    ) as batch_keys_df:
        accepted_days = find_accepted_days(batch_keys_df)
        resolved_df = resolve_batch_conflicts(batch_keys_df, accepted_days)
        is_invalid = F.col("reason").isNotNull()
        count_exprs = [
            F.sum("row_count"),
            F.sum(F.when(is_invalid, F.col("row_count")).otherwise(0)),
        ]
        batch_counts = sorted(
            resolved_df.groupBy(BATCH_DATE).agg(*count_exprs).collect()
        )
        violations_report(lake, feed).write(
            resolved_df.filter(is_invalid), [day for day, *_ in batch_counts]
        )

    table_rows = txn.read(feed.target).count()
    if accepted_days:
        accepted_df = regrouped(
            feed.target, df.filter(is_in_dates(BATCH_DATE, accepted_days))
        )
        txn.append(
            feed.target,
            conform_to_schema(accepted_df, feed.target, load_time, ignore=[BATCH_DATE]),
        )
    summary = []
    for day, rows_read, rows_invalid in batch_counts:
        table_rows += 0 if rows_invalid else rows_read
        summary.append(
            (feed.name, day, rows_read, rows_invalid, not rows_invalid, table_rows)
        )
    return summary


def load_batches_atomically(
    lake: Lake, batches: Mapping[Feed, DataFrame], load_time: datetime | None = None
) -> DataFrame:
    """Append each batch atomically in date order, rejecting the entire batch if any row is invalid.

    A rejected batch is neither loaded nor recorded in the ledger, so its keys stay available and it can be resubmitted.
    Later batches are still processed. Returns one row per batch with the table's row count after that batch.
    """
    if any(feed.target == USERS for feed in batches):
        raise ValueError(
            "Users return with later updates, so they are upserted by load_batches"
        )
    load_time = load_time or current_load_time()
    with lake.warehouse.change() as txn:
        ledger = Ledger(txn)

        def load_pending_batches(feed: Feed) -> list[tuple]:
            pending_df = batches[feed].filter(
                ~is_in_dates(BATCH_DATE, ledger.days(feed))
            )
            return _load_feed(lake, txn, feed, pending_df, load_time)

        summaries = dict(
            zip(
                batches,
                run_concurrently(lake.spark, load_pending_batches, batches),
                strict=True,
            )
        )
        row_counts = {
            feed: {day: count for _, day, count, _, accepted, _ in summary if accepted}
            for feed, summary in summaries.items()
        }
        batch_counts = {
            feed: {
                day: BatchCounts(count, count, count)
                for day, count in row_counts[feed].items()
            }
            for feed in row_counts
        }
        ledger.record(
            txn,
            batch_counts,
            load_time,
            None,
            {
                feed: resolve_source_files(lake, feed, row_counts[feed])
                for feed in row_counts
            },
        )
    return create_dataframe(
        lake.spark,
        _SUMMARY_SCHEMA,
        [row for summary in summaries.values() for row in summary],
    )


def insert_rows(
    warehouse: Warehouse,
    inserts: Mapping[Table, DataFrame],
    load_time: datetime | None = None,
) -> None:
    """Insert into the given tables in one transaction, or raise `ConstraintError` and write nothing.

    Columns are matched by name, case-insensitively. Foreign key checks are deferred until
    after the insert, so parent and child rows can be inserted together.
    """
    apply_changes(
        warehouse, [Insert(table, df) for table, df in inserts.items()], load_time
    )
