"""Table maintenance operations. Each is one commit, so an interruption leaves the previous versions readable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from tillhouse.operators.cascade import drafting
from tillhouse.operators.frames import create_dataframe, union_by_name
from tillhouse.schema import PROMOTIONS, TABLES, USERS, Feed, Table
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import Warehouse, regrouped
from tillhouse.transforms.vouchers import (
    find_colliding_codes,
    link_latest_vouchers,
    deduplicate_across_batches,
    find_normalisable_codes,
)

DELETED_ROWS = Table.plain(
    "deleted_rows", table_name="string", row_key="string", origin="string"
)
BLOCKED_VOUCHERS = Table.plain(
    "blocked_vouchers", vouchercode="string", normal_form="string"
)


def delete_rows(warehouse: Warehouse, conditions: Mapping[Table, Column]) -> DataFrame:
    """Delete the rows that match their table's condition, cascading to all rows that reference them.

    Returns each deleted row's table, key and `origin`, the key of the row that started the cascade.
    These records are also appended to the `deleted_rows` table.
    """
    with warehouse.change() as txn, drafting(txn) as draft:
        # Delete from child tables first, so that a row matching its own table's condition is its own origin.
        for table in sorted(conditions, key=TABLES.index, reverse=True):
            draft.delete(table, conditions[table])
        deletion_dfs = draft.deletions()
        return (
            txn.appended(DELETED_ROWS, union_by_name(deletion_dfs))
            if deletion_dfs
            else create_dataframe(txn.spark, DELETED_ROWS.ddl)
        )


def change_keys(warehouse: Warehouse, table: Table, key_mapping: DataFrame) -> None:
    """Update primary keys from a DataFrame of old and new keys, cascading to the rows that reference them.

    All keys change at once, so they may be swapped. Raises `ConstraintError` if the resulting keys are not unique.
    """
    with warehouse.change() as txn, drafting(txn) as draft:
        draft.change_keys(table, key_mapping)
        draft.check()


def normalise_voucher_codes(warehouse: Warehouse) -> None:
    """Trim and upper-case voucher codes, cascading to the users who hold them.

    Codes that would collide are left unchanged and listed in the `blocked_vouchers` table.
    """
    with warehouse.change() as txn:
        promotions = txn.read(PROMOTIONS)
        with materialized(
            find_normalisable_codes(promotions)
        ) as code_mapping, drafting(txn) as draft:
            txn.replace(
                BLOCKED_VOUCHERS, find_colliding_codes(promotions, code_mapping)
            )
            draft.change_keys(PROMOTIONS, code_mapping)


def link_vouchers(warehouse: Warehouse) -> None:
    """Populate the users' voucher column, which no feed supplies, with each user's latest available voucher."""
    with warehouse.change() as txn:
        txn.replace(USERS, link_latest_vouchers(txn.read(USERS), txn.read(PROMOTIONS)))


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact the small files left by daily appends. Fact tables keep their batch partitions."""
    with warehouse.change() as txn:
        txn.replace(table, regrouped(table, txn.filed(table)))


def repartition_by_event_date(
    lake: Lake, feed: Feed, df: DataFrame
) -> DatePartitionedTable:
    """Write a deduplicated copy of a whole staged feed, with one partition per event date and one for undated records.

    Delivery dates can differ from event dates by weeks, so only this copy supports partition pruning by event date.
    """
    deduplicated_df = deduplicate_across_batches(df, feed.event_time)
    target = DatePartitionedTable(
        lake.spark,
        f"{lake.root}/by_event_date/{feed.name}",
        deduplicated_df.schema.toDDL(),
        "event_date",
    )
    target.write(deduplicated_df, target.days())
    return target
