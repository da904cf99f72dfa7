"""Initialize the warehouse and populate its lookup tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import campaign_start
from tillhouse.operators.conform import (
    conform_to_schema,
    current_load_time,
    rename_by_position,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import CAMPAIGNS, FACTS, TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.lookup_files import (
    LOOKUP_FILES,
    LookupFile,
    lookup_issues,
    parse_lookup_file,
)
from tillhouse.sources.warehouse import (
    PART,
    WriteTransaction,
    Warehouse,
    parse_partition_path,
)

LOOKUP_ISSUES = Table.plain(
    "lookup_issues",
    file_path="string",
    line_no="bigint",
    issue="string",
    line_text="string",
)

log = logging.getLogger(__name__)


def _oldest_write_has_all_keys(
    change: WriteTransaction, table: Table, df: DataFrame
) -> bool:
    """Return whether a fact table has multiple writes and the oldest one contains every key in `df`.

    Seed rows are stored in the oldest write, so rerunning initialization need not scan data loaded since.
    """
    folders = change.folders(table)
    part_ids = [parse_partition_path(folder)[1].get(PART) for folder in folders]
    oldest_folders = [
        folder
        for folder, part_id in zip(folders, part_ids, strict=True)
        if part_id == part_ids[0]
    ]
    if table not in FACTS or oldest_folders == folders:
        return False
    return (
        df.join(
            change.filed(table, oldest_folders).select(table.key),
            table.key,
            "left_anti",
        ).count()
        == 0
    )


def insert_missing_rows(
    change: WriteTransaction, table: Table, df: DataFrame, load_time: datetime
) -> int:
    """Insert rows whose key is not yet in the table and return their count. Existing rows are not updated."""
    incoming_df = conform_to_schema(df, table, load_time)
    if _oldest_write_has_all_keys(change, table, incoming_df):
        return 0
    missing_df = incoming_df.join(
        change.read(table).select(table.key), table.key, "left_anti"
    )
    row_count, distinct_key_count = missing_df.agg(
        F.count("*"), F.count_distinct(table.key)
    ).first()
    if distinct_key_count < row_count:
        raise ConstraintError(f"New rows for {table.name} repeat or lack a {table.key}")
    if row_count:
        change.append(table, missing_df)
    return row_count


def store_campaign_starts(change: WriteTransaction) -> None:
    """Derive every campaign's start date. The table is only rewritten if one is missing or wrong."""
    campaigns = change.read(CAMPAIGNS)
    if not campaigns.filter(~F.col("startdate").eqNullSafe(campaign_start())).isEmpty():
        change.replace(CAMPAIGNS, campaigns.withColumn("startdate", campaign_start()))


def seed(
    change: WriteTransaction, seeds: Mapping[Table, DataFrame], load_time: datetime
) -> dict[str, int]:
    """Run `insert_missing_rows` for several lookup tables and return the inserted row counts by table name."""

    def seed_table(table: Table) -> tuple[str, int]:
        inserted_count = insert_missing_rows(change, table, seeds[table], load_time)
        if table == CAMPAIGNS:
            store_campaign_starts(change)
        return table.name, inserted_count

    return dict(run_concurrently(change.spark, seed_table, seeds))


def initialize_warehouse(
    warehouse: Warehouse,
    seeds: Mapping[Table, DataFrame] | None = None,
    load_time: datetime | None = None,
) -> dict[str, int]:
    """Create any missing tables and insert any missing seed rows. This operation is idempotent.

    Seeds are the lookup rows and any rows loaded by a previous system. Their columns are matched by position, and
    omitted trailing columns get their defaults.
    """
    renamed_seeds = {
        table: rename_by_position(df, table) for table, df in (seeds or {}).items()
    }
    with warehouse.change() as change:
        inserted_counts = seed(change, renamed_seeds, load_time or current_load_time())
        run_concurrently(warehouse.spark, change.create, TABLES)
    return inserted_counts


def refresh_lookups(
    lake: Lake,
    files: Sequence[LookupFile] = LOOKUP_FILES,
    load_time: datetime | None = None,
) -> dict[str, int]:
    """Insert codes and campaigns from the lookup files that are not yet in the tables.

    Existing rows are not updated or deleted, and a missing file adds nothing. Skipped lines and duplicate codes
    are written to the `lookup_issues` table, replacing issues that earlier runs recorded for the same files.
    """
    paths = [file.path for file in files]
    with lake.source.read(paths) as text, lake.warehouse.change() as change:
        lookup_dfs = {file.table: parse_lookup_file(text, file) for file in files}
        inserted_counts = seed(change, lookup_dfs, load_time or current_load_time())
        other_issues_df = change.read(LOOKUP_ISSUES).filter(
            ~F.col("file_path").isin(paths)
        )
        change.replace(
            LOOKUP_ISSUES,
            union_by_name(
                [other_issues_df, *[lookup_issues(text, file) for file in files]]
            ),
        )
    log.info("Inserted lookup rows: %s", inserted_counts)
    return inserted_counts
