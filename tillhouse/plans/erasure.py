"""User erasure: delete users' rows from the tables, the staged batches and all earlier versions of both."""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import cast_lossless
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.changes import Delete, apply_changes
from tillhouse.plans.corrections import VERSIONS
from tillhouse.plans.loading import duplicate_users_report
from tillhouse.plans.staging import write_tombstones, inferred_folder
from tillhouse.schema import FEEDS, PROMOTIONS, TRANSACTIONS, USERS, Feed, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitions import DELETE_FLAG, RowMarker, PartitionedTable
from tillhouse.sources.scratch import materialized
from tillhouse.sources.storage import Storage
from tillhouse.sources.warehouse import PART

_TABLES = (USERS, PROMOTIONS, TRANSACTIONS)

log = logging.getLogger(__name__)


def _build_row_marker(*key_dfs: DataFrame) -> RowMarker:
    """Build a marker that flags rows matching any of `key_dfs`, each holding the distinct values of one column."""

    def mark_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn(DELETE_FLAG, F.lit(False))
        for key_df in key_dfs:
            df = lookup_join(
                df, key_df.withColumn("_listed", F.lit(True)), key_df.columns, "left"
            )
            df = df.withColumn(
                DELETE_FLAG, F.col(DELETE_FLAG) | F.col("_listed").isNotNull()
            ).drop("_listed")
        return df

    return mark_rows


def _list_all_partition_versions(lake: Lake, table: Table) -> PartitionedTable:
    """Return every partition written for a table: current, superseded or left behind by an interrupted job."""
    partition_columns = (PART, table.filed_by) if table.filed_by else (PART,)
    return PartitionedTable(
        lake.spark, f"{lake.warehouse.root}/{table.name}", table.ddl, partition_columns
    )


def _staged(lake: Lake, feed: Feed) -> list[DatePartitionedTable | PartitionedTable]:
    """Return the scheduled and streaming staging tables that use the feed's declared schema."""
    return [lake.staging(feed), *map(partial(lake.streamed, feed), lake.streams())]


def _tombstone_staged_rows(lake: Lake, of_user: RowMarker, feed: Feed) -> None:
    write_tombstones(
        lake,
        feed,
        of_user(union_by_name(table.read() for table in _staged(lake, feed))).filter(
            DELETE_FLAG
        ),
    )


def _erase_inferred(lake: Lake, feed: Feed, of_user: RowMarker) -> int:
    """Erase flagged rows from days staged with inferred schemas. Schemas vary, so days are grouped by schema."""
    folder = inferred_folder(lake, feed)
    days_by_schema = defaultdict(list)
    staging = DatePartitionedTable(lake.spark, folder, feed.staged.ddl)
    storage = Storage(lake.spark, folder)
    for day in staging.days():
        if metadata := staging.note(day):
            days_by_schema[metadata["ddl"]].append(day)
        elif any(
            name.endswith(".parquet") for name in storage.names(staging.folder(day))
        ):
            # The job was interrupted after writing the partition but before recording its schema.
            days_by_schema[
                lake.spark.read.option("basePath", folder)
                .parquet(staging.folder(day))
                .schema.toDDL()
            ].append(day)

    def mark_rows(df: DataFrame) -> DataFrame:
        source_type = dict(df.dtypes).get("userid")
        userid = cast_lossless(F.col("userid"), source_type, "bigint").alias("userid")
        return of_user(df.select(F.struct("*").alias("row"), userid)).select(
            "row.*", DELETE_FLAG
        )

    schema_groups = [
        (DatePartitionedTable(lake.spark, folder, ddl), days)
        for ddl, days in days_by_schema.items()
    ]
    for table, days in schema_groups:
        write_tombstones(lake, feed, mark_rows(table.read(days)).filter(DELETE_FLAG))
    return sum(
        sum(table.drop_rows(mark_rows, days).values()) for table, days in schema_groups
    )


def erase_users(lake: Lake, userids: DataFrame) -> int:
    """Erase all rows of the users in the single-column `userids`. Return the number erased, counting every copy.

    The users are first deleted from the tables in one commit, cascading to users who hold their vouchers. Then each
    partition that still contains a matching row is rewritten without it: superseded versions, staged and rejected rows,
    transaction history and the duplicate users report. Other rows and partitions are untouched. If interrupted, the
    tables stay readable and a retry finishes the job; rerunning a completed erasure is a no-op. Null and duplicate
    userids are ignored.

    Source files, unparseable lines, copies made for other uses and stream outputs are not scanned. Each erased staged
    row leaves only a hash as a tombstone, which filters it out if a job or stream stages the same files again.
    """
    with materialized(
        userids.toDF("userid")
        .select(F.col("userid").cast("bigint"))
        .dropna()
        .distinct()
    ) as requested_ids:
        for folder in (path for table in _TABLES for path in lake.folders(table)):
            if not folder.startswith(f"{lake.warehouse.root}/"):
                log.warning(
                    "The attached folder %s is not the warehouse's, so its files keep their rows",
                    folder,
                )
        apply_changes(
            lake.warehouse, [Delete(table, among=requested_ids) for table in _TABLES]
        )

        # Old promotion versions are the only remaining record of the deleted vouchers, so erase their holders first.
        of_user = _build_row_marker(requested_ids)
        promotions = _list_all_partition_versions(lake, PROMOTIONS)
        with materialized(
            of_user(promotions.read())
            .filter(DELETE_FLAG)
            .select("vouchercode")
            .distinct()
        ) as vouchers:
            erased_count = sum(
                _list_all_partition_versions(lake, USERS)
                .drop_rows(_build_row_marker(requested_ids, vouchers))
                .values()
            )

        run_concurrently(
            lake.spark, partial(_tombstone_staged_rows, lake, of_user), FEEDS
        )
        targets = [
            promotions,
            _list_all_partition_versions(lake, TRANSACTIONS),
            _list_all_partition_versions(lake, VERSIONS),
        ]
        targets.append(duplicate_users_report(lake))
        for feed in FEEDS:
            targets += [*_staged(lake, feed), lake.refused_rows(feed)]
        erased_count += sum(
            run_concurrently(
                lake.spark,
                lambda target: sum(target.drop_rows(of_user).values()),
                targets,
            )
        )
        erased_count += sum(_erase_inferred(lake, feed, of_user) for feed in FEEDS)
    for table in _TABLES if lake.sql_tables else ():
        lake.spark.catalog.refreshTable(lake.sql_tables.name(table))
    return erased_count
