"""Parquet tables with atomic multi-table commits.

A table is a set of plain Parquet folders. Each write creates a new `<table>/part=<id>` folder, partitioned by batch
date for promotions and transactions and by slice for users. A numbered manifest in `_commits` lists the current
folders, and readers use the highest version. A job that fails before committing therefore leaves every table
unchanged. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.frames import create_dataframe, union_by_name
from tillhouse.operators.skew import (
    estimate_size_bytes,
    spread,
    estimate_num_partitions,
)
from tillhouse.schema import BATCH_DATE, SLICE, Table
from tillhouse.sources.storage import NULL_PARTITION, Storage, escape_glob

PART = "part"
FOLDER = "_folder"

_PARTITION_PATH_PATTERN = rf"/{PART}=[0-9a-f]{{32}}(?:/\w+=[^/]+)?"
# A slice is the output of this many tasks (about 1 GB), so partitioning by slice needs no shuffle.
_TASKS_PER_SLICE = 8
_TASK_BYTES = 128 * 1024 * 1024
_MAX_TASKS = 2**31 - 1
# Up to this size, rewriting in a single task is faster than shuffling.
_SINGLE_TASK_BYTES = 1024 * 1024


def parse_partition_path(folder: str) -> tuple[str, dict[str, str]]:
    """Split a path into its table directory and partition values. Return `(folder, {})` for an external folder."""
    if match := re.fullmatch(f"(.*)({_PARTITION_PATH_PATTERN})", folder):
        return match[1], dict(segment.split("=") for segment in match[2].split("/")[1:])
    return folder, {}


class Snapshot:
    """The state of all tables as of one commit. `notes` holds small metadata values committed with the data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Sequence[str]],
        notes: Mapping,
    ):
        self.spark, self.root = spark, root
        self.tables = {name: list(folders) for name, folders in tables.items()}
        self.notes = dict(notes)

    def folders(self, table: Table) -> list[str]:
        return [self._resolve(folder) for folder in self.tables.get(table.name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame with its schema if it has no data."""
        folders = self.folders(table)
        return (
            self._scan(table.ddl, folders).select(*table.columns)
            if folders
            else create_dataframe(self.spark, table.ddl)
        )

    def filed(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read `folders` (default: all) with each row's source `FOLDER` and, where applicable, its batch date.

        The batch date is a partition column, so filtering or joining on it enables partition pruning.
        """
        is_date_partitioned = table.filed_by == BATCH_DATE
        ddl = table.ddl + f", {BATCH_DATE} date" * is_date_partitioned
        folders_by_base_path = defaultdict(list)
        scans = []
        for folder in self.folders(table) if folders is None else folders:
            folders_by_base_path[parse_partition_path(folder)[0]].append(folder)
        # Dynamic partition pruning applies to a union only if its first scan is partitioned.
        # Attached folders are unpartitioned and the oldest, so iterate in reverse.
        for base_path, paths in reversed(folders_by_base_path.items()):
            if paths == [base_path]:
                rows = _with_default_batch_date(
                    table, self._scan(table.ddl, paths).select(*table.columns)
                )
                partition_path = F.lit("")
            else:
                rows = self._scan(f"{ddl}, {PART} string", paths, basePath=base_path)
                partition_path = F.regexp_extract(
                    "_metadata.file_path", rf"({_PARTITION_PATH_PATTERN})/[^/]+\z", 1
                )
            folder = F.concat(F.lit(base_path), partition_path).alias(FOLDER)
            scans.append(
                rows.select(*table.columns, *[BATCH_DATE] * is_date_partitioned, folder)
            )
        return union_by_name(
            scans or [create_dataframe(self.spark, f"{ddl}, {FOLDER} string")]
        )

    def _scan(self, ddl: str, folders: Collection[str], **options: str) -> DataFrame:
        return (
            self.spark.read.schema(ddl)
            .options(**options)
            .parquet(*map(escape_glob, folders))
        )

    def _resolve(self, folder: str) -> str:
        """Resolve a manifest path. Managed folders are relative to the root so that the warehouse can be moved."""
        return f"{self.root}/{folder[2:]}" if folder.startswith("./") else folder


def _with_default_batch_date(table: Table, rows: DataFrame) -> DataFrame:
    """Derive the batch date from `modifieddate`, for fact rows that were loaded without one."""
    return (
        rows.withColumn(BATCH_DATE, day_of("modifieddate"))
        if table.filed_by == BATCH_DATE
        else rows
    )


def regrouped(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance `rows` to write few files per table partition while splitting large partitions across tasks."""
    return rows.hint("rebalance", *[BATCH_DATE] * (table.filed_by == BATCH_DATE))


class WriteTransaction(Snapshot):
    """A transaction on top of a snapshot. It reads its own writes, which are invisible to others until commit."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if table.name not in self.tables:
            folder = _new_part_path(table) + (
                f"/{table.filed_by}={NULL_PARTITION}" if table.filed_by else ""
            )
            create_dataframe(self.spark, table.ddl).write.parquet(self._resolve(folder))
            self.tables[table.name] = [folder]

    def attach(self, table: Table, folders: Sequence[str]) -> None:
        """Register external Parquet folders as the table's data, without copying or ever modifying them."""
        self.tables[table.name] = [
            Storage(self.spark, folder).absolute(folder) for folder in folders
        ]

    def append(self, table: Table, rows: DataFrame) -> list[str]:
        """Append rows, matching columns by name, and return the folders they were written to."""
        new_folders = self._write(table, rows)
        self.tables.setdefault(table.name, []).extend(new_folders)
        return [self._resolve(folder) for folder in new_folders]

    def appended(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and read them back from the written files."""
        return self.filed(table, self.append(table, rows)).select(*table.columns)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.tables[table.name] = self._write(table, rows)

    def rewrite(
        self,
        table: Table,
        folders: Collection[str],
        gone: DataFrame,
        rows: DataFrame,
        *,
        regroup: bool = False,
    ) -> None:
        """Rewrite `folders`, deleting the keys in `gone` and inserting `rows`. Other folders are left unchanged.

        Set `regroup` if each task's `rows` span many batch dates. They are then rebalanced, but never twice.
        """
        existing_df = self.filed(table, folders).drop(FOLDER)
        delete_keys_df = gone.select(table.key)
        is_date_partitioned = table.filed_by == BATCH_DATE
        if (
            not is_date_partitioned
            and (
                size_bytes := estimate_size_bytes(existing_df)
                + estimate_size_bytes(rows)
            )
            > _SINGLE_TASK_BYTES
        ):
            # Unless the keys are broadcast, the existing rows are shuffled into the same number of partitions.
            join_row_count = union_by_name(
                [existing_df.select(table.key), delete_keys_df]
            ).count()
            delete_keys_df = spread(
                delete_keys_df,
                estimate_num_partitions(self.spark, join_row_count),
                table.key,
            )
        retained_df = existing_df.join(delete_keys_df, table.key, "left_anti")
        merged_df = union_by_name([retained_df, rows])
        if not is_date_partitioned:
            # The shuffle boundary keeps the join and the computation of `rows` out of the few write tasks.
            merged_df = (
                regrouped(table, merged_df)
                if size_bytes > _SINGLE_TASK_BYTES
                else merged_df
            )
            # Coalesce so that repeated rewrites do not produce ever more, smaller files.
            merged_df = merged_df.coalesce(
                min(size_bytes // _TASK_BYTES + 1, _MAX_TASKS)
            )
        elif not all(parse_partition_path(folder)[1] for folder in folders):
            merged_df = regrouped(table, merged_df)
        elif regroup:
            merged_df = union_by_name([retained_df, regrouped(table, rows)])
        replaced = set(folders)
        unchanged = [
            folder
            for folder in self.tables.get(table.name, [])
            if self._resolve(folder) not in replaced
        ]
        self.tables[table.name] = unchanged + self._write(table, merged_df)

    def merge_latest(
        self, table: Table, count: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's latest `count` folders into one using `merge_fn`. Older folders are left unchanged."""
        latest_df = self._scan(table.ddl, self.folders(table)[-count:])
        self.tables[table.name][-count:] = self._write(table, merge_fn(latest_df))

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        part_path = _new_part_path(table)
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
        ]
        if not table.filed_by:
            rows.selectExpr(*cast_exprs).write.parquet(self._resolve(part_path))
            return [part_path]
        if table.filed_by == SLICE:
            rows = rows.withColumn(
                SLICE, F.expr(f"spark_partition_id() div {_TASKS_PER_SLICE}")
            )
        elif BATCH_DATE not in rows.columns:
            rows = regrouped(table, _with_default_batch_date(table, rows))
        rows.selectExpr(*cast_exprs, table.filed_by).write.partitionBy(
            table.filed_by
        ).parquet(self._resolve(part_path))
        return [
            f"{part_path}/{name}"
            for name in Storage(self.spark, self.root).names(self._resolve(part_path))
            if "=" in name
        ]


def _new_part_path(table: Table) -> str:
    return f"./{table.name}/{PART}={uuid4().hex}"


class Warehouse:
    """A set of versioned tables stored under `root`.

    `followers` are post-commit hooks that keep derived state, such as an index, in sync with the tables. Each receives
    the snapshot after every transaction and must be able to catch up from any earlier version, since a job may fail
    before the hooks run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        followers: Sequence[Callable[[Snapshot], None]] = (),
    ):
        self.spark = spark
        self.root = root
        self._followers = followers
        self._storage = Storage(spark, root)
        self._known_version = 0

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Streaming jobs create many commits, so the log is listed only once. Later calls just probe for newer versions.
        """
        version = self._known_version
        if not version:
            stems = (
                name.removesuffix(".json")
                for name in self._storage.names(f"{self.root}/_commits")
            )
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while self._storage.exists(self._commit_path(version + 1)):
            version += 1
        self._known_version = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.root, {}, {})
        manifest = json.loads(self._storage.read_text(self._commit_path(version)))
        return Snapshot(self.spark, self.root, manifest["tables"], manifest["notes"])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Open a write transaction and commit it unless the block raises. Fails on a concurrent commit."""
        version = self.version()
        base_snapshot = self.snapshot(version)
        write_txn = WriteTransaction(
            self.spark, self.root, base_snapshot.tables, base_snapshot.notes
        )
        yield write_txn
        if (write_txn.tables, write_txn.notes) != (
            base_snapshot.tables,
            base_snapshot.notes,
        ):
            manifest = json.dumps(
                {"tables": write_txn.tables, "notes": write_txn.notes}, indent=1
            )
            self._storage.publish_text(self._commit_path(version + 1), manifest)
        for hook in self._followers:
            hook(write_txn)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"
