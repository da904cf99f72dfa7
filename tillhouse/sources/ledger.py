"""Track which batches have been loaded.

The ledger stores individual dates rather than a high-water mark, so a late-arriving folder is just another pending
date. A batch can have multiple deliveries, such as late files or corrections. The ledger holds per-batch totals,
`deliveries` holds per-delivery counts, and `loaded_files` records the file versions in each delivery.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import lru_cache
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import is_in_dates
from tillhouse.operators.frames import create_dataframe
from tillhouse.schema import BATCH_DATE, TIMESTAMP, Feed, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.raw_files import SourceFile
from tillhouse.sources.warehouse import WriteTransaction, Snapshot

LEDGER = Table.plain(
    "ledger",
    feed="string",
    batch_date="date",
    run_no="bigint",
    batch_no="bigint",
    rows_read="bigint",
    rows_valid="bigint",
    rows_written="bigint",
    loaded_at=TIMESTAMP,
)
DELIVERIES = Table.plain(
    "deliveries",
    feed="string",
    batch_date="date",
    delivery="string",
    run_no="bigint",
    file_count="bigint",
    rows_staged="bigint",
    rows_read="bigint",
    rows_valid="bigint",
    rows_written="bigint",
    rows_corrected="bigint",
    loaded_at=TIMESTAMP,
)
LOADED_FILES = Table.plain(
    "loaded_files",
    file_path="string",
    size="bigint",
    modified="bigint",
    feed="string",
    batch_date="date",
    delivery="string",
    run_no="bigint",
)
FIRST = "first"
MISSING = "missing"
RENAMED = "renamed"

_MAX_FOLDERS = 32


@dataclass(frozen=True)
class Delivery:
    """Metadata for one delivery of a batch. Each `name` is loaded at most once per batch."""

    name: str = FIRST
    files: tuple[SourceFile, ...] = ()
    # Number of lines or rows rejected before the load.
    unreadable: int = 0
    rows_corrected: int = 0
    # Number of staged rows, if known.
    staged: int | None = None


Deliveries = Mapping[Feed, Mapping[date, Delivery]]


class BatchCounts(NamedTuple):
    """Row counts from loading one batch."""

    rows_read: int = 0
    rows_valid: int = 0
    rows_written: int = 0


@lru_cache(maxsize=4)
def _entries(spark: SparkSession, *folders: str) -> tuple[Row, ...]:
    """Read the ledger entries. Table folders are immutable, so the result is cached across the steps of a run."""
    return (
        tuple(spark.read.schema(LEDGER.ddl).parquet(*folders).collect())
        if folders
        else ()
    )


def _diff_file_listing(
    listing_df: DataFrame, loaded_files_df: DataFrame, join_type: str
) -> DataFrame:
    file_version = F.struct("size", "modified")
    join_keys = ["file_path", "feed", BATCH_DATE]
    latest_df = loaded_files_df.groupBy(*join_keys).agg(
        F.max_by(file_version, "run_no").alias("loaded")
    )
    state = (
        F.when(F.isnull("loaded"), "new")
        .when(F.isnull("size"), MISSING)
        .when(F.col("size") > F.col("loaded.size"), "extended")
        .otherwise("replaced")
    )
    last_known_cols = {
        name: F.coalesce(name, f"loaded.{name}") for name in ("size", "modified")
    }
    changed_df = listing_df.join(latest_df, join_keys, join_type).filter(
        ~file_version.eqNullSafe(F.col("loaded"))
    )
    return (
        changed_df.withColumn("file_state", state)
        .withColumns(last_known_cols)
        .drop("loaded")
    )


def find_new_or_changed_files(listing_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the listed files that are new or whose size or modification time has changed since their last load.

    `file_state` is 'new' if the file was never loaded, 'extended' if it has grown, and 'replaced' otherwise.
    """
    return _diff_file_listing(listing_df, snapshot.read(LOADED_FILES), "left")


def reconcile_file_listing(
    listing_df: DataFrame, snapshot: Snapshot, feeds: Iterable[Feed]
) -> DataFrame:
    """Return new, changed and `MISSING` files, given a listing that covers all loaded dates of `feeds`.

    A new file with the same feed, date and size as a missing one is `RENAMED`. Modification times are ignored, as
    object stores rename by copying. This is a heuristic: compare its rows with those loaded instead of skipping it.
    """
    loaded_files_df = snapshot.read(LOADED_FILES).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    state = F.col("file_state")
    matches_missing_file = F.bool_or(state == MISSING).over(
        Window.partitionBy("feed", BATCH_DATE, "size")
    )
    inferred_state = F.when((state == "new") & matches_missing_file, RENAMED).otherwise(
        state
    )
    return _diff_file_listing(listing_df, loaded_files_df, "full").withColumn(
        "file_state", inferred_state
    )


class Ledger:
    """The ledger of a snapshot. With one entry per feed and date, it is small enough to hold in memory."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self.entries = list(_entries(snapshot.spark, *snapshot.folders(LEDGER)))

    def _of_days(self, table: Table, feed: Feed, dates: Collection[date]) -> list[Row]:
        if not (loaded := self.days(feed).intersection(dates)):
            return []
        return (
            self._snapshot.read(table)
            .filter((F.col("feed") == feed.name) & is_in_dates(BATCH_DATE, loaded))
            .collect()
        )

    def done(self, feed: Feed, deliveries: Mapping[date, Delivery]) -> set[date]:
        """Return the dates whose given delivery (the first, by default) has already been loaded."""
        follow_ups = {
            day: delivery.name
            for day, delivery in deliveries.items()
            if delivery.name != FIRST
        }
        loaded_names = self.delivery_names(feed, follow_ups)
        return {
            day
            for day in self.days(feed)
            if day not in follow_ups or follow_ups[day] in loaded_names[day]
        }

    def delivery_names(
        self, feed: Feed, dates: Collection[date]
    ) -> dict[date, list[str]]:
        """Return the delivery names for each of `dates`, in load order."""
        names_by_date = {day: [] for day in dates}
        for row in sorted(
            self._of_days(DELIVERIES, feed, dates), key=lambda row: row.run_no
        ):
            names_by_date[row.batch_date].append(row.delivery)
        return names_by_date

    def files(
        self, feed: Feed, dates: Collection[date]
    ) -> dict[date, dict[str, set[SourceFile]]]:
        """Return the loaded files for each of `dates`, grouped by delivery."""
        files_by_date = {day: defaultdict(set) for day in dates}
        for row in self._of_days(LOADED_FILES, feed, dates):
            files_by_date[row.batch_date][row.delivery].add(
                SourceFile(row.file_path, row.size, row.modified)
            )
        return files_by_date

    def days(self, feed: Feed) -> set[date]:
        return {entry.batch_date for entry in self.entries if entry.feed == feed.name}

    def pending(self, feed: Feed, available_dates: Iterable[date]) -> list[date]:
        """Return the available dates that have not been loaded yet, in ascending order."""
        return sorted(set(available_dates) - self.days(feed))

    def record(
        self,
        txn: WriteTransaction,
        batches: Mapping[Feed, Mapping[date, BatchCounts]],
        load_time: datetime,
        run_no: int | None = None,
        deliveries: Deliveries | None = None,
    ) -> None:
        """Record new batches in date order and increment the counts of existing ones. `batch_no` is a per-feed sequence.

        A run loads one batch per feed, so backfilled batches get consecutive run numbers as if loaded separately,
        unless `run_no` is given.
        """
        last_run_no = txn.notes.get("runs") or max(
            (entry.run_no for entry in self.entries), default=0
        )
        entries = {
            (entry.feed, entry.batch_date): entry.asDict() for entry in self.entries
        }
        delivery_rows, files = [], []
        for feed, counts_by_date in batches.items():
            batch_nos = count(len(self.days(feed)) + 1)
            for offset, day in enumerate(sorted(counts_by_date), start=1):
                run, delivery = run_no or last_run_no + offset, (deliveries or {}).get(
                    feed, {}
                ).get(day, Delivery())
                if (feed.name, day) not in entries:
                    initial_values = (
                        feed.name,
                        day,
                        run,
                        next(batch_nos),
                        *BatchCounts(),
                        load_time,
                    )
                    entries[feed.name, day] = dict(
                        zip(LEDGER.columns, initial_values, strict=True)
                    )
                entry = entries[feed.name, day]
                entry |= {
                    name: entry[name] + delta
                    for name, delta in counts_by_date[day]._asdict().items()
                }
                delivery_key = (feed.name, day, delivery.name, run)
                metrics = (
                    len(delivery.files),
                    delivery.staged,
                    *counts_by_date[day],
                    delivery.rows_corrected,
                )
                delivery_rows.append((*delivery_key, *metrics, load_time))
                files += [(*file, *delivery_key) for file in delivery.files]
                txn.notes["runs"] = max(run, txn.notes.get("runs", 0))
        rows = {
            LEDGER: [entry.values() for entry in entries.values()],
            DELIVERIES: delivery_rows,
            LOADED_FILES: files,
        }

        def write_table(table: Table) -> None:
            write_fn = txn.replace if table == LEDGER else txn.append
            write_fn(
                table, create_dataframe(txn.spark, table.ddl, rows[table]).coalesce(1)
            )
            if len(txn.folders(table)) > _MAX_FOLDERS:
                txn.replace(table, txn.read(table).hint("rebalance"))

        run_concurrently(
            txn.spark,
            write_table,
            [table for table in rows if delivery_rows and rows[table]],
        )

    def next_run_no(self) -> int:
        return self._snapshot.notes.get("runs", 0) + 1
