"""The two data folder layouts: a lake maintained by the jobs, and a flat export of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import BATCH_DATE, SOURCE_LINES, Feed, Table
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.deliveries import SourceFolder
from tillhouse.sources.feed_files import REJECTED_LINES
from tillhouse.sources.key_index import KeyIndex, update_key_indexes
from tillhouse.sources.partitions import PartitionedTable
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.sql_tables import SqlTables
from tillhouse.sources.storage import Storage
from tillhouse.sources.text import extract_file_headers
from tillhouse.sources.warehouse import Warehouse

MICRO_BATCH = "micro_batch"


class Lake:
    """All job inputs and outputs, stored under a single root.

        source/                    delivered files, unless `source` specifies another folder
        staging/<feed>/            typed, unvalidated rows, partitioned by batch_date
        delivered/<feed>/          hashes of the loaded rows for restaged dates
        quarantine/lines/<feed>/   lines that could not be parsed
        quarantine/rows/<feed>/    rows rejected by the warehouse
        quarantine/<job>/          records rejected by an inferred-schema load, a replay or a database copy
        reports/<name>/            job reports for manual review
        streams/<name>/            each stream's checkpoint and tables
        warehouse/                 the validated tables, their key indexes and the ledger

    If `namespace` is set, the tables are also registered in that database of the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        namespace: str | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.source = SourceFolder(spark, (source or f"{self.root}/source").rstrip("/"))
        self.sql_tables = (
            SqlTables(spark, f"{self.root}/warehouse", namespace) if namespace else None
        )
        commit_hooks = [self.sql_tables.follow] if namespace else []
        self.warehouse = Warehouse(
            spark, f"{self.root}/warehouse", [*commit_hooks, update_key_indexes]
        )

    def staging(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/staging/{feed.name}", feed.staged.ddl
        )

    def rejected_lines(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/quarantine/lines/{feed.name}", REJECTED_LINES.ddl
        )

    def refused_rows(self, feed: Feed) -> DatePartitionedTable:
        ddl = f"{feed.staged.ddl}, copies bigint, reason string"
        return DatePartitionedTable(
            self.spark, f"{self.root}/quarantine/rows/{feed.name}", ddl
        )

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def stream_path(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def streams(self) -> list[str]:
        return Storage(self.spark, self.root).names(self.stream_path(""))

    def streamed(self, feed: Feed, stream: str) -> PartitionedTable:
        """Return the stream's staging table for `feed`, which includes each row's source file path."""
        path = f"{self.stream_path(stream)}/staged/{feed.name}"
        ddl = f"{feed.staged.ddl}, file_path string"
        return PartitionedTable(self.spark, path, ddl, (BATCH_DATE, MICRO_BATCH))

    def location(self, feed: Feed) -> str:
        return self.staging(feed).path

    def folders(self, table: Table) -> list[str]:
        return self.warehouse.snapshot().folders(table)

    def table(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def keys(self, table: Table) -> KeyIndex | DataFrame:
        """Return the key lookup used by reports: the index if it exists, otherwise the table."""
        index = KeyIndex(self.warehouse.snapshot(), table)
        return index if index.exists else self.table(table)

    def feed(self, feed: Feed) -> DataFrame:
        return self.staging(feed).read()

    def files(self) -> DataFrame:
        return self.source.files()

    def headers(self) -> DataFrame:
        with self.source.read([""]) as text_files:
            return materialize(
                text_files.files.select("file_path", "header").distinct()
            )

    def lines(self) -> DataFrame:
        with self.source.read([""]) as text_files:
            return materialize(text_files.lines().select(*SOURCE_LINES.columns))


class Export:
    """A folder with one `<name>.parquet` per table and staged feed, plus the source files' raw lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def location(self, feed: Feed) -> str:
        return self.folders(feed.staged)[0]

    def folders(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]

    def table(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl)
            .parquet(*self.folders(table))
            .select(*table.columns)
        )

    def keys(self, table: Table) -> DataFrame:
        return self.table(table)

    def feed(self, feed: Feed) -> DataFrame:
        return self.table(feed.staged)

    def files(self) -> DataFrame:
        return self.lines().select("file_path").distinct()

    def headers(self) -> DataFrame:
        return extract_file_headers(self.lines())

    def lines(self) -> DataFrame:
        return self.table(SOURCE_LINES)


def open_data(spark: SparkSession, folder: str) -> Lake | Export:
    """Open `folder` as a lake if it has a warehouse, otherwise as an export."""
    is_lake = Storage(spark, folder).exists(f"{folder}/warehouse/_commits")
    return Lake(spark, folder) if is_lake else Export(spark, folder)


def create_trial_lake(data: Lake | Export, *tables: Table) -> Lake:
    """Create a lake in scratch space with shallow clones of `tables` from `data`.

    Jobs can write to the new lake without modifying `data`.
    """
    lake = Lake(data.spark, new_scratch_path(data.spark, "trial"))
    with lake.warehouse.change() as txn:
        for table in tables:
            txn.attach(table, data.folders(table))
    return lake
