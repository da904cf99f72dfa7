"""Register warehouse tables in the session catalog so that they can be queried with SQL.

They are external Parquet tables whose partitions point to the warehouse's current folders, so no data is copied.
Each table also exposes its partition columns: `part` and, where applicable, `batch_date` or `slice`.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import to_sql_literal
from tillhouse.schema import (
    BATCH_DATE,
    CAMPAIGNS,
    MERCHANTS,
    PROFILE_LEVELS,
    PROMOTIONS,
    SLICE,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
    Table,
)
from tillhouse.sources.storage import NULL_PARTITION, Storage
from tillhouse.sources.warehouse import PART, Snapshot, parse_partition_path

# Parent tables are listed before the tables that reference them.
SQL_NAMES = {
    MERCHANTS: "merchants",
    PROFILE_LEVELS: "profile",
    TRANS_TYPES: "type",
    CAMPAIGNS: "campaign",
    PROMOTIONS: "promotions",
    USERS: "users",
    TRANSACTIONS: "transactions",
}

_OWNER_PROPERTY = "tillhouse.warehouse"
_SQL_INSERT_PREFIX = "sql-"
_NOW_IN_UTC = (
    "timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
)
# Each INSERT statement writes to its own `part` partition, named after the statement's timestamp.
_PARTITION_COLUMNS = {
    PART: f"string DEFAULT concat('{_SQL_INSERT_PREFIX}', string(unix_micros(now())))",
    BATCH_DATE: f"date DEFAULT date({_NOW_IN_UTC})",
    SLICE: "bigint DEFAULT 0",
}

log = logging.getLogger(__name__)


def _to_partition_spec(partition: str) -> str:
    """Convert a partition path such as `part=1/slice=0` to a SQL PARTITION clause."""
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{name} = {'NULL' if value == NULL_PARTITION else to_sql_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


class SqlTables:
    """Manages the catalog tables in database `namespace` for the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace is made of letters, digits and underscores, unlike {namespace!r}"
            )
        self.spark, self.namespace = spark, namespace
        self._storage = Storage(spark, root)
        self._root = self._storage.absolute(root)

    def name(self, table: Table) -> str:
        return f"{self.namespace}.{SQL_NAMES[table]}"

    def follow(self, snapshot: Snapshot) -> None:
        """Create any missing tables and sync catalog partitions with the snapshot. This is idempotent.

        An existing table with the same name is skipped unless this warehouse created it.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {to_sql_literal(f'{self._root}/sql')}"
        )
        for table in SQL_NAMES:
            self.spark.sql(self._definition(table))
            if self._is_own(table):
                self._point(table, snapshot.folders(table))
            else:
                log.warning(
                    "Left %s alone, because it belongs to something else",
                    self.name(table),
                )

    def inserted(self, table: Table) -> list[str]:
        """List the partitions added by INSERT statements, which are visible to SQL but not yet to the warehouse."""
        partitions = self._partitions(table) if self._is_own(table) else ()
        return sorted(
            partition
            for partition in partitions
            if partition.startswith(f"{PART}={_SQL_INSERT_PREFIX}")
        )

    def read(self, table: Table, partitions: Collection[str]) -> DataFrame:
        part_ids = [path.partition("/")[0].partition("=")[2] for path in partitions]
        return (
            self.spark.table(self.name(table))
            .filter(F.col(PART).isin(part_ids))
            .drop(PART, SLICE)
        )

    def release(self, table: Table, partitions: Collection[str]) -> None:
        """Drop partitions from the catalog. The table is external, so their files are not deleted."""
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(map(_to_partition_spec, partitions))}"
            )

    def _definition(self, table: Table) -> str:
        partition_cols = [PART, *filter(None, [table.filed_by])]
        default_clause = f" DEFAULT {_NOW_IN_UTC}"
        columns = [
            f"{field.name} {field.type}{default_clause * field.defaults_to_load_time}"
            for field in table.fields
        ]
        columns += [f"{name} {_PARTITION_COLUMNS[name]}" for name in partition_cols]
        return f"""CREATE TABLE IF NOT EXISTS {self.name(table)} ({", ".join(columns)})
            USING parquet PARTITIONED BY ({", ".join(partition_cols)}) LOCATION {to_sql_literal(f"{self._root}/{table.name}")}
            TBLPROPERTIES ('{_OWNER_PROPERTY}' = {to_sql_literal(self._root)})"""

    def _is_own(self, table: Table) -> bool:
        return (
            dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
            ).get(_OWNER_PROPERTY)
            == self._root
        )

    def _partitions(self, table: Table) -> set[str]:
        return {
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {self.name(table)}"
            ).collect()
        }

    def _point(self, table: Table, folders: Collection[str]) -> None:
        desired = {
            folder.removeprefix(parse_partition_path(folder)[0]).lstrip("/"): folder
            for folder in folders
        }
        if "" in desired:
            raise ValueError(
                f"SQL cannot read the attached folder {desired['']}; compact {table.name} first"
            )
        existing = self._partitions(table)
        self.release(
            table,
            [
                path
                for path in existing - desired.keys()
                if not path.startswith(f"{PART}={_SQL_INSERT_PREFIX}")
            ],
        )
        if missing := desired.keys() - existing:
            specs = (
                f"{_to_partition_spec(path)} LOCATION {to_sql_literal(self._storage.absolute(desired[path]))}"
                for path in missing
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {' '.join(specs)}"
            )
