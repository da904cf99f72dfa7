"""A bucketed primary key index for large fact tables, used to check a batch without shuffling historical data.

The index has one partition per table write and batch month, named with a hash of its current data folders. A load
therefore adds a partition with its own keys, while a delete or key update produces new partitions for those it
affects. Partitions are never stale, and missing ones are built on demand. Files are sorted by key, so a lookup
reads only the Parquet pages that overlap the batch's key ranges.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import to_sql_literal
from tillhouse.operators.bloom import get_bloom_threshold_bytes, filter_by_keys
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.key_ranges import compute_covering_ranges, in_ranges
from tillhouse.operators.skew import estimate_size_bytes, lookup_join
from tillhouse.schema import BATCH_DATE, FACTS, Table
from tillhouse.sources.storage import Storage
from tillhouse.sources.warehouse import FOLDER, PART, Snapshot, parse_partition_path

# Session config for a new index's bucket count. Defaults to the number of shuffle partitions, or more for a large
# table. Changing it builds a new index, which is useful when a table has outgrown its current one.
KEY_BUCKETS = "spark.tillhouse.keyBuckets"
_TABLE_BYTES_PER_BUCKET = 16 * 1024 * 1024
# Up to this many batch bytes per bucket, use an in-memory hash join to avoid sorting the stored keys.
_MAX_HASHED_BYTES = 16 * 1024 * 1024


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:32]


class KeyIndex:
    """An index of the primary keys of `table` in `snapshot`, for checking a batch of at most `batch_bytes`.

    A new index gets enough buckets for a table of `table_bytes`. An existing index keeps its bucket count.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        table: Table,
        batch_bytes: float = math.inf,
        table_bytes: int = 0,
    ):
        self.snapshot = snapshot
        self.table = table
        self.spark = snapshot.spark
        self.batch_bytes = batch_bytes
        self._storage = Storage(self.spark, snapshot.root)
        self._home = f"{self._storage.absolute(snapshot.root)}/key_index"
        existing = [
            int(name) for name in self._storage.names(f"{self._home}/{table.name}")
        ]
        min_count = math.ceil(table_bytes / _TABLE_BYTES_PER_BUCKET)
        default_count = max(
            existing,
            default=max(
                min_count, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )
        self.exists, self.buckets = bool(existing), int(
            self.spark.conf.get(KEY_BUCKETS, str(default_count))
        )
        self.path = f"{self._home}/{table.name}/{self.buckets}"
        self._namespace = f"tillhouse_keys_{_digest(self._home)}"
        self._name = f"{self._namespace}.{table.name}_{self.buckets}"

    def update(self) -> list[str]:
        """Build any missing index partitions in a single job and return the names of all current partitions."""
        self._declare()
        partitions = self._partitions()
        completed = set(self._storage.names(f"{self.path}/_done"))
        if missing := {
            name: folders
            for name, folders in partitions.items()
            if name not in completed
        }:
            mapping = [
                (folder, name)
                for name, folders in missing.items()
                for folder in folders
            ]
            df = self.snapshot.filed(self.table, [folder for folder, _ in mapping])
            joined_df = lookup_join(
                df,
                create_dataframe(
                    self.spark, f"{FOLDER} string, {PART} string", mapping
                ),
                FOLDER,
            )
            keys_df = joined_df.select(self.table.key, PART).repartition(
                self.buckets, self.table.key
            )
            keys_df.write.insertInto(self._name, overwrite=True)
            for name in missing:
                self._storage.publish_text(f"{self.path}/_done/{name}", "")
        return list(partitions)

    def keys(self) -> DataFrame:
        """Return a bucketed scan of the current keys."""
        return self._entries().select(self.table.key)

    def keys_near(self, batch: DataFrame) -> DataFrame:
        """Return `keys`, possibly pruned to the key ranges of `batch`. The filter is pushed down to the scan."""
        return self._entries_near(batch).select(self.table.key)

    def keys_among(self, batch: DataFrame) -> DataFrame:
        """Return the `keys` found in `batch`, assuming few rows per key. Only the batch's keys are shuffled."""
        return self.keys_near(batch).join(
            self.aligned(batch.select(self.table.key)), self.table.key, "left_semi"
        )

    def matches(self, batch: DataFrame) -> DataFrame:
        """Return the keys of `batch` that already exist, each with its index partition."""
        batch_keys_df = batch.select(self.table.key).distinct()
        return self.aligned(batch_keys_df).join(
            self._entries_near(batch), self.table.key
        )

    def folders_holding(self, batch: DataFrame) -> list[str]:
        """Return the folders that may contain a key of `batch`: every folder of each matching index partition."""
        partitions = self._partitions()
        matched_df = self.matches(batch).select(PART).distinct()
        return [
            folder
            for (name,) in sorted(matched_df.collect())
            for folder in partitions[name]
        ]

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the index's buckets, so a join with `keys` does not shuffle the index."""
        fits_in_memory = self.batch_bytes <= self.buckets * _MAX_HASHED_BYTES
        return rows.repartition(self.buckets, self.table.key).hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )

    def _entries(self) -> DataFrame:
        if current_partitions := self.update():
            partition_specs = " ".join(
                f"PARTITION ({PART} = '{name}')" for name in current_partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
        return self.spark.table(self._name).filter(F.col(PART).isin(current_partitions))

    def _entries_near(self, batch: DataFrame) -> DataFrame:
        """Prune by key range only if `batch` is smaller than the index, as computing its ranges takes two passes."""
        index_df = self._entries()
        if self.batch_bytes >= estimate_size_bytes(index_df):
            return index_df
        return index_df.filter(
            in_ranges(self.table.key, compute_covering_ranges(batch, self.table.key))
        )

    def _partitions(self) -> dict[str, list[str]]:
        groups = defaultdict(list)
        root = self.snapshot.root
        for folder in self.snapshot.folders(self.table):
            part_values = parse_partition_path(folder)[1]
            groups[
                part_values.get(PART, folder),
                part_values.get(BATCH_DATE, "").rpartition("-")[0],
            ].append(folder)
        return {
            _digest(*sorted(path.removeprefix(root) for path in folders)): folders
            for folders in groups.values()
        }

    def _declare(self) -> None:
        """Register the index table. Spark reads bucketing metadata only from the catalog, which may start out empty."""
        key = self.table.key
        key_type = self.table.fields[0].type
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {to_sql_literal(self._home)}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({key} {key_type}, {PART} string)
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({PART})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION {to_sql_literal(self.path)}"""
        )


def get_key_lookup(
    snapshot: Snapshot, table: Table, batch_bytes: float = math.inf
) -> KeyIndex | DataFrame:
    """Return the table's index for key lookups, or the table itself if it is too small to need one."""
    index = KeyIndex(snapshot, table, batch_bytes)
    if index.exists:
        return index
    size = estimate_size_bytes(df := snapshot.read(table))
    return (
        df
        if size <= get_bloom_threshold_bytes(snapshot.spark)
        else KeyIndex(snapshot, table, batch_bytes, size)
    )


def _get_usable_index(
    snapshot: Snapshot, table: Table, batch: DataFrame
) -> KeyIndex | None:
    """Return the table's index if it exists and `batch` has a key column with the same name and type."""
    if table not in FACTS or (table.key, table.types[table.key]) not in batch.dtypes:
        return None
    index = KeyIndex(snapshot, table, estimate_size_bytes(batch.select(table.key)))
    return index if index.exists else None


def read_pruned_by_index(
    snapshot: Snapshot, table: Table, batch: DataFrame
) -> DataFrame:
    """Read via `Snapshot.filed`, using the index, if any, to avoid listing folders with no keys from `batch`."""
    index = _get_usable_index(snapshot, table, batch)
    return snapshot.filed(table, index.folders_holding(batch) if index else None)


def find_existing_keys(snapshot: Snapshot, table: Table, batch: DataFrame) -> DataFrame:
    """Return the keys of `batch` that already exist in the table, using its index if available."""
    index = _get_usable_index(snapshot, table, batch)
    matched_df = (
        index.matches(batch)
        if index
        else filter_by_keys(snapshot.read(table), batch, [table.key])
    )
    return matched_df.select(table.key)


def update_key_indexes(snapshot: Snapshot) -> None:
    """Update existing indexes eagerly, so each transaction incurs the cost of indexing its own keys."""
    for index in (KeyIndex(snapshot, table) for table in FACTS):
        if index.exists:
            index.update()
