"""Date-partitioned Parquet tables written with dynamic partition overwrite."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.schema import BATCH_DATE
from tillhouse.sources.partitions import RowMarker, PartitionedTable
from tillhouse.sources.storage import NULL_PARTITION, Storage

_METADATA_FILE = "_note.json"


class DatePartitionedTable:
    """A table at `path` with the schema `ddl`, partitioned by the date column `partition_col`.

    Rows appended to a partition later are stored separately in `<path>.later`, partitioned by date and delivery.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_col: str = BATCH_DATE
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.day = partition_col
        self._storage = Storage(spark, path)
        self._first = PartitionedTable(spark, path, ddl, [partition_col])
        self._later = PartitionedTable(
            spark, f"{path}.later", ddl, [partition_col, "delivery"]
        )

    def folder(self, day: date | None) -> str:
        return f"{self.path}/{self._name(day)}"

    def has(self, day: date) -> bool:
        return self._storage.exists(self.folder(day))

    def days(self) -> list[date | None]:
        """List the dates of all partitions, including empty ones. None represents the null partition."""
        prefix = f"{self.day}="
        values = [
            name.removeprefix(prefix)
            for name in self._storage.names(self.path)
            if name.startswith(prefix)
        ]
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read all partitions, or only `days` without listing the rest. A missing partition reads as empty, with the table schema."""
        partitions = [""] if days is None else list(map(self._name, days))
        appended_dfs = (
            [self._later.read(partitions)]
            if self._storage.exists(self._later.path)
            else []
        )
        return union_by_name([self._first.read(partitions), *appended_dfs])

    def read_deliveries(
        self,
        initial_days: Collection[date],
        late_deliveries: Collection[tuple[date, str]],
    ) -> DataFrame:
        """Read only the initial deliveries of `initial_days`, plus `late_deliveries` given as (date, name) pairs."""
        appended_dfs = (
            [
                self._later.read(
                    [
                        f"{self._name(day)}/delivery={name}"
                        for day, name in late_deliveries
                    ]
                )
            ]
            if late_deliveries
            else []
        )
        return union_by_name(
            [self._first.read(list(map(self._name, initial_days))), *appended_dfs]
        )

    def add(
        self, df: DataFrame, deliveries: Mapping[date, str], *, regroup: bool = True
    ) -> None:
        """Append rows under the delivery name mapped to their date. Adding the same delivery again overwrites it."""
        delivery_by_date = F.create_map(
            *[F.lit(item) for pair in deliveries.items() for item in pair]
        )
        output_df = df.hint("rebalance", self.day) if regroup else df
        self._later.write(
            output_df.withColumn("delivery", delivery_by_date[F.col(self.day)])
        )

    def annotate(self, day: date, metadata: Mapping) -> None:
        """Add a small metadata file to a newly written partition. Overwriting the partition removes it."""
        self._storage.publish_text(
            f"{self.folder(day)}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def note(self, day: date) -> dict:
        path = f"{self.folder(day)}/{_METADATA_FILE}"
        return (
            json.loads(self._storage.read_text(path))
            if self._storage.exists(path)
            else {}
        )

    def write(
        self, df: DataFrame, days: Collection[date | None] = (), *, regroup: bool = True
    ) -> None:
        """Overwrite each partition present in `df`, and truncate any partition in `days` that receives no rows.

        `regroup` rebalances rows by date to avoid small files while splitting large partitions across tasks.
        Disable it if each task already holds only a few dates, as after a scan of date-partitioned files.
        """
        observation = Observation()
        partition_value = F.coalesce(
            F.col(self.day).cast("string"), F.lit(NULL_PARTITION)
        )
        output_df = df.hint("rebalance", self.day) if regroup else df
        self._first.write(
            output_df.observe(observation, F.collect_set(partition_value).alias("days"))
        )

        # Dynamic partition overwrite skips partitions that receive no rows, so truncate them explicitly.
        has_late_deliveries = self._storage.exists(self._later.path)
        written_days = (
            set(observation.get["days"]) if days or has_late_deliveries else set()
        )
        empty_df = df.drop(self.day).limit(0)
        for partition_path in (
            self.folder(day)
            for day in days
            if str(day or NULL_PARTITION) not in written_days
        ):
            if self._storage.names(partition_path):
                empty_df.write.mode("overwrite").parquet(partition_path)
            else:
                self._storage.make_folder(partition_path)
        for day in written_days | set(map(str, days)) if has_late_deliveries else ():
            for delivery in self._storage.names(
                partition_path := f"{self._later.path}/{self._name(day)}"
            ):
                empty_df.write.mode("overwrite").parquet(f"{partition_path}/{delivery}")

    def drop_rows(
        self, row_marker: RowMarker, days: Collection[date] | None = None
    ) -> dict[str, int]:
        """Apply `PartitionedTable.drop_rows` to every delivery of `days` (default: all), preserving partition metadata."""
        partitions = [""] if days is None else list(map(self._name, days))
        metadata_by_date = {
            day: metadata for day in days or self.days() if (metadata := self.note(day))
        }
        dropped_counts = self._first.drop_rows(row_marker, partitions)
        for day in (
            day for day in metadata_by_date if self._name(day) in dropped_counts
        ):
            self.annotate(
                day,
                metadata_by_date[day]
                | {
                    "dropped": metadata_by_date[day].get("dropped", 0)
                    + dropped_counts[self._name(day)]
                },
            )
        return dropped_counts | self._later.drop_rows(row_marker, partitions)

    def _name(self, day: date | str | None) -> str:
        return f"{self.day}={day or NULL_PARTITION}"
