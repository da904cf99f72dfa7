"""Partitioned Parquet tables whose partitions can be overwritten independently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_dataframe, named
from tillhouse.sources.storage import NULL_PARTITION, Storage, escape_glob

DELETE_FLAG = "_unwanted"
# A transform that adds the `DELETE_FLAG` column to a DataFrame.
RowMarker = Callable[[DataFrame], DataFrame]


class PartitionedTable:
    """A table at `path`, partitioned by `partition_cols`. Partition columns missing from `ddl` are read as strings."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_cols: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.levels = partition_cols

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names

    def read(self, partitions: Collection[str] = ("",)) -> DataFrame:
        """Read the given relative partition paths (all by default) without listing others. Skips missing paths."""
        return self._with_levels(partitions).select(*map(named, self._columns))

    def write(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Spark replaces them only after all have been written."""
        writer = df.write.partitionBy(*self.levels).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def drop_rows(
        self, mark_rows: RowMarker, partitions: Collection[str] = ("",)
    ) -> dict[str, int]:
        """Delete rows marked with `DELETE_FLAG` by rewriting their partitions. Return deleted counts per partition."""
        if not self._storage.exists(self.path):
            return {}
        path_segments = [
            F.expr(f"'{column}=' || nvl(string({column}), '{NULL_PARTITION}')")
            for column in self.levels
        ]
        by_partition = mark_rows(self._with_levels(partitions)).groupBy(
            F.concat_ws("/", *path_segments).alias("name")
        )
        stats_df = by_partition.agg(
            F.count_if(DELETE_FLAG).alias("lost"),
            F.bool_and(DELETE_FLAG).alias("emptied"),
        )
        affected_partitions = stats_df.filter("lost > 0").collect()
        if paths_to_rewrite := [
            partition.name for partition in affected_partitions if not partition.emptied
        ]:
            self.write(
                mark_rows(self._with_levels(paths_to_rewrite))
                .filter(~F.col(DELETE_FLAG))
                .drop(DELETE_FLAG)
            )
        for name in (
            partition.name for partition in affected_partitions if partition.emptied
        ):
            self._with_levels([]).drop(*self.levels).write.mode("overwrite").parquet(
                f"{self.path}/{name}"
            )
        return {partition.name: partition.lost for partition in affected_partitions}

    def _with_levels(self, partitions: Collection[str]) -> DataFrame:
        paths = [
            escape_glob(path)
            for name in partitions
            if self._storage.exists(path := f"{self.path}/{name}")
        ]
        ddl = ", ".join(
            [
                self.ddl,
                *[
                    f"{column} string"
                    for column in self.levels
                    if column not in self._columns
                ],
            ]
        )
        if not paths:
            return create_dataframe(self.spark, ddl)
        return self.spark.read.schema(ddl).option("basePath", self.path).parquet(*paths)
