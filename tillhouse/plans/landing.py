"""Landing zone: an incremental, unvalidated copy of each feed that stores every batch as received."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import is_in_dates
from tillhouse.operators.conform import current_load_time
from tillhouse.schema import BATCH_DATE, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.ledger import LEDGER, BatchCounts, Ledger
from tillhouse.sources.warehouse import Warehouse


class LandingZone:
    """One table per feed under `root`, with a ledger of the fully written batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._progress = Warehouse(spark, f"{root}/progress")

    def table(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{feed.name}", feed.staged.ddl
        )

    def ledger(self) -> DataFrame:
        return self._progress.read(LEDGER)

    def land(
        self,
        batches: Mapping[Feed, DataFrame],
        *,
        batches_per_feed: int | None = None,
        run_no: int | None = None,
    ) -> dict[Feed, dict[date, BatchCounts]]:
        """Write each feed's pending batches, earliest first, then record them in the ledger.

        Each write overwrites the batch's own partition, so a batch that an interrupted run wrote but did not
        record is rewritten without duplicates. A late-arriving batch is picked up by the next run.
        """
        ledger = Ledger(self._progress.snapshot())

        def write_feed(feed: Feed) -> dict[date, BatchCounts]:
            pending_df = batches[feed].filter(
                ~is_in_dates(BATCH_DATE, ledger.days(feed))
            )
            batch_sizes = dict(
                sorted(pending_df.groupBy(BATCH_DATE).count().collect())[
                    :batches_per_feed
                ]
            )
            if batch_sizes:
                self.table(feed).write(
                    pending_df.filter(is_in_dates(BATCH_DATE, batch_sizes)).select(
                        *feed.staged.columns
                    )
                )
            return {
                day: BatchCounts(size, size, size) for day, size in batch_sizes.items()
            }

        landed_counts = dict(
            zip(batches, run_concurrently(self.spark, write_feed, batches), strict=True)
        )
        self.record(ledger, landed_counts, run_no)
        return landed_counts

    def record(
        self,
        ledger: Ledger,
        landed_counts: Mapping[Feed, Mapping[date, BatchCounts]],
        run_no: int | None,
    ) -> None:
        with self._progress.change() as txn:
            ledger.record(txn, landed_counts, current_load_time(), run_no)
