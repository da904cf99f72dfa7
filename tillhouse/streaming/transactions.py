"""Streaming jobs that deduplicate new transactions and aggregate hourly volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_total, is_in_money_range, to_money
from tillhouse.functions.times import day_of, hour_start
from tillhouse.operators.bloom import sifted
from tillhouse.operators.constraints import mark_existing_keys, with_rejection_reason
from tillhouse.schema import (
    BATCH_DATE,
    TIMESTAMP,
    TOTAL,
    TRANS_FEED,
    TRANSACTIONS,
    Table,
)
from tillhouse.sources.lake import Export, Lake
from tillhouse.sources.warehouse import WriteTransaction
from tillhouse.streaming.job import (
    EVENT_DATE,
    Partials,
    StreamJob,
    accumulate,
    first_seen,
)

_STAGED_TRANSACTIONS = TRANS_FEED.staged


def _deduplication_order() -> Column:
    """Return the sort key for records with the same transid. The record with the smallest key is kept."""
    leading_cols = [
        BATCH_DATE,
        "transactiontime",
        "transstatus",
        "amount",
        "userid",
        "appid",
        "transtype",
    ]
    return F.struct(*leading_cols, F.col("pmcid").isNull().alias("no_pmcid"), "pmcid")


def _deduplicate_transactions(rows: DataFrame) -> DataFrame:
    deduplicated_df = rows.groupBy("transid").agg(
        F.min(_deduplication_order()).alias("first")
    )
    return deduplicated_df.select("transid", "first.*").select(
        *_STAGED_TRANSACTIONS.columns
    )


class NewTransactions(StreamJob):
    """Keeps the first valid record for each transid that is not already in the warehouse.

    Records are ranked by their values, so the result does not depend on arrival order.
    `data` provides the warehouse's transactions and types. Invalid rows are written to the `quarantine` table.
    """

    ACCEPTED = Partials(
        Table.plain("accepted", **_STAGED_TRANSACTIONS.types), _deduplicate_transactions
    )
    QUARANTINE = Table.plain(
        "quarantine", **_STAGED_TRANSACTIONS.types, reason="string"
    )

    def __init__(self, spark: SparkSession, path: str, data: Lake | Export):
        super().__init__(spark, path)
        self.data = data

    def absorb(self, write_txn: WriteTransaction, rows: DataFrame) -> None:
        checked_df = with_rejection_reason(rows, TRANSACTIONS, self.data.table)
        is_valid = F.col("reason").isNull()
        accumulate(
            write_txn,
            self.QUARANTINE,
            checked_df.filter(~is_valid),
            lambda df: df.hint("rebalance"),
        )

        candidates_df = _deduplicate_transactions(checked_df.filter(is_valid))
        new_df = mark_existing_keys(
            candidates_df, "transid", self.data.keys(TRANSACTIONS)
        ).filter(~F.col("held"))
        # Write a duplicate only if it takes precedence over the previously accepted record.
        accepted_df = sifted(
            write_txn.read(self.ACCEPTED.table), candidates_df, ["transid"]
        )
        best_accepted_df = accepted_df.groupBy("transid").agg(
            F.min(_deduplication_order()).alias("rival")
        )
        takes_precedence = F.col("rival").isNull() | (
            _deduplication_order() < F.col("rival")
        )
        self.ACCEPTED.upsert(
            write_txn,
            new_df.join(best_accepted_df, "transid", "left").filter(takes_precedence),
        )

    def result(self) -> DataFrame:
        return self.ACCEPTED.read(self.tables.snapshot()).withColumn(
            "amount", to_money(F.col("amount"))
        )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "transtype").agg(
        F.sum("transaction_count").alias("transaction_count"),
        cast_total(F.sum("total_amount")).alias("total_amount"),
    )


class HourlyVolume(StreamJob):
    """Aggregates transaction counts and amounts by hour and type. Duplicate rows are counted once."""

    SEEN = Table.plain(
        "seen",
        **{name: _STAGED_TRANSACTIONS.types[name] for name in TRANS_FEED.header},
        event_date="date",
    )
    VOLUME = Partials(
        Table.plain(
            "volume",
            hour_start=TIMESTAMP,
            transtype="bigint",
            transaction_count="bigint",
            total_amount=TOTAL,
        ),
        _aggregate_hourly,
    )

    def absorb(self, write_txn: WriteTransaction, rows: DataFrame) -> None:
        event_time = F.col("transactiontime")
        amount = F.col("amount")
        valid_df = rows.filter(
            event_time.isNotNull() & is_in_money_range(amount)
        ).withColumn(EVENT_DATE, day_of(event_time))
        increments_df = first_seen(write_txn, self.SEEN, valid_df).select(
            hour_start(event_time).alias("hour_start"),
            "transtype",
            F.lit(1).alias("transaction_count"),
            to_money(amount).alias("total_amount"),
        )
        self.VOLUME.upsert(write_txn, _aggregate_hourly(increments_df))

    def result(self) -> DataFrame:
        return self.VOLUME.read(self.tables.snapshot())
