"""Streaming jobs for voucher redemption counts and voucher-to-payment matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import is_used
from tillhouse.functions.times import day_of, hours, is_in_dates
from tillhouse.operators.bloom import filter_by_keys
from tillhouse.operators.codes import filter_by_lookup
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.operators.timeline import as_of_join, find_combined_hot_keys, upcoming
from tillhouse.schema import TIMESTAMP, Table
from tillhouse.sources.warehouse import WriteTransaction
from tillhouse.streaming.job import (
    EVENT_DATE,
    Partials,
    StreamJob,
    event_days,
    first_seen,
    remember,
)

_VOUCHER_KEY = ["campaignid", "vouchercode"]
_VOUCHER_SCHEMA = {"vouchercode": "string", "userid": "bigint", "promotime": TIMESTAMP}


def _get_earliest_redemptions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_VOUCHER_KEY).agg(F.min("promotime").alias("promotime"))


class Redemptions(StreamJob):
    """Maintain daily and cumulative redemption counts per campaign from the promotions stream.

    Each voucher is counted once, on its earliest redemption date. Late-arriving data can move it to an earlier date.
    """

    USES = Partials(
        Table.plain(
            "uses", campaignid="bigint", vouchercode="string", promotime=TIMESTAMP
        ),
        _get_earliest_redemptions,
    )
    DAYS = Table.plain(
        "days",
        campaignid="bigint",
        use_date="date",
        used_count="bigint",
        late_count="bigint",
        running_count="bigint",
    )

    def __init__(self, spark: SparkSession, path: str, campaigns: DataFrame):
        super().__init__(spark, path)
        self.campaigns = campaigns

    def absorb(self, txn: WriteTransaction, rows: DataFrame) -> None:
        redemptions = (
            rows.filter(is_used(F.col("status")))
            .select(*_VOUCHER_KEY, "promotime")
            .dropna()
        )
        candidates = _get_earliest_redemptions(
            filter_by_lookup(redemptions, self.campaigns, "campaignid")
        )
        history = txn.read(self.USES.table)
        existing = _get_earliest_redemptions(
            filter_by_keys(history, candidates, _VOUCHER_KEY)
        ).withColumnRenamed("promotime", "known")
        is_new_or_earlier = F.col("known").isNull() | (
            F.col("promotime") < F.col("known")
        )
        upserted = self.USES.upsert(
            txn,
            candidates.join(existing, _VOUCHER_KEY, "left").filter(is_new_or_earlier),
        )
        superseded = _get_earliest_redemptions(
            filter_by_keys(history, upserted, _VOUCHER_KEY)
        )

        changes = union_by_name(
            [
                upserted.withColumn("step", F.lit(1)),
                superseded.withColumn("step", F.lit(-1)),
            ]
        )
        count_deltas = lookup_join(
            changes, self.campaigns.select("campaignid", "expiredate"), "campaignid"
        ).select(
            "campaignid",
            day_of("promotime").alias("use_date"),
            F.col("step").alias("used_count"),
            F.when(F.col("promotime") > F.col("expiredate"), F.col("step"))
            .otherwise(0)
            .alias("late_count"),
        )
        # With one row per campaign and day, this table is small enough to overwrite on every micro-batch.
        daily_counts = (
            union_by_name([txn.read(self.DAYS), count_deltas])
            .groupBy("campaignid", "use_date")
            .agg(
                F.sum("used_count").alias("used_count"),
                F.sum("late_count").alias("late_count"),
            )
            .filter(F.col("used_count") > 0)
        )
        cumulative_window = Window.partitionBy("campaignid").orderBy("use_date")
        txn.replace(
            self.DAYS,
            daily_counts.withColumn(
                "running_count", F.sum("used_count").over(cumulative_window)
            ),
        )

    def result(self) -> DataFrame:
        return self.tables.read(self.DAYS)


def _payment_struct() -> Column:
    return F.when(F.col("transid").isNotNull(), F.struct("transactiontime", "transid"))


def _get_earliest_payments(rows: DataFrame) -> DataFrame:
    matches = rows.groupBy(*_VOUCHER_SCHEMA).agg(
        F.min(_payment_struct()).alias("payment")
    )
    return matches.select(
        *_VOUCHER_SCHEMA, "payment.transid", "payment.transactiontime"
    )


def match_first_payments(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Match each voucher to its user's first payment within 24 hours after `promotime`.

    Both bounds are inclusive. Payment columns are null for unmatched vouchers.
    """
    deduped_payments = payments.groupBy("userid", "transactiontime").agg(
        F.min("transid").alias("transid")
    )
    events = deduped_payments.select(
        "userid",
        F.col("transactiontime").alias("promotime"),
        _payment_struct().alias("payment"),
    )
    hot_keys = find_combined_hot_keys("userid", vouchers, payments)
    matched = as_of_join(
        vouchers.select(*_VOUCHER_SCHEMA),
        events,
        "userid",
        "promotime",
        hot_keys,
        next=upcoming(F.col("payment")),
    )
    payment_within_24h = F.when(
        F.col("next.transactiontime") <= F.col("promotime") + hours(24), F.col("next")
    )
    return matched.withColumn("next", payment_within_24h).select(
        *_VOUCHER_SCHEMA, "next.transid", "next.transactiontime"
    )


class FirstPayments(StreamJob):
    """Join the promotions and transactions streams to find the first payment after each voucher.

    Either stream may lag far behind the other, so new vouchers are matched against all payments
    received so far, and stored vouchers are matched against new payments.
    """

    VOUCHERS = Table.plain("vouchers", **_VOUCHER_SCHEMA, event_date="date")
    PAYMENTS = Table.plain(
        "payments",
        userid="bigint",
        transactiontime=TIMESTAMP,
        transid="string",
        event_date="date",
    )
    MATCHES = Partials(
        Table.plain(
            "matches", **_VOUCHER_SCHEMA, transid="string", transactiontime=TIMESTAMP
        ),
        _get_earliest_payments,
    )

    @staticmethod
    def both(promotions: DataFrame, transactions: DataFrame) -> DataFrame:
        """Union the two streams into the single input expected by `run`."""
        return union_by_name(
            [
                promotions.select(*_VOUCHER_SCHEMA),
                transactions.select("userid", "transactiontime", "transid"),
            ]
        )

    def absorb(self, txn: WriteTransaction, rows: DataFrame) -> None:
        is_first_batch = not txn.folders(self.VOUCHERS)
        stored_vouchers = txn.read(self.VOUCHERS)
        stored_payments = txn.read(self.PAYMENTS)
        batch_payments = rows.select(
            "userid",
            "transactiontime",
            "transid",
            day_of("transactiontime").alias(EVENT_DATE),
        )
        new_payments = remember(txn, self.PAYMENTS, batch_payments.dropna())
        batch_vouchers = rows.select(
            *_VOUCHER_SCHEMA, day_of("promotime").alias(EVENT_DATE)
        )
        new_vouchers = first_seen(txn, self.VOUCHERS, batch_vouchers.dropna())

        if is_first_batch:
            matches = match_first_payments(new_vouchers, new_payments)
        else:
            new_voucher_matches = match_first_payments(
                new_vouchers,
                union_by_name(
                    [new_payments, self._near(stored_payments, new_vouchers, days_on=1)]
                ),
            )
            stored_voucher_matches = match_first_payments(
                self._near(stored_vouchers, new_payments, days_on=-1), new_payments
            )
            matches = union_by_name(
                [new_voucher_matches, stored_voucher_matches.dropna(subset="transid")]
            )
        self.MATCHES.upsert(txn, matches)

    def result(self) -> DataFrame:
        return self.MATCHES.read(self.tables.snapshot())

    @staticmethod
    def _near(history: DataFrame, batch: DataFrame, days_on: int) -> DataFrame:
        """Filter `history` to the users in `batch`, on the batch's event dates or those dates offset by `days_on`."""
        event_dates = {
            day + timedelta(offset)
            for day in event_days(batch)
            for offset in (0, days_on)
        }
        candidates = history.filter(is_in_dates(EVENT_DATE, event_dates))
        return skew_join(
            candidates, batch.select("userid").distinct(), "userid", "left_semi"
        )
