"""Spend metrics over time windows around each transaction or voucher redemption.

Each window total is the difference of two running totals. This needs a single sort, whereas a range join or
sliding window frame would repeatedly rescan the transactions of high-volume users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_total
from tillhouse.functions.text import is_used
from tillhouse.functions.times import hours
from tillhouse.operators.timeline import (
    as_of_join,
    find_combined_hot_keys,
    latest,
    total,
)

_TIME_COLUMN = "transactiontime"


def _aggregate_by_user_and_time(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("userid", _TIME_COLUMN).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid")
    )


def compute_rolling_spend(transactions: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return each transaction with its user's rolling count, rolling spend and previous transaction time.

    For a transaction at time t, the window is (t - `window_hours`, t], which includes all transactions at t.
    """
    event_time = F.col(_TIME_COLUMN)
    payment_count = F.col("payments")
    paid_amount = F.col("paid")
    add_event = F.struct(
        event_time, payment_count, paid_amount, event_time.alias("made_at")
    )
    retract_event = F.struct(
        (event_time + hours(window_hours)).alias(_TIME_COLUMN),
        (-payment_count).alias("payments"),
        (-paid_amount).alias("paid"),
        F.lit(None).alias("made_at"),
    )
    count_column = f"count_{window_hours}h"
    amount_column = f"amount_{window_hours}h"
    measures = {
        count_column: total(payment_count),
        amount_column: total(paid_amount),
        "previous_time": latest(F.col("made_at"), strict=True),
    }
    events = _aggregate_by_user_and_time(transactions).select(
        "userid", F.inline(F.array(add_event, retract_event))
    )
    transaction_times = transactions.select("transid", "userid", _TIME_COLUMN)
    rolling_totals = as_of_join(
        transaction_times,
        events,
        "userid",
        _TIME_COLUMN,
        find_combined_hot_keys("userid", transactions),
        **measures,
    )
    return rolling_totals.withColumn(amount_column, cast_total(F.col(amount_column)))


def compute_spend_around_vouchers(
    promotions: DataFrame, transactions: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Compute the user's transaction count and spend in the `window_hours` before and after each redemption.

    Transactions at the exact redemption time fall in the after window.
    """
    voucher_keys = ["vouchercode", "userid", "campaignid"]
    redemptions = promotions.filter(is_used(F.col("status")))
    boundary_offsets = {"start": -window_hours, "use": 0, "end": window_hours}
    boundaries = [
        F.struct(
            F.lit(boundary).alias("edge"),
            (F.col("promotime") + hours(offset)).alias(_TIME_COLUMN),
        )
        for boundary, offset in boundary_offsets.items()
    ]
    running_totals = as_of_join(
        redemptions.select(*voucher_keys, F.inline(F.array(*boundaries))),
        _aggregate_by_user_and_time(transactions),
        "userid",
        _TIME_COLUMN,
        find_combined_hot_keys("userid", redemptions, transactions),
        payments=total(F.col("payments"), strict=True),
        paid=total(F.col("paid"), strict=True),
    )

    def sum_between(start: str, end: str, measure: str) -> Column:
        value = F.coalesce(measure, F.lit(0))
        return F.sum(
            F.when(F.col("edge") == end, value).when(F.col("edge") == start, -value)
        )

    return running_totals.groupBy(*voucher_keys).agg(
        sum_between("start", "use", "payments").alias("count_before"),
        cast_total(sum_between("start", "use", "paid")).alias("amount_before"),
        sum_between("use", "end", "payments").alias("count_after"),
        cast_total(sum_between("use", "end", "paid")).alias("amount_after"),
    )
