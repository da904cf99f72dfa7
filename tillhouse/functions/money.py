"""Monetary amount helpers. Feeds use doubles; the warehouse uses decimals with two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import MONEY, TOTAL

# Smallest absolute value that overflows decimal(12,2) after rounding.
MAX_AMOUNT_EXCLUSIVE = 9999999999.995


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(amount) < float("inf")


def is_in_money_range(amount: Column) -> Column:
    return F.abs(amount) < MAX_AMOUNT_EXCLUSIVE


def to_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half away from zero (1.005 becomes 1.01). Return null on overflow."""
    return F.when(is_in_money_range(amount), amount.cast(MONEY))


def cast_total(amount: Column) -> Column:
    """Cast a summed amount to the `TOTAL` type used by reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)
