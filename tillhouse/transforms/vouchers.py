"""Normalise voucher codes, link vouchers to users and deduplicate records across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normal_form
from tillhouse.functions.times import day_of, epoch_micros
from tillhouse.schema import BATCH_DATE


def find_normalisable_codes(promotions: DataFrame) -> DataFrame:
    """Return codes that can be normalised without a collision, with the normalised code as `new_key`."""
    grouped = promotions.groupBy(normal_form(F.col("vouchercode")).alias("new_key"))
    code_counts = grouped.agg(
        F.count("*").alias("codes"), F.min("vouchercode").alias("vouchercode")
    )
    is_normalisable = (F.col("codes") == 1) & (F.col("vouchercode") != F.col("new_key"))
    return code_counts.filter(is_normalisable).select("vouchercode", "new_key")


def find_colliding_codes(promotions: DataFrame, normalised: DataFrame) -> DataFrame:
    """Return codes that cannot be normalised, with the `normal_form` they share with another code."""
    codes = promotions.select(
        "vouchercode", normal_form(F.col("vouchercode")).alias("normal_form")
    )
    return codes.filter(F.col("vouchercode") != F.col("normal_form")).join(
        normalised, "vouchercode", "left_anti"
    )


def link_latest_vouchers(users: DataFrame, promotions: DataFrame) -> DataFrame:
    """Fill each null `vouchercode` with the user's latest unassigned voucher, flagging filled rows as `linked`.

    Each promotion belongs to one user, so no code is assigned twice. Timestamp ties are broken by the smallest code.
    """
    unassigned = promotions.join(
        users.select("vouchercode").dropna().distinct(), "vouchercode", "left_anti"
    )
    latest_first = F.struct(
        (-epoch_micros(F.col("promotime"))).alias("age"), "vouchercode"
    )
    candidates = unassigned.groupBy("userid").agg(
        F.min(latest_first)["vouchercode"].alias("offer")
    )
    column_updates = {
        "vouchercode": F.coalesce("vouchercode", "offer"),
        "linked": F.col("vouchercode").isNull() & F.col("offer").isNotNull(),
    }
    return (
        users.join(candidates, "userid", "left")
        .withColumns(column_updates)
        .drop("offer")
    )


def deduplicate_across_batches(df: DataFrame, event_time_column: str) -> DataFrame:
    """Deduplicate records across batches, adding `event_date`, first and last batch dates and a delivery count."""
    grouped = df.groupBy(*[column for column in df.columns if column != BATCH_DATE])
    return grouped.agg(
        day_of(event_time_column).alias("event_date"),
        F.min(BATCH_DATE).alias("first_batch"),
        F.max(BATCH_DATE).alias("last_batch"),
        F.count("*").alias("deliveries"),
    )
