"""User profiling and segmentation. All transaction statuses are included."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_total
from tillhouse.functions.times import day_of
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import compute_quantile_bounds, assign_quantile_bucket
from tillhouse.operators.skew import find_hot_keys, lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.transforms.users import deduplicate_level_records, build_validity_periods

NUM_SCORE_BANDS = 5


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _count_active_days(transactions: DataFrame) -> DataFrame:
    """Count active `days` per user and 64-day bucket, using a bitmap with one bit per day."""
    user_days = transactions.select(
        "userid", F.unix_date(day_of("transactiontime")).alias("day")
    )
    day_bitmap = F.bit_or(F.expr("shiftleft(1L, day & 63)"))
    bucket_counts = user_days.groupBy("userid", F.shiftright("day", 6)).agg(
        F.bit_count(day_bitmap).alias("days")
    )
    return bucket_counts.select("userid", "days")


def _aggregate_spending(transactions: DataFrame) -> DataFrame:
    """Compute each user's transaction count, total amount, first and last timestamps, and most-used app."""
    aggregations = [
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    time_columns = dict.fromkeys(["first_time", "last_time"], F.col("transactiontime"))
    by_app = (
        transactions.withColumns({"transactions": F.lit(1), **time_columns})
        .groupBy("userid", "appid")
        .agg(*aggregations)
    )
    # Bitwise NOT reverses the sort order, so ties resolve to the lowest appid.
    top_app = F.max(F.struct("transactions", F.bitwise_not("appid").alias("inverted")))
    return by_app.groupBy("userid").agg(
        *aggregations, F.bitwise_not(top_app["inverted"]).alias("top_appid")
    )


def summarize_user_activity(
    users: DataFrame, promotions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row of profile, spend and voucher metrics for each user found in any input.

    Sources are pre-aggregated separately, then unioned and aggregated to avoid a join. The final aggregation buffers
    only numbers and timestamps, so it can use a hash aggregate with one entry per user instead of sorting its input.
    """
    partial_aggregates = [
        users.select("userid", "profilelevel", F.lit(True).alias("profile")),
        promotions.groupBy("userid", "campaignid").agg(F.count("*").alias("vouchers")),
        _count_active_days(transactions),
        _aggregate_spending(transactions),
    ]
    return (
        union_by_name(partial_aggregates)
        .groupBy("userid")
        .agg(
            (F.count("profile") > 0).alias("has_profile"),
            F.max("profilelevel").alias("profilelevel"),
            _sum_or_zero("transactions").alias("transaction_count"),
            cast_total(F.sum("amount")).alias("total_amount"),
            _sum_or_zero("days").alias("active_days"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("top_appid").alias("top_appid"),
            _sum_or_zero("vouchers").alias("voucher_count"),
            F.count("campaignid").alias("campaign_count"),
        )
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value, by the share of users ranked lower."""
    user_metrics = materialize(
        transactions.groupBy("userid").agg(
            F.unix_date(day_of(F.max("transactiontime"))).alias("last_day"),
            F.count("*").alias("frequency"),
            cast_total(F.sum("amount")).alias("monetary"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    values = user_metrics.select(
        *[cast_total(F.col(column)).alias(score) for score, column in measures.items()]
    )
    bounds = dict(
        compute_quantile_bounds(
            values.unpivot([], list(measures), "score", "value"),
            "score",
            "value",
            NUM_SCORE_BANDS,
        ).collect()
    )
    latest_day = user_metrics.agg(F.max("last_day")).first()[0]
    scores = [
        assign_quantile_bucket(
            F.col(column),
            F.lit(bounds.get(score, [0] * (NUM_SCORE_BANDS - 1))),
            NUM_SCORE_BANDS,
        ).alias(score)
        for score, column in measures.items()
    ]
    recency = (
        (F.lit(latest_day) - F.col("last_day")).cast("bigint").alias("recency_days")
    )
    scored = user_metrics.select("userid", recency, "frequency", "monetary", *scores)
    return scored.withColumn("segment", F.concat_ws("", *measures))


def age_band(birthdate: Column, as_of: date) -> Column:
    """Return the age on `as_of` rounded down to a multiple of ten, or null if `birthdate` is after that date."""
    is_before_birthday = (
        F.month(birthdate) * 100 + F.day(birthdate) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - F.year(birthdate) - is_before_birthday.cast("int")
    return F.when(birthdate <= as_of, age - age % 10)


def compute_demographic_totals(
    users: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate user counts and spend over a cube of age band, gender and profile level.

    `grouped_by` identifies the grouping set, such as 'A-P', to distinguish subtotals from null dimension values.
    """
    dimensions = {"age_band": "A", "gender": "G", "profilelevel": "P"}
    user_spend = transactions.groupBy("userid").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    base_totals = (
        users.join(user_spend, "userid", "left")
        .groupBy(
            age_band(F.col("birthdate"), as_of).alias("age_band"),
            "gender",
            "profilelevel",
        )
        .agg(
            F.count("*").alias("users"),
            F.count("transactions").alias("active"),
            F.sum("transactions").alias("transactions"),
            F.sum("amount").alias("amount"),
        )
    )
    grouping_flags = [
        F.when(F.grouping(column) == 0, flag).otherwise("-")
        for column, flag in dimensions.items()
    ]
    totals = base_totals.cube(*dimensions).agg(
        F.concat(*grouping_flags).alias("grouped_by"),
        F.sum("users").alias("user_count"),
        F.sum("active").alias("active_users"),
        _sum_or_zero("transactions").alias("transaction_count"),
        cast_total(F.sum("amount")).alias("total_amount"),
    )
    return totals.select("grouped_by", *totals.drop("grouped_by").columns)


def count_tier_transitions(transactions: DataFrame) -> DataFrame:
    """Count month-over-month user transitions for each pair of spend tiers.

    Tiers 1 to 5 are spend quintiles of the month's transacting users; tier 0 means no transactions that month.
    """
    month = F.col("month_start")
    by_user_month = transactions.groupBy(
        "userid", F.trunc(day_of("transactiontime"), "month").alias("month_start")
    )
    monthly_spend = materialize(by_user_month.agg(F.sum("amount").alias("spend")))
    bounds = materialize(
        compute_quantile_bounds(monthly_spend, "month_start", "spend", NUM_SCORE_BANDS)
    )
    first_month, last_month = bounds.agg(F.min(month), F.max(month)).first()

    tier = assign_quantile_bucket(F.col("spend"), F.col("limits"), NUM_SCORE_BANDS)
    inactive_tier = F.lit(0)
    transition_in = F.struct(
        month, inactive_tier.alias("from_tier"), tier.alias("to_tier")
    )
    transition_out = F.struct(
        F.add_months(month, 1).alias("month_start"),
        tier.alias("from_tier"),
        inactive_tier.alias("to_tier"),
    )
    return (
        lookup_join(monthly_spend, bounds, "month_start")
        .select("userid", F.inline(F.array(transition_in, transition_out)))
        .filter((month > first_month) & (month <= last_month))
        .groupBy("userid", month)
        .agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
        .groupBy(month, "from_tier", "to_tier")
        .agg(F.count("*").alias("user_count"))
    )


def compute_weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first transaction."""
    # Each collected set is bounded by the number of calendar weeks, regardless of transaction volume.
    user_weeks = transactions.groupBy("userid").agg(
        F.collect_set(F.trunc(day_of("transactiontime"), "week")).alias("weeks")
    )
    cohort_activity = (
        user_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week", F.expr("datediff(week, cohort_week) DIV 7").alias("week_no")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active in week 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (F.col("active_users") / cohort_size).alias("retention")
    return cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_users",
        retention,
    )


def summarize_level_transitions(level_records: DataFrame) -> DataFrame:
    """Count transitions between profile levels and compute the median days spent at the previous level."""
    non_null_records = level_records.dropna(subset="profilelevel")
    levels = deduplicate_level_records(non_null_records).withColumnRenamed(
        "profilelevel", "value"
    )
    periods = build_validity_periods(levels, find_hot_keys(non_null_records, "userid"))
    transitions = periods.dropna(subset="valid_to").select(
        "userid",
        F.col("value").alias("from_level"),
        F.col("next_value").alias("to_level"),
        F.datediff(day_of("valid_to"), day_of("valid_from")).alias("stay"),
    )
    # The exact median keeps one counter per distinct value, and durations in days have low cardinality.
    return transitions.groupBy("from_level", "to_level").agg(
        F.count("*").alias("move_count"),
        F.count_distinct("userid").alias("user_count"),
        F.median("stay").alias("median_days"),
    )
