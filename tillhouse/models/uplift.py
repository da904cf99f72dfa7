"""Estimate the causal effect of vouchers on spend with the R-learner of Nie and Wager (2021).

Voucher use is confounded: active users redeem more vouchers and also spend more regardless. Both voucher
use and spend are therefore first predicted from past behaviour, and the treatment effect is fitted to the
residuals. This is still an observational estimate, and relies on the assumption that past behaviour
explains who uses a voucher (no unobserved confounders).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_used
from tillhouse.functions.times import day_of
from tillhouse.models.linear import LinearModel, fit_least_squares, fit_logistic
from tillhouse.models.periods import find_active_period
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

# Strength of the zero-effect prior, as an equivalent number of users.
_PRIOR_ROWS = 100


def _build_user_snapshot(
    users: DataFrame,
    promotions: DataFrame,
    transactions: DataFrame,
    start: date,
    days: int,
) -> DataFrame:
    """Return per-user features for the two periods before `start`, and treatment and spend for the next period."""
    events = union_by_name(
        [
            users.select("userid", F.coalesce("profilelevel", F.lit(0)).alias("level")),
            promotions.select(
                "userid",
                F.when(is_used(F.col("status")), day_of("promotime")).alias(
                    "voucher_day"
                ),
            ),
            transactions.select(
                "userid",
                day_of("transactiontime").alias("day"),
                F.col("amount").cast("double"),
            ),
        ]
    )

    def in_period(date_col: str, offset: int, length: int) -> Column:
        return F.datediff(date_col, F.lit(start)).between(offset, offset + length - 1)

    def sum_spend(offset: int, length: int) -> Column:
        return F.greatest(
            F.sum(F.when(in_period("day", offset, length), F.col("amount"))), F.lit(0.0)
        )

    return events.groupBy("userid").agg(
        (F.count("level") > 0).alias("has_profile"),
        F.count_if(in_period("day", -days, days)).alias("recent_payments"),
        F.count_if(in_period("day", -2 * days, days)).alias("older_payments"),
        (sum_spend(-2 * days, 2 * days) / 2).alias("usual_spend"),
        F.count_if(in_period("voucher_day", -2 * days, 2 * days)).alias("vouchers"),
        (F.count_if(in_period("voucher_day", 0, days)) > 0).alias("treated"),
        sum_spend(0, days).alias("spend"),
    )


def _feature_columns() -> list[Column]:
    activity_cols = ("recent_payments", "older_payments", "usual_spend", "vouchers")
    return [*map(F.log1p, activity_cols), F.col("has_profile").cast("double")]


def estimate_voucher_uplift(
    users: DataFrame,
    promotions: DataFrame,
    transactions: DataFrame,
    days: int = 28,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate each user's spend `uplift` from using a voucher over the `days` starting at `as_of`.

    Trains on the period just before `as_of` and scores all users on their behaviour up to that date. `as_of` defaults
    to the day after the transactions' active period (see `find_active_period`). `baseline_spend` is the predicted
    spend without a voucher, and `propensity` is the probability of using one. All three are null unless the training
    set includes both treated and control users.
    """
    _, last_day = (
        (None, None)
        if as_of
        else find_active_period(
            transactions.select(day_of("transactiontime").alias("day"))
        )
    )
    end = as_of or (last_day or date(1970, 1, 1)) + timedelta(1)
    train_df = materialize(
        _build_user_snapshot(
            users, promotions, transactions, end - timedelta(days), days
        )
    )
    treated = F.col("treated")
    usual_spend = F.col("usual_spend")
    features = _feature_columns()
    num_treated, num_control, median_spend = train_df.agg(
        F.count_if(treated),
        F.count_if(~treated),
        F.percentile_approx(F.when(usual_spend > 0, usual_spend), 0.5),
    ).first()

    propensity = baseline = uplift = F.lit(None).cast("double")
    if num_treated and num_control:
        # Spend spans orders of magnitude, so normalise it per user and log-transform it. Every amount still
        # contributes, but a single outlier cannot dominate the fit.
        scale = usual_spend + (median_spend or 1.0)
        outcome = F.log1p(F.col("spend") / scale)
        predictors = [*features, usual_spend / scale]
        propensity = fit_logistic(train_df, features, treated).probability(features)
        expected = fit_least_squares(train_df, predictors, outcome).of(predictors)
        effect = _fit_treatment_effect(
            train_df, outcome - expected, treated.cast("double") - propensity
        )
        log_baseline = F.greatest(expected - propensity * effect, F.lit(0.0))
        baseline = F.expm1(log_baseline) * scale
        uplift = F.exp(log_baseline) * F.expm1(effect) * scale
    scores = {"propensity": propensity, "baseline_spend": baseline, "uplift": uplift}
    return _build_user_snapshot(users, promotions, transactions, end, days).select(
        "userid", *[score.alias(name) for name, score in scores.items()]
    )


def _fit_treatment_effect(
    df: DataFrame, outcome_resid: Column, treatment_resid: Column
) -> Column:
    """Fit a treatment effect, linear in the features, by regressing outcome residuals on treatment residuals."""
    means = df.agg(*map(F.avg, _feature_columns())).first()
    centred = [
        F.lit(1.0),
        *[
            feature - mean
            for feature, mean in zip(_feature_columns(), means, strict=True)
        ],
    ]
    model = fit_least_squares(
        df,
        [treatment_resid * x for x in centred],
        outcome_resid,
        _PRIOR_ROWS,
        intercept=False,
    )
    return LinearModel(0.0, model.weights).of(centred)
