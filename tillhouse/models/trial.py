"""Estimate the per-user uplift of a voucher offer from a randomised trial.

Offers were randomly assigned, so unlike `uplift` this needs no assumptions about treatment assignment. Spend is first
regressed on user features to reduce variance, and the treatment effect is fitted to the residuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.linear import fit_least_squares
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

# Knots for the piecewise-linear features.
_AGE_KNOTS = (20, 30, 40, 50)
_AMOUNT_KNOTS = (2, 3, 4, 5)
_LEVELS = (1, 2, 3)


def build_user_features(
    trial: DataFrame,
    users: DataFrame,
    promotions: DataFrame,
    transactions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per user in any input, with age at `as_of`, profile level, activity and trial data, if any."""
    events = union_by_name(
        [
            trial.select(
                "userid",
                F.struct(
                    "wave", "offered", F.col("spend").cast("double").alias("spend")
                ).alias("trial"),
            ),
            users.select(
                "userid",
                "profilelevel",
                (F.datediff(F.lit(as_of), "birthdate") / 365.25).alias("age"),
            ),
            promotions.select("userid", F.lit(1).alias("voucher")),
            transactions.select("userid", F.log1p(F.abs("amount")).alias("size")),
        ]
    )
    return events.groupBy("userid").agg(
        *[
            F.max(F.col("trial")[name]).alias(name)
            for name in ("wave", "offered", "spend")
        ],
        F.max("profilelevel").alias("profilelevel"),
        F.max("age").alias("age"),
        F.count("voucher").alias("vouchers"),
        F.count("size").alias("payments"),
        F.avg("size").alias("size"),
    )


def _feature_columns() -> list[Column]:
    def encode(name: str, knots: tuple[int, ...]) -> list[Column]:
        """Encode a column as a non-null indicator and one piecewise-linear term per knot interval."""
        ramps = [
            F.least(
                F.greatest((F.col(name) - low) / (high - low), F.lit(0.0)), F.lit(1.0)
            )
            for low, high in zip(knots, knots[1:])
        ]
        return [F.col(name).isNotNull().cast("double"), *ramps]

    levels = [
        F.col("profilelevel").eqNullSafe(level).cast("double") for level in _LEVELS
    ]
    return [
        *encode("age", _AGE_KNOTS),
        *encode("size", _AMOUNT_KNOTS),
        *levels,
        F.log1p("payments"),
        F.log1p("vouchers"),
    ]


def estimate_trial_uplift(users: DataFrame, train_filter: Column) -> DataFrame:
    """Return an offer's estimated spend `uplift` and the trial data for each user from `build_user_features`.

    The model is trained on trial participants matching `train_filter`, so the rest can serve as a holdout set.
    Uplift is null unless the training set includes both treated and control users.
    """
    users = materialize(users)
    features = _feature_columns()
    uplift = F.lit(None).cast("double")
    train_df = users.filter(F.col("offered").isNotNull() & train_filter)
    offered = F.col("offered").cast("double")
    if 0 < (offer_rate := train_df.agg(F.avg(offered)).first()[0] or 0) < 1:
        residual = F.col("spend") - fit_least_squares(
            train_df, features, F.col("spend")
        ).of(features)
        terms = [F.lit(1.0), *features]
        uplift = fit_least_squares(
            train_df,
            [(offered - offer_rate) * term for term in terms],
            residual,
            intercept=False,
        ).of(terms)
    return users.select("userid", uplift.alias("uplift"), "wave", "offered", "spend")
