"""Score incoming transactions for anomalies against each user's behaviour baseline.

Amount, hour and app each get an anomaly score: the log-likelihood ratio of the user's most likely value
to the observed one. Baselines are smoothed with a global prior, so users with little or no history are
scored against the overall population.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import is_finite
from tillhouse.operators.skew import find_hot_keys, lookup_join, skew_join
from tillhouse.sources.scratch import materialize

# Pseudo-counts: the global prior has the same weight as this many of a user's own transactions.
_CROWD_AMOUNTS = 3.0
_CROWD_HOURS = 10.0
_CROWD_APPS = 5.0
# Variance floor that prevents infinite scores for users who have always paid the same amount.
_MIN_VARIANCE = 0.01
_HOURS = range(24)


def _signed_log_amount() -> Column:
    """Return the amount on a signed log scale, where a user's amounts are roughly normally distributed."""
    amount = F.col("amount").cast("double")
    return F.when(is_finite(amount), F.signum(amount) * F.log1p(F.abs(amount)))


@dataclass(frozen=True)
class BehaviourBaseline:
    """Fitted statistics per user and per (user, app), plus the global priors for app, hour and amount."""

    users: DataFrame
    user_apps: DataFrame
    crowd_apps: DataFrame
    crowd_hours: list[float]
    crowd_size: tuple[float, float]
    usual_app: float
    unseen_app: float


def fit_baseline(history: DataFrame) -> BehaviourBaseline:
    """Fit the baseline, deriving all statistics from a single aggregation of the history by user and app."""
    hour = F.hour("transactiontime")
    user_apps = materialize(
        history.select(
            "userid", "appid", hour.alias("hour"), _signed_log_amount().alias("size")
        )
        .groupBy("userid", "appid")
        .agg(
            F.count("*").alias("uses"),
            F.sum("size").alias("sizes"),
            F.sum(F.col("size") * F.col("size")).alias("squares"),
            F.array(*[F.expr(f"count_if(hour = {h})") for h in _HOURS]).alias("hours"),
        )
    )
    mean = F.sum("sizes") / F.sum("uses")
    agg_exprs = [
        F.sum("uses").alias("history_rows"),
        mean.alias("mean"),
        (F.sum("squares") / F.sum("uses") - mean * mean).alias("variance"),
        F.array(*[F.expr(f"coalesce(sum(hours[{h}]), 0)") for h in _HOURS]).alias(
            "hours"
        ),
    ]
    global_stats = user_apps.agg(*agg_exprs).first()
    n_rows = global_stats.history_rows or 0

    # Add-one smoothing gives unseen hours and apps a non-zero probability.
    unseen_weight = _CROWD_APPS / (n_rows + 1)
    app_priors = materialize(
        user_apps.groupBy("appid").agg(
            ((F.sum("uses") + 1) * unseen_weight).alias("crowd_uses")
        )
    )
    hour_priors = [
        _CROWD_HOURS * (count + 1) / (n_rows + len(_HOURS))
        for count in global_stats.hours
    ]
    users = (
        lookup_join(user_apps, app_priors, "appid")
        .groupBy("userid")
        .agg(*agg_exprs, F.max(F.col("uses") + F.col("crowd_uses")).alias("best_app"))
        .withColumn(
            "best_hour",
            F.array_max(
                F.zip_with("hours", F.lit(hour_priors), lambda n, prior: n + prior)
            ),
        )
    )
    return BehaviourBaseline(
        users=materialize(users),
        user_apps=user_apps.select("userid", "appid", "uses"),
        crowd_apps=app_priors,
        crowd_hours=hour_priors,
        crowd_size=(global_stats.mean or 0.0, global_stats.variance or 1.0),
        usual_app=app_priors.agg(F.max("crowd_uses")).first()[0] or unseen_weight,
        unseen_app=unseen_weight,
    )


def _amount_anomaly_score(baseline: BehaviourBaseline) -> Column:
    user_weight = F.col("history_rows") / (F.col("history_rows") + _CROWD_AMOUNTS)
    mean, variance = (
        user_weight * F.coalesce(user_col, F.lit(0.0)) + (1 - user_weight) * prior
        for user_col, prior in zip(
            ("mean", "variance"), baseline.crowd_size, strict=True
        )
    )
    return F.pow(_signed_log_amount() - mean, 2) / (
        2 * F.greatest(variance, F.lit(_MIN_VARIANCE))
    )


def _hour_anomaly_score(baseline: BehaviourBaseline) -> Column:
    hour = F.hour("transactiontime")
    weight = F.coalesce(F.get("hours", hour), F.lit(0)) + F.get(
        F.lit(baseline.crowd_hours), hour
    )
    return F.log(F.greatest("best_hour", F.lit(max(baseline.crowd_hours))) / weight)


def _app_anomaly_score(baseline: BehaviourBaseline) -> Column:
    weight = F.coalesce("uses", F.lit(0)) + F.coalesce(
        "crowd_uses", F.lit(baseline.unseen_app)
    )
    return F.when(
        F.col("appid").isNotNull(),
        F.log(F.greatest("best_app", F.lit(baseline.usual_app)) / weight),
    )


def score_transactions(incoming: DataFrame, baseline: BehaviourBaseline) -> DataFrame:
    """Add the three anomaly scores to `incoming`, with their sum as `score` and the top contributor as `main_reason`.

    Null or non-finite values get a null score and do not affect the sum; detecting them is left to validation.
    """
    hot_keys = find_hot_keys(incoming, "userid")
    enriched = skew_join(incoming, baseline.user_apps, ["userid", "appid"], "left")
    enriched = skew_join(enriched, baseline.users, "userid", "left", hot_keys).fillna(
        {"history_rows": 0}
    )
    enriched = lookup_join(enriched, baseline.crowd_apps, "appid", "left")

    score_exprs = {
        "amount": _amount_anomaly_score(baseline),
        "hour": _hour_anomaly_score(baseline),
        "app": _app_anomaly_score(baseline),
    }
    scored = enriched.select(
        *incoming.columns,
        "history_rows",
        *[expr.alias(f"{name}_surprise") for name, expr in score_exprs.items()],
    )
    score_cols = {name: F.col(f"{name}_surprise") for name in score_exprs}
    score = sum(
        (F.coalesce(col, F.lit(0.0)) for col in score_cols.values()), F.lit(0.0)
    )
    main_reason = F.coalesce(
        *[
            F.when(col == F.greatest(*score_cols.values()), name)
            for name, col in score_cols.items()
        ]
    )
    return scored.withColumns({"score": score, "main_reason": main_reason})
