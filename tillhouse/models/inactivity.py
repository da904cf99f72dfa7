"""Predict churn: the probability that each user stops transacting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.models.linear import fit_logistic
from tillhouse.models.periods import find_active_period
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

_RECENT_DAYS = 28
_REG_PARAM = 0.001


def _build_user_snapshot(
    user_days: DataFrame, cutoff: date, horizons: Sequence[int]
) -> DataFrame:
    """Return pre-cutoff activity features and an inactivity label per `horizon` for each user seen before `cutoff`."""
    days_ago = F.datediff(F.lit(cutoff), "day")
    past_days_ago = F.when(days_ago > 0, days_ago)
    users = user_days.groupBy("userid").agg(
        F.min(past_days_ago).cast("bigint").alias("recency_days"),
        F.max(past_days_ago).alias("tenure"),
        F.count(past_days_ago).alias("active_days"),
        F.count_if(past_days_ago <= _RECENT_DAYS).alias("recent_days"),
        F.min(F.when(days_ago <= 0, -days_ago)).alias("days_to_return"),
    )
    snapshot = users.dropna(subset="recency_days").withColumn(
        "horizon", F.explode(F.lit(list(horizons)))
    )
    return snapshot.withColumn(
        "went_inactive",
        F.coalesce(F.col("days_to_return") >= F.col("horizon"), F.lit(True)),
    )


def plan_training_cutoffs(history_days: int, horizon: int) -> dict[int, list[int]]:
    """Map each training cutoff, given in days before the scoring cutoff, to the horizons to label at it.

    A third of the history is always reserved for computing features. If the full horizon does not fit in the rest,
    several shorter ones are used, so the model can learn how the probability falls as the horizon grows.
    """
    max_offset = history_days * 2 // 3
    if max_offset >= horizon:
        return {
            offset: [horizon]
            for offset in (horizon, horizon * 5 // 4, horizon * 3 // 2)
            if offset <= max_offset
        }
    horizons = sorted({max_offset * quarters // 4 for quarters in (1, 2, 3, 4)} - {0})
    return {
        offset: horizons if offset == max_offset else [offset] for offset in horizons
    }


def _feature_columns() -> list[Column]:
    # Use rates rather than totals, because histories are longer at scoring time than at training time.
    activity_rate = F.col("active_days") / (F.col("tenure") + 7)
    relative_recency = F.log1p(F.col("recency_days") * activity_rate)
    return [
        F.log("recency_days"),
        F.log1p("recent_days"),
        F.log(activity_rate),
        relative_recency,
        F.log("horizon"),
    ]


def predict_inactivity_risk(
    transactions: DataFrame, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Score each user seen before `cutoff` with the probability of no transaction in the `horizon` days from it.

    The model is trained on snapshots at earlier cutoffs whose labels are already known, so no data from `cutoff`
    onwards leaks into `score`. `went_inactive` holds the actual outcome, for evaluation. If the training data does
    not contain both classes, no model is fitted and the scores are null.
    """
    user_days = materialize(
        transactions.select("userid", day_of("transactiontime").alias("day")).distinct()
    )
    history = user_days.filter(F.col("day") < cutoff)
    label = F.col("went_inactive")
    score = F.lit(None).cast("double")
    first_day, _ = find_active_period(history.select("day"))
    if plan := plan_training_cutoffs(
        (cutoff - first_day).days if first_day else 0, horizon
    ):
        train_df = materialize(
            union_by_name(
                _build_user_snapshot(history, cutoff - timedelta(offset), horizons)
                for offset, horizons in plan.items()
            )
        )
        if all(train_df.agg(F.count_if(label), F.count_if(~label)).first()):
            score = fit_logistic(
                train_df, _feature_columns(), label, _REG_PARAM
            ).probability(_feature_columns())
    return _build_user_snapshot(user_days, cutoff, [horizon]).select(
        "userid", "recency_days", label, score.alias("score")
    )
