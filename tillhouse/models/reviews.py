"""Predict the probability that a transaction is fraud or a mistake, trained on past review verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.anomalies import BehaviourBaseline, score_transactions
from tillhouse.models.linear import fit_logistic
from tillhouse.sources.scratch import materialize

REVIEW_LABELS = ("fraud", "mistake")
_REG_PARAM = 0.001


def _feature_columns() -> list[Column]:
    """Return log anomaly scores, unweighted and weighted by history size, plus the weight. Null scores count as 0."""
    scores = [
        F.log1p(F.coalesce(f"{name}_surprise", F.lit(0.0)))
        for name in ("amount", "hour", "app")
    ]
    history_weight = F.col("history_rows") / (F.col("history_rows") + 5)
    return [*scores, *[score * history_weight for score in scores], history_weight]


def predict_review_risks(
    reviews: DataFrame, baseline: BehaviourBaseline, train_filter: Column
) -> DataFrame:
    """Add a `<label>_risk` probability to `reviews` for each of `REVIEW_LABELS`, given the user's `baseline`.

    Models are trained on reviews that have a verdict and match `train_filter`. A label's risk is null unless the
    training set has both positive and negative examples.
    """
    scored = materialize(score_transactions(reviews, baseline))
    features = _feature_columns()
    train_df = scored.filter(F.col("verdict").isNotNull() & train_filter)
    risks = {}
    for label in REVIEW_LABELS:
        is_positive, risk = F.col("verdict") == label, F.lit(None).cast("double")
        if all(train_df.agg(F.count_if(is_positive), F.count_if(~is_positive)).first()):
            risk = fit_logistic(
                train_df, features, is_positive, _REG_PARAM
            ).probability(features)
        risks[f"{label}_risk"] = risk
    return scored.select(
        *reviews.columns, *[risk.alias(name) for name, risk in risks.items()]
    )
