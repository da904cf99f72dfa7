"""Score every document using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content, and another uses its page metadata and layout. In each round both score the
whole corpus, and each is refitted with the other's most confident predictions as pseudo-labels. Both are calibrated on
held-out labels, and a final logistic model combines them. Each model is fitted in a separate task, so the training
examples stay on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import split_batches_by_bytes
from tillhouse.llm.columns import (
    ARROW_BATCH_BYTES_KEY,
    attach,
    column,
    row_key,
    setting,
)
from tillhouse.llm.logistic import LinearModel, calibrate, fit_linear
from tillhouse.llm.views import VIEWS, build_document_views
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize, materialized

_BATCH_BYTES = 4 << 20
_CALIBRATION_STRIDE = 4
_FITTED_MODEL_SCHEMA = "model int, features binary, weights binary, bias double, held_logits binary, held_labels binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. The limits bound the training data held by each task; every document is still scored."""

    most_labelled: int = 20_000
    # Minimum labels per class. With fewer, a model would learn little more than the majority class.
    least_labelled: int = 8
    rounds: int = 2
    # Number of additional pseudo-labels each view may contribute per round and target.
    picks_per_round: int = 1_000
    confidence: float = 0.95


@dataclass(frozen=True)
class _FittedModel:
    """A calibrated model with the logits and labels of its holdout set."""

    model: LinearModel
    held_logits: np.ndarray
    held_labels: np.ndarray


# Keyed by (target, view). A model's position in this mapping identifies it in the `model` and `logit_<n>` columns.
_FittedModels = Mapping[tuple[str, str], _FittedModel]


def _sample_labelled_documents(
    views: DataFrame,
    labels: DataFrame,
    id: str,
    targets: Sequence[str],
    max_documents: int,
) -> DataFrame:
    """Sample the views of up to `max_documents` labelled ids by lowest hash. `label_<n>` is target n's majority vote."""
    mean_labels = [F.avg(column(target).cast("double")) for target in targets]
    majority_labels = [
        F.when(mean != 0.5, mean > 0.5).alias(f"label_{n}")
        for n, mean in enumerate(mean_labels)
    ]
    sampled_labels = (
        labels.groupBy(column(id).alias("id"))
        .agg(*majority_labels)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    labelled_views = views.join(
        F.broadcast(sampled_labels), F.col("key.id") == F.col("id")
    )
    return (
        labelled_views.groupBy("id")
        .agg(F.min_by(F.struct("*"), "key.content").alias("row"))
        .select("row.*")
    )


def _build_labelled_examples(
    sample: DataFrame, model_keys: Sequence[tuple[str, str]], targets: Sequence[str]
) -> DataFrame:
    """Build examples for each `model` from its view's `features` and its target's `label`, dropping null labels."""
    example_structs = [
        F.struct(
            F.lit(n).alias("model"),
            F.col(view).alias("features"),
            F.col(f"label_{targets.index(target)}").alias("label"),
        )
        for n, (target, view) in enumerate(model_keys)
    ]
    examples = sample.select(
        F.inline(F.array(*example_structs)),
        F.lit(False).alias("pseudo"),
        F.xxhash64("id").alias("draw"),
    )
    return examples.dropna(subset="label")


def _build_pseudo_labelled_examples(
    views: DataFrame,
    scores: DataFrame,
    model_keys: Sequence[tuple[str, str]],
    quotas: Mapping[str, Sequence[int]],
    min_confidence: float,
) -> DataFrame:
    """Build examples for each `model` from the other view's most confident predictions, up to each label's quota."""
    min_logit = math.log(min_confidence / (1 - min_confidence))
    selections = []
    for n, (target, view) in enumerate(model_keys):
        teacher_idx = model_keys.index((target, VIEWS[1 - VIEWS.index(view)]))
        for label, quota in zip((False, True), quotas[target], strict=True):
            margin = F.col(f"logit_{teacher_idx}") * (1 if label else -1)
            most_confident = (
                scores.filter(margin >= min_logit)
                .orderBy(margin.desc(), F.xxhash64("key"))
                .limit(quota)
            )
            example_cols = {
                "model": F.lit(n),
                "view": F.lit(view),
                "label": F.lit(label),
            }
            selections.append(most_confident.select("key").withColumns(example_cols))
    features = F.coalesce(
        *[F.when(F.col("view") == view, F.col(view)) for view in VIEWS]
    ).alias("features")
    pseudo_labelled = views.join(F.broadcast(union_by_name(selections)), "key").select(
        "key", "model", features, "label"
    )
    return pseudo_labelled.dropDuplicates(["key", "model"]).select(
        "model",
        "features",
        "label",
        F.lit(True).alias("pseudo"),
        F.xxhash64("key").alias("draw"),
    )


def _take_zero_copy(array: pa.ChunkedArray, indices: np.ndarray) -> pa.ChunkedArray:
    """Return the elements at `indices` as zero-copy slices. `take` would copy all of them twice."""
    return pa.chunked_array(
        [chunk for i in indices.tolist() for chunk in array.slice(i, 1).chunks],
        array.type,
    )


def _fit_model(examples: pa.Table) -> pa.Table:
    """Fit one model and calibrate it on held-out true labels. The result is independent of row order."""
    features = examples["features"]
    labels = examples["label"].to_numpy()
    is_pseudo = examples["pseudo"].to_numpy()
    order = np.lexsort((examples["draw"].to_numpy(), is_pseudo))
    is_holdout = (
        np.arange(len(order)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    ) & ~is_pseudo[order]
    holdout_idx = order[is_holdout]
    train_idx = order[~is_holdout]
    uncalibrated = fit_linear(_take_zero_copy(features, train_idx), labels[train_idx])
    holdout_features = _take_zero_copy(features, holdout_idx)
    model = uncalibrated.scaled(
        *calibrate(uncalibrated.logits(holdout_features)[:, None], labels[holdout_idx])
    )
    fitted = {
        "model": examples["model"][:1],
        "features": [model.features.astype(np.int64).tobytes()],
        "weights": [model.weights.tobytes()],
        "bias": [model.bias],
        "held_logits": [model.logits(holdout_features).tobytes()],
        "held_labels": [labels[holdout_idx].tobytes()],
    }
    return pa.table(fitted)


def _fit_models(
    examples: DataFrame, model_keys: Sequence[tuple[str, str]]
) -> _FittedModels:
    """Fit the models in parallel, one per task. Only their weights and holdout results are collected to the driver."""
    fitted = (
        examples.repartitionById(len(model_keys), "model")
        .groupBy("model")
        .applyInArrow(_fit_model, _FITTED_MODEL_SCHEMA)
    )
    return {
        model_keys[row.model]: _FittedModel(
            LinearModel(
                np.frombuffer(row.features, np.int64),
                np.frombuffer(row.weights),
                row.bias,
            ),
            np.frombuffer(row.held_logits),
            np.frombuffer(row.held_labels, bool),
        )
        for row in sorted(fitted.collect(), key=lambda row: row.model)
    }


def _predict_logits(views: DataFrame, fitted_models: _FittedModels) -> DataFrame:
    """Return each document's `key` and a `logit_<n>` column for the n-th model."""
    models = [(view, fitted.model) for (_, view), fitted in fitted_models.items()]
    logit_cols = [f"logit_{n}" for n in range(len(models))]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "content", _BATCH_BYTES):
            logits = [model.logits(batch[view]) for view, model in models]
            yield pa.record_batch([batch["key"], *logits], ["key", *logit_cols])

    return views.mapInArrow(
        score_batches,
        ", ".join(
            [f"key {views.dtypes[0][1]}", *(f"{name} double" for name in logit_cols)]
        ),
    )


def _cotrain(
    views: DataFrame,
    sample: DataFrame,
    targets: Sequence[str],
    training: TrainingConfig,
) -> _FittedModels:
    """Co-train one model per view for each target that has enough labels of both classes in `sample`."""
    labels = [F.col(f"label_{n}") for n in range(len(targets))]
    class_counts = sample.agg(
        *[F.array(F.count_if(~label), F.count_if(label)) for label in labels]
    ).first()
    trainable = {
        name: counts
        for name, counts in zip(targets, class_counts)
        if min(counts) >= max(1, training.least_labelled)
    }
    class_priors = {
        name: [count / sum(counts) for count in counts]
        for name, counts in trainable.items()
    }
    model_keys = [(target, view) for target in class_priors for view in VIEWS]
    if not model_keys:
        return {}
    examples = _build_labelled_examples(sample, model_keys, targets)
    fitted_models = _fit_models(examples, model_keys)
    for round_no in range(1, training.rounds + 1):
        total_quota = round_no * training.picks_per_round
        quotas = {
            name: [math.ceil(total_quota * prior) for prior in priors]
            for name, priors in class_priors.items()
        }
        with materialized(
            _predict_logits(views, fitted_models).join(
                F.broadcast(sample.select("key")), "key", "left_anti"
            )
        ) as scores:
            pseudo_examples = _build_pseudo_labelled_examples(
                views, scores, model_keys, quotas, training.confidence
            )
            fitted_models = _fit_models(
                union_by_name([examples, pseudo_examples]), model_keys
            )
    return fitted_models


def _combine_logits(
    fitted_models: Sequence[_FittedModel], logits: Sequence[Column]
) -> Column:
    """Combine a target's per-view logits into one, using weights fitted on the holdout set."""
    *weights, intercept = calibrate(
        np.column_stack([fitted.held_logits for fitted in fitted_models]),
        fitted_models[0].held_labels,
    ).tolist()
    return sum(
        (logit * weight for logit, weight in zip(logits, weights, strict=True)),
        intercept,
    )


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    training: TrainingConfig = TrainingConfig(),
    *,
    id: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Add the positive-class probability `<target>_score` to `documents` for each 0/1 column of `labels` in `targets`.

    `<target>_content_score` and `<target>_page_score` are the per-view scores. Null text is treated as empty, and
    null metadata as a distinct value. Rows with null or duplicate ids are scored on their own content. Null labels
    are ignored; duplicate labels are resolved by majority vote, and ties are ignored. A target with too few labels
    of either class is not trained and gets null scores. Long texts are not truncated, and empty input returns
    no rows. Other columns pass through unless an output column has the same name.
    """
    key = row_key(column(id), column(text), *map(column, metadata))
    with (
        setting(documents.sparkSession, ARROW_BATCH_BYTES_KEY, str(_BATCH_BYTES)),
        materialized(build_document_views(documents, key, text, metadata)) as views,
        materialized(
            _sample_labelled_documents(
                views, labels, id, targets, training.most_labelled
            )
        ) as sample,
    ):
        fitted_models = _cotrain(views, sample, targets, training)
        logits = materialize(
            _predict_logits(views, fitted_models).dropDuplicates(["key"])
        )

    logits_by_name = {
        f"{name}_{view}": F.col(f"logit_{n}")
        for n, (name, view) in enumerate(fitted_models)
    }
    for name in {name for name, _ in fitted_models}:
        logits_by_name[name] = _combine_logits(
            [fitted_models[name, view] for view in VIEWS],
            [logits_by_name[f"{name}_{view}"] for view in VIEWS],
        )
    score_prefixes = [
        prefix
        for name in targets
        for prefix in (name, *(f"{name}_{view}" for view in VIEWS))
    ]
    scores = [
        (1 / (1 + F.exp(-logits_by_name.get(name, F.lit(None))))).alias(f"{name}_score")
        for name in score_prefixes
    ]
    return attach(documents, key, logits.select("key", *scores))


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    **columns,
) -> DataFrame:
    """Run `score_documents` for the `quality` and `toxic` labels and add a `kept` flag.

    A document is rejected if its quality score is below 0.5 or its toxicity score is above 0.5, so exactly 0.5 passes.
    Null scores from an untrained target never cause a rejection.
    """
    scored = score_documents(
        documents, labels, ("quality", "toxic"), training, **columns
    )
    is_rejected = (F.col("quality_score") < 0.5) | (F.col("toxic_score") > 0.5)
    return scored.withColumn("kept", ~F.coalesce(is_rejected, F.lit(False)))
