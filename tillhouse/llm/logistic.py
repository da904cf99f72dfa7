"""Logistic regression on hashed feature sets, fitted on a bounded sample and applied in batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import from_binary_array
from tillhouse.llm.views import FEATURE_TYPE, FEATURES

_MIN_DOC_FREQUENCY = 3
_MIN_LOG_ODDS = 0.7
_L2_PENALTY = 1.0
_SETS_PER_BATCH = 1024
_NEWTON_STEPS = 12
_CONJUGATE_GRADIENT_STEPS = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_feature_batches(
    feature_sets: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened (row indices, features) arrays in batches to limit memory use."""
    for start in range(0, len(feature_sets), _SETS_PER_BATCH):
        features, offsets = from_binary_array(
            feature_sets.slice(start, _SETS_PER_BATCH), FEATURE_TYPE
        )
        yield start + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), features


def _entries(
    feature_sets: pa.Array | pa.ChunkedArray, selected_features: np.ndarray
) -> np.ndarray:
    """Return 2 x N sparse (COO) indices: the set index and the position in the ascending `selected_features`."""
    is_selected = np.zeros(FEATURES, bool)
    is_selected[selected_features] = True
    index_batches = [np.zeros((2, 0), np.int64)]
    for rows, features in _iter_feature_batches(feature_sets):
        matches = np.flatnonzero(is_selected[features])
        index_batches.append(
            np.array(
                [rows[matches], np.searchsorted(selected_features, features[matches])]
            )
        )
    return np.concatenate(index_batches, axis=1)


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model with one weight per selected feature and a bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, feature_sets: pa.Array | pa.ChunkedArray) -> np.ndarray:
        rows, columns = _entries(feature_sets, self.features)
        return self.bias + np.bincount(rows, self.weights[columns], len(feature_sets))

    def scaled(self, slope: float, intercept: float) -> LinearModel:
        return LinearModel(
            self.features, self.weights * slope, self.bias * slope + intercept
        )


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularized logistic regression on a sparse matrix using Newton-CG.

    Weights are regularized towards `prior`, whose last entry is the bias. Soft (fractional) labels are supported.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * errors[rows], len(prior) - 1), errors.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (np.logaddexp(0, logits) - labels * logits).sum() + _L2_PENALTY / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        residual = rmatvec(labels - probs) - _L2_PENALTY * (weights - prior)
        step = np.zeros_like(weights)
        direction = residual
        tolerance = 0.01 * residual @ residual + 1e-12
        for _ in range(_CONJUGATE_GRADIENT_STEPS):
            if (residual_norm_sq := residual @ residual) <= tolerance:
                break
            hessian_product = (
                rmatvec(probs * (1 - probs) * matvec(direction))
                + _L2_PENALTY * direction
            )
            alpha = residual_norm_sq / (direction @ hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def _select_features(
    feature_sets: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with a strong, significant (G-test) association with the label, and their log odds ratios."""
    doc_counts, positive_counts = np.zeros((2, FEATURES), np.int64)
    for rows, features in _iter_feature_batches(feature_sets):
        doc_counts += np.bincount(features, minlength=FEATURES)
        positive_counts += np.bincount(features[labels[rows]], minlength=FEATURES)
    candidates = np.flatnonzero(doc_counts >= _MIN_DOC_FREQUENCY)
    positive_counts = positive_counts[candidates]
    negative_counts = doc_counts[candidates] - positive_counts
    n_positive = labels.sum()
    observed = (
        np.array(
            [
                [positive_counts, negative_counts],
                [
                    n_positive - positive_counts,
                    len(labels) - n_positive - negative_counts,
                ],
            ]
        )
        + 1e-9
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / max(len(labels), 1)
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    log_counts = np.log(observed + 0.5)
    log_odds = log_counts[0, 0] - log_counts[0, 1] - log_counts[1, 0] + log_counts[1, 1]
    is_selected = (g_statistic >= 2 * np.log(len(candidates) + 1)) & (
        np.abs(log_odds) >= _MIN_LOG_ODDS
    )
    return candidates[is_selected], log_odds[is_selected]


def fit_linear(
    feature_sets: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> LinearModel:
    """Fit on the selected features, scaled by log odds ratio so rare but predictive ones are not over-regularized."""
    selected_features, scale = _select_features(feature_sets, labels)
    rows, columns = _entries(feature_sets, selected_features)
    weights = fit_logistic(
        rows,
        columns,
        scale[columns],
        labels.astype(float),
        np.zeros(len(selected_features) + 1),
    )
    return LinearModel(selected_features, weights[:-1] * scale, float(weights[-1]))


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: return a slope per column of `logits` and an intercept that give a calibrated logit."""
    n_samples, n_columns = logits.shape
    n_positive = labels.sum()
    smoothed_labels = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_samples - n_positive + 2)
    )
    rows, columns = np.divmod(np.arange(logits.size), n_columns)
    return fit_logistic(
        rows,
        columns,
        logits.ravel(),
        smoothed_labels,
        np.append(np.full(n_columns, 1 / n_columns), 0),
    )
