"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_KNOTS = (2.0, 4.0, 8.0, 16.0)
_MIN_SPREAD = 0.02
_NUM_STEPS = 400
_BATCH_SIZE = 2048
_LEARNING_RATE = 0.05
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99
_WEIGHT_DECAY = 1e-4
_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class FeatureBasis:
    """A piecewise-linear basis expansion of features standardised against the positive examples."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, positives: np.ndarray) -> FeatureBasis:
        """Fit the basis to the positives' per-feature medians and standard deviations."""
        return cls(
            np.median(positives, axis=0), np.maximum(positives.std(axis=0), _MIN_SPREAD)
        )

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept column plus a 0-to-1 ramp for each feature, sign and knot interval."""
        z_scores = (features - self.centre) / self.spread
        ramps = [
            np.clip((sign * z_scores - low) / (high - low), 0, 1).astype(np.float32)
            for sign in (1, -1)
            for low, high in zip(_KNOTS, _KNOTS[1:])
        ]
        return np.hstack([np.ones((len(features), 1), np.float32), *ramps])


@dataclass(frozen=True)
class LogisticScorer:
    """A logistic model over a `FeatureBasis`."""

    basis: FeatureBasis
    weights: np.ndarray

    @classmethod
    def undecided(cls, n_features: int) -> LogisticScorer:
        """Return a zero-weight model that scores every example 0.5."""
        basis = FeatureBasis.of(np.zeros((1, n_features)))
        return cls(basis, np.zeros(basis.expand(basis.centre[None]).shape[1]))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(np.einsum("ij,j->i", self.basis.expand(features), self.weights))


def fit_pu_discriminator(
    positives: np.ndarray, unlabelled: np.ndarray, seed: int
) -> LogisticScorer:
    """Fit a positive-vs-unlabelled logistic regression. Its scores rank well but have no useful threshold."""

    def logit_gradients(
        positive_scores: np.ndarray, unlabelled_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return positive_scores - 1, unlabelled_scores

    return _fit_with_adam(positives, unlabelled, logit_gradients, seed)


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int
) -> LogisticScorer:
    """Minimise the non-negative PU (nnPU) risk of Kiryo et al. (2017) under the sigmoid loss.

    The unbiased estimate of the negative-class risk is the risk on the unlabelled examples minus `prior` times
    that on the positives. True risk cannot be negative, so a negative estimate indicates overfitting, and that
    batch takes a gradient ascent step on this term instead.
    """

    def logit_gradients(
        positive_scores: np.ndarray, unlabelled_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = positive_scores * (1 - positive_scores)
        unlabelled_grad = unlabelled_scores * (1 - unlabelled_scores)
        if unlabelled_scores.mean() - prior * positive_scores.mean() < 0:
            return prior * positive_grad, -unlabelled_grad
        return -2 * prior * positive_grad, unlabelled_grad

    return _fit_with_adam(positives, unlabelled, logit_gradients, seed)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data from held-out score histograms (Garg et al., 2021).

    At any threshold, the ratio of the unlabelled to the positive tail probability is an upper bound on the prior,
    and is exact if no negative scores above it. The threshold with the lowest upper confidence bound is used.
    """
    if not positives.sum() or not unlabelled.sum():
        return 1.0
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (positives, unlabelled)
    )
    margin = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * counts.sum()))
        for counts in (positives, unlabelled)
    )
    is_valid = positive_tail > 0
    best_index = np.argmin(
        (unlabelled_tail[is_valid] + margin) / positive_tail[is_valid]
    )
    return float(
        min(
            1.0,
            unlabelled_tail[is_valid][best_index] / positive_tail[is_valid][best_index],
        )
    )


def _fit_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, gradient_fn: Callable, seed: int
) -> LogisticScorer:
    """Train with mini-batch Adam. `gradient_fn` maps both batches' scores to loss gradients w.r.t. their logits."""
    if not len(positives) or not len(unlabelled):
        return LogisticScorer.undecided(positives.shape[1])
    basis = FeatureBasis.of(positives)
    rng = np.random.default_rng(seed)
    datasets = [basis.expand(positives), basis.expand(unlabelled)]
    weights, first_moment, second_moment = np.zeros(
        (3, datasets[0].shape[1]), np.float32
    )
    for step in range(1, _NUM_STEPS + 1):
        batches = [
            (
                rows
                if len(rows) <= _BATCH_SIZE
                else rows[rng.integers(len(rows), size=_BATCH_SIZE)]
            )
            for rows in datasets
        ]
        logit_grads = gradient_fn(*(_sigmoid(batch @ weights) for batch in batches))
        gradient = sum(
            logit_grad @ batch / len(batch)
            for logit_grad, batch in zip(logit_grads, batches)
        )
        gradient += _WEIGHT_DECAY * weights
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _VARIANCE_DECAY) * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _VARIANCE_DECAY**step)) + 1e-3)
        )
        weights -= _LEARNING_RATE * (1 - step / _NUM_STEPS) * update
    return LogisticScorer(basis, weights.astype(np.float64))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
