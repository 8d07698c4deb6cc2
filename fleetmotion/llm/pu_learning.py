"""Train a linear classifier with positive-unlabelled (PU) learning.

Unlabelled data is a mixture in which a fraction ``prior`` is positive. The risk on its negatives is
therefore the total unlabelled risk minus ``prior`` times the risk on the positives (du Plessis, Niu
and Sugiyama, 2015). This estimate is unbiased, but overfitting drives it below zero, so it is
constrained to be non-negative (Kiryo et al., 2017).

Each example is a row of features whose last element is the constant 1 (the bias term).
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

_NUM_STEPS = 300
_LEARNING_RATE = 0.05
_NUM_FOLDS = 3
_NUM_THRESHOLDS = 128
# Number of full passes over the unlabelled data, and the penalty for drifting from the weights
# evaluated in the latest pass.
_NUM_PASSES = 3
_PROXIMAL_PENALTY = 0.01


class UnlabelledDataset(NamedTuple):
    """An unlabelled dataset too large to fit on one machine.

    ``mean_of`` takes a function that maps each example to a numeric row and averages it over the
    full dataset. ``sample`` is a small subset used for local optimisation steps.
    """

    mean_of: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]
    sample: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def estimate_prior(
    positive: np.ndarray, unlabelled: UnlabelledDataset, penalty: np.ndarray
) -> float:
    """Estimate the positive class prior with best-bin estimation (Garg et al., 2021).

    A positive-versus-unlabelled classifier produces out-of-fold scores. Above a threshold that no
    negative reaches, the unlabelled pass rate is ``prior`` times the positive pass rate. The
    estimate uses the threshold with the lowest upper confidence bound on that ratio.
    """
    samples = (positive, unlabelled.sample)
    fold_weights = np.array(
        [
            _fit_logistic_regression(
                *(s[_assign_folds(s) != fold] for s in samples), penalty
            )
            for fold in range(_NUM_FOLDS)
        ]
    )

    def score_out_of_fold(examples: np.ndarray) -> np.ndarray:
        return (examples * fold_weights[_assign_folds(examples)]).sum(
            axis=1, keepdims=True
        )

    thresholds = np.quantile(
        score_out_of_fold(positive),
        np.arange(_NUM_THRESHOLDS) / _NUM_THRESHOLDS,
        method="lower",
    )
    positive_rates = (score_out_of_fold(positive) >= thresholds).mean(axis=0)
    unlabelled_rates = unlabelled.mean_of(
        lambda examples: score_out_of_fold(examples) >= thresholds
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * len(sample))) for sample in samples
    )
    best_index = np.argmin((unlabelled_rates + confidence_margin) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best_index] / positive_rates[best_index], 0.01, 0.99)
    )


def fit_non_negative_pu(
    positive: np.ndarray,
    unlabelled: UnlabelledDataset,
    prior: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss.

    While the estimated risk on negatives is below zero, updates only push it back up. The loss is
    non-convex, so the weights are initialised from a positive-versus-unlabelled classifier, with
    its bias shifted to accept a fraction ``prior``. Optimisation runs on the sample. Each pass
    measures how the sample's loss and gradient differ from those of the full unlabelled data, and
    subsequent steps correct for the difference (Shamir, Srebro and Zhang, 2014).
    """

    def compute_gradient(
        correction: np.ndarray | int, weights: np.ndarray
    ) -> np.ndarray:
        positive_terms = prior * _mean_loss_terms(weights, positive)
        negative_terms = (
            _mean_loss_terms(weights, unlabelled.sample) + correction - positive_terms
        )
        return (
            negative_terms - positive_terms
            if negative_terms[0] >= 0
            else -negative_terms
        )[1:]

    weights = _fit_logistic_regression(positive, unlabelled.sample, penalty)
    weights[-1] -= np.quantile(unlabelled.sample @ weights, 1 - prior)
    weights = _minimise_with_adam(partial(compute_gradient, 0), weights, penalty)
    for _ in range(_NUM_PASSES):
        global_terms = unlabelled.mean_of(partial(_loss_terms, weights)).astype(
            weights.dtype
        )
        correction = global_terms - _mean_loss_terms(weights, unlabelled.sample)
        weights = _minimise_with_adam(
            partial(compute_gradient, correction), weights, penalty, _PROXIMAL_PENALTY
        )
    return weights


def _loss_terms(weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
    """Return each example's loss under a negative label, followed by the gradient of that loss."""
    loss = sigmoid((examples * weights).sum(axis=1, keepdims=True))
    return np.hstack([loss, loss * (1 - loss) * examples])


def _mean_loss_terms(weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
    loss = sigmoid(examples @ weights)
    return np.append(loss.mean(), _weighted_mean(loss * (1 - loss), examples))


def _assign_folds(examples: np.ndarray) -> np.ndarray:
    """Derive each example's fold from its bytes, so it gets the same fold in both datasets."""
    return (
        np.ascontiguousarray(examples).view(np.uint8).sum(axis=1, dtype=np.int64)
        % _NUM_FOLDS
    )


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _weighted_mean(sigmoid(positive @ -weights), positive)
        return _weighted_mean(sigmoid(unlabelled @ weights), unlabelled) - positive_term

    return _minimise_with_adam(compute_gradient, np.zeros_like(penalty), penalty)


def _weighted_mean(sample_weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
    return sample_weights @ examples / max(1, len(examples))


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    penalty: np.ndarray,
    proximal_penalty: float = 0.0,
) -> np.ndarray:
    """Run Adam with learning rate decay, a per-weight L2 ``penalty`` and a proximal term."""
    weights = initial_weights
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, _NUM_STEPS + 1):
        gradient = (
            gradient_fn(weights)
            + penalty * weights
            + proximal_penalty * (weights - initial_weights)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / (_NUM_STEPS + 1)) * direction
    return weights
