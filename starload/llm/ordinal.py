"""Cumulative-link ordinal regression (McCullagh, JRSS B 1980) on sparse features.

All grades share one weight vector. The probability that an example exceeds grade j is
``sigmoid(score - thresholds[j])``, with the thresholds in ascending order.
"""

from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 600
LEARNING_RATE = 0.3
# Adam's beta1 and beta2: decay rates for the moving averages of the gradient and its square.
MOMENTUM, SCALE_MEMORY = 0.9, 0.99


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, returning one score per row."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def probabilities_above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= j) for each score and grade j, followed by 0 for exceeding the top grade."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((scores[:, None] - bounds) / 2)) / 2


def fit_ordinal(
    examples: SparseRows, ranks: np.ndarray, features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``ranks`` encodes the examples' grades as consecutive integers from 0. Weights are non-negative,
    so a feature can only raise a grade. To keep the thresholds ordered, they are parameterized by
    the first threshold and the logarithms of the gaps. The optimizer is projected Adam.
    """
    cdf = np.cumsum(np.bincount(ranks))[:-1] / max(len(ranks), 1)
    if not len(cdf):
        return np.zeros(features), np.zeros(0)
    init_thresholds = np.log(cdf / (1 - cdf))
    params = np.concatenate(
        [np.zeros(features), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    weights, first_threshold, log_gaps = np.split(params, [features, features + 1])
    transposed = SparseRows(features, examples.columns, examples.rows, examples.values)

    def get_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        score_grad, threshold_grad = _compute_gradients(
            examples.times(weights), get_thresholds(), ranks
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(log_gaps)]
        )
        gradient = np.concatenate([transposed.times(score_grad) + penalty, gap_grad])

        exp_avg += (1 - MOMENTUM) * (gradient - exp_avg)
        exp_avg_sq += (1 - SCALE_MEMORY) * (gradient**2 - exp_avg_sq)
        scale = np.sqrt(exp_avg_sq / (1 - SCALE_MEMORY**step)) + 1e-9
        params -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * exp_avg
            / (1 - MOMENTUM**step)
            / scale
        )
        np.maximum(weights, 0, out=weights)
    return weights, get_thresholds()


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to scores and thresholds.

    A grade's probability is P(reached) * P(not exceeded) * (1 - exp(-gap between its thresholds)).
    This form avoids dividing by a probability that may round to zero.
    """
    probs = probabilities_above(scores, thresholds)
    rows = np.arange(len(ranks))
    prob_below = 1 - probs[rows, ranks]
    prob_above = probs[rows, ranks + 1]
    gap_term = np.concatenate([[0], 1 / np.expm1(np.diff(thresholds)), [0]])[ranks]
    lower_term = np.bincount(ranks, prob_below + gap_term)[1:]
    upper_term = np.bincount(ranks, prob_above + gap_term)[:-1]
    return prob_above - prob_below, lower_term - upper_term
