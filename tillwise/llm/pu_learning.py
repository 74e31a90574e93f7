"""Trains a linear classifier with positive-unlabelled (PU) learning.

The unlabelled rows are a mixture of positives, with proportion ``prior``, and negatives. Their loss
as negatives, minus the positives' contribution, is an unbiased estimate of the negative risk. The
estimate is clipped at zero because negative values would reward overfitting (Kiryo et al., 2017)::

    risk = prior * loss(P as positive) + max(0, loss(U as negative) - prior * loss(P as negative))

Each statistic is summed over all rows in one Spark pass; no rows are collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwise.runtime.blocks import Blocks

_SCORE_BINS = 512
_PRIOR_RISK = 0.1
_MAX_PASSES = 60
_TOLERANCE = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Quadratic(NamedTuple):
    """A function's value, gradient and Hessian at the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, factor: float, other: "Quadratic") -> "Quadratic":
        return Quadratic(
            *(left + factor * right for left, right in zip(self, other, strict=True))
        )


@dataclass(frozen=True)
class PuLearner:
    """Trains on ``rows``: a label column (1 for labelled positives, else 0), then input columns.

    All rows, including the labelled positives, form the unlabelled set. ``expand`` maps a block of
    inputs to ``width`` features, the first being the constant 1 for the intercept. ``shrinkage`` is
    the L2 regularization strength (Gaussian prior precision) for the remaining weights.
    """

    rows: DataFrame
    expand: Callable[[np.ndarray], np.ndarray]
    width: int
    shrinkage: float = 1.0

    def estimate_prior(self) -> float:
        """Estimate the positive class prior with best-bin estimation (Garg et al., 2021).

        If only positives score above a threshold, the prior is the fraction of all rows above it
        divided by the fraction of labelled rows above it. The score is a least-squares fit of the
        density ratio, and the threshold is chosen to minimise the upper confidence bound.
        """
        expand, width = self.expand, self.width
        counts, (positive_loss, _, unlabelled_loss) = self._losses(np.zeros(width))
        # At zero weights, the Hessian is a quarter of the second-moment matrix. Overfitting the
        # labelled rows would underestimate the prior, so this fit is heavily regularized.
        ratio_weights = np.linalg.solve(
            unlabelled_loss.hessian + width * self._ridge(counts[0]),
            positive_loss.hessian[0],
        )

        def compute_histograms(block: np.ndarray) -> np.ndarray:
            bins = ((2 - expand(block[:, 1:]) @ ratio_weights) * _SCORE_BINS / 2).clip(
                0, _SCORE_BINS - 1
            )
            return np.array(
                [
                    np.bincount(bins.astype(int), row_weights, _SCORE_BINS)
                    for row_weights in (block[:, 0], None)
                ]
            )

        tail_probs = (
            Blocks(self.rows).sum(compute_histograms, (2, _SCORE_BINS)).cumsum(axis=1)
            / counts[:, None]
        )
        positive_tail, unlabelled_tail = tail_probs[:, tail_probs[0] > 0]
        error_bound = np.sqrt(math.log(4 / _PRIOR_RISK) / (2 * counts)).sum()
        best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
        return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))

    def fit(self, prior: float) -> np.ndarray:
        """Return the weights that minimise the non-negative risk, using damped Newton steps.

        With logistic loss, the risk is the maximum of two convex functions, so it is convex.
        """
        weights = np.zeros(self.width)
        step = np.zeros(self.width)
        best_risk = math.inf
        predicted_decrease = math.inf
        for _ in range(_MAX_PASSES):
            positive, negative = self.risk_terms(weights + step, prior)
            risk = positive.value + max(negative.value, 0)
            if risk < best_risk:
                weights, best_risk = weights + step, risk
                step, predicted_risk = _compute_newton_step(positive, negative)
                predicted_decrease = risk - predicted_risk
            else:
                step = step / 2
                predicted_decrease = predicted_decrease / 2
            if predicted_decrease < _TOLERANCE:
                break
        return weights

    def risk_terms(
        self, weights: np.ndarray, prior: float
    ) -> tuple[Quadratic, Quadratic]:
        """Return the positive risk including the L2 penalty, and the unclipped negative risk."""
        counts, (as_positive, as_negative, unlabelled) = self._losses(weights)
        ridge = self._ridge(counts[0])
        penalty = Quadratic(weights @ ridge @ weights / 2, ridge @ weights, ridge)
        return penalty.plus(prior, as_positive), unlabelled.plus(-prior, as_negative)

    def _ridge(self, n_labelled: float) -> np.ndarray:
        return np.diag([0.01, *[self.shrinkage] * (self.width - 1)]) / n_labelled

    def _losses(self, weights: np.ndarray) -> tuple[np.ndarray, list[Quadratic]]:
        """Return the labelled and total row counts, and the three mean losses in the risk."""
        expand, width = self.expand, self.width

        def sum_block_losses(block: np.ndarray) -> np.ndarray:
            unlabelled = expand(block[:, 1:])
            positives = unlabelled[block[:, 0] == 1]
            return np.array(
                [
                    _loss_sums(features, weights)
                    for features in (-positives, positives, unlabelled)
                ]
            )

        totals = Blocks(self.rows).sum(sum_block_losses, (3, 2 + width + width**2))
        means = totals[:, 1:] / totals[:, :1]
        losses = [
            Quadratic(
                row[0], row[1 : 1 + width], row[1 + width :].reshape(width, width)
            )
            for row in means
        ]
        return totals[1:, 0], losses


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a flat array of count, logistic loss, gradient and Hessian, with rows as negatives."""
    margins = features @ weights
    probs = sigmoid(margins)
    hessian = (features.T * (probs * (1 - probs))) @ features
    return np.concatenate(
        [
            [len(features), np.logaddexp(0, margins).sum()],
            probs @ features,
            hessian.ravel(),
        ]
    )


def _compute_newton_step(
    positive: Quadratic, negative: Quadratic
) -> tuple[np.ndarray, float]:
    """Minimise the local model of ``positive + max(0, negative)``; return the step and the minimum.

    Bisects for the multiplier in [0, 1] that maximises the minimum of
    ``positive + multiplier * negative``, which is where the step brings ``negative`` to zero.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        multiplier = (low + high) / 2
        lagrangian = positive.plus(multiplier, negative)
        step = -np.linalg.solve(lagrangian.hessian, lagrangian.gradient)
        if (
            negative.value
            + negative.gradient @ step
            + step @ negative.hessian @ step / 2
            > 0
        ):
            low = multiplier
        else:
            high = multiplier
    return step, lagrangian.value + lagrangian.gradient @ step / 2
