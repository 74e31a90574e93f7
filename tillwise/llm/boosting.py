"""Gradient-boosted trees fitted on a bounded training set and stored as arrays for use in tasks."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tillwise.llm.pu_learning import sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row. Node ``n`` has children ``2n``, ``2n + 1``.

    ``slope`` and ``intercept`` calibrate the summed leaf values into log odds.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the trees by Newton boosting on the logistic loss, using histogram-based splits."""
        edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        num_leaves = 2**depth
        model = cls(
            np.zeros((trees, num_leaves), int),
            np.zeros((trees, num_leaves)),
            np.zeros((trees, num_leaves)),
        )
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for num_nodes in 2 ** np.arange(depth):
                features, split_bins = _best_splits(
                    bins, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes : 2 * num_nodes] = features
                model.cuts[tree, num_nodes : 2 * num_nodes] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), features[nodes]] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, num_leaves)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            )
            margins += model.leaves[tree, nodes]
        return model

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy of the model calibrated by Platt scaling on held-out samples."""
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, (targets - probs) @ design_matrix)
        return replace(self, slope=coefficients[0], intercept=coefficients[1])

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)

    def chances(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(samples) + self.intercept)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split per node in a level."""
    shape = num_nodes, bins.shape[1], _BINS
    flat_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), bins), shape
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(flat_indices, values.repeat(shape[1]), np.prod(shape))
        return sums.reshape(shape).cumsum(axis=2)

    residual_sums = build_cumulative_histogram(residuals)
    hessian_sums = build_cumulative_histogram(hessians)
    left_gain = residual_sums**2 / (hessian_sums + _LEAF_PENALTY)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )
