"""Gradient-boosted trees for binary classification (Friedman, 2001), calibrated with Platt scaling.

The model is a few small arrays, so inference can run inside the task that generates the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from wardlake.llm.ordinal import sigmoid

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per array row. Samples above a split threshold (``bounds``) go right."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.bounds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit Platt scaling on held-out samples and return the calibrated model."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        if not (num_positives and num_negatives):
            return self
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets)
            )
        return replace(self, slope=coefficients[0], intercept=coefficients[1])


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train by Newton boosting on the logistic loss, growing trees level-wise from histograms of binned features."""
    num_samples, num_features = samples.shape
    bin_edges = np.full((num_features, _NUM_BINS), np.inf)
    for feature, column in enumerate(samples.T):
        values = np.unique(column)
        midpoints = (values[:-1] + values[1:]) / 2
        thresholds = midpoints[:: len(midpoints) // _NUM_BINS + 1][: _NUM_BINS - 1]
        bin_edges[feature, : len(thresholds)] = thresholds
    bins = (samples[:, :, None] > bin_edges).sum(axis=2)
    flat_bins = bins + np.arange(num_features) * _NUM_BINS

    model = BoostedTrees(
        np.zeros((trees, 2**depth - 1), np.int64),
        np.zeros((trees, 2**depth - 1)),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(num_samples)
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(num_samples, np.int64)
        for num_nodes in 2 ** np.arange(depth):
            histogram_indices = (
                flat_bins + nodes[:, None] * num_features * _NUM_BINS
            ).ravel()
            residual_sums, hessian_sums = (
                np.bincount(
                    histogram_indices,
                    np.repeat(values, num_features),
                    num_nodes * num_features * _NUM_BINS,
                )
                .reshape(num_nodes, num_features, _NUM_BINS)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = residual_sums**2 / (hessian_sums + 1) + (
                residual_sums[..., -1:] - residual_sums
            ) ** 2 / (hessian_sums[..., -1:] - hessian_sums + 1)
            feature, split_bin = np.divmod(
                gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.bounds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[np.arange(num_samples), feature[nodes]] > split_bin[nodes]
            )
        newton_steps = np.bincount(nodes, residuals, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + 1
        )
        model.leaves[tree] = learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model
