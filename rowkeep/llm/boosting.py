"""Histogram gradient-boosted trees for binary classification, stored as flat arrays for vectorized traversal."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of equal-depth complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    Attributes:
        prior: Baseline log odds before any tree is applied.
        features: Index of the split feature at each internal node.
        thresholds: Split thresholds; larger values go right. Infinity marks a node that does not split.
        leaves: Each leaf's contribution to the log odds.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the feature matrix."""
        tree_idx = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        node_idx = np.zeros((len(samples), len(tree_idx)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return _sigmoid(
            self.prior + self.leaves[tree_idx, node_idx - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Trains a `Forest` by Newton boosting on the logistic loss, using quantile-binned features.

    Each tree uses a random `feature_share` fraction of the features so the model does not rely on any single one.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    feature_share: float = 0.4

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest. It predicts 0.5 if there are no samples, and the only class if all labels are the same."""
        num_internal = 2**self.depth - 1
        forest = Forest(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((self.trees, num_internal), np.intp),
            np.full((self.trees, num_internal), np.inf),
            np.zeros((self.trees, num_internal + 1)),
        )
        if not len(samples):
            return forest
        bin_edges = np.array([self._upper_edges(values) for values in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, samples.T, strict=True)
            ]
        )
        log_odds = np.full(len(samples), forest.prior)
        rng = np.random.default_rng(0)
        for tree_idx in range(self.trees):
            probability = _sigmoid(log_odds)
            neg_gradient, hessian = labels - probability, probability * (
                1 - probability
            )
            node_idx = np.zeros(len(samples), np.intp)
            feature_subset = rng.permutation(len(binned))[
                : math.ceil(self.feature_share * len(binned))
            ]
            for num_nodes in (2**level for level in range(self.depth)):
                subset_idx, split_bin = self._best_splits(
                    binned[feature_subset], node_idx, num_nodes, neg_gradient, hessian
                )
                split_feature = feature_subset[subset_idx]
                forest.features[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = (
                    split_feature
                )
                forest.thresholds[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = (
                    bin_edges[split_feature, split_bin]
                )
                node_idx = 2 * node_idx + (
                    binned[split_feature[node_idx], np.arange(len(samples))]
                    > split_bin[node_idx]
                )
            grad_sum, hess_sum = (
                np.bincount(node_idx, values, num_internal + 1)
                for values in (neg_gradient, hessian)
            )
            forest.leaves[tree_idx] = (
                self.learning_rate * grad_sum / (hess_sum + self.ridge)
            )
            log_odds += forest.leaves[tree_idx, node_idx]
        return forest

    def _upper_edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges, placing each at the midpoint of the widest gap within its quantile range."""
        sorted_values = np.sort(values.astype(float))
        edges = np.full(self.bins, np.inf)
        for bin_idx, gap_indices in enumerate(
            np.array_split(np.arange(len(sorted_values) - 1), self.bins - 1)
        ):
            if len(gap_indices):
                widest_idx = gap_indices[
                    np.argmax(
                        sorted_values[gap_indices + 1] - sorted_values[gap_indices]
                    )
                ]
                edges[bin_idx] = (
                    sorted_values[widest_idx] + sorted_values[widest_idx + 1]
                ) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        node_idx: np.ndarray,
        num_nodes: int,
        neg_gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best feature and highest left-child bin for each node in a level. The final bin means no split."""

        def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(indices, weights, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for indices in hist_indices
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        hist_indices = binned + node_idx * self.bins
        left_grad = cumulative_histograms(neg_gradient)
        left_hess = cumulative_histograms(hessian)
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        score = left_grad**2 / (left_hess + self.ridge) + right_grad**2 / (
            right_hess + self.ridge
        )
        gain = (score - score[..., -1:]).reshape(num_nodes, -1)
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return split_feature, np.where(
            gain.max(axis=1) > 1e-9, split_bin, self.bins - 1
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
