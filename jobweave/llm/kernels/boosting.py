"""Gradient-boosted trees with logistic loss, for integer features in the range [0, `BINS`)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

BINS = 64
_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. The root is node 1, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Grow each tree level by level from gradient histograms, setting leaf values with a Newton step."""
        shape = (trees, 1 << depth)
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.uint8), np.zeros(shape)
        )
        margins = np.zeros(len(x))
        bin_ids = np.arange(x.shape[1]) * BINS + x
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            probs = sigmoid(margins)
            residuals, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.ones(len(x), np.intp),
            )
            for n_nodes in 1 << np.arange(depth):
                best_splits = _find_best_splits(
                    bin_ids, nodes - n_nodes, n_nodes, residuals, hessians
                )
                features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                    np.divmod(best_splits, BINS)
                )
                nodes = _route_to_children(x, nodes, features, thresholds)
            residual_sums, hess_sums = (
                np.bincount(nodes - len(leaves), w, len(leaves))
                for w in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sums / (hess_sums + _REGULARIZATION)
            margins += leaves[nodes - len(leaves)]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(x))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(x), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = _route_to_children(x, nodes, features, thresholds)
            margins += leaves[nodes - len(leaves)]
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds, using held-out labels."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _route_to_children(
    x: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (x[np.arange(len(x)), features[nodes]] > thresholds[nodes])


def _find_best_splits(
    bin_ids: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the highest-gain split for each node in a level, encoded as `feature * BINS + threshold`."""
    n_feats = bin_ids.shape[1]
    indices = (bin_ids + nodes[:, None] * n_feats * BINS).ravel()
    residual_sums, hess_sums = (
        np.bincount(indices, np.repeat(w, n_feats), n_nodes * n_feats * BINS)
        .reshape(n_nodes, n_feats, BINS)
        .cumsum(2)
        for w in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hess_sums + _REGULARIZATION)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hess_sums[..., -1:] - hess_sums + _REGULARIZATION
    )
    return (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1)
