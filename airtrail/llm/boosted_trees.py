"""Gradient-boosted trees on binned features, stored as flat arrays and applied with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: inner node i has children 2i + 1 and 2i + 2; leaves follow the inner nodes."""
    base: float
    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; a value at or above goes right
    leaves: np.ndarray      # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of x."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] >= threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3, rate: float = 0.2,
              bins: int = 64, shrink: float = 1.0) -> Trees:
    """Fit to rows x with labels y (0 or 1); without rows or with one label the base rate is returned for all."""
    n, width = x.shape
    rate_one = (y.sum() + 1) / (n + 2)
    base = float(np.log(rate_one / (1 - rate_one)))
    inner = 2 ** depth - 1
    if not n or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins)) for f in range(width)]
    cell = np.stack([np.searchsorted(c, x[:, f], side="right") for f, c in enumerate(cuts)], axis=1)
    score = np.full(n, base)
    features, thresholds, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            gains, where = np.full(count, 1e-6), np.zeros((count, 2), np.int64)
            found = np.zeros(count, bool)
            for f in range(width):
                at = (node - first) * bins + cell[:, f]
                g = np.bincount(at, gradient, count * bins).reshape(count, bins)
                h = np.bincount(at, curvature, count * bins).reshape(count, bins)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (left_g ** 2 / (left_h + shrink) + (all_g - left_g) ** 2 / (all_h - left_h + shrink)
                        - all_g ** 2 / (all_h + shrink))[:, :len(cuts[f])]
                best = gain.argmax(1)
                better = gain[np.arange(count), best] > gains
                gains[better] = gain[np.arange(count), best][better]
                where[better] = np.stack([np.full(count, f), best], 1)[better]
                found |= better
            for k in np.flatnonzero(found):
                feature[first + k], threshold[first + k] = where[k, 0], cuts[where[k, 0]][where[k, 1]]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] >= threshold[node])
        leaf = rate * np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, curvature, inner + 1) + shrink)
        score += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(leaves))
