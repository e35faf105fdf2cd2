"""Gradient-boosted trees over binned features, stored as flat arrays.

Every tree is a complete binary tree: node i has the children 2i + 1 and
2i + 2, so scoring walks all rows down one level at a time with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # (trees, leaves)
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Fit to labels 0 and 1; with one label, or no rows, every score is near that label's share."""
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not 0 < y.sum() < len(y):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), prior)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(y), prior)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(x.shape[1]):
                at = (node - first) * bins + binned[:, f]
                g = np.bincount(at, gradient, width * bins).reshape(width, bins)
                h = np.bincount(at, weight, width * bins).reshape(width, bins)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain[(left_h < 0.5) | (all_h - left_h < 0.5)] = 0
                place = gain.argmax(1)
                better = gain[np.arange(width), place] > best
                best = np.where(better, gain[np.arange(width), place], best)
                cut = np.where(better, place, cut)
                for k in np.flatnonzero(better):
                    out.feature[t, first + k] = f
                    out.threshold[t, first + k] = edges[f][min(place[k], len(edges[f]) - 1)]
            split_on = out.feature[t, node]
            node = 2 * node + 1 + (binned[np.arange(len(y)), split_on] > cut[node - first])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        out.value[t] = value
        score += value[leaf]
    return out
