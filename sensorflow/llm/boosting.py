"""Histogram gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Complete trees of one depth, flattened: ``feature`` and ``threshold`` of inner nodes and ``value`` of
    leaves have a row for each tree; the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all rows walking down a tree together."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               smoothing: float = 5.0) -> Forest:
    """Fit trees to the logistic loss. Each level of a tree takes one pass over binned features.

    With no rows the forest answers 0.5, with a single class close to that class.
    """
    inner, width = 2 ** depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    forest = Forest(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return forest
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    score = np.full(len(y), forest.start)
    cells = binned + np.arange(width) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2)
                    for v in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g ** 2 / (all_h + smoothing)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            forest.feature[t, first:first + count] = feature
            forest.threshold[t, first:first + count] = edges[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[own]] > cut[own])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        forest.value[t] = rate * g / (h + smoothing)
        score += forest.value[t][leaf]
    return forest
