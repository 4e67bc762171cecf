"""Gradient-boosted decision trees for a yes or no answer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.3
BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth, stored level by level: the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Second-order boosting of the logistic loss over binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], 1)
    width, inner = rows.shape[1] * BINS, 2 ** DEPTH - 1
    cells = binned + np.arange(rows.shape[1]) * BINS
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds, trees = np.full(len(rows), base), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node, feature, limit = np.zeros(len(rows), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, n = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width + cells).ravel()
            sums = [np.bincount(at, np.repeat(x, rows.shape[1]), n * width).reshape(n, -1, BINS).cumsum(2) for x in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            for k, e in enumerate(edges):
                gain[:, k, len(e):] = 0
            for k, best in enumerate(gain.reshape(n, -1).argmax(1)):
                f, b = divmod(int(best), BINS)
                if gain[k, f, b] > 1e-9:
                    feature[first + k], limit[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        g, h = (np.bincount(node - inner, x, 2 ** DEPTH) for x in (slope, bend))
        leaf = RATE * g / (h + 1)
        odds += leaf[node - inner]
        trees.append((feature, limit, leaf))
    return BoostedTrees(*(np.array(x) for x in zip(*trees)), base)
