"""Small gradient-boosted trees for two classes."""

from __future__ import annotations

import numpy as np

BINS = 16


class BoostedTrees:
    """Additive regression trees on the logistic loss.

    A tree is a full binary tree of ``depth`` levels, kept as arrays of
    features and cuts in level order.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, smoothing: float = 1.0):
        self.trees, self.depth, self.rate, self.smoothing = trees, depth, rate, smoothing
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _leaf(self, x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return node - len(feature)

    def _grow(self, x, binned, cuts, gradient, curvature):
        inner = 2 ** self.depth - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            for f in range(x.shape[1]):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], curvature[rows], BINS))
                score = lambda a, b: a * a / (b + self.smoothing)
                gain = (score(g, h) + score(g[-1] - g, h[-1] - h) - score(g[-1], h[-1]))[:-1]
                if gain.max() > best:
                    best, feature[at], cut[at] = gain.max(), f, cuts[f][gain.argmax()]
            node[rows] = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
        leaf = node - inner
        total = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + self.smoothing)
        return feature, cut, total * self.rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower") for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1)
        margin = np.zeros(len(y))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, binned, cuts, y - chance, chance * (1 - chance))
            self.fitted.append(tree)
            margin += tree[2][self._leaf(x, *tree[:2])]
        return self

    def chances(self, x: np.ndarray) -> np.ndarray:
        margin = sum((value[self._leaf(x, feature, cut)] for feature, cut, value in self.fitted), np.zeros(len(x)))
        return 1 / (1 + np.exp(-margin))
