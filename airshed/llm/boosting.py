"""Boosted trees over binned features, small enough to train on one bounded sample."""

from __future__ import annotations

import numpy as np

RIDGE = 1.0


def bin_edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    """Up to ``bins - 1`` cut points per column, at its quantiles."""
    points = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, points)) for column in values.T]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, column by column."""
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values.T)], axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """How much a leaf with gradient sum ``g`` and curvature sum ``h`` lowers the loss."""
    return g * g / (h + RIDGE)


class BoostedTrees:
    """Binary log-loss boosting; a tree asks one (feature, bin) question per level of each branch."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins

    def fit(self, values: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.edges = bin_edges(values, self.bins)
        binned = to_bins(values, self.edges)
        n, width = binned.shape
        cells = binned + np.arange(width) * self.bins
        score = np.zeros(n)
        self.trees = []
        for _ in range(self.rounds):
            p = logistic(score)
            g, h = labels - p, p * (1 - p)
            leaf = np.zeros(n, np.intp)
            levels = []
            for level in range(self.depth):
                features, cuts = np.zeros(2**level, np.intp), np.full(2**level, self.bins)
                for node in range(2**level):
                    rows = np.flatnonzero(leaf == node)
                    if len(rows) < 20:
                        continue
                    at = cells[rows].ravel()
                    sums = [
                        np.bincount(at, np.repeat(x[rows], width), width * self.bins).reshape(width, self.bins)
                        for x in (g, h)
                    ]
                    left_g, left_h = (s.cumsum(axis=1) for s in sums)
                    total_g, total_h = left_g[:, -1:], left_h[:, -1:]
                    won = gain(left_g, left_h) + gain(total_g - left_g, total_h - left_h) - gain(total_g, total_h)
                    best = int(won.argmax())
                    if won.flat[best] > 1e-6:
                        features[node], cuts[node] = divmod(best, self.bins)
                leaf = 2 * leaf + (binned[np.arange(n), features[leaf]] > cuts[leaf])
                levels.append((features, cuts))
            leaves = 2**self.depth
            steps = self.rate * np.bincount(leaf, g, leaves) / (np.bincount(leaf, h, leaves) + RIDGE)
            score += steps[leaf]
            self.trees.append((levels, steps))
        self._keep_asked_features()
        return self

    def _keep_asked_features(self) -> None:
        """Drops the features that no tree asks about, so that scoring does not bin them."""
        self.used = np.unique(np.concatenate([f for levels, _ in self.trees for f, _ in levels]))
        self.edges = [self.edges[i] for i in self.used]
        self.trees = [
            ([(np.searchsorted(self.used, f), cuts) for f, cuts in levels], steps) for levels, steps in self.trees
        ]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        binned = to_bins(values[:, self.used], self.edges)
        rows, score = np.arange(len(binned)), np.zeros(len(binned))
        for levels, steps in self.trees:
            leaf = np.zeros(len(binned), np.intp)
            for features, cuts in levels:
                leaf = 2 * leaf + (binned[rows, features[leaf]] > cuts[leaf])
            score += steps[leaf]
        return score
