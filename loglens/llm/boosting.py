"""Gradient boosting of symmetric trees for small feature tables."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier.  Every level of a tree asks one question of all rows, so
    the answers of a row are the digits of its leaf's number."""

    def __init__(self, rounds: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 24):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
        logit = np.full(len(y), self.base)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-logit))
            slope, curve = y - chance, chance * (1 - chance)
            leaf, questions = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                best = (-1.0, 0, 0)
                for f, own in enumerate(binned):
                    shape = (1 << level, self.bins + 1)
                    g, h = (np.bincount(leaf * shape[1] + own, w, shape[0] * shape[1]).reshape(shape).cumsum(1) for w in (slope, curve))
                    gain = (g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(0)[:len(cuts[f])]
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), f, int(gain.argmax()))
                questions.append((best[1], float(cuts[best[1]][best[2]]) if len(cuts[best[1]]) else 0.0))
                leaf = leaf * 2 + (x[:, best[1]] > questions[-1][1])
            g, h = (np.bincount(leaf, w, 1 << self.depth) for w in (slope, curve))
            values = self.rate * g / (h + 1)
            self.trees.append((questions, values))
            logit += values[leaf]
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        logit = np.full(len(x), self.base)
        for questions, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for f, cut in questions:
                leaf = leaf * 2 + (x[:, f] > cut)
            logit += values[leaf]
        return 1 / (1 + np.exp(-logit))
