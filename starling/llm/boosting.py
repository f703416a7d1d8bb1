"""Gradient-boosted regression trees for two classes, on small numeric tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete binary trees: ``feature`` and ``limit`` by inner node, ``value`` by leaf, and the log-odds before any tree."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += value[node - (1 << depth) + 1]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, smooth: float = 5.0) -> Trees:
    """Fit trees to the logistic loss with Newton steps on binned features."""
    count, width = rows.shape
    limits = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(limits[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(prior / (1 - prior)))
    score, inner = np.full(count, base), (1 << depth) - 1
    features, cuts, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend, node = labels - chance, chance * (1 - chance), np.zeros(count, np.int64)
        for level in range(depth):
            begin, size = (1 << level) - 1, 1 << level
            best = np.full(size, 1e-6)
            for f in range(width):
                place = (node - begin) * BINS + binned[:, f]
                g, h = (np.bincount(place, x, size * BINS).reshape(size, BINS).cumsum(axis=1) for x in (slope, bend))
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + smooth) + (whole_g - g) ** 2 / (whole_h - h + smooth) - whole_g**2 / (whole_h + smooth))[:, :-1]
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(size), top] > best)
                best[better] = gain[better, top[better]]
                features[tree, begin + better], cuts[tree, begin + better] = f, limits[top[better], f]
            node = 2 * node + 1 + (rows[np.arange(count), features[tree, node]] > cuts[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, bend))
        values[tree] = rate * g / (h + smooth)
        score += values[tree, leaf]
    return Trees(features, cuts, values, base)
