"""Gradient-boosted decision trees on numpy arrays, with monotonic constraints.

Trees grow on binned features by the gain of the logistic loss. A constrained
feature may only move the score one way: splits that break this are refused
and each side's values are bounded by the middle of the split. All trees are
stored as flat node arrays, so a batch of rows walks them level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees; a leaf's children are itself. ``roots``: each tree's first node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        line = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[line, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, bins: int = 48, rate: float = 0.25) -> Trees:
    """Fit to 0/1 ``labels``. ``directions``: per feature 1 (may only raise the score), -1 (lower) or 0."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    total = np.full(len(rows), start := float(np.log(share / (1 - share))))
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def leaf_value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return -g / (h + 1.0)

    def saved(g: np.ndarray, h: np.ndarray, v: np.ndarray) -> np.ndarray:
        """How much of the loss the value ``v`` saves."""
        return -(g * v + 0.5 * (h + 1.0) * v * v)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        node = len(value)
        g, h = gradient[members], weight[members]
        for array, item in ((feature, 0), (threshold, np.inf), (left, node), (right, node), (value, 0.0)):
            array.append(item)
        own = saved(g.sum(), h.sum(), np.clip(leaf_value(g.sum(), h.sum()), low, high))
        best = (own + 1e-3, None)
        for f, direction in enumerate(directions if level < depth else []):
            if not len(edges[f]):
                continue
            gl, hl = (np.cumsum(np.bincount(binned[members, f], w, len(edges[f]) + 1))[:-1] for w in (g, h))
            gr, hr = g.sum() - gl, h.sum() - hl
            a, b = np.clip(leaf_value(gl, hl), low, high), np.clip(leaf_value(gr, hr), low, high)
            gain = np.where((direction * (b - a) < 0) | (hl < 1) | (hr < 1), -np.inf, saved(gl, hl, a) + saved(gr, hr, b))
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (float(gain[at]), (f, at, float(a[at]), float(b[at])))
        if best[1] is None:
            value[node] = rate * float(np.clip(leaf_value(g.sum(), h.sum()), low, high))
            total[members] += value[node]
            return node
        f, at, a, b = best[1]
        middle, goes_left = (a + b) / 2, binned[members, f] <= at
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[directions[f]]
        feature[node], threshold[node] = f, float(edges[f][at])
        left[node] = grow(members[goes_left], level + 1, *bounds[0])
        right[node] = grow(members[~goes_left], level + 1, *bounds[1])
        return node

    for _ in range(trees):
        likely = 1 / (1 + np.exp(-total))
        gradient, weight = likely - labels, likely * (1 - likely)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    return Trees(*map(np.array, (feature, threshold, left, right, value, roots)), depth, start)
