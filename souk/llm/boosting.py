"""Gradient-boosted trees for a yes/no label, with monotonic constraints, as flat numpy arrays.

Spark's own boosted trees take no monotonic constraints. Training works on a bounded sample of
numeric rows; scoring walks all trees of all rows at once and runs inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees. A leaf is its own child, so every row takes ``depth`` equal steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the label for each row of ``x``."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.start + self.value[at].sum(axis=1)


def train(
    x: np.ndarray,
    label: np.ndarray,
    monotonic: dict[int, int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 48,
    least: int = 20,
    ridge: float = 1.0,
) -> Trees:
    """Fit ``trees`` trees to the labels (0 or 1) of ``x``.

    ``monotonic`` maps a feature to 1 or -1 where the score may only rise or only fall with it.
    With rows of one label only, or none, there are no trees and the score is the same for all.
    """
    share = (label.sum() + 1) / (len(label) + 2)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = np.array([np.searchsorted(e, c) for e, c in zip(edges, x.T)]).T if len(x) else x
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def weight(gradient: float, hessian: float, low: float, high: float) -> float:
        return min(max(gradient / (hessian + ridge), low), high)

    def gain(gradient: float, hessian: float, value: float) -> float:
        return gradient * value - 0.5 * (hessian + ridge) * value * value

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = residual[rows].sum(), curvature[rows].sum()
        own = weight(g, h, low, high)
        node = len(nodes)
        nodes.append([0, 0.0, node, node, rate * own])
        best, split = gain(g, h, own) + 1e-6, None
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least else ():
            column = binned[rows, f]
            size = len(edges[f]) + 1
            sums = [np.cumsum(np.bincount(column, w, size)) for w in (residual[rows], curvature[rows], None)]
            for b in range(size - 1):
                n, gl, hl = sums[2][b], sums[0][b], sums[1][b]
                if min(n, len(rows) - n) < least:
                    continue
                a, c = weight(gl, hl, low, high), weight(g - gl, h - hl, low, high)
                if (c - a) * monotonic.get(f, 0) < 0:
                    continue
                total = gain(gl, hl, a) + gain(g - gl, h - hl, c)
                if total > best:
                    best, split = total, (f, b, a, c)
        if split:
            f, b, a, c = split
            middle, way = (a + c) / 2, monotonic.get(f, 0)
            bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[way]
            under = binned[rows, f] <= b
            nodes[node][:2] = [f, edges[f][b]]
            nodes[node][2] = grow(rows[under], level + 1, *bounds[:2])
            nodes[node][3] = grow(rows[~under], level + 1, *bounds[2:])
        return node

    if 0 < label.sum() < len(label):
        score = np.full(len(x), start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            residual, curvature = label - chance, chance * (1 - chance)
            roots.append(grow(np.arange(len(x)), 0, -np.inf, np.inf))
            score += _flat(nodes, roots[-1:], depth, 0.0).score(x)
    return _flat(nodes, roots, depth, start)


def _flat(nodes: list[list[float]], roots: list[int], depth: int, start: float) -> Trees:
    columns = np.array(nodes).T if nodes else np.zeros((5, 0))
    feature, left, right = (columns[i].astype(np.int64) for i in (0, 2, 3))
    return Trees(np.array(roots, np.int64), feature, columns[1], left, right, columns[4], depth, start)
