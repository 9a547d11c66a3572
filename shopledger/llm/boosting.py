"""Gradient-boosted trees in numpy, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class BoostedTrees:
    """Complete binary trees as node arrays: the children of node i are 2i + 1 and 2i + 2.

    A row goes right if its feature exceeds the node's threshold.
    """

    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner] if len(x) else 0
        return sigmoid(total)


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int] | None = None, trees: int = 40,
              depth: int = 3, rate: float = 0.3, bins: int = 64, least_rows: int = 10,
              penalty: float = 1.0) -> BoostedTrees:
    """Fit logistic loss on features ``x`` and classes ``y`` (0 or 1).

    ``monotone`` has 1, -1 or 0 for each feature: the score may only rise with
    it, only fall with it, or move freely.
    """
    n, width = x.shape
    monotone = np.zeros(width, int) if monotone is None else np.asarray(monotone)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), int)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    score = np.full(n, base)
    for tree in range(trees):
        p = sigmoid(score)
        slope, bend = y - p, p * (1 - p)
        rows, bounds = {0: np.arange(n)}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            own, (low, high) = rows.pop(node), bounds.pop(node)
            split = _best_split(binned[own], slope[own], bend[own], bins, monotone, low, high,
                                least_rows, penalty)
            middle = (low, high), (low, high)
            right = np.zeros(len(own), bool)
            if split:
                f, at, left_value, right_value = split
                feature[tree, node], threshold[tree, node] = f, cuts[at, f]
                right = binned[own, f] > at
                if monotone[f]:
                    half = (left_value + right_value) / 2
                    middle = ((low, half), (half, high))[::monotone[f]]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
            bounds[2 * node + 1], bounds[2 * node + 2] = middle
        for leaf in range(inner + 1):
            own = rows[inner + leaf]
            step = slope[own].sum() / (bend[own].sum() + penalty)
            value[tree, leaf] = rate * np.clip(step, *bounds[inner + leaf])
            score[own] += value[tree, leaf]
    return BoostedTrees(base, feature, threshold, value)


def _best_split(binned, slope, bend, bins, monotone, low, high, least_rows, penalty):
    """``(feature, last bin on the left, left value, right value)`` of the best allowed split."""
    width = binned.shape[1]
    cell = (binned + np.arange(width) * bins).ravel()

    def left_sums(weights=None):
        repeated = None if weights is None else np.repeat(weights, width)
        return np.bincount(cell, repeated, width * bins).reshape(width, bins).cumsum(1)[:, :-1]

    count, gain, curve = left_sums(), left_sums(slope), left_sums(bend)
    all_gain, all_curve = slope.sum(), bend.sum()
    left = np.clip(gain / (curve + penalty), low, high)
    right = np.clip((all_gain - gain) / (all_curve - curve + penalty), low, high)

    def won(step, g, h):
        return 2 * step * g - step * step * (h + penalty)

    whole = np.clip(all_gain / (all_curve + penalty), low, high)
    better = (won(left, gain, curve) + won(right, all_gain - gain, all_curve - curve)
              - won(whole, all_gain, all_curve))
    allowed = ((count >= least_rows) & (len(slope) - count >= least_rows)
               & ((right - left) * monotone[:, None] >= 0))
    better = np.where(allowed, better, 0)
    f, at = np.unravel_index(better.argmax(), better.shape)
    return (f, at, left[f, at], right[f, at]) if better[f, at] > 1e-9 else None
