"""Gradient-boosted trees for yes-or-no labels, fitted on a sample and scored as plain node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees, one per row. Node i goes to 2i + 1 if its feature is at most its limit, else to 2i + 2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray  # of the leaves, in order
    start: float


def tree_scores(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """The chance of a yes for each of ``rows``. All rows take one step in all trees at a time."""
    each, inner = np.arange(len(trees.feature)), trees.feature.shape[1]
    node = np.zeros((len(rows), len(each)), np.int64)
    for _ in range(inner.bit_length()):
        node = 2 * node + 1 + (np.take_along_axis(rows, trees.feature[each, node], 1) > trees.limit[each, node])
    return 1 / (1 + np.exp(-trees.start - trees.value[each, node - inner].sum(1)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    signs: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 1.0,
    least: int = 20,
) -> Trees:
    """Fit to ``labels`` (0 or 1); ``signs`` holds 1, -1 or 0 for features that may only raise, only lower, or do either.

    Where a sign is given, a split that goes against it is not taken, and the
    halves' descendants stay on their own sides of the middle between them, so
    that the score of a whole tree, and of their sum, follows the sign.
    """
    share = np.clip(labels.mean(), 0.5 / len(labels), 1 - 0.5 / len(labels))
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)  # bin i: at most cut i
    inner = 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(rows), np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first = 2**level - 1
            best = np.full(2**level, 1e-6)
            middle = np.zeros(2**level)
            for j in range(rows.shape[1]):
                at = (node - first) * bins + binned[:, j]
                sums = [np.bincount(at, w, 2**level * bins).reshape(-1, bins) for w in (slope, bend, np.ones(len(rows)))]
                (g, h, n), (gs, hs, ns) = (np.cumsum(s, 1) for s in sums), (s.sum(1, keepdims=True) for s in sums)
                lo, hi = (b[first : first + 2**level, None] for b in (low, high))
                left, right, whole = (np.clip(a / (b + ridge), lo, hi) for a, b in ((g, h), (gs - g, hs - h), (gs, hs)))
                gain = sum(
                    s * (2 * a * v - (b + ridge) * v * v)
                    for s, a, b, v in ((1, g, h, left), (1, gs - g, hs - h, right), (-1, gs, hs, whole))
                )
                gain[(n < least) | (ns - n < least) | (signs[j] * (right - left) < 0)] = 0
                gain[:, len(cuts[j]) :] = 0
                cut, each = gain.argmax(1), np.arange(2**level)
                better = gain[each, cut] > best
                best[better] = gain[each, cut][better]
                feature[t, first + each[better]] = j
                limit[t, first + each[better]] = cuts[j][cut[better]]
                middle[better] = ((left + right) / 2)[each, cut][better]
            for i in range(2**level):
                here, (few, many) = first + i, (2 * (first + i) + 1, 2 * (first + i) + 2)
                low[[few, many]], high[[few, many]] = low[here], high[here]
                sign = signs[feature[t, here]] if np.isfinite(limit[t, here]) else 0
                if sign:
                    (high if sign > 0 else low)[few] = middle[i]
                    (low if sign > 0 else high)[many] = middle[i]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        value[t] = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        total += value[t, node - inner]
    return Trees(feature, limit, value, start)
