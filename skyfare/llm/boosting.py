"""Gradient-boosted regression trees for a two-class problem with few features and a bounded sample."""

from __future__ import annotations

import numpy as np

Tree = tuple  # (feature, limit, low tree, high tree) or (value,)


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: int) -> Tree:
    leaf = (float(gradient.sum() / (weight.sum() + 1)),)
    if not depth or len(x) < 2 * least:
        return leaf
    best, whole = (1e-6, None), gradient.sum() ** 2 / (weight.sum() + 1)
    for feature in range(x.shape[1]):
        for limit in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 17)[:-1])):
            low = x[:, feature] <= limit
            if min(low.sum(), (~low).sum()) >= least:
                gain = sum(gradient[side].sum() ** 2 / (weight[side].sum() + 1) for side in (low, ~low)) - whole
                best = max(best, (gain, (feature, float(limit))), key=lambda b: b[0])
    if best[1] is None:
        return leaf
    low = x[:, best[1][0]] <= best[1][1]
    return (*best[1], *(_grow(x[s], gradient[s], weight[s], depth - 1, least) for s in (low, ~low)))


def _value(tree: Tree, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    return np.where(x[:, tree[0]] <= tree[1], _value(tree[2], x), _value(tree[3], x))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, least: int = 5) -> list[Tree]:
    """Trees whose summed values are the log-odds of class 1; each follows the last ones' error."""
    total, found = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        found.append(_grow(x, y - p, p * (1 - p), depth, least))
        total += rate * _value(found[-1], x)
    return found


def probability(trees: list[Tree], x: np.ndarray, rate: float = 0.3) -> np.ndarray:
    return 1 / (1 + np.exp(-rate * sum((_value(t, x) for t in trees), np.zeros(len(x)))))
