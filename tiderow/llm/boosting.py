"""Gradient-boosted trees for two classes on a small sample of feature rows."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Sum of depth-limited regression trees, fitted to the logistic loss."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[1:-1])) for column in rows.T]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        self.trees: list[tuple] = []
        margin = np.full(len(rows), self.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            tree = self.grow(rows, labels - chance, chance * (1 - chance), depth, rate)
            self.trees.append(tree)
            margin += self.apply(tree, rows)

    def grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, rate: float) -> tuple:
        """A leaf ``(value,)`` or a split ``(column, cut, below, above)``."""
        total, weight = slope.sum(), curve.sum() + 1
        best = (1e-3, None, None)
        for column, cuts in enumerate(self.cuts if depth else []):
            place = np.searchsorted(cuts, rows[:, column])  # the i-th cut parts places up to i from the rest
            s = np.bincount(place, slope, len(cuts) + 1).cumsum()[:-1]
            c = np.bincount(place, curve, len(cuts) + 1).cumsum()[:-1] + 1
            gain = s ** 2 / c + (total - s) ** 2 / (weight - c + 1) - total ** 2 / weight
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), column, cuts[gain.argmax()])
        if best[1] is None:
            return (rate * total / weight,)
        below = rows[:, best[1]] <= best[2]
        return (*best[1:], *(self.grow(rows[side], slope[side], curve[side], depth - 1, rate) for side in (below, ~below)))

    def apply(self, tree: tuple, rows: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(rows), tree[0])
        column, cut, below, above = tree
        return np.where(rows[:, column] <= cut, self.apply(below, rows), self.apply(above, rows))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row."""
        return 1 / (1 + np.exp(-self.start - sum(self.apply(tree, rows) for tree in self.trees)))
