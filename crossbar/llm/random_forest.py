"""A small random forest for a few thousand training rows, kept as plain arrays.

The arrays are sent to every task, where all rows of a batch walk down a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """``feature`` is -1 at leaves; children are positions in the same arrays."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def _best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray) -> tuple[float, int, float]:
    """The split with the lowest weighted Gini impurity: impurity, feature and threshold."""
    best = (np.inf, -1, 0.0)
    for feature in features:
        order = np.argsort(x[:, feature], kind="stable")
        values, positives = x[order, feature], np.cumsum(y[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        left, total = cuts + 1, len(y)
        left_positive = positives[cuts]
        right_positive, right = positives[-1] - left_positive, total - left
        impurity = left_positive * (1 - left_positive / left) + right_positive * (1 - right_positive / right)
        at = int(np.argmin(impurity))
        if impurity[at] < best[0]:
            best = (float(impurity[at]), int(feature), float((values[cuts[at]] + values[cuts[at] + 1]) / 2))
    return best


def _grow(x: np.ndarray, y: np.ndarray, depth: int, smallest: int, random: np.random.Generator) -> Tree:
    nodes: list[list[float]] = []
    waiting = [(np.arange(len(y)), 0, -1, 0)]
    n_tried = max(1, int(np.sqrt(x.shape[1])) + 1)
    while waiting:
        rows, level, parent, side = waiting.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        share = y[rows].mean()
        node = [-1, 0.0, 0, 0, share]
        nodes.append(node)
        if level == depth or len(rows) < 2 * smallest or share in (0, 1):
            continue
        _, feature, threshold = _best_split(x[rows], y[rows], random.choice(x.shape[1], n_tried, replace=False))
        if feature < 0:
            continue
        node[0], node[1] = feature, threshold
        low = x[rows, feature] <= threshold
        waiting += [(rows[low], level + 1, len(nodes) - 1, 2), (rows[~low], level + 1, len(nodes) - 1, 3)]
    table = np.array(nodes)
    return Tree(table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3].astype(np.int64), table[:, 4])


@dataclass
class RandomForest:
    trees: list[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean share of positives in the leaves that each row reaches."""
        total = np.zeros(len(x))
        for tree in self.trees:
            at = np.zeros(len(x), dtype=np.int64)
            while True:
                feature = tree.feature[at]
                inner = np.flatnonzero(feature >= 0)
                if not len(inner):
                    break
                low = x[inner, feature[inner]] <= tree.threshold[at[inner]]
                at[inner] = np.where(low, tree.left[at[inner]], tree.right[at[inner]])
            total += tree.value[at]
        return total / max(1, len(self.trees))


def fit_forest(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 10, smallest: int = 2, seed: int = 7) -> RandomForest:
    """Grow trees on bootstrap samples, each split choosing among a few random features."""
    random = np.random.default_rng(seed)
    y = np.asarray(y, dtype=float)
    return RandomForest([_grow(x[rows], y[rows], depth, smallest, random) for rows in (random.integers(0, len(y), len(y)) for _ in range(n_trees))])
