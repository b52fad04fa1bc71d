"""Boosted regression trees with squared loss on one bounded table of numbers.

Spark fits a tree with several jobs, so a search over many small models spends its time on
scheduling. Here a model is fitted within one task, and Spark runs many tasks at once. Callers
bound the table: rows with equal features are one row with a weight, and larger inputs are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BINS = 64  # most thresholds tried for one feature


@dataclass(frozen=True)
class Boosting:
    """How trees are grown: every leaf keeps a weight of ``min_weight``, every tree tries a share of the features."""

    learning_rate: float
    max_depth: int
    min_weight: float
    feature_share: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class Tree:
    """Nodes as arrays. A row goes left when its feature is at most the threshold; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.value[node]


def thresholds(x: np.ndarray) -> list[np.ndarray]:
    """Per feature, the values between which rows can be parted."""
    found = []
    for column in x.T:
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1), method="lower"))
        found.append(values[:-1])
    return found


class Grower:
    """Grows trees on the same rows again and again. Rows of weight 0 are carried along to their leaves.

    All nodes of a level are split together, from sums of weights and targets per node, feature and code.
    Only the smaller one of two new nodes adds them up from its rows; the other has what is left of their parent's.
    """

    def __init__(self, x: np.ndarray, weight: np.ndarray, how: Boosting, edges: list[np.ndarray]):
        self.how, self.weight, self.edges = how, weight, edges
        self.codes = np.stack([np.searchsorted(e, column) for e, column in zip(self.edges, x.T)])
        self.tried = max(1, round(how.feature_share * x.shape[1]))
        self.random = np.random.default_rng(how.seed)

    def grow(self, rest: np.ndarray) -> tuple[Tree, np.ndarray]:
        """A tree for ``rest``, what is left of the targets, and its value for every row."""
        weighted, step = self.weight * rest, np.empty(len(rest))
        features = self.random.choice(len(self.codes), self.tried, replace=False)
        codes = self.codes[features]
        rows, node = np.arange(len(rest)), np.zeros(len(rest), np.int64)  # rows in nodes of this level, and which
        levels, first, depth = [], 0, 0
        sums = self._sums(codes, rows, node, weighted, 1)
        while True:
            size = sums.shape[1]
            weight, total = sums[:, :, 0].sum(axis=2)
            place, code = np.zeros(size, np.int64), np.full(size, -1)
            if depth < self.how.max_depth:
                self._split(sums, weight, total, place, code)
            parted = code >= 0
            value = np.divide(total, weight, out=np.zeros(size), where=(weight > 0) & ~parted)
            pair, own = np.cumsum(parted) - 1, first + np.arange(size)
            child = np.where(parted, first + size + 2 * pair, own)
            edge = [self.edges[f][c] if c >= 0 else np.inf for f, c in zip(features[place], code)]
            levels.append((np.where(parted, features[place], 0), np.array(edge), child, child + parted, value))
            stays = ~parted[node]
            step[rows[stays]] = value[node[stays]]
            if not parted.any():
                return Tree(*map(np.concatenate, zip(*levels)), depth), step
            rows, node = rows[~stays], node[~stays]
            right = codes[place[node], rows] > code[node]
            pair = pair[node]
            pairs = np.arange(parted.sum())
            smaller = np.bincount(2 * pair + right, minlength=2 * len(pairs)).reshape(-1, 2).argmin(axis=1)
            added = right == smaller[pair]
            new = np.empty((2, len(pairs), 2, *sums.shape[2:]))
            new[:, pairs, smaller] = self._sums(codes, rows[added], pair[added], weighted, len(pairs))
            new[:, pairs, 1 - smaller] = sums[:, parted] - new[:, pairs, smaller]
            sums, node = new.reshape(2, -1, *sums.shape[2:]), 2 * pair + right
            first, depth = first + size, depth + 1

    def _sums(self, codes: np.ndarray, rows: np.ndarray, node: np.ndarray, weighted: np.ndarray, size: int) -> np.ndarray:
        """Weights and weighted targets (first axis) of ``rows`` by node, feature and code."""
        out = np.empty((2, size, len(codes), BINS + 1))
        start, values = node * (BINS + 1), (self.weight[rows], weighted[rows])
        for k, column in enumerate(codes):
            place = start + column[rows]
            for part, v in zip(out, values):
                part[:, k] = np.bincount(place, v, size * (BINS + 1)).reshape(size, -1)
        return out

    def _split(self, sums: np.ndarray, weight: np.ndarray, total: np.ndarray, place: np.ndarray, code: np.ndarray) -> None:
        """Set the place of the feature and the code that part each node with the greatest gain, if any do."""
        least = max(self.how.min_weight, 1e-9)
        wide = np.flatnonzero(weight >= 2 * least)
        if not len(wide):
            return
        below, part = sums[:, wide].cumsum(axis=3)
        weight, total = weight[wide, None, None], total[wide, None, None]
        fits = (below >= least) & (weight - below >= least)
        left, right = np.where(fits, below, 1.0), np.where(fits, weight - below, 1.0)
        gain = np.where(fits, part**2 / left + (total - part) ** 2 / right, -np.inf).reshape(len(wide), -1)
        best = gain.argmax(axis=1)
        gains = gain.max(axis=1) > (total**2 / weight).ravel() * (1 + 1e-9) + 1e-12
        place[wide[gains]], code[wide[gains]] = np.divmod(best[gains], BINS + 1)


def boost(
    x: np.ndarray, weight: np.ndarray, target: np.ndarray, how: Boosting, edges: list[np.ndarray] | None = None
) -> Iterator[tuple[Tree, np.ndarray]]:
    """One tree after another, each with the forecasts of all rows so far; endless.

    The first tree counts in full, later ones by the learning rate. Rows of weight 0 get
    forecasts without any influence on the trees. ``edges`` are the thresholds to try, those of ``x`` by default.
    """
    grower, forecast, rate = Grower(x, weight, how, thresholds(x) if edges is None else edges), np.zeros(len(x)), 1.0
    while True:
        tree, step = grower.grow(target - forecast)
        forecast = forecast + rate * step
        yield tree, forecast
        rate = how.learning_rate


def forecast(trees: list[Tree], learning_rate: float, x: np.ndarray) -> np.ndarray:
    """Forecasts of the first trees of ``boost`` for any rows."""
    return sum((t.predict(x) * (learning_rate if k else 1.0) for k, t in enumerate(trees)), np.zeros(len(x)))
