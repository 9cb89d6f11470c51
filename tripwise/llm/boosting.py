"""Gradient-boosted shallow trees on binned features, for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Cut points per feature at equally filled quantiles; constant features have none."""
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(col, inner)) if len(col) else np.zeros(0) for col in x.T]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers of each value: how many cut points lie at or below it."""
    return np.stack([np.searchsorted(e, col, "right") for e, col in zip(edges, x.T)], 1)


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


class Trees:
    """Boosted trees of fixed depth for a 0/1 target, by the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.2,
                 bins: int = 32, damping: float = 1.0):
        self.edges, self.depth = bin_edges(x, bins), depth
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        codes = binned(x, self.edges)
        n, features = codes.shape
        share = (y.sum() + 0.5) / (n + 1)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(n, self.start)
        column = np.arange(features) * bins + codes
        for _ in range(rounds):
            p = probability(margin)
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            feature, cut = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, bins)
            for level in range(depth):
                width, first = 2 ** level, 2 ** level - 1
                at = (node[:, None] * features * bins + column).ravel()
                g, w = (np.bincount(at, np.repeat(v, features), width * features * bins).reshape(width, features, bins).cumsum(2)
                        for v in (gradient, weight))
                gain = g ** 2 / (w + damping) + (g[..., -1:] - g) ** 2 / (w[..., -1:] - w + damping)
                best = gain.reshape(width, -1).argmax(1)
                feature[first:first + width], cut[first:first + width] = best // bins, best % bins
                node = 2 * node + (codes[np.arange(n), feature[first + node]] > cut[first + node])
            g, w = np.bincount(node, gradient, 2 ** depth), np.bincount(node, weight, 2 ** depth)
            value = rate * g / (w + damping)
            margin += value[node]
            self.trees.append((feature, cut, value))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        codes, rows = binned(x, self.edges), np.arange(len(x))
        margin = np.full(len(x), self.start)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2 ** level - 1 + node
                node = 2 * node + (codes[rows, feature[at]] > cut[at])
            margin += value[node]
        return probability(margin)


def _step(g: np.ndarray, w: np.ndarray, damping: float) -> np.ndarray:
    """A tree with up to three leaves over one feature's bins: the values it adds to them."""
    cuts = [0, len(g)]
    for _ in range(2):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:]):
            left_g, left_w = g[a:b].cumsum()[:-1], w[a:b].cumsum()[:-1]
            if len(left_g):
                all_g, all_w = g[a:b].sum(), w[a:b].sum()
                gain = (left_g ** 2 / (left_w + damping) + (all_g - left_g) ** 2 / (all_w - left_w + damping)
                        - all_g ** 2 / (all_w + damping))
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), a + k + 1), key=lambda x: x[0])
        if best[1] is not None:
            cuts = sorted([*cuts, best[1]])
    out = np.empty(len(g))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = g[a:b].sum() / (w[a:b].sum() + damping)
    return out


def _cross(g: np.ndarray, w: np.ndarray, damping: float) -> tuple[float, np.ndarray]:
    """One cut on each of two features: its gain, and the values it adds to the grid of bins."""
    g_sum, w_sum = g.cumsum(0).cumsum(1), w.cumsum(0).cumsum(1)
    parts_g = [g_sum, g_sum[:, -1:] - g_sum, g_sum[-1:] - g_sum, g_sum[-1, -1] - g_sum[:, -1:] - g_sum[-1:] + g_sum]
    parts_w = [w_sum, w_sum[:, -1:] - w_sum, w_sum[-1:] - w_sum, w_sum[-1, -1] - w_sum[:, -1:] - w_sum[-1:] + w_sum]
    gain = sum(a ** 2 / (b + damping) for a, b in zip(parts_g, parts_w))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [a[i, j] / (b[i, j] + damping) for a, b in zip(parts_g, parts_w)]
    low, left = np.arange(len(g))[:, None] <= i, np.arange(g.shape[1])[None] <= j
    return float(gain[i, j]), np.where(low, np.where(left, values[0], values[1]), np.where(left, values[2], values[3]))


class AdditiveModel:
    """A generalised additive model with pairwise interactions, for a 0/1 target.

    Boosting visits the features in turn, each time adding a tree of up to
    three leaves to that feature's lookup table. Then the pairs of features
    that explain most of what is left get a table each, boosted in the same
    way by trees with one cut on either feature. A score is the sum of one
    entry per table.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.1,
                 bins: int = 32, damping: float = 2.0):
        self.edges = bin_edges(x, bins)
        codes = binned(x, self.edges)
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        self.single = np.zeros((x.shape[1], bins))
        self.pair: dict[tuple[int, int], np.ndarray] = {}
        margin = np.full(len(y), self.start)

        def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = probability(margin)
            return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(rounds):
            for k, table in enumerate(self.single):
                step = rate * _step(*sums(codes[:, k], bins), damping)
                table += step
                margin += step[codes[:, k]]
        cells = {(i, j): codes[:, i] * bins + codes[:, j] for i in range(x.shape[1]) for j in range(i)}
        grid = lambda at: [s.reshape(bins, bins) for s in sums(at, bins * bins)]
        gains = {key: _cross(*grid(at), damping)[0] for key, at in cells.items()}
        for key in sorted(gains, key=gains.get, reverse=True)[:pairs]:
            self.pair[key] = np.zeros((bins, bins))
        for _ in range(rounds // 3):
            for key, table in self.pair.items():
                step = rate * _cross(*grid(cells[key]), damping)[1]
                table += step
                margin += step.ravel()[cells[key]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        codes = binned(x, self.edges)
        margin = self.start + sum(table[codes[:, k]] for k, table in enumerate(self.single))
        for (i, j), table in self.pair.items():
            margin = margin + table[codes[:, i], codes[:, j]]
        return probability(margin)
