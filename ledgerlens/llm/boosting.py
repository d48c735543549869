"""Gradient-boosted trees for a 0/1 label, with monotonic constraints, in numpy.

Fitted on a bounded table of features; the fitted trees are flat node arrays,
so that a task scores a whole batch with a few numpy look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Trees as node arrays. A leaf points to itself; value holds its log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray  # (nodes, 2): at most the threshold, above it
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of x."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                above = x[rows, self.feature[node]] > self.threshold[node]
                node = self.children[node, above.astype(np.int64)]
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class _Nodes:
    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    children: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def leaf(self, value: float) -> int:
        at = len(self.value)
        self.feature.append(0)
        self.threshold.append(np.inf)
        self.children.append([at, at])
        self.value.append(value)
        return at


def fit(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60,
        depth: int = 4, rate: float = 0.2, least: int = 5, ridge: float = 1.0) -> Trees:
    """Fits log-loss boosting; monotone maps a feature to +1 (never falls) or -1 (never rises).

    A split on a constrained feature is kept only if its two values are in the
    required order, and each side then stays on its side of their midpoint.
    With no rows, or one class only, the result is a constant.
    """
    monotone = monotone or {}
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    nodes, roots = _Nodes(), []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
        total = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve = y - p, p * (1 - p)

            def grow(rows: np.ndarray, left: int, low: float, high: float) -> int:
                g, h = slope[rows].sum(), curve[rows].sum()
                best, own = (1e-6, None), g * g / (h + ridge)
                for f in range(x.shape[1]) if left and len(rows) >= 2 * least else ():
                    b = bins[rows, f]
                    gs = np.cumsum(np.bincount(b, slope[rows], BINS))[:-1]
                    hs = np.cumsum(np.bincount(b, curve[rows], BINS))[:-1]
                    ns = np.cumsum(np.bincount(b, minlength=BINS))[:-1]
                    gain = gs**2 / (hs + ridge) + (g - gs) ** 2 / (h - hs + ridge) - own
                    gain[(ns < least) | (len(rows) - ns < least)] = -np.inf
                    if f in monotone:
                        rise = (g - gs) / (h - hs + ridge) - gs / (hs + ridge)
                        gain[rise * monotone[f] < 0] = -np.inf
                    k = int(np.argmax(gain))
                    if gain[k] > best[0]:
                        best = (gain[k], (f, k, gs[k] / (hs[k] + ridge), (g - gs[k]) / (h - hs[k] + ridge)))
                if best[1] is None:
                    value = rate * float(np.clip(g / (h + ridge), low, high))
                    total[rows] += value
                    return nodes.leaf(value)
                f, k, below, above = best[1]
                at, side = nodes.leaf(0.0), bins[rows, f] <= k
                bounds = [(low, high), (low, high)]
                if f in monotone:
                    middle = float(np.clip((below + above) / 2, low, high))
                    bounds = [(low, middle), (middle, high)][:: monotone[f]]
                nodes.feature[at], nodes.threshold[at] = f, cuts[f][k]
                nodes.children[at] = [grow(rows[side], left - 1, *bounds[0]),
                                      grow(rows[~side], left - 1, *bounds[1])]
                return at

            roots.append(grow(np.arange(len(y)), depth, -np.inf, np.inf))
    if not nodes.value:
        nodes.leaf(0.0)
    return Trees(np.array(nodes.feature), np.array(nodes.threshold, float), np.array(nodes.children),
                 np.array(nodes.value), np.array(roots, np.int64), depth, base)
