"""Gradient-boosted trees of two levels for a binary target, on small bounded samples."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ROUNDS, RATE, SMOOTH = 40, 0.3, 1.0


@dataclass
class Trees:
    """Each tree is (feature, cut) for the root and both branches, and four leaf values."""

    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for features, cuts, leaves in self.trees:
            total += leaves[_leaf(x, features, cuts)]
        return 1 / (1 + np.exp(-total))


def _leaf(x: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    right = (x[:, features[0]] > cuts[0]).astype(int)
    rows = np.arange(len(x))
    return 2 * right + (x[rows, features[1 + right]] > cuts[1 + right])


def _split(x: np.ndarray, gradient: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """The feature and cut that lower the loss most."""
    best, gain = (0, np.inf), 1e-9
    g, h = gradient.sum(), curve.sum()
    for f, values in enumerate(cuts):
        for cut in values:
            right = x[:, f] > cut
            gr, hr = gradient[right].sum(), curve[right].sum()
            value = gr**2 / (hr + SMOOTH) + (g - gr) ** 2 / (h - hr + SMOOTH) - g**2 / (h + SMOOTH)
            if value > gain:
                best, gain = (f, float(cut)), value
    return best


def fit(x: np.ndarray, target: np.ndarray, rounds: int = ROUNDS) -> Trees:
    """Boosts logistic loss by Newton steps. With one class only, the trees stay constant."""
    mean = np.clip(target.mean(), 0.001, 0.999)
    model = Trees(float(np.log(mean / (1 - mean))))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1], method="lower")) for column in x.T]
    if target.min() == target.max():
        return model
    total = np.full(len(x), model.base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = target - p, p * (1 - p)
        root = _split(x, gradient, curve, cuts)
        right = x[:, root[0]] > root[1]
        nodes = [root, *(_split(x[side], gradient[side], curve[side], cuts) for side in (~right, right))]
        features, at = np.array([f for f, _ in nodes]), np.array([c for _, c in nodes])
        leaf = _leaf(x, features, at)
        values = RATE * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, curve, 4) + SMOOTH)
        model.trees.append((features, at, values))
        total += values[leaf]
    return model
