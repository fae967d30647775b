"""A linear hinge-loss model over sparse features, fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, costs: np.ndarray,
              epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias minimising |w|^2/2 + sum(cost * hinge(sign * (w.x + bias))).

    ``rows`` lists the feature numbers each example has, ``values`` the value a feature
    takes wherever it is present. Every example is scaled by the square root of its
    feature count, so long texts weigh as much as short ones. The dual variables stay
    within [0, cost]; each step solves one of them exactly.
    """
    weights, bias = np.zeros(len(values)), 0.0
    scale = np.array([1 / np.sqrt(max(1, len(x))) for x in rows])
    norms = np.array([np.square(values[x]).sum() for x in rows]) * scale**2 + 1.0
    duals, order = np.zeros(len(rows)), np.arange(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        random.shuffle(order)
        moved = 0.0
        for i in order:
            x, s = rows[i], signs[i]
            present = values[x] * scale[i]
            gradient = s * (weights[x] @ present + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), costs[i])
            step = dual - duals[i]
            if step:
                weights[x] += step * s * present
                bias += step * s
                duals[i] = dual
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights * values, bias


def margin(row: np.ndarray, weights: np.ndarray, bias: float) -> float:
    """The signed distance of one example; ``weights`` already hold the feature values."""
    return float(weights[row].sum()) / np.sqrt(max(1, len(row))) + bias


def feature_counts(rows: list[np.ndarray], weights: np.ndarray, size: int) -> np.ndarray:
    """The summed weight of the examples that have each feature, a few hundred examples at a time."""
    total = np.zeros(size)
    for at in range(0, len(rows), 500):
        part = rows[at:at + 500]
        total += np.bincount(np.concatenate(part), np.repeat(weights[at:at + 500], [len(x) for x in part]), size)
    return total


def log_count_ratio(rows: list[np.ndarray], positive: np.ndarray, size: int) -> np.ndarray:
    """log of each feature's smoothed share among positive examples over negative ones.

    ``positive`` may hold probabilities. Features never seen get 0.
    """
    p, n = feature_counts(rows, positive, size), feature_counts(rows, 1 - positive, size)
    ratio = np.log((p + 1) / (p.sum() + size)) - np.log((n + 1) / (n.sum() + size))
    return np.where(p + n > 0, ratio, 0.0)


def probability(distance: float | np.ndarray, steepness: float = 4.0):
    """A score from 0 to 1 that is 0.5 on the separating plane."""
    return 1 / (1 + np.exp(-steepness * np.clip(distance, -50, 50)))
