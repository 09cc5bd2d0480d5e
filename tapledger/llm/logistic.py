"""Logistic regression on a bounded matrix, by Newton's method."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, weight: np.ndarray | None = None, steps: int = 12) -> np.ndarray:
    """Coefficients for the columns of ``x``, the intercept last. Without both labels, only the intercept is fitted."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    rate = (weight @ y + 0.5) / (weight.sum() + 1)
    out = np.zeros(x.shape[1])
    out[-1] = np.log(rate / (1 - rate))
    if not len(y) or y.min() == y.max():
        return out
    penalty = np.full(len(out), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(x[:, :-1], out)
        slope = x.T @ (weight * (y - p)) - penalty * out
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        out += step * min(1.0, 5.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return out


def slopes(x: np.ndarray, y: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """First and, below it, second derivatives of the fit's likelihood, which add up over parts of the rows."""
    x = np.column_stack([x, np.ones(len(x))])
    p = probability(x[:, :-1], coefficients)
    return np.vstack([x.T @ (y - p), (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x])


def step(coefficients: np.ndarray, sums: np.ndarray, ridge: float) -> np.ndarray:
    """The coefficients after one step of Newton's method with the sums of ``slopes``."""
    penalty = np.full(len(coefficients), ridge)
    penalty[-1] = 1e-6
    change = np.linalg.solve(sums[1:] + np.diag(penalty), sums[0] - penalty * coefficients)
    return coefficients + change * min(1.0, 5.0 / max(1e-12, np.abs(change).max()))


def probability(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of ``x``."""
    return 1 / (1 + np.exp(-np.clip(x @ coefficients[:-1] + coefficients[-1], -35, 35)))
