"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of the columns of ``x``, the last for a constant, by Newton's method.

    ``y`` may be any share from 0 to 1.  The ridge keeps coefficients finite when
    the classes can be told apart without error or one of them is missing.
    """
    x = np.column_stack((x, np.ones(len(x))))
    weight = np.ones(len(x)) if weight is None else weight
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = predict(x[:, :-1], b)
        slope = x.T @ (weight * (y - p)) - ridge * b
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ x + ridge * np.eye(len(b)), slope)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def predict(x: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ b[:-1] + b[-1], -30, 30)))
