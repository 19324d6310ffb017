"""Naive NumPy reference implementations used to validate the distributed learners."""

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.sql import DataFrame

from tests.support import to_indexed_pandas


def collect_predictions(
    model: Model, df: DataFrame, sample: pd.DataFrame
) -> np.ndarray:
    """Return the model's predictions in the row order of ``sample``."""
    return to_indexed_pandas(model.transform(df), "id").estimate[sample.id].to_numpy()


def find_best_split(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray | None:
    """Return the left-child mask of the split that minimizes weighted squared error, or None if there is no split."""

    def compute_squared_error(mask: np.ndarray) -> float:
        return w[mask] @ (y[mask] - np.average(y[mask], weights=w[mask])) ** 2

    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    return min(
        splits,
        key=lambda left_mask: compute_squared_error(left_mask)
        + compute_squared_error(~left_mask),
        default=None,
    )


def tree(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, min_split: int = 2
) -> np.ndarray:
    """Fit a greedy decision tree and return its predictions on the training rows."""
    predictions = np.full(len(y), np.average(y, weights=w))
    left_mask = (
        find_best_split(x, y, w)
        if depth and len(y) >= min_split and np.ptp(y)
        else None
    )
    for mask in () if left_mask is None else (left_mask, ~left_mask):
        predictions[mask] = tree(x[mask], y[mask], w[mask], depth - 1, min_split)
    return predictions


def fit_predict_adaboost(
    x: np.ndarray, y: np.ndarray, iterations: int, learning_rate: float
) -> np.ndarray:
    """Fit Real AdaBoost with explicit sample weights and return its probabilities on the training rows."""
    weights = np.ones(len(y))
    half_log_odds = np.zeros(len(y))
    for _ in range(iterations):
        probabilities = tree(x, y, weights, depth=1).clip(1e-9, 1 - 1e-9)
        step = learning_rate * np.log(probabilities / (1 - probabilities)) / 2
        half_log_odds += step
        weights *= np.exp(-(2 * y - 1) * step)
    return 1 / (1 + np.exp(-2 * half_log_odds))


def boosting(
    x: np.ndarray,
    y: np.ndarray,
    rounds: int,
    learning_rate: float,
    depth: int,
    is_logistic: bool,
) -> list[np.ndarray]:
    """Fit gradient boosting and return its training predictions before the first round and after each round."""
    margin = np.full(
        len(y), np.log(y.mean() / (1 - y.mean())) if is_logistic else y.mean()
    )
    staged_predictions = [np.full(len(y), y.mean())]
    for _ in range(rounds):
        step = tree(x, y - staged_predictions[-1], np.ones(len(y)), depth)
        if is_logistic:
            step /= (
                pd.Series(staged_predictions[-1] * (1 - staged_predictions[-1]))
                .groupby(step)
                .transform("mean")
                .to_numpy()
            )
        margin = margin + learning_rate * step
        staged_predictions.append(1 / (1 + np.exp(-margin)) if is_logistic else margin)
    return staged_predictions


def fit_l1_logistic_regression(
    x: np.ndarray, y: np.ndarray, w: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the intercept and coefficients for an L1 penalty of 1, using accelerated proximal gradient descent."""
    design_matrix = np.column_stack([np.ones(len(y)), x])
    step_size = 4 / np.linalg.eigvalsh((design_matrix.T * w) @ design_matrix).max()
    soft_threshold = step_size * (np.arange(design_matrix.shape[1]) > 0)
    coefficients = lookahead = np.zeros(design_matrix.shape[1])
    for _ in range(6000):
        updated = (
            lookahead
            - step_size
            * (w * (predict_probabilities(lookahead, x) - y))
            @ design_matrix
        )
        previous = coefficients
        coefficients = np.sign(updated) * np.maximum(
            np.abs(updated) - soft_threshold, 0
        )
        lookahead = coefficients + 0.99 * (coefficients - previous)
    return coefficients


def predict_probabilities(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-coefficients[0] - x @ coefficients[1:]))


def logistic_objective(coefficients: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    probabilities = predict_probabilities(coefficients, x)
    return (
        np.abs(coefficients[1:]).sum()
        - np.log(np.where(y == 1, probabilities, 1 - probabilities)).sum()
    )
