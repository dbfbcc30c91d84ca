"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 20_000


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, where: Column | None = None, rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with their 0/1 ``label``, for at most ``rows`` labelled ids in hash order.

    The bound makes the list of ids small enough to broadcast, so texts aren't shuffled.
    """
    known = labels.filter(F.col(label).isin(0, 1))
    known = known if where is None else known.filter(where)
    picked = known.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(picked), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0) -> np.ndarray:
    """Coefficients, the constant last, of a ridge-penalised logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta
