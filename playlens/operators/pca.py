"""Principal components of point sets.

The d x d population covariance is one aggregate over per-partition partial
sums (d^2 numbers back); the eigen-decomposition is a d x d problem on the
driver; projection is a narrow map with the two components shipped in the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..functions.vectors import collect_partials, matrix


def covariance(points: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean vector, population covariance and count of the points' x."""

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        return {"c": np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).reshape(-1)])}

    parts = collect_partials(points, fn).get("c")
    if parts is None or parts[0] == 0:
        return np.zeros(dim), np.zeros((dim, dim)), 0.0
    n = parts[0]
    mean = parts[1:1 + dim] / n
    second = parts[1 + dim:].reshape(dim, dim) / n
    cov = second - np.outer(mean, mean)
    return mean, (cov + cov.T) / 2.0, float(n)


def _centred_covariance(points: DataFrame, dim: int, mean: np.ndarray) -> np.ndarray:
    """Second pass on centred values, for accuracy."""
    mu = mean.copy()

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim) - mu
        return {"c": np.concatenate([[len(x)], (x.T @ x).reshape(-1)])}

    parts = collect_partials(points, fn)["c"]
    cov = parts[1:].reshape(dim, dim) / parts[0]
    return (cov + cov.T) / 2.0


def principal_components(points: DataFrame, dim: int, n_components: int = 2):
    """Mean, top components (rows, each signed so its largest-magnitude
    coordinate is positive) and their explained-variance ratios."""
    mean, _, n = covariance(points, dim)
    if n == 0:
        return mean, np.zeros((n_components, dim)), np.zeros(n_components)
    cov = _centred_covariance(points, dim, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    comps = vecs[:, :n_components].T.copy()
    for i in range(len(comps)):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    total = vals.sum()
    ratios = vals[:n_components] / total if total > 0 else np.zeros(n_components)
    return mean, comps, ratios


def project(points: DataFrame, mean: np.ndarray, comps: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """``(id, pc1, pc2, explained_1, explained_2)`` per point."""
    mu, w, r = mean.copy(), comps.copy(), ratios.copy()
    dim = len(mu)
    id_type = points.schema["id"].dataType.simpleString()

    def per_partition(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = (matrix(pdf["x"], dim) - mu) @ w.T
            yield pd.DataFrame({"id": pdf["id"].values, "pc1": z[:, 0], "pc2": z[:, 1],
                                "explained_1": float(r[0]), "explained_2": float(r[1])})

    schema = f"id {id_type}, pc1 double, pc2 double, explained_1 double, explained_2 double"
    return points.select("id", "x").mapInPandas(per_partition, schema)
