"""Principal components of a handful of numeric columns.

The covariance matrix comes from one aggregation pass (sums and cross
products, combined map-side), so only a d x d matrix reaches the driver,
where it is decomposed. Projection onto the components is a plain column
expression, computed inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covariance(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean vector, sample covariance matrix, rows) over rows with every column non-null."""
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = df.dropna(subset=list(cols))
    # Shifting by a first-pass mean keeps the cross products well conditioned.
    first = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    if n == 0:
        return np.full(d, np.nan), np.full((d, d), np.nan), 0
    mean = np.array([first[f"m{i}"] for i in range(d)], dtype=float)
    centred = [(F.col(c) - F.lit(float(mean[i]))) for i, c in enumerate(cols)]
    sums = rows.agg(*[F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(sums[f"p{i}_{j}"] or 0.0) / max(n - 1, 1)
    return mean, cov, n


def components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of a covariance matrix.

    Each vector's sign is fixed so that its largest-magnitude entry is positive.
    """
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.maximum(vals[order], 0.0), vecs[:, order]
    big = np.argmax(np.abs(vecs), axis=0)
    signs = np.sign(vecs[big, np.arange(vecs.shape[1])])
    signs[signs == 0] = 1.0
    return vals, vecs * signs


def explained(vals: np.ndarray, target: float = 0.80) -> tuple[np.ndarray, np.ndarray, int]:
    """Explained share, cumulative share and the fewest components reaching ``target``."""
    total = vals.sum()
    share = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(share)
    reach = int(np.argmax(cum >= target - 1e-12)) + 1 if (cum >= target - 1e-12).any() else len(vals)
    return share, cum, reach


def scores(cols: list[str], mean: np.ndarray, vecs: np.ndarray, p: int) -> list[Column]:
    """Column expressions for the first ``p`` component scores of the centred point."""
    return [
        sum((F.col(c) - F.lit(float(mean[i]))) * F.lit(float(vecs[i, j])) for i, c in enumerate(cols)).alias(f"pc{j + 1}")
        for j in range(p)
    ]
