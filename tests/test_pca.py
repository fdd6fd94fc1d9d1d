"""Covariance, components and projection against NumPy on small made-up rows with nulls."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import pca as PC


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    rows = [(i, *map(float, r)) for i, r in enumerate(x)] + [(999, None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    mean, cov, n = PC.covariance(df, cols)
    assert n == 200
    assert np.allclose(cov, np.cov(x, rowvar=False))
    vals, vecs = PC.components(cov)
    ref = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert np.allclose(vals, ref)
    share, cum, reach = PC.explained(vals)
    assert abs(cum[-1] - 1.0) < 1e-12 and cum[reach - 1] >= 0.8 and (reach == 1 or cum[reach - 2] < 0.8)
    got = df.dropna().select("k", *PC.scores(cols, mean, vecs, 2)).orderBy("k").toPandas()
    want = (x - x.mean(0)) @ vecs[:, :2]
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), want)
    assert df.where(F.col("a").isNull()).count() == 1
