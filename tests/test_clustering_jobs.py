"""Clustering and selection jobs on the odd tables (nulls, repeated rows, repeated keys), and
adjusted Rand against its formula on made-up labels."""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import segments as SG
from ledgerlens.plans import density, hierarchy
from ledgerlens.plans.base import KEY, records


def test_ward_labels_every_distinct_record(spark, odd):
    out = hierarchy.ward_clusters(spark, odd)
    n = records(spark, odd).count()
    assert out.count() == out.select(KEY).distinct().count() == n
    sizes = {r["cluster"]: r["cluster_size"] for r in out.select("cluster", "cluster_size").distinct().collect()}
    assert sorted(sizes) == [0, 1, 2] and sum(sizes.values()) == n
    assert sizes[0] >= sizes[1] >= sizes[2]


def test_dbscan_one_row_per_record(spark, odd):
    out = density.dbscan(spark, odd)
    assert out.count() == out.select(KEY).distinct().count() == records(spark, odd).count()
    assert out.where(F.col("is_noise") != (F.col("cluster") == -1)).count() == 0
    assert out.where(F.col("is_core") & F.col("is_noise")).count() == 0


def brute_ari(a, b) -> float:
    n = len(a)
    cells = {}
    for x, y in zip(a, b):
        cells[(x, y)] = cells.get((x, y), 0) + 1
    sa = sum(comb(int(v), 2) for v in np.unique(a, return_counts=True)[1])
    sb = sum(comb(int(v), 2) for v in np.unique(b, return_counts=True)[1])
    sij = sum(comb(v, 2) for v in cells.values())
    exp = sa * sb / comb(n, 2)
    den = (sa + sb) / 2 - exp
    return 1.0 if den == 0 else (sij - exp) / den


def test_adjusted_rand_formula(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-1, 3, 200)
    b = np.where(rng.uniform(size=200) < 0.7, a, rng.integers(0, 4, 200))
    df = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a int, b int")
    got, n = SG.adjusted_rand(df, "a", "b")
    assert n == 200 and abs(got - brute_ari(a, b)) < 1e-12
    renamed = df.withColumn("a", F.col("a") * 7 + 100)
    assert abs(SG.adjusted_rand(renamed, "a", "b")[0] - got) < 1e-12
