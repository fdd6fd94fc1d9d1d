"""Density clustering operators against brute force on small made-up points, repeated points included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import density as DE
from ledgerlens.operators import regions

COLS = ["x", "y", "z"]
RADII = [0.2, 0.35, 0.5, 0.8, 1.2]
K = 5


def made_up_points(spark):
    rng = np.random.default_rng(7)
    pts = np.concatenate([rng.normal(0, 0.3, (60, 3)), rng.normal(2.5, 0.2, (30, 3)), rng.uniform(-3, 5, (15, 3))])
    pts = np.concatenate([pts, pts[:10]])  # repeated locations
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "k long, x double, y double, z double")


def brute(pts, eps):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= K
    lab = np.arange(len(pts))
    adj = nb & core[:, None] & core[None, :]
    while True:
        new = np.minimum(np.where(adj, lab[None, :], len(pts)).min(1), lab)
        if np.array_equal(new, lab):
            break
        lab = new
    noise = int((~core & ~(nb & core[None, :]).any(1)).sum())
    return len(set(lab[core])), noise, np.sort(d, 1)[:, K - 1]


def test_density_operators_match_brute_force(spark):
    pts, df = made_up_points(spark)
    locs, mapping = DE.locations(df, "k", COLS)
    kd = DE.k_distance(locs, COLS, K)
    locs_k = locs.join(kd, "loc", "left")
    per_key = {r["k"]: r["kdist"] for r in mapping.join(kd, "loc").collect()}
    comps = DE.components(DE.core_links(DE.core_reps(locs_k, COLS, RADII), COLS))
    clusters = {r["e"]: r["c"] for r in comps.groupBy("e").agg(F.countDistinct("l").alias("c")).collect()}
    reach = DE.reach_radius(locs_k, COLS, max(RADII), DE.start_cell(len(pts), K)).join(locs_k.select("loc", "w"), "loc").collect()
    for e, eps in enumerate(RADII):
        n_clusters, n_noise, kth = brute(pts, eps)
        assert clusters.get(e, 0) == n_clusters, eps
        assert sum(r["w"] for r in reach if r["r"] > eps) == n_noise, eps
    _, _, kth = brute(pts, RADII[0])
    assert np.allclose([per_key[i] for i in range(len(pts))], kth)


def test_k_distance_across_regions(spark, monkeypatch):
    """Neighbours in other regions count, and so do the records at one location."""
    monkeypatch.setattr(regions, "LEAST_ROWS", 8)
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(0, 0.01, (150, 3)), rng.normal(1, 1, (100, 3))])
    pts = np.concatenate([pts, pts[:20], pts[140:160], pts[140:160]])
    locs, mapping = DE.locations(spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "k long, x double, y double, z double"), "k", COLS)
    assert regions.placed(locs, COLS).select("region").distinct().count() > 4
    found = {r["k"]: r["kdist"] for r in mapping.join(DE.k_distance(locs, COLS, K), "loc").collect()}
    assert len(found) == len(pts)
    assert np.allclose([found[i] for i in range(len(pts))], brute(pts, 1.0)[2], rtol=1e-12)


def test_clusters_of_crowded_cells(spark, monkeypatch):
    """Crowded cells, whose inner cores may link what their outlines don't, give the clusters of all pairs."""
    monkeypatch.setattr(regions, "LEAST_ROWS", 50)
    monkeypatch.setattr(DE, "OUTLINED", 2)
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(0, 0.25, (500, 3)), rng.normal(1.4, 0.2, (300, 3)), rng.uniform(-2, 3, (60, 3))])
    locs, _ = DE.locations(spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "k long, x double, y double, z double"), "k", COLS)
    locs_k = locs.join(DE.k_distance(locs, COLS, K), "loc").cache()
    found = {r["e"]: r["c"] for r in DE.core_clusters(locs_k, COLS, RADII).groupBy("e").agg(F.countDistinct("l").alias("c")).collect()}
    reach = DE.reach_radius(locs_k, COLS, max(RADII)).collect()
    for e, eps in enumerate(RADII):
        n_clusters, n_noise, _ = brute(pts, eps)
        assert (found.get(e, 0), sum(r["r"] > eps for r in reach)) == (n_clusters, n_noise), eps
