"""Merge trees and Ward labels against a brute-force agglomeration on small made-up points."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from ledgerlens.operators import agglomerative as AG
from ledgerlens.plans import hierarchy


def brute_heights(points: np.ndarray, method: str) -> list[float]:
    clusters = [[i] for i in range(len(points))]
    heights = []

    def dist(a, b):
        pa, pb = points[a], points[b]
        pair = np.sqrt(((pa[:, None, :] - pb[None, :, :]) ** 2).sum(-1))
        if method == "complete":
            return pair.max()
        if method == "average":
            return pair.mean()
        na, nb = len(a), len(b)
        return np.sqrt(2.0 * na * nb / (na + nb)) * np.sqrt(((pa.mean(0) - pb.mean(0)) ** 2).sum())

    while len(clusters) > 1:
        i, j = min(itertools.combinations(range(len(clusters)), 2), key=lambda p: dist(clusters[p[0]], clusters[p[1]]))
        heights.append(dist(clusters[i], clusters[j]))
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return heights


def made_up_points(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    pts = np.concatenate([rng.normal(0, 1, (12, 3)), rng.normal(5, 0.5, (8, 3))])
    return np.concatenate([pts, pts[:3]])  # repeated points, as in real extracts


@pytest.mark.parametrize("method", AG.LINKAGES)
@pytest.mark.parametrize("seed", [1, 2])
def test_linkage_heights_match_brute_force(method, seed):
    pts = made_up_points(seed)
    tree = AG.linkage_tree(pts, method)
    assert np.allclose(np.sort(tree[:, 2]), np.sort(brute_heights(pts, method)), atol=1e-9)
    assert tree[-1, 3] == len(pts)


@pytest.mark.parametrize("seed", [1, 2])
def test_weighted_ward_matches_unit_ward(seed):
    pts = made_up_points(seed)
    by_matrix = AG.linkage_tree(pts, "ward")
    by_centroid = AG.ward_chain(pts, np.ones(len(pts)))
    assert np.allclose(by_matrix[:, 2], by_centroid[:, 2], atol=1e-9)


def test_cut_tree_gives_k_groups():
    pts = made_up_points(3)
    tree = AG.ward_chain(pts, np.ones(len(pts)))
    for k in (1, 2, 3, 5):
        assert len(set(AG.cut_tree(tree, len(pts), k))) == k
    two = AG.cut_tree(tree, len(pts), 2)
    assert len(set(two[:12])) == 1 and len(set(two[12:20])) == 1 and two[0] != two[12]


def test_cophenetic_correlation_in_range():
    pts = made_up_points(4)
    for m in AG.LINKAGES:
        c = AG.cophenetic_correlation(pts, AG.linkage_tree(pts, m))
        assert 0.5 < c <= 1.0


def same_groups(a, b) -> bool:
    return len(set(zip(a, b, strict=True))) == len(set(a)) == len(set(b))


def test_ward_is_exact_above_8000_locations(spark, monkeypatch):
    rng = np.random.default_rng(6)
    pts = np.concatenate([rng.normal(0, 1, (4000, 3)), rng.normal(1.5, 1, (4500, 3))])
    z = hierarchy.Z
    table = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(pts)], ", ".join([f"{hierarchy.KEY} long", *[f"{c} double" for c in z]]))
    monkeypatch.setattr(hierarchy, "points_frame", lambda *_: table)
    found = hierarchy.ward_frame(spark, "").orderBy(hierarchy.KEY).toPandas()["cluster"]
    assert same_groups(found, AG.cut_tree(AG.ward_chain(pts, np.ones(len(pts))), len(pts), 3))


@pytest.mark.parametrize("k", [1, 3, 5])
def test_ward_rounds_keep_high_merges_for_the_cut(spark, monkeypatch, k):
    """Two far points are nearest to each other from the start, but the cut parts them."""
    for name, value in (("QUERY_ROWS", 70), ("REFERENCE_ROWS", 90), ("FEW_CLUSTERS", 8)):
        monkeypatch.setattr(AG, name, value)
    pts = np.concatenate([np.random.default_rng(7).normal(0, 1, (200, 2)), [[1000.0, 0], [1000, 600]]])
    pts = np.concatenate([pts, pts[:30]])
    table = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(pts)], "id_ long, x double, y double")
    found = AG.ward_labels(table, "id_", ["x", "y"], k).orderBy("id_").toPandas()["cluster"]
    assert same_groups(found, AG.cut_tree(AG.ward_chain(pts, np.ones(len(pts))), len(pts), k))


def test_ward_regions_merge_most_clusters_in_few_rounds(spark, monkeypatch):
    """Regions merge until only clusters near their borders are left, and give the tree's own cut."""
    for name, value in (("REGION_CLUSTERS", 1500), ("LAST_CLUSTERS", 3000), ("FEW_CLUSTERS", 100)):
        monkeypatch.setattr(AG, name, value)
    rounds = []
    for name in ("_round_in_regions", "_round_in_blocks"):
        real = getattr(AG, name)
        monkeypatch.setattr(AG, name, lambda c, cols, m, k, real=real: rounds.append(m) or real(c, cols, m, k))
    rng = np.random.default_rng(8)
    pts = np.concatenate([rng.normal(0, 1, (3000, 3)), rng.exponential(1, (3000, 3)) + 1])
    table = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(pts)], "id_ long, x double, y double, z double")
    found = AG.ward_labels(table, "id_", ["x", "y", "z"], 4).orderBy("id_").toPandas()["cluster"]
    assert same_groups(found, AG.cut_tree(AG.ward_chain(pts, np.ones(len(pts))), len(pts), 4))
    assert len(rounds) <= 5
