"""Many K-means models trained together against plain Lloyd runs from the same seeds."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from ledgerlens.operators import kmeans as KM


def made_points(n=600):
    pick = np.random.default_rng(4)
    centres = pick.normal(0, 4, (4, 5))
    return centres[pick.integers(0, 4, n)] + pick.normal(0, 1, (n, 5))


def lloyd(x, centres):
    while True:
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        new = np.array([x[label == c].mean(axis=0) if (label == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(new, centres, atol=1e-12):
            return distance.min(axis=1).sum()
        centres = new


def test_every_model_ends_where_plain_lloyd_does(spark, monkeypatch):
    monkeypatch.setattr(KM, "_CELLS", 5_000)
    x = made_points()
    cols = [f"x{j}" for j in range(5)]
    table = spark.createDataFrame([(k, *map(float, row)) for k, row in enumerate(x)], ["id", *cols])
    seeds = {}
    old = KM._lloyd_pass
    monkeypatch.setattr(KM, "_lloyd_pass", lambda p, c, s, centres, active: (seeds or seeds.update({m: v.copy() for m, v in centres.items()}), old(p, c, s, centres, active))[1])
    specs = [KM.Spec(f, k, r) for f in combinations(range(5), 3) for k in (2, 3) for r in range(4)]
    fits = KM.fit_many(table, "id", cols, specs, chunk=len(specs))
    for m, spec in enumerate(specs):
        f = list(spec.features)
        assert fits[m][1] == pytest.approx(lloyd(x[:, f], seeds[m][:, f]), rel=1e-6)


def test_sums_of_one_pass():
    x, centres = made_points(50), np.zeros((2, 3, 5))
    used = np.array([[1.0, 1, 0, 0, 0], [0, 0, 1, 1, 1]])
    centres[:] = made_points(6).reshape(2, 3, 5) * used[:, None, :]
    count, total, cost = KM.cluster_sums(x, centres, used)
    for m in range(2):
        distance = (((x[:, None] - centres[m]) * used[m]) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        assert count[m].tolist() == np.bincount(label, minlength=3).tolist()
        assert total[m] == pytest.approx(np.array([x[label == c].sum(axis=0) for c in range(3)]))
        assert cost[m] == pytest.approx(distance.min(axis=1).sum())
