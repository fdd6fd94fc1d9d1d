"""Kernel densities against the formula, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators.profile import density_curve


def test_density_equals_the_formula(spark):
    values = np.round(np.random.default_rng(5).gamma(2.0, 30.0, 9000), 1)
    rows = [(float(v), k if k % 3 else None, 7.0, None) for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "skewed double, even int, constant double, missing double").repartition(5)
    found = density_curve(table, ["skewed", "even", "constant", "missing"]).collect()
    assert len(found) == 400 and {r.column_name for r in found} == {"skewed", "even"}
    for name, column in (("skewed", values), ("even", np.array([k for k in range(9000) if k % 3], dtype=float))):
        width = column.std(ddof=1) * len(column) ** -0.2
        for r in (r for r in found if r.column_name == name and r.g % 20 in (0, 19)):
            x = column.min() + r.g * (column.max() - column.min()) / 199
            density = np.exp(-(((x - column) / width) ** 2) / 2).mean() / (width * np.sqrt(2 * np.pi))
            assert r.x == pytest.approx(x) and r.density == pytest.approx(density, rel=1e-9)


def test_too_few_values_have_no_density(spark):
    table = spark.createDataFrame([(1.0, None)], "one double, none double")
    assert density_curve(table, ["one", "none"]).count() == density_curve(table.limit(0), ["one"]).count() == 0
