"""The medcouple against all pairs written out, and exact quantiles of tied values."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.functions.quantiles import collect_quantiles, quantile_table
from ledgerlens.operators import medcouple as M


def all_pairs(values: np.ndarray) -> tuple[float | None, int]:
    m = np.median(values)
    u, l = np.meshgrid(values[values >= m], values[values <= m])
    kept = u != l
    h = ((u - m) - (m - l))[kept] / (u - l)[kept]
    return (float(np.median(h)) if len(h) else None), len(h)


@pytest.mark.parametrize(("listed", "bin_rows"), [(M.LISTED_PAIRS, M.BIN_ROWS), (0, 40)])
def test_equals_all_pairs(spark, monkeypatch, listed, bin_rows):
    """With no pairs to list, the search must end on a single number; small bins make many of them meet."""
    monkeypatch.setattr(M, "LISTED_PAIRS", listed)
    monkeypatch.setattr(M, "BIN_ROWS", bin_rows)
    rng = np.random.default_rng(3)
    columns = {
        "skewed": rng.lognormal(0, 2, 401),
        "tied": rng.integers(0, 6, 401).astype(float),
        "mostly_median": np.where(rng.random(401) < 0.9, 7.0, rng.normal(7, 1, 401)),
        "two_ends": np.where(np.arange(401) % 2, -1.0, 3.0),
        "constant": np.full(401, 2.5),
    }
    names = list(columns)
    rows = [tuple(float(columns[c][i]) for c in names) for i in range(401)]
    rows.append((None, float("nan"), None, None, None))
    found = M.medcouples(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)), names)
    for c in names:
        value, pairs = all_pairs(columns[c])
        assert found[c][1] == pairs, c
        assert found[c][0] == (None if value is None else pytest.approx(value, abs=1e-12)), c


def test_empty_column(spark):
    assert M.medcouples(spark.createDataFrame([(None,)], "x double"), ["x"]) == {"x": (None, 0)}


def test_quantiles_of_tied_values(spark):
    values = np.repeat([12.0, 24.0, 36.0, 48.0, 60.0], [400, 100, 3, 497, 7])
    probs = [0.0, 0.25, 0.4965, 0.5, 0.99, 1.0]
    found = collect_quantiles(quantile_table(spark.createDataFrame([(float(v),) for v in values], "x double"), ["x"], probs))
    assert [found["x", p] for p in probs] == pytest.approx(list(np.quantile(values, probs)))


def test_search_computes_few_pairs(monkeypatch):
    """Thresholds find their place without a bisection over all values, and exactly."""
    rng = np.random.default_rng(3)
    above, below = np.sort(rng.lognormal(size=(2, 3000)))
    expected = (M.kernel(above[:, None], below) > 0.25).sum(axis=1)
    computed, kernel = [], M.kernel
    monkeypatch.setattr(M, "kernel", lambda a, b: computed.append(len(a)) or kernel(a, b))
    assert (M.first_at_most(above, below, 0.25) == expected).all()
    assert len(computed) <= 5


def test_first_pass_closes_in_on_the_median(spark, monkeypatch):
    """The bins' limits tell where the median lies, so that one pass leaves few pairs to search."""
    monkeypatch.setattr(M, "BIN_ROWS", 100)
    monkeypatch.setattr(M, "LISTED_PAIRS", 0)
    rows = [(float(x),) for x in np.random.default_rng(3).lognormal(size=10_001)]
    widths, count = [], M._count_pairs
    monkeypatch.setattr(M, "_count_pairs", lambda sides, cells, trials: widths.append(trials[0][-1] - trials[0][0]) or count(sides, cells, trials))
    M.medcouples(spark.createDataFrame(rows, "x double"), ["x"])
    assert widths[1] < widths[0] / 100
