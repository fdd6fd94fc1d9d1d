"""Jobs over time and by group, against results worked out by hand or by plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from ledgerlens.operators import rules


def test_rules_in_two_halves(spark):
    rng = random.Random(5)
    baskets = [(sorted({f"x={rng.randint(0, 1)}", f"y={rng.randint(0, 2)}", f"z={rng.randint(0, 1)}"}), rng.choice("ab")) for _ in range(200)]
    baskets += [(["only=a"], "a"), ([], "b")]
    sides = [(["x=0"], ["y=1"]), (["x=1", "y=0"], ["z=1"]), (["z=0"], ["x=1", "y=2"]), (["only=a"], ["x=0"])]
    ranked = spark.createDataFrame(
        [(i + 1, ", ".join(a), ", ".join(c), a, c, 1.0) for i, (a, c) in enumerate(sides)],
        "rank int, antecedent string, consequent string, antecedent_items array<string>, consequent_items array<string>, lift double",
    )
    found = rules.rule_stability(ranked, spark.createDataFrame(baskets, "items array<string>, half string"), 0.05, 0.4, 1.0).collect()
    assert len(found) == len(sides)
    for r, half in itertools.product(found, "ab"):
        left, right = sides[r["rank"] - 1]
        own = [set(items) for items, h in baskets if h == half]
        whole, a, c = (sum(set(s) <= b for b in own) for s in (left + right, left, right))
        assert r[f"support_{half}"] == pytest.approx(whole / len(own))
        assert r[f"confidence_{half}"] == (pytest.approx(whole / a) if a else None)
        assert r[f"lift_{half}"] == (pytest.approx(whole * len(own) / (a * c)) if a * c else None)
        assert r[f"holds_{half}"] == bool(a * c and 20 * whole >= len(own) and 5 * whole >= 2 * a and whole * len(own) >= a * c)
        assert r["survives"] == (r["holds_a"] and r["holds_b"])
