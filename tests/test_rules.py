"""Association rules on baskets made up for the test, against counts over all baskets."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from ledgerlens.operators.rules import association_rules, frequent_itemsets

BASKETS = [set("abc"), set("abd"), set("abcd"), set("cd"), set("acd"), set("bcd"), set("d")]


def test_rules_and_tied_lifts(spark):
    count = lambda items: sum(set(items) <= b for b in BASKETS)
    sets = [(list(c), size, n) for size in (1, 2, 3) for c in combinations("abcd", size) if (n := count(c))]
    itemsets = spark.createDataFrame(sets, "items array<string>, length int, count long")
    found = {("".join(r.antecedent), "".join(r.consequent)): r for r in association_rules(itemsets, len(BASKETS), 0.0, 0.0).collect()}
    expected = {}
    for items, size, n in sets:
        for k in range(1, size):
            for left in combinations(items, k):
                right = [x for x in items if x not in left]
                expected["".join(left), "".join(right)] = Fraction(n * len(BASKETS), count(left) * count(right))
    assert found.keys() == expected.keys()
    assert all(found[k].lift == float(expected[k]) for k in expected)
    assert all(found[a, b].lift == found[b, a].lift for a, b in expected)


def test_itemsets_of_many_blocks(spark):
    """Every itemset counts its baskets once, across tasks and blocks, even if a basket names an item twice."""
    baskets = [sorted(b) for b in BASKETS] * 40 + [["a", "a", "d"], [], ["e"]]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(3)
    for support in (0.0, 1 / len(baskets), 0.3, 0.6, 1.0):
        expected = {
            c: n for size in range(1, 6) for c in combinations("abcde", size)
            if (n := sum(set(c) <= set(b) for b in baskets)) and n / len(baskets) >= support
        }
        found = frequent_itemsets(frame, support).collect()
        assert {tuple(r["items"]): r["count"] for r in found} == expected and len(found) == len(expected)
        assert all(r["length"] == len(r["items"]) and r["support"] == r["count"] / len(baskets) for r in found)
