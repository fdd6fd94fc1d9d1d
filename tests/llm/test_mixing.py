"""Source targets and cuts against a step-by-step computation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from ledgerlens.llm.mixing import mix_sources


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, epochs=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(full.values())
        share_of = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share_of[s] > epochs * sizes[s]}
        if not over:
            return full | share_of
        full |= {s: epochs * sizes[s] for s in over}
        open_ -= over
    return full


def check(table, rows):
    size_of, found = defaultdict(int), mix_sources(table).collect()
    for _, text, source in rows:
        size_of[source] += len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    targets, taken = expected_targets(size_of), defaultdict(int)
    assert sorted(r.size for r in found) == sorted(len(re.findall("[^\x20\x09-\x0d]+", text or "")) for _, text, _ in rows)
    for r in found:
        assert r.source_size == size_of[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(table.repartition(5)).collect()))


def test_made_rows(spark):
    rows = [(k, "a b c \n" * (k % 7), ["x", "", None, "é", "z"][k % 5]) for k in range(200)]
    rows += [(500, None, "only null"), (501, "w " * 40_000, "long"), (None, "one two", "x"), (3, "twice the id", "x"), (3, "twice the id", "x")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, range int, target int")
    check(table, rows)
    assert mix_sources(table.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(table.filter("doc_id = 500")).collect()] == [0]


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    check(table, [(r.doc_id, r.text, r.source) for r in table.collect()])
