"""Exact search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm import vector_search
from ledgerlens.llm.queries import match_scaled


def brute_force(rows, every, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_made_rows(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    random = np.random.default_rng(1)
    rows = [(k, (random.normal(size=4) * random.choice([0.01, 1, 9])).round(2).tolist()) for k in range(300)]
    rows += [(k, [0.5, 0.5, 0.5, 0.5]) for k in range(300, 420)]
    rows += [(420, None), (421, [1.0, None, 1.0, 1.0]), (422, [float("nan")] * 4), (423, [float("inf"), 0.0, 0.0, 0.0]), (424, [1.0, 2.0]), (426, [3.0, 1.0]), (427, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, shard int")
    assert sorted(tuple(r) for r in match_scaled(table, 3).collect()) == brute_force(rows, 3)
    assert match_scaled(table.limit(0)).count() == 0


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    assert sorted(tuple(r) for r in match_scaled(table, 10).collect()) == brute_force([(r.vec_id, r.embedding) for r in table.collect()], 10)
